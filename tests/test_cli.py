import subprocess
import sys

from tillroll.jobs import JOBS, describe


def test_every_job_has_a_description():
    assert len(JOBS) >= 90
    assert all(describe(name) for name in JOBS)


def test_cli_lists_the_jobs():
    out = subprocess.run([sys.executable, "-m", "tillroll", "list"], capture_output=True, text=True, check=True)
    listed = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_cli_runs_an_analysis():
    import os

    from tests.conftest import data_dir

    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    out = subprocess.run(
        [sys.executable, "-m", "tillroll", "run", "delivery_item_count", data_dir("sf0.001")],
        capture_output=True, text=True, check=True, timeout=600, env=env,
    )
    assert "items" in out.stdout
