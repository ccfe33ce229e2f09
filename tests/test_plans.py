"""Physical plans stay JVM-side and never pair rows without a key."""

import contextlib
import io

import pytest

from tests.conftest import data_dir
from tests.test_delivery import CASES as DELIVERY
from tests.test_loyalty import CASES as LOYALTY
from tests.test_retail import CASES as RETAIL
from tests.test_subscription import CASES as SUBSCRIPTION

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"]
WRITERS = {"clean_items_job", "clean_runs_job", "shift_registration_job", "ratings_job", "order_report_job",
           "add_product_job", "sales_details_job"}
JOBS = [job for job, _ in DELIVERY + LOYALTY + RETAIL + SUBSCRIPTION if job.__name__ not in WRITERS]


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j in JOBS])
def test_plan_has_no_python_or_cartesian(spark, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, data_dir()).explain("formatted")
    plan = out.getvalue()
    assert "Scan parquet" in plan
    for op in FORBIDDEN:
        assert op not in plan, op
