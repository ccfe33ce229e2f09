"""Streaming jobs: fed in several files, stopped and restarted, they must equal the batch result."""

import os
import tempfile

import pyarrow.parquet as pq

from tillroll.plans import delivery
from tillroll.streaming import current_plan, hourly_revenue, runs_clean
from tests.compare import assert_same
from tests.conftest import data_dir


def land_in_pieces(name, pieces, scale="sf0.01"):
    """Copy a table into a fresh landing folder as ``pieces`` files, keeping row order."""
    table = pq.read_table(os.path.join(data_dir(scale), f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    step = (table.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return folder, paths


def test_runs_stream_survives_restart(spark, duck):
    folder, pieces = land_in_pieces("runner_orders", 4)
    for path, part in pieces[:2]:
        pq.write_table(part, path)
    first = runs_clean.run(spark, folder)
    assert first.count() == sum(p.num_rows for _, p in pieces[:2])
    for path, part in pieces[2:]:
        pq.write_table(part, path)
    runs_clean.run(spark, folder)
    again = runs_clean.run(spark, folder)  # a rerun with nothing new adds nothing
    assert_same(again, duck, delivery.CLEAN_RUNS_SQL)


def test_hourly_revenue_counts_lines_in_any_order(spark, duck):
    folder, pieces = land_in_pieces("basket_lines", 6)
    for path, part in reversed(pieces[2:]):  # a bulk copy lands the newest lines first
        pq.write_table(part, path)
        hourly_revenue.run(spark, folder)
    for path, part in pieces[:2]:
        pq.write_table(part, path)
    assert_same(hourly_revenue.run(spark, folder), duck, hourly_revenue.HOURLY_TOTALS_SQL)
    assert_same(hourly_revenue.run(spark, folder), duck, hourly_revenue.HOURLY_TOTALS_SQL)


def test_hourly_revenue_replayed_batch_changes_nothing(spark):
    log = tempfile.mkdtemp(prefix="hourly-log-") + "/log"
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "basket_lines.parquet"))
    for batch_id in (0, 1, 1):
        hourly_revenue.append_sums(lines.filter(f"qty % 2 = {batch_id}"), batch_id, log)
    got = hourly_revenue.resolve(spark.read.parquet(log))
    want = hourly_revenue.hourly_totals(lines)
    assert got.exceptAll(want.select(got.columns)).count() == 0 and got.count() == want.count()


def test_streams_read_tables_of_several_part_files(spark, duck):
    folder = tempfile.mkdtemp(prefix="landing-folders-")
    for name in ("basket_lines", "subscriptions", "runner_orders"):
        os.mkdir(os.path.join(folder, f"{name}.parquet"))
        _, pieces = land_in_pieces(name, 3)
        for path, part in pieces:
            pq.write_table(part, os.path.join(folder, f"{name}.parquet", os.path.basename(path)))
    assert_same(hourly_revenue.run(spark, folder), duck, hourly_revenue.HOURLY_TOTALS_SQL)
    assert_same(current_plan.run(spark, folder), duck, current_plan.CURRENT_PLAN_SQL)
    assert_same(runs_clean.run(spark, folder), duck, delivery.CLEAN_RUNS_SQL)


def test_current_plan_upsert_handles_any_order_and_replays(spark, duck):
    folder, pieces = land_in_pieces("subscriptions", 5)
    # newest files first: events arrive out of order
    for path, part in reversed(pieces[2:]):
        pq.write_table(part, path)
    current_plan.run(spark, folder)
    for path, part in pieces[:2]:
        pq.write_table(part, path)
    # the same batch landing twice under another name is a replay
    pq.write_table(pieces[0][1], os.path.join(folder, "subscriptions-replay.parquet"))
    result = current_plan.run(spark, folder)
    assert_same(result, duck, current_plan.CURRENT_PLAN_SQL)


def test_batch_hourly_totals_match(spark, duck):
    from tillroll.sources import read_table

    lines = read_table(spark, data_dir(), "basket_lines")
    assert_same(hourly_revenue.hourly_totals(lines), duck, hourly_revenue.HOURLY_TOTALS_SQL)


def test_runs_stream_can_drop_orders_landing_twice(spark, duck):
    folder, pieces = land_in_pieces("runner_orders", 3)
    for path, part in pieces:
        pq.write_table(part, path)
    pq.write_table(pieces[1][1], os.path.join(folder, "runner_orders-again.parquet"))  # a repeated delivery
    result = runs_clean.run(spark, folder, dedupe_orders=True)
    assert_same(result, duck, delivery.CLEAN_RUNS_SQL)
