"""Workload, trends, subscriber base, active customers, scores and streaks against SQL, and their operators
against brute force."""

import datetime as dt
import random
from collections import Counter

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tests.fixtures import frame
from tests.test_streaming import land_in_pieces
from tillroll.operators.intervals import daily_load
from tillroll.operators.ranks import count_below
from tillroll.plans import activity, base, delivery, trends, workload
from tillroll.streaming import visit_streaks

import pyarrow.parquet as pq

CASES = [
    (workload.runner_workload_job, workload.RUNNER_WORKLOAD_SQL),
    (trends.daily_trend_job, trends.DAILY_TREND_SQL),
    (base.daily_base_job, base.DAILY_BASE_SQL),
    (activity.active_customers_job, activity.ACTIVE_CUSTOMERS_SQL),
    (activity.rfm_scores_job, activity.RFM_SCORES_SQL),
    (visit_streaks.visit_streaks_stream_job, activity.VISIT_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, duck_odd, job, sql):
    assert_same(job(spark, data_dir()), duck, sql)
    assert_same(job(spark, data_dir("odd")), duck_odd, sql)


def test_overlaps_equal_a_count_by_the_second(spark):
    rng = random.Random(4)
    spans = [(k % 2, s, s + rng.choice([1, 50, 4_000, 90_000, 300_000])) for k in range(40) if (s := rng.randrange(0, 5 * 86_400, 600)) is not None]
    spans += [(0, 86_400, 172_800), (0, 172_800, 172_860), (1, 500, 500)]
    want = {}
    for key in (0, 1):
        mine = [(s, e) for k, s, e in spans if k == key and e > s]
        for day in {t // 86_400 for s, e in mine for t in (s, e)}:
            first, end = day * 86_400, (day + 1) * 86_400
            edges = sorted({first, end, *[t for s, e in mine for t in (s, e) if first < t < end]})
            under = [sum(s <= t < e for s, e in mine) for t in edges[:-1]]
            want[key, day] = (sum(first <= s < end for s, _ in mine), max(under), sum(b - a for a, b, n in zip(edges, edges[1:], under) if n))
    got = daily_load(spark.createDataFrame(spans, "key int, start long, end long"), "key").collect()
    assert {(r.key, r.day): (r.started, r.at_once, r.busy_seconds) for r in got} == want


def test_runs_touching_at_midnight_and_lasting_for_decades(spark):
    runs = frame(spark, "runner_orders", [
        (1, 7, "2020-01-01 23:50:00", "5km", "10 minutes", None), (2, 7, "2020-01-02 00:00:00", "5km", "10", ""),
        (3, 8, "2020-01-01 12:00:00", "5km", "40000000 minutes", None), (4, 8, "2020-03-01 12:00:00", "5km", "1", None),
        (5, 9, "null", "5km", "10", None), (6, 9, "2020-03-01 12:00:00", "5km", "null", None)])
    day = dt.date.fromisoformat
    got = sorted(map(tuple, workload.runner_workload(delivery.clean_runs(runs)).collect()))
    assert got == [(7, day("2020-01-01"), 1, 1, 600), (7, day("2020-01-02"), 1, 1, 600), (8, day("2020-01-01"), 1, 1, 43_200), (8, day("2020-03-01"), 1, 2, 86_400)]


def test_deliveries_that_take_decades_count(spark):
    items = frame(spark, "customer_orders", [(3, 1, 1, "", "", dt.datetime(2020, 1, 1, 11))])
    runs = frame(spark, "runner_orders", [(3, 8, "2020-01-01 12:00:00", "5km", "40000000 minutes", None)])
    row = delivery.service_level(items, delivery.clean_runs(runs)).first()
    assert (row.timed, row.on_time, row.max_seconds) == (1, 0, 2_400_003_600)


def test_plan_held_on_any_date_equals_a_lookup(spark):
    rng = random.Random(9)
    first = dt.date(2020, 1, 1)
    subs = [(rng.randrange(5), rng.randrange(5), first + dt.timedelta(rng.randrange(200))) for _ in range(60)]
    moments = [(rng.randrange(6), first + dt.timedelta(rng.randrange(-10, 300))) for _ in range(400)]
    held = lambda c, d: max(((s, p) for k, p, s in subs if k == c and s <= d), default=(None, None))[1]
    got = base.held_plan(frame(spark, "subscriptions", subs), spark.createDataFrame(moments, "customer_id long, on_date date"))
    assert Counter(map(tuple, got.collect())) == Counter((c, d, held(c, d)) for c, d in moments)


def test_ranks_by_ranges(spark):
    values = [-3000, -1, 0, 0, 0, 5, 1023, 1024, 9_999_999, 9_999_999]
    got = count_below(spark.createDataFrame([(v,) for v in values], "v long"), "v").collect()
    assert {r.v: r.below for r in got} == {v: sum(x < v for x in values) for v in values}


def test_scores_of_an_earlier_date(spark):
    day = lambda d: dt.date(2021, 1, d)
    sales = frame(spark, "diner_sales", [("a", day(1), 1), ("a", day(1), 1), ("b", day(3), 2), ("c", day(2), None), ("c", day(3), 99), ("A", day(9), 1)])
    menu = frame(spark, "menu", [(1, "x", 10), (2, "y", None)])
    got = sorted(map(tuple, activity.rfm_scores(sales, menu, as_of="2021-01-04").collect()))
    assert got == [("a", 3, 1, 20, 1, 1, 4), ("b", 1, 1, 0, 2, 1, 1), ("c", 1, 2, 0, 2, 4, 1)]


def test_late_purchases_mend_streaks(spark, duck):
    folder, pieces = land_in_pieces("diner_sales", 5)
    for path, part in [pieces[4], pieces[0], pieces[2]]:  # gaps that the other files will fill
        pq.write_table(part, path)
        visit_streaks.run(spark, folder)
    for path, part in [pieces[3], pieces[1]]:
        pq.write_table(part, path)
    assert_same(visit_streaks.run(spark, folder, max_files_per_trigger=1), duck, activity.VISIT_STREAKS_SQL)
    assert_same(visit_streaks.run(spark, folder), duck, activity.VISIT_STREAKS_SQL)


def test_churn_risk_ranks_and_estimates(spark):
    subs = spark.read.parquet(f"{data_dir('sf0.1')}/subscriptions.parquet")
    risk = base.churn_risk(subs).collect()
    left = {r.customer_id for r in subs.filter("plan_id = 4 AND start_date > '2021-03-31' AND start_date <= '2021-04-30'").collect()}
    assert len({r.customer_id for r in risk}) == len(risk) and all(0 <= r.risk <= 1 for r in risk)
    counts = {}
    for r in risk:
        counts.setdefault(r.risk, [0, 0])[r.customer_id in left] += 1
    stay, leave, pairs = sum(c[0] for c in counts.values()), sum(c[1] for c in counts.values()), 0
    below = 0
    for _, (a, b) in sorted(counts.items()):
        pairs += b * (below + a / 2)
        below += a
    mean, share = sum(r.risk for r in risk) / len(risk), leave / len(risk)
    assert leave > 300 and pairs / (stay * leave) >= 0.58, pairs / (stay * leave)
    assert share / 2 <= mean <= share * 2
    past = base.churn_risk(subs.filter("start_date <= '2021-03-31'"))
    assert sorted(map(tuple, past.collect())) == sorted(map(tuple, risk))
