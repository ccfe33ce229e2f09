"""Service level, programme effect, monthly report, retention, payments and the key audit."""

import datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tillroll.plans import audit, delivery, loyalty, retail, subscription

CASES = [
    (delivery.service_level_job, delivery.SERVICE_LEVEL_SQL),
    (loyalty.programme_effect_job, loyalty.PROGRAMME_EFFECT_SQL),
    (retail.monthly_report_job, retail.MONTHLY_REPORT_SQL),
    (subscription.cohort_retention_job, subscription.COHORT_RETENTION_SQL),
    (subscription.payments_job, subscription.PAYMENTS_SQL),
    (audit.orphan_key_audit_job, audit.ORPHAN_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, duck_odd, job, sql):
    ordered = job is retail.monthly_report_job
    assert_same(job(spark, data_dir()), duck, sql, ordered)
    assert_same(job(spark, data_dir("odd")), duck_odd, sql, ordered)


def day(text):
    return datetime.date.fromisoformat(text)


def frames(spark, changes):
    subs = spark.createDataFrame([(c, p, day(d)) for c, p, d in changes], "customer_id bigint, plan_id int, start_date date")
    prices = [(0, "trial", "0"), (1, "starter", "10"), (2, "premium", "20"), (3, "annual", "200"), (4, "cancelled", None)]
    plans = spark.createDataFrame([(i, n, p and Decimal(p)) for i, n, p in prices], "plan_id int, plan_name string, price decimal(5,2)")
    return subs, plans


def paid(spark, changes, year=2020):
    rows = subscription.payments(*frames(spark, changes), year).orderBy("customer_id", "payment_date").collect()
    return [(r.customer_id, str(r.payment_date), r.plan_id, int(r.credit), int(r.amount)) for r in rows]


def test_upgrade_within_a_paid_month_is_credited(spark):
    assert paid(spark, [(1, 1, "2020-10-31"), (1, 2, "2020-12-15"), (1, 2, "2020-12-15")]) == [
        (1, "2020-10-31", 1, 0, 10), (1, "2020-11-30", 1, 0, 10), (1, "2020-12-15", 2, 10, 10)]


def test_upgrade_on_the_due_day_has_no_credit(spark):
    assert paid(spark, [(1, 1, "2020-10-31"), (1, 3, "2020-11-30")]) == [(1, "2020-10-31", 1, 0, 10), (1, "2020-11-30", 3, 0, 200)]


def test_plans_of_earlier_years_stay_due(spark):
    changes = [(1, 3, "2018-02-28"), (2, 1, "2019-12-05"), (2, 4, "2020-02-05"), (3, 1, "2021-01-01")]
    assert paid(spark, changes) == [(1, "2020-02-28", 3, 0, 200), (2, "2020-01-05", 1, 0, 10)]


def test_returning_customers_are_retained_again(spark):
    subs, _ = frames(spark, [(1, 0, "2020-01-30"), (1, 1, "2020-02-06"), (1, 4, "2020-03-01"), (1, 2, "2020-05-31"), (2, 4, "2020-01-01")])
    rows = subscription.cohort_retention(subs).orderBy("month_no").collect()
    assert [(r.month_no, r.customers, r.retained) for r in rows] == [(0, 2, 0), (1, 2, 1), (2, 2, 0), (3, 2, 0), (4, 2, 1)]


def test_audit_sets_rows_aside_unchanged(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "id int, note string")
    target = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    rows = audit.unlinked(source, "id", target, "key").collect()
    assert sorted(map(tuple, rows), key=str) == [(2, "b"), (2, "b"), (None, "c")]
