import pytest

from tillroll.plans import subscription as sub
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (sub.trial_length_job, sub.TRIAL_LENGTH_SQL),
    (sub.plan_months_job, sub.PLAN_MONTHS_SQL),
    (sub.journey_job, sub.JOURNEY_SQL),
    (sub.customer_count_job, sub.CUSTOMER_COUNT_SQL),
    (sub.monthly_trials_job, sub.MONTHLY_TRIALS_SQL),
    (sub.events_after_job, sub.EVENTS_AFTER_SQL),
    (sub.churn_rate_job, sub.CHURN_RATE_SQL),
    (sub.trial_churn_job, sub.TRIAL_CHURN_SQL),
    (sub.post_trial_mix_job, sub.POST_TRIAL_MIX_SQL),
    (sub.plan_snapshot_job, sub.PLAN_SNAPSHOT_SQL),
    (sub.annual_upgrades_job, sub.ANNUAL_UPGRADES_SQL),
    (sub.days_to_annual_job, sub.DAYS_TO_ANNUAL_SQL),
    (sub.upgrade_histogram_job, sub.UPGRADE_HISTOGRAM_SQL),
    (sub.downgrades_job, sub.DOWNGRADES_SQL),
    (sub.plan_transitions_job, sub.PLAN_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, duck_odd, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same(job(spark, data_dir("odd")), duck_odd, sql)


def test_monthly_revenue_matches_sql(spark, duck):
    assert_same(sub.monthly_revenue_job(spark, data_dir()), duck, sub.MONTHLY_REVENUE_SQL)


def test_snapshot_at_another_date(spark, duck):
    from tillroll.sources import read_table

    subs = read_table(spark, data_dir(), "subscriptions")
    plans = read_table(spark, data_dir(), "plans")
    sql = sub.PLAN_SNAPSHOT_SQL.replace("2020-12-31", "2021-03-31")
    assert_same(sub.plan_snapshot(subs, plans, as_of="2021-03-31"), duck, sql)
