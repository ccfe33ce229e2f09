import pytest

from tillroll.plans import loyalty
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (loyalty.total_spend_job, loyalty.TOTAL_SPEND_SQL),
    (loyalty.visit_days_job, loyalty.VISIT_DAYS_SQL),
    (loyalty.first_items_job, loyalty.FIRST_ITEMS_SQL),
    (loyalty.top_item_job, loyalty.TOP_ITEM_SQL),
    (loyalty.favourite_items_job, loyalty.FAVOURITE_ITEMS_SQL),
    (loyalty.first_after_join_job, loyalty.FIRST_AFTER_JOIN_SQL),
    (loyalty.last_before_join_job, loyalty.LAST_BEFORE_JOIN_SQL),
    (loyalty.pre_join_totals_job, loyalty.PRE_JOIN_TOTALS_SQL),
    (loyalty.points_job, loyalty.POINTS_SQL),
    (loyalty.promo_points_job, loyalty.PROMO_POINTS_SQL),
    (loyalty.member_ledger_job, loyalty.MEMBER_LEDGER_SQL),
    (loyalty.member_ranking_job, loyalty.MEMBER_RANKING_SQL),
    (loyalty.customer_summary_job, loyalty.CUSTOMER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, duck_odd, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same(job(spark, data_dir("odd")), duck_odd, sql)


def test_member_retention_matches_sql(spark, duck):
    assert_same(loyalty.member_retention_job(spark, data_dir()), duck, loyalty.MEMBER_RETENTION_SQL)
