import pytest

from tillroll.plans import delivery as dl
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (dl.clean_items_job, dl.CLEAN_ITEMS_SQL),
    (dl.clean_runs_job, dl.CLEAN_RUNS_SQL),
    (dl.shift_registration_job, dl.SHIFT_REGISTRATION_SQL),
    (dl.item_count_job, dl.ITEM_COUNT_SQL),
    (dl.order_count_job, dl.ORDER_COUNT_SQL),
    (dl.orders_by_runner_job, dl.ORDERS_BY_RUNNER_SQL),
    (dl.items_by_product_job, dl.ITEMS_BY_PRODUCT_SQL),
    (dl.customer_product_mix_job, dl.CUSTOMER_PRODUCT_MIX_SQL),
    (dl.largest_order_job, dl.LARGEST_ORDER_SQL),
    (dl.changed_items_job, dl.CHANGED_ITEMS_SQL),
    (dl.both_changes_job, dl.BOTH_CHANGES_SQL),
    (dl.hourly_volume_job, dl.HOURLY_VOLUME_SQL),
    (dl.weekday_volume_job, dl.WEEKDAY_VOLUME_SQL),
    (dl.weekly_signups_job, dl.WEEKLY_SIGNUPS_SQL),
    (dl.pickup_wait_job, dl.PICKUP_WAIT_SQL),
    (dl.prep_time_by_size_job, dl.PREP_TIME_BY_SIZE_SQL),
    (dl.customer_distance_job, dl.CUSTOMER_DISTANCE_SQL),
    (dl.duration_range_job, dl.DURATION_RANGE_SQL),
    (dl.speed_job, dl.SPEED_SQL),
    (dl.success_rate_job, dl.SUCCESS_RATE_SQL),
    (dl.recipe_ingredients_job, dl.RECIPE_INGREDIENTS_SQL),
    (dl.top_extra_job, dl.TOP_EXTRA_SQL),
    (dl.order_extras_job, dl.ORDER_EXTRAS_SQL),
    (dl.extra_recipe_flag_job, dl.EXTRA_RECIPE_FLAG_SQL),
    (dl.top_exclusion_job, dl.TOP_EXCLUSION_SQL),
    (dl.order_exclusions_job, dl.ORDER_EXCLUSIONS_SQL),
    (dl.item_labels_job, dl.ITEM_LABELS_SQL),
    (dl.revenue_job, dl.REVENUE_SQL),
    (dl.revenue_with_extras_job, dl.REVENUE_WITH_EXTRAS_SQL),
    (dl.ratings_job, dl.RATINGS_SQL),
    (dl.order_report_job, dl.ORDER_REPORT_SQL),
    (dl.net_revenue_job, dl.NET_REVENUE_SQL),
    (dl.add_product_job, dl.ADD_PRODUCT_SQL),
    (dl.ingredient_list_job, dl.INGREDIENT_LIST_SQL),
    (dl.ingredient_usage_job, dl.INGREDIENT_USAGE_SQL),
    (dl.runner_scorecard_job, dl.RUNNER_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, duck_odd, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same(job(spark, data_dir("odd")), duck_odd, sql)


def test_runner_weekly_matches_sql(spark, duck):
    assert_same(dl.runner_weekly_job(spark, data_dir()), duck, dl.RUNNER_WEEKLY_SQL)


def test_runner_weekly_on_odd_rows(spark, duck_odd):
    assert_same(dl.runner_weekly_job(spark, data_dir("odd")), duck_odd, dl.RUNNER_WEEKLY_SQL)
