import pytest

from tillroll.plans import retail
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (retail.total_quantity_job, retail.TOTAL_QUANTITY_SQL),
    (retail.total_revenue_job, retail.TOTAL_REVENUE_SQL),
    (retail.total_discount_job, retail.TOTAL_DISCOUNT_SQL),
    (retail.transaction_count_job, retail.TRANSACTION_COUNT_SQL),
    (retail.avg_basket_size_job, retail.AVG_BASKET_SIZE_SQL),
    (retail.avg_discount_job, retail.AVG_DISCOUNT_SQL),
    (retail.member_split_job, retail.MEMBER_SPLIT_SQL),
    (retail.member_avg_revenue_job, retail.MEMBER_AVG_REVENUE_SQL),
    (retail.top_products_job, retail.TOP_PRODUCTS_SQL),
    (retail.segment_totals_job, retail.SEGMENT_TOTALS_SQL),
    (retail.segment_top_product_job, retail.SEGMENT_TOP_PRODUCT_SQL),
    (retail.category_totals_job, retail.CATEGORY_TOTALS_SQL),
    (retail.category_top_product_job, retail.CATEGORY_TOP_PRODUCT_SQL),
    (retail.product_share_job, retail.PRODUCT_SHARE_SQL),
    (retail.segment_share_job, retail.SEGMENT_SHARE_SQL),
    (retail.category_share_job, retail.CATEGORY_SHARE_SQL),
    (retail.penetration_job, retail.PENETRATION_SQL),
    (retail.top_combination_job, retail.TOP_COMBINATION_SQL),
    (retail.revenue_percentiles_job, retail.REVENUE_PERCENTILES_SQL),
    (retail.product_report_job, retail.PRODUCT_REPORT_SQL),
    (retail.sales_details_job, retail.SALES_DETAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, data_dir()), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, duck_odd, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same(job(spark, data_dir("odd")), duck_odd, sql)


def test_basket_pairs_match_sql(spark, duck):
    assert_same(retail.basket_pairs_job(spark, data_dir()), duck, retail.BASKET_PAIRS_SQL)


def test_approx_percentiles_within_rank_error(spark, duck):
    got = retail.revenue_percentiles_approx_job(spark, data_dir()).collect()[0]
    revs = [r[0] for r in duck.execute("SELECT SUM(qty * price) FROM basket_lines GROUP BY txn_id").fetchall()]
    n = len(revs)
    for p, v in zip((0.25, 0.5, 0.75), got):
        assert v in set(revs)
        assert sum(r < v for r in revs) <= (p + 0.01) * n
        assert sum(r <= v for r in revs) >= (p - 0.01) * n


def test_approx_transaction_counts_within_five_percent(spark, duck):
    got = {r.month_start: r.transactions for r in retail.transaction_count_approx_job(spark, data_dir()).collect()}
    exact = dict(duck.execute(
        "SELECT CAST(date_trunc('month', start_txn_time) AS DATE), COUNT(DISTINCT txn_id) FROM basket_lines GROUP BY 1"
    ).fetchall())
    exact[None] = duck.execute("SELECT COUNT(DISTINCT txn_id) FROM basket_lines").fetchone()[0]
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_top_products_with_other_k(spark, duck):
    from tillroll.sources import read_table

    lines = read_table(spark, data_dir(), "basket_lines")
    products = read_table(spark, data_dir(), "product_details")
    got = [tuple(r) for r in retail.top_products(lines, products, k=7).collect()]
    want = duck.execute(retail.TOP_PRODUCTS_SQL.replace("LIMIT 3", "LIMIT 7")).fetchall()
    assert got == [tuple(r) for r in want]
