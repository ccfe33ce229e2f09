"""Invariants that hold whatever the data: totals add up, row counts are kept, partitioning does not matter."""

from tillroll.plans import loyalty, retail
from tillroll.sources import read_table
from tests.compare import rows_of
from tests.conftest import data_dir


def test_segment_and_category_totals_add_up(spark):
    lines = read_table(spark, data_dir(), "basket_lines")
    products = read_table(spark, data_dir(), "product_details")
    matched = retail.sales_details(lines, products)
    grand = matched.selectExpr("sum(qty)", "sum(qty * price)").collect()[0]
    for totals in (retail.segment_totals(lines, products), retail.category_totals(lines, products)):
        s = totals.selectExpr("sum(quantity)", "sum(revenue)").collect()[0]
        assert tuple(s) == tuple(grand)


def test_ledger_keeps_every_priced_purchase(spark):
    sales = read_table(spark, data_dir(), "diner_sales")
    menu = read_table(spark, data_dir(), "menu")
    members = read_table(spark, data_dir(), "members")
    priced = sales.join(menu, "product_id").count()
    assert loyalty.member_ledger(sales, menu, members).count() == priced
    assert loyalty.member_ranking(sales, menu, members).count() == priced


def test_results_do_not_depend_on_partitioning(spark):
    lines = read_table(spark, data_dir(), "basket_lines")
    products = read_table(spark, data_dir(), "product_details")
    base = sorted(rows_of(retail.product_report(lines, products)))
    shuffled = lines.repartition(13).sortWithinPartitions("txn_id")
    assert sorted(rows_of(retail.product_report(shuffled, products))) == base
    assert rows_of(retail.avg_discount(shuffled)) == rows_of(retail.avg_discount(lines))


def test_histories_and_labels_do_not_depend_on_partitioning(spark):
    from tillroll.plans import delivery, subscription

    subs = read_table(spark, data_dir(), "subscriptions")
    shuffled = subs.repartition(11).sortWithinPartitions("start_date")
    assert sorted(rows_of(subscription.plan_transitions(shuffled))) == sorted(rows_of(subscription.plan_transitions(subs)))
    assert sorted(rows_of(subscription.journey(shuffled, read_table(spark, data_dir(), "plans")))) == sorted(
        rows_of(subscription.journey(subs, read_table(spark, data_dir(), "plans")))
    )
    items = delivery.clean_items(read_table(spark, data_dir(), "customer_orders"))
    menu = read_table(spark, data_dir(), "pizza_menu")
    toppings = read_table(spark, data_dir(), "pizza_toppings")
    assert sorted(rows_of(delivery.item_labels(items.repartition(5), menu, toppings))) == sorted(
        rows_of(delivery.item_labels(items, menu, toppings))
    )
