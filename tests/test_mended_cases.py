"""Cases that small samples miss: month ends, very large counts, several menus in one session, sorted output."""

import datetime as dt

from tillroll.plans import delivery, loyalty, retail, subscription
from tests.conftest import data_dir
from pyspark.sql import functions as F


def test_a_plan_from_30_january_also_bills_in_february(spark):
    subs = spark.createDataFrame([(1, 1, dt.date(2020, 1, 30)), (1, 4, dt.date(2020, 3, 1))], "customer_id long, plan_id int, start_date date")
    plans = spark.createDataFrame([(1, "starter", 10.0), (4, "cancelled", None)], "plan_id int, plan_name string, price double")
    rows = subscription.monthly_revenue(subs, plans).collect()
    assert sorted((r.month_start, r.payments) for r in rows) == [(dt.date(2020, 1, 1), 1), (dt.date(2020, 2, 1), 1)]


def test_lift_of_billions_of_baskets(spark):
    row = spark.range(1).select(*[F.lit(n).cast("long").alias(c) for c, n in
                                  (("both", 6_000_000_000), ("total", 20_000_000_000), ("n1", 9_000_000_000), ("n2", 8_000_000_000))])
    assert float(row.select(retail._lift(*map(F.col, row.columns))).first()[0]) == 1.6667


def test_added_product_depends_only_on_the_given_menu(spark, tmp_path):
    toppings = spark.createDataFrame([(2, "Basil"), (1, "Ham")], "topping_id int, topping_name string")
    for folder, pizza in (("a", 7), ("b", 1)):
        menu = spark.createDataFrame([(pizza, "Plain", "2, 1")], "pizza_id int, pizza_name string, toppings string")
        menu.write.parquet(f"{tmp_path}/{folder}/pizza_menu.parquet")
        toppings.write.parquet(f"{tmp_path}/{folder}/pizza_toppings.parquet")
        for _ in range(2):
            rows = delivery.add_product_job(spark, f"{tmp_path}/{folder}").collect()
            assert sorted((r.pizza_id, r.toppings) for r in rows) == sorted([(pizza, [1, 2]), (3, [1, 2])])


def test_sorted_ledger_is_in_order(spark):
    rows = loyalty.sorted_member_ledger_job(spark, data_dir("sf0.001")).select("customer_id", "order_date", "product_name").collect()
    assert len(rows) > 1000 and rows == sorted(rows)


def test_labels_do_not_shuffle_pizzas(spark):
    plan = delivery.item_labels_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and plan.count("customer_orders.parquet") <= 1
