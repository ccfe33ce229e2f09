"""Restaurant loyalty programme: spend, visits, favourites, membership, points.

Inputs: ``diner_sales`` (one row per item bought; identical rows are separate
purchases), ``menu`` (16-row lookup with prices) and ``members`` (one row per
customer who joined; a null ``join_date`` means the membership is pending).

A purchase is *priced* when its product is on the menu; a null menu price
counts as 0.  One customer can hold a large share of all sales, so no plan
windows over raw sales partitioned by customer: per-customer dates are found
on pre-aggregated (customer, date) pairs and joined back on the pair, which
spreads a heavy customer over many shuffle keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.operators import top_k, top_ties
from tillroll.plans.sqlfrag import half_up, signed_half_up
from tillroll.sources import read_table

RATE = 10
BONUS_IDS = (1,)
MULTIPLIER = 2


def _tables(spark: SparkSession, data_dir: str, *names: str):
    return [read_table(spark, data_dir, n) for n in names]


def priced(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales rows whose product is on the menu, with name and price (null price as 0 in ``amount``)."""
    return sales.join(menu, "product_id", "inner").withColumn(
        "amount", F.coalesce(F.col("price"), F.lit(0)).cast("bigint")
    )


def copies(n: str = "n") -> Column:
    """Generator giving one row per purchase counted in ``n`` (restores the multiset)."""
    return F.explode(F.array_repeat(F.lit(True), F.col(n).cast("int")))


def _joined_members(members: DataFrame) -> DataFrame:
    return members.filter(F.col("join_date").isNotNull()).select("customer_id", "join_date")


def points_expr(rate: int, bonus_ids, multiplier: int) -> Column:
    bonus = F.col("product_id").isin(list(bonus_ids))
    return F.col("amount") * rate * F.when(bonus, multiplier).otherwise(1)


def total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spent per customer over priced purchases."""
    return priced(sales, menu).groupBy("customer_id").agg(
        F.sum("amount").cast("bigint").alias("total_spent")
    )


TOTAL_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(COALESCE(m.price, 0)) AS BIGINT) AS total_spent
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id GROUP BY s.customer_id
"""


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever was bought."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days FROM diner_sales GROUP BY customer_id
"""


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct menu items bought on each customer's first purchase date."""
    daily = sales.select("customer_id", "order_date", "product_id").distinct()
    first = daily.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    day_items = daily.join(first, ["customer_id", "order_date"], "inner")
    return (
        day_items.join(menu, "product_id", "inner")
        .select("customer_id", "order_date", "product_name")
        .distinct()
    )


FIRST_ITEMS_SQL = """
WITH f AS (SELECT customer_id, MIN(order_date) AS d FROM diner_sales GROUP BY customer_id)
SELECT DISTINCT s.customer_id, s.order_date, m.product_name
FROM diner_sales s JOIN f ON s.customer_id = f.customer_id AND s.order_date = f.d
JOIN menu m ON s.product_id = m.product_id
"""


def top_item(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased menu items."""
    counts = sales.groupBy("product_id").agg(F.count("*").alias("purchases"))
    named = counts.join(menu, "product_id", "inner").select("product_id", "product_name", "purchases")
    return top_k(named, k, F.col("purchases").desc(), F.col("product_id").asc())


TOP_ITEM_SQL = """
SELECT m.product_id, m.product_name, COUNT(*) AS purchases
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_id, m.product_name ORDER BY purchases DESC, m.product_id LIMIT 1
"""


def favourite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased menu items, all ties kept."""
    counts = (
        priced(sales, menu)
        .groupBy("customer_id", "product_id", "product_name")
        .agg(F.count("*").alias("purchases"))
    )
    return top_ties(counts, ["customer_id"], "purchases").select(
        "customer_id", "product_name", "purchases"
    )


FAVOURITE_ITEMS_SQL = """
WITH c AS (SELECT s.customer_id, m.product_id, m.product_name, COUNT(*) AS purchases
           FROM diner_sales s JOIN menu m ON s.product_id = m.product_id GROUP BY 1, 2, 3),
     b AS (SELECT customer_id, MAX(purchases) AS best FROM c GROUP BY 1)
SELECT c.customer_id, c.product_name, c.purchases
FROM c JOIN b ON c.customer_id = b.customer_id AND c.purchases = b.best
"""


def _member_dates(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (customer, date) purchase pairs of members, with the join date."""
    dates = sales.select("customer_id", "order_date").distinct()
    return dates.join(_joined_members(members), "customer_id", "inner")


def _purchases_on(sales: DataFrame, menu: DataFrame, days: DataFrame) -> DataFrame:
    """Every purchase on the given (customer, date) days, as a multiset.

    Purchases are counted per (customer, date, product) before the join, so
    the shuffle carries counts, not every identical purchase row.
    """
    counted = sales.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("n"))
    picked = counted.join(days, ["customer_id", "order_date"], "inner").join(menu, "product_id", "inner")
    return picked.select("customer_id", "order_date", "product_name", copies().alias("_copy")).drop("_copy")


def first_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases on each member's first purchase date on or after joining (a multiset)."""
    days = (
        _member_dates(sales, members)
        .filter(F.col("order_date") >= F.col("join_date"))
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    return _purchases_on(sales, menu, days)


FIRST_AFTER_JOIN_SQL = """
WITH d AS (SELECT s.customer_id, MIN(s.order_date) AS d FROM diner_sales s
           JOIN members j ON s.customer_id = j.customer_id
           WHERE j.join_date IS NOT NULL AND s.order_date >= j.join_date GROUP BY 1)
SELECT s.customer_id, s.order_date, m.product_name
FROM diner_sales s JOIN d ON s.customer_id = d.customer_id AND s.order_date = d.d
JOIN menu m ON s.product_id = m.product_id
"""


def last_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases on each member's last purchase date strictly before joining (a multiset)."""
    days = (
        _member_dates(sales, members)
        .filter(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("order_date"))
    )
    return _purchases_on(sales, menu, days)


LAST_BEFORE_JOIN_SQL = """
WITH d AS (SELECT s.customer_id, MAX(s.order_date) AS d FROM diner_sales s
           JOIN members j ON s.customer_id = j.customer_id
           WHERE j.join_date IS NOT NULL AND s.order_date < j.join_date GROUP BY 1)
SELECT s.customer_id, s.order_date, m.product_name
FROM diner_sales s JOIN d ON s.customer_id = d.customer_id AND s.order_date = d.d
JOIN menu m ON s.product_id = m.product_id
"""


def daily_purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Priced purchases counted per (customer, date, product).

    Identical purchase rows collapse map-side, so later joins with members
    carry at most one row per customer, day and product however much one
    customer buys.
    """
    return (
        sales.groupBy("customer_id", "order_date", "product_id")
        .agg(F.count("*").alias("n"))
        .join(menu, "product_id", "inner")
        .withColumn("amount", F.coalesce(F.col("price"), F.lit(0)).cast("bigint"))
    )


def pre_join_totals(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: distinct items, items and spend on priced purchases before joining."""
    before = daily_purchases(sales, menu).join(_joined_members(members), "customer_id", "inner").filter(
        F.col("order_date") < F.col("join_date")
    )
    return before.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("distinct_items"),
        F.sum("n").cast("bigint").alias("items"),
        F.sum(F.col("amount") * F.col("n")).cast("bigint").alias("spent"),
    )


PRE_JOIN_TOTALS_SQL = """
SELECT s.customer_id, COUNT(DISTINCT s.product_id) AS distinct_items, COUNT(*) AS items,
       CAST(SUM(COALESCE(m.price, 0)) AS BIGINT) AS spent
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
JOIN members j ON s.customer_id = j.customer_id
WHERE j.join_date IS NOT NULL AND s.order_date < j.join_date GROUP BY 1
"""


def points(
    sales: DataFrame, menu: DataFrame, rate: int = RATE, bonus_ids=BONUS_IDS, multiplier: int = MULTIPLIER
) -> DataFrame:
    """Points per customer: ``rate`` per currency unit, ``multiplier`` on bonus products."""
    return priced(sales, menu).groupBy("customer_id").agg(
        F.sum(points_expr(rate, bonus_ids, multiplier)).cast("bigint").alias("points")
    )


POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(COALESCE(m.price, 0) * 10 * CASE WHEN s.product_id IN (1) THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id GROUP BY 1
"""


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: str = "2021-01-31",
    promo_days: int = 7,
    rate: int = RATE,
    bonus_ids=BONUS_IDS,
    multiplier: int = MULTIPLIER,
) -> DataFrame:
    """Members' points up to ``cutoff``; every purchase in the first week after joining is multiplied.

    Purchases before joining still earn; multipliers never stack.
    """
    rows = (
        daily_purchases(sales.filter(F.col("order_date") <= F.lit(cutoff).cast("date")), menu)
        .join(_joined_members(members), "customer_id", "inner")
    )
    promo = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1)
    )
    boosted = promo | F.col("product_id").isin(list(bonus_ids))
    earned = F.col("amount") * F.col("n") * rate * F.when(boosted, multiplier).otherwise(1)
    return rows.groupBy("customer_id").agg(F.sum(earned).cast("bigint").alias("points"))


PROMO_POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(COALESCE(m.price, 0) * 10 *
                CASE WHEN s.order_date BETWEEN j.join_date AND j.join_date + 6 OR s.product_id IN (1)
                     THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
JOIN members j ON s.customer_id = j.customer_id
WHERE j.join_date IS NOT NULL AND s.order_date <= DATE '2021-01-31' GROUP BY 1
"""


def _ledger_counts(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Priced purchases counted per (customer, date, product) with the member flag."""
    joined = daily_purchases(sales, menu).join(_joined_members(members), "customer_id", "left")
    flag = F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y")).otherwise(F.lit("N"))
    return joined.select("customer_id", "order_date", "product_name", "price", flag.alias("member"), "n")


def member_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every priced purchase flagged ``Y`` when bought on or after the buyer's join date.

    Purchases meet the members table as plain rows, so a join task that one busy
    customer fills can be split at run time.
    """
    joined = sales.join(menu, "product_id", "inner").join(_joined_members(members), "customer_id", "left")
    flag = F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y")).otherwise(F.lit("N"))
    return joined.select("customer_id", "order_date", "product_name", "price", flag.alias("member"))


MEMBER_LEDGER_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN j.join_date IS NOT NULL AND s.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
LEFT JOIN members j ON s.customer_id = j.customer_id
"""


def member_ranking(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The member ledger with member purchases ranked by date per customer (dense rank).

    The dense rank of a date equals its position among the customer's
    distinct member dates, so it is computed on distinct (customer, date)
    pairs and joined back on the pair; the window never sees raw purchases.
    """
    ledger = _ledger_counts(sales, menu, members)
    member_days = ledger.filter(F.col("member") == "Y").select("customer_id", "order_date").distinct()
    ranked = member_days.withColumn(
        "ranking",
        F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date")).cast("int"),
    )
    ranked = ranked.withColumn("member", F.lit("Y"))
    return ledger.join(ranked, ["customer_id", "order_date", "member"], "left").select(
        "customer_id", "order_date", "product_name", "price", "member", "ranking", copies().alias("_copy")
    ).drop("_copy")


MEMBER_RANKING_SQL = f"""
WITH l AS ({MEMBER_LEDGER_SQL})
SELECT *, CAST(CASE WHEN member = 'Y' THEN DENSE_RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER) AS ranking
FROM l
"""


def customer_summary(
    sales: DataFrame, menu: DataFrame, members: DataFrame,
    rate: int = RATE, bonus_ids=BONUS_IDS, multiplier: int = MULTIPLIER,
) -> DataFrame:
    """One profile row per customer: visits, purchases, spend, points, join date, first and last order."""
    menu_prices = menu.select(
        "product_id", F.coalesce(F.col("price"), F.lit(0)).cast("bigint").alias("_price")
    )
    rows = sales.join(menu_prices, "product_id", "left")
    bonus = F.col("product_id").isin(list(bonus_ids))
    summary = rows.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days"),
        F.count("*").alias("purchases"),
        F.coalesce(F.sum("_price"), F.lit(0)).cast("bigint").alias("total_spent"),
        F.coalesce(
            F.sum(F.col("_price") * rate * F.when(bonus, multiplier).otherwise(1)), F.lit(0)
        ).cast("bigint").alias("points"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return summary.join(members.select("customer_id", "join_date"), "customer_id", "left").select(
        "customer_id", "visit_days", "purchases", "total_spent", "points", "join_date",
        "first_order_date", "last_order_date",
    )


CUSTOMER_SUMMARY_SQL = """
WITH s AS (SELECT s.customer_id, COUNT(DISTINCT s.order_date) AS visit_days, COUNT(*) AS purchases,
                  CAST(COALESCE(SUM(COALESCE(m.price, 0)), 0) AS BIGINT) AS total_spent,
                  CAST(COALESCE(SUM(COALESCE(m.price, 0) * 10 * CASE WHEN s.product_id IN (1) THEN 2 ELSE 1 END), 0) AS BIGINT) AS points,
                  MIN(s.order_date) AS first_order_date, MAX(s.order_date) AS last_order_date
           FROM diner_sales s LEFT JOIN menu m ON s.product_id = m.product_id GROUP BY 1)
SELECT s.customer_id, s.visit_days, s.purchases, s.total_spent, s.points, j.join_date,
       s.first_order_date, s.last_order_date
FROM s LEFT JOIN members j ON s.customer_id = j.customer_id
"""


def member_retention(sales: DataFrame, members: DataFrame, window_days: int = 30) -> DataFrame:
    """Per join month: members, how many bought anything within ``window_days`` of joining, and the percent.

    A member is retained when they have a purchase (any product) dated from
    their join date to join date + ``window_days`` - 1.  Purchase dates are
    reduced to distinct (customer, date) pairs before meeting the members.
    """
    joined = _joined_members(members)
    days = sales.select("customer_id", "order_date").distinct()
    kept = (
        days.join(joined, "customer_id", "inner")
        .filter(
            F.col("order_date").between(F.col("join_date"), F.date_add(F.col("join_date"), window_days - 1))
        )
        .select("customer_id")
        .distinct()
        .withColumn("_kept", F.lit(1))
    )
    per_month = (
        joined.join(kept, "customer_id", "left")
        .groupBy(F.trunc("join_date", "month").alias("join_month"))
        .agg(F.count("*").alias("members"), F.count("_kept").alias("retained"))
    )
    return per_month.select(
        "join_month", "members", "retained",
        ratio(F.col("retained"), F.col("members"), 1, 100).cast("decimal(5,1)").alias("pct"),
    )


MEMBER_RETENTION_SQL = f"""
WITH j AS (SELECT customer_id, join_date FROM members WHERE join_date IS NOT NULL),
     k AS (SELECT DISTINCT j.customer_id FROM j JOIN diner_sales s ON s.customer_id = j.customer_id
           WHERE s.order_date BETWEEN j.join_date AND j.join_date + 29),
     g AS (SELECT CAST(date_trunc('month', j.join_date) AS DATE) AS join_month, COUNT(*) AS members,
                  COUNT(k.customer_id) AS retained
           FROM j LEFT JOIN k ON j.customer_id = k.customer_id GROUP BY 1)
SELECT join_month, members, retained, CAST({half_up("retained", "members", 1, 100)} AS DECIMAL(5,1)) AS pct FROM g
"""


def programme_effect(sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = 90) -> DataFrame:
    """Members' visits and spending in the ``days`` before and after joining, per join month.

    The join date opens the time after.  Purchases are added up per customer
    and day before they meet the members, so a heavy customer brings one row
    per day.  Products that are unknown or have no price add nothing to the
    spending, but their day is still a visit.
    """
    visits = (
        sales.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("_spent"))
    )
    joined = _joined_members(members).withColumn("join_month", F.trunc("join_date", "month"))
    since = F.datediff("order_date", "join_date")
    near = visits.join(joined, "customer_id", "inner").filter(since.between(-days, days - 1))
    before = near.groupBy("join_month").agg(
        F.count_if(since < 0).alias("visits_before"), F.count_if(since >= 0).alias("visits_after"),
        F.sum(F.when(since < 0, F.col("_spent"))).alias("spent_before"),
        F.sum(F.when(since >= 0, F.col("_spent"))).alias("spent_after"),
    )
    figures = ["visits_before", "visits_after", "spent_before", "spent_after"]
    out = joined.groupBy("join_month").agg(F.count("*").alias("members")).join(before, "join_month", "left").select(
        "join_month", "members", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures]
    )
    change = ratio(F.col("spent_after") - F.col("spent_before"), F.col("spent_before"), 1, 100)
    return out.withColumn("change_pct", change.cast("decimal(20,1)"))


PROGRAMME_EFFECT_SQL = f"""
WITH j AS (SELECT customer_id, join_date, CAST(date_trunc('month', join_date) AS DATE) AS join_month FROM members WHERE join_date IS NOT NULL),
     s AS (SELECT j.join_month, j.customer_id, s.order_date, s.order_date < j.join_date AS early, COALESCE(m.price, 0) AS price
           FROM j JOIN diner_sales s ON s.customer_id = j.customer_id LEFT JOIN menu m ON s.product_id = m.product_id
           WHERE s.order_date >= j.join_date - 90 AND s.order_date < j.join_date + 90),
     a AS (SELECT join_month, COUNT(DISTINCT (customer_id, order_date)) FILTER (WHERE early) AS visits_before,
                  COUNT(DISTINCT (customer_id, order_date)) FILTER (WHERE NOT early) AS visits_after,
                  SUM(price) FILTER (WHERE early) AS b, SUM(price) FILTER (WHERE NOT early) AS a FROM s GROUP BY 1),
     t AS (SELECT c.join_month, c.members, COALESCE(visits_before, 0) AS visits_before, COALESCE(visits_after, 0) AS visits_after,
                  CAST(COALESCE(b, 0) AS BIGINT) AS spent_before, CAST(COALESCE(a, 0) AS BIGINT) AS spent_after
           FROM (SELECT join_month, COUNT(*) AS members FROM j GROUP BY 1) c LEFT JOIN a ON a.join_month = c.join_month)
SELECT *, CAST({signed_half_up("(spent_after - spent_before)", "spent_before", 1, 100)} AS DECIMAL(20,1)) AS change_pct FROM t
"""


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy diner_sales, menu and members into typed tables; report rows written."""
    from tillroll.plans.loading import load_tables

    return load_tables(spark, data_dir, ["diner_sales", "menu", "members"])


# --- (spark, data_dir) jobs ---------------------------------------------------


def total_spend_job(spark, data_dir):
    return total_spend(*_tables(spark, data_dir, "diner_sales", "menu"))


def visit_days_job(spark, data_dir):
    return visit_days(*_tables(spark, data_dir, "diner_sales"))


def first_items_job(spark, data_dir):
    return first_items(*_tables(spark, data_dir, "diner_sales", "menu"))


def top_item_job(spark, data_dir):
    return top_item(*_tables(spark, data_dir, "diner_sales", "menu"))


def favourite_items_job(spark, data_dir):
    return favourite_items(*_tables(spark, data_dir, "diner_sales", "menu"))


def first_after_join_job(spark, data_dir):
    return first_after_join(*_tables(spark, data_dir, "diner_sales", "menu", "members"))


def last_before_join_job(spark, data_dir):
    return last_before_join(*_tables(spark, data_dir, "diner_sales", "menu", "members"))


def pre_join_totals_job(spark, data_dir):
    return pre_join_totals(*_tables(spark, data_dir, "diner_sales", "menu", "members"))


def points_job(spark, data_dir):
    return points(*_tables(spark, data_dir, "diner_sales", "menu"))


def promo_points_job(spark, data_dir):
    return promo_points(*_tables(spark, data_dir, "diner_sales", "menu", "members"))


def member_ledger_job(spark, data_dir):
    return member_ledger(*_tables(spark, data_dir, "diner_sales", "menu", "members"))


def member_ranking_job(spark, data_dir):
    return member_ranking(*_tables(spark, data_dir, "diner_sales", "menu", "members"))


def customer_summary_job(spark, data_dir):
    return customer_summary(*_tables(spark, data_dir, "diner_sales", "menu", "members"))


def member_retention_job(spark, data_dir):
    return member_retention(*_tables(spark, data_dir, "diner_sales", "members"))


def load_job(spark, data_dir):
    return load(spark, data_dir)


def sorted_member_ledger_job(spark, data_dir):
    """The member ledger in reading order: by customer, date, product and price."""
    return member_ledger_job(spark, data_dir).orderBy("customer_id", "order_date", "product_name", "price")


def programme_effect_job(spark, data_dir):
    return programme_effect(*_tables(spark, data_dir, "diner_sales", "menu", "members"))
