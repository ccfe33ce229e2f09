"""How many customers are active, who the best ones are, and how regularly they come.

A visit is a date on which a customer bought anything. Purchases are reduced to visits first, so windows over a
customer are bounded by the calendar, however many rows the customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.calendar import date_span, every_day, filled
from tillroll.operators.ranks import count_below
from tillroll.sources import read_table

WIDTHS = (1, 7, 30)


def active_customers(sales: DataFrame) -> DataFrame:
    """Per day: customers with a purchase in the last 1, 7 and 30 days, and new, returned and lapsed ones.

    A customer becomes active with a visit after a long enough break and stops being so a fixed time after a visit
    that no other follows by then. Adding up these steps day by day gives exact distinct counts for any window, from
    one pass over the visits.
    """
    customer = Window.partitionBy("customer_id").orderBy("order_date")
    visits = sales.select("customer_id", "order_date").distinct().select(
        "order_date",
        F.date_diff("order_date", F.lag("order_date").over(customer)).alias("_since"),
        F.date_diff(F.lead("order_date").over(customer), "order_date").alias("_until"),
    )
    longest = max(WIDTHS)
    lasting = lambda gap, days: (F.col(gap).isNull() | (F.col(gap) >= days)).cast("bigint")
    none = {f"active_{w}d": F.lit(0).cast("bigint") for w in WIDTHS} | {c: F.lit(0).cast("bigint") for c in ("new_customers", "returned", "lapsed")}
    step = lambda at, **changes: F.struct(at.alias("activity_date"), *[c.alias(n) for n, c in (none | changes).items()])
    arrival = step(
        F.col("order_date"), **{f"active_{w}d": lasting("_since", w) for w in WIDTHS},
        new_customers=F.col("_since").isNull().cast("bigint"), returned=F.coalesce(F.col("_since") > longest, F.lit(False)).cast("bigint"))
    leaving = [step(F.date_add("order_date", w), **{f"active_{w}d": -lasting("_until", w)},
                    **({"lapsed": lasting("_until", w + 1)} if w == longest else {})) for w in WIDTHS]
    steps = visits.select(F.inline(F.array(arrival, *leaving))).groupBy("activity_date").agg(*[F.sum(c).alias(c) for c in none])
    one = sales.sparkSession.range(1).select()
    days = filled(every_day(one, date_span(sales, F.col("order_date")), "activity_date"), steps, ["activity_date"])
    # One row per calendar day by now.
    so_far = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("activity_date", *[F.sum(f"active_{w}d").over(so_far).alias(f"active_{w}d") for w in WIDTHS], "new_customers", "returned", "lapsed")


ACTIVE_CUSTOMERS_SQL = """
WITH c AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM diner_sales),
v AS (SELECT DISTINCT customer_id, order_date AS o FROM diner_sales),
a AS (SELECT c.d, COUNT(DISTINCT CASE WHEN o = d THEN customer_id END) AS a1, COUNT(DISTINCT CASE WHEN o > d - 7 THEN customer_id END) AS a7,
             COUNT(DISTINCT customer_id) AS a30 FROM c LEFT JOIN v ON o > d - 30 AND o <= d GROUP BY 1),
b AS (SELECT x.o AS d, COUNT(*) FILTER (WHERE before IS NULL) AS new_customers, COUNT(*) FILTER (WHERE before < x.o - 30) AS returned
      FROM (SELECT v.*, (SELECT MAX(w.o) FROM v w WHERE w.customer_id = v.customer_id AND w.o < v.o) AS before FROM v) x GROUP BY 1),
l AS (SELECT v.o + 30 AS d, COUNT(*) AS lapsed FROM v
      WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.customer_id = v.customer_id AND w.o > v.o AND w.o <= v.o + 30) GROUP BY 1)
SELECT d AS activity_date, a1 AS active_1d, a7 AS active_7d, a30 AS active_30d, COALESCE(new_customers, 0) AS new_customers,
       COALESCE(returned, 0) AS returned, COALESCE(lapsed, 0) AS lapsed
FROM a LEFT JOIN b USING (d) LEFT JOIN l USING (d)
"""


def rfm_scores(sales: DataFrame, menu: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each customer's days since the last visit, visits and spending up to ``as_of`` (default: the last order date),
    with a score from 1 to 5 for each of them; 5 is best and equal values score the same.

    Scores need everyone's rank. Customers are counted per distinct value, and only those counts are added up.
    """
    today = F.lit(as_of).cast("date") if as_of else sales.agg(F.max("order_date")).scalar()
    prices = menu.select("product_id", F.col("price").cast("bigint").alias("_price"))
    # Equal purchases travel as one row.
    bought = sales.filter(F.col("order_date") <= today).groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("_n"))
    visits = bought.join(prices, "product_id", "left").groupBy("customer_id", "order_date").agg(
        F.coalesce(F.sum(F.col("_n") * F.col("_price")), F.lit(0)).alias("_spent"))
    found = visits.groupBy("customer_id").agg(
        F.date_diff(today, F.max("order_date")).alias("recency_days"), F.count("*").alias("visit_days"), F.sum("_spent").alias("spent"))
    everyone = sales.filter(F.col("order_date") <= today).agg(F.count_distinct("customer_id")).scalar()
    ranked = found.withColumn("_recent", -F.col("recency_days"))
    for value, score in (("_recent", "recency_score"), ("visit_days", "frequency_score"), ("spent", "spend_score")):
        worse = count_below(found.withColumn("_recent", -F.col("recency_days")), value)
        ranked = ranked.join(worse, value).withColumn(score, (1 + F.floor(5 * F.col("below") / everyone)).cast("int")).drop("below")
    return ranked.select("customer_id", "recency_days", "visit_days", "spent", "recency_score", "frequency_score", "spend_score")


RFM_SCORES_SQL = """
WITH c AS (SELECT customer_id, CAST((SELECT MAX(order_date) FROM diner_sales) - MAX(order_date) AS INTEGER) AS recency_days,
                  COUNT(DISTINCT order_date) AS visit_days, CAST(COALESCE(SUM(price), 0) AS BIGINT) AS spent
           FROM diner_sales s LEFT JOIN menu m ON m.product_id = s.product_id GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY visit_days) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spent) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM c
"""


def visit_streaks(visits: DataFrame, max_gap: int = 14) -> DataFrame:
    """Streaks of visits at most ``max_gap`` days apart, from one row per customer and date with its ``purchases``."""
    customer = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.coalesce(F.date_diff("order_date", F.lag("order_date").over(customer)) > max_gap, F.lit(True)).cast("int")
    numbered = visits.withColumn("_start", starts).withColumn("_streak", F.sum("_start").over(customer))
    streaks = numbered.groupBy("customer_id", "_streak").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.count("*").alias("visit_days"), F.sum("purchases").alias("purchases"))
    before = F.lag("last_date").over(Window.partitionBy("customer_id").orderBy("first_date"))
    return streaks.select("customer_id", "first_date", "last_date", "visit_days", "purchases", F.date_diff("first_date", before).alias("break_days"))


VISIT_STREAKS_SQL = """
WITH v AS (SELECT customer_id, order_date AS o, COUNT(*) AS n FROM diner_sales GROUP BY 1, 2),
f AS (SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.customer_id = v.customer_id AND w.o < v.o AND w.o >= v.o - 14)),
s AS (SELECT v.*, (SELECT MAX(f.o) FROM f WHERE f.customer_id = v.customer_id AND f.o <= v.o) AS first_date FROM v),
g AS (SELECT customer_id, first_date, MAX(o) AS last_date, COUNT(*) AS visit_days, CAST(SUM(n) AS BIGINT) AS purchases FROM s GROUP BY 1, 2)
SELECT *, CAST(first_date - LAG(last_date) OVER (PARTITION BY customer_id ORDER BY first_date) AS INTEGER) AS break_days FROM g
"""


def active_customers_job(spark, data_dir):
    return active_customers(read_table(spark, data_dir, "diner_sales"))


def rfm_scores_job(spark, data_dir):
    return rfm_scores(read_table(spark, data_dir, "diner_sales"), read_table(spark, data_dir, "menu"))
