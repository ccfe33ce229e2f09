"""The subscriber base from day to day, and who is likely to leave it.

A customer's plan on a day is that of their last row up to it: latest date, then largest plan_id. Histories are
first reduced to one row per customer and day, so windows over a customer are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.asof import in_force
from tillroll.operators.calendar import date_span, every_day, filled, running_total
from tillroll.sources import read_table

CANCELLED = 4
PAYING = (1, 2, 3)


def daily_changes(subs: DataFrame) -> DataFrame:
    """One row per customer and day with changes: the plan held at its end."""
    return subs.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))


def held_plan(subs: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (customer_id, on_date) with the plan held at the end of that date, null before the first."""
    changes = daily_changes(subs).withColumnRenamed("start_date", "on_date")
    return in_force(changes, moments, "customer_id", "on_date", ["plan_id"])


def daily_base(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers on each plan at the end of every day, and how many came to it and left it."""
    customer = Window.partitionBy("customer_id").orderBy("start_date")
    moves = daily_changes(subs).select("start_date", "plan_id", F.lag("plan_id").over(customer).alias("_from"))
    moves = moves.filter(~F.col("plan_id").eqNullSafe(F.col("_from"))).select(F.col("start_date").alias("base_date"), F.inline(F.array(
        F.struct(F.col("plan_id"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("_from").alias("plan_id"), F.lit(0).alias("came"), F.lit(1).alias("went")),
    )))
    counts = moves.groupBy("base_date", "plan_id").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    calendar = every_day(plans.select("plan_id", "plan_name"), date_span(subs, F.col("start_date")), "base_date")
    days = filled(calendar, counts, ["base_date", "plan_id"])
    held = running_total("came", ["plan_id"], "base_date") - running_total("went", ["plan_id"], "base_date")
    return days.select("base_date", "plan_id", "plan_name", held.alias("customers"), "came", "went")


DAILY_BASE_SQL = """
WITH c AS (SELECT CAST(unnest(generate_series(MIN(start_date), MAX(start_date), INTERVAL 1 DAY)) AS DATE) AS d FROM subscriptions),
s AS (SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions GROUP BY 1, 2),
u AS (SELECT *, COALESCE(LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date), DATE '9999-01-01') AS until FROM s),
h AS (SELECT c.d, u.customer_id, u.plan_id FROM c JOIN u ON u.start_date <= c.d AND c.d < u.until),
n AS (SELECT a.d, a.plan_id, COUNT(*) AS customers, COUNT(*) FILTER (WHERE b.plan_id IS DISTINCT FROM a.plan_id) AS came
      FROM h a LEFT JOIN h b ON b.customer_id = a.customer_id AND b.d = a.d - 1 GROUP BY 1, 2)
SELECT c.d AS base_date, p.plan_id, p.plan_name, COALESCE(n.customers, 0) AS customers, COALESCE(n.came, 0) AS came,
       COALESCE(o.customers, 0) + COALESCE(n.came, 0) - COALESCE(n.customers, 0) AS went
FROM c CROSS JOIN plans p LEFT JOIN n ON n.d = c.d AND n.plan_id = p.plan_id LEFT JOIN n o ON o.d = c.d - 1 AND o.plan_id = p.plan_id
"""


def churn_risk(subs: DataFrame, as_of: str = "2021-03-31", days: int = 30, prior: int = 100) -> DataFrame:
    """Paying customers with their probability of cancelling within ``days`` after ``as_of``.

    A life table: for each plan and day since its start, the share of customers still on the plan who cancelled that
    day, learned from every stretch up to ``as_of``, also from those that haven't ended. The risk adds up the days that
    a customer has ahead. ``prior`` customers with the average rate are added to each day, so that
    days reached by few don't decide much.
    """
    today = F.lit(as_of).cast("date")
    customer = Window.partitionBy("customer_id").orderBy("start_date")
    stretches = daily_changes(subs.filter(F.col("start_date") <= today)).select(
        "*", F.lead("start_date").over(customer).alias("_until"), F.lead("plan_id").over(customer).alias("_next"),
    ).filter(F.col("plan_id").isin(*PAYING)).withColumn("age", F.date_diff(F.coalesce("_until", today), "start_date"))
    ended = stretches.groupBy("plan_id", "age").agg(
        F.count("*").alias("_stretches"), F.count_if(F.coalesce(F.col("_next") == CANCELLED, F.lit(False))).alias("_cancelled"))
    plan = Window.partitionBy("plan_id")
    ages = ended.groupBy("plan_id").agg(F.max("age").alias("_oldest")).select(
        "plan_id", F.explode(F.sequence(F.lit(0), F.col("_oldest"))).alias("age"))
    table = ages.join(ended, ["plan_id", "age"], "left").fillna(0, ["_stretches", "_cancelled"])
    reached = F.sum("_stretches").over(plan.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0))
    table = table.select("plan_id", "age", "_cancelled", reached.alias("_reached"))
    average = F.sum("_cancelled").over(plan) / F.sum("_reached").over(plan)
    table = table.select("plan_id", "age", ((F.col("_cancelled") + prior * average) / (F.col("_reached") + prior)).alias("_rate"))
    ahead = F.sum("_rate").over(plan.orderBy("age").rangeBetween(1, days))
    table = table.select("plan_id", "age", (1 - F.exp(-F.coalesce(ahead, F.lit(0.0)))).alias("risk"))
    held = stretches.filter(F.col("_until").isNull())
    return held.join(table, ["plan_id", "age"]).select("customer_id", "plan_id", "start_date", "risk")


def daily_base_job(spark, data_dir):
    return daily_base(read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "plans"))


def churn_risk_job(spark, data_dir):
    return churn_risk(read_table(spark, data_dir, "subscriptions"))
