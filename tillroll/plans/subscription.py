"""Subscription journeys: trials, plan changes, churn and plan snapshots.

Input ``subscriptions`` is a log of plan changes: a plan holds from its
``start_date`` until the customer's next row.  ``plans`` is a 5-row lookup
(0 trial, 1 starter monthly, 2 premium monthly, 3 premium annual,
4 cancelled).  Rows sent twice are the same event, so analyses of the
history first take distinct rows; a customer's rows are ordered by
``start_date`` then ``plan_id`` and "next row" follows that order.

Repeated copies collapse map-side before any shuffle, and "next row" is
found without a window over a whole customer (see
:mod:`tillroll.operators.sequence`), so a customer holding a large share
of all events cannot stall one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.operators import distinct_history, with_next
from tillroll.operators.sequence import pack_date_int, unpack_int
from tillroll.plans.sqlfrag import half_up, signed_half_up
from tillroll.sources import publish_table, read_table

TRIAL, STARTER, PREMIUM, ANNUAL, CHURN = range(5)
COLUMNS = ["customer_id", "plan_id", "start_date"]


def history(subs: DataFrame, customer_ids=None) -> DataFrame:
    """Distinct plan changes of the chosen customers (all when ``customer_ids`` is None)."""
    if customer_ids is not None:
        subs = subs.filter(F.col("customer_id").isin(list(customer_ids)))
    return distinct_history(subs, COLUMNS)


def history_with_next(subs: DataFrame, customer_ids=None, position: str | None = None) -> DataFrame:
    """Distinct plan changes with ``next_plan_id`` and ``next_start_date``."""
    return with_next(history(subs, customer_ids), "customer_id", "start_date", "plan_id", position=position)


def _plan_names(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", "plan_name")


# SQL building block: distinct rows with the next row's plan and date.
_NEXT_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
     n AS (SELECT *, LEAD(plan_id) OVER w AS next_plan_id, LEAD(start_date) OVER w AS next_start_date,
                  ROW_NUMBER() OVER w AS step
           FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
"""


def trial_length(subs: DataFrame, customer_ids=None) -> DataFrame:
    """Days from each trial start to the customer's next plan start."""
    h = history_with_next(subs, customer_ids)
    return h.filter(F.col("plan_id") == TRIAL).select(
        "customer_id", "plan_id", "start_date",
        F.datediff("next_start_date", "start_date").cast("int").alias("days"),
    )


TRIAL_LENGTH_SQL = _NEXT_SQL + """
SELECT customer_id, plan_id, start_date, CAST(next_start_date - start_date AS INTEGER) AS days
FROM n WHERE plan_id = 0
"""


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def plan_months(subs: DataFrame, plans: DataFrame, customer_ids=None) -> DataFrame:
    """Calendar months spent on each plan; null for the current plan."""
    h = history_with_next(subs, customer_ids)
    months = (_month_index(F.col("next_start_date")) - _month_index(F.col("start_date"))).cast("int")
    return h.join(_plan_names(plans), "plan_id", "left").select(
        "customer_id", "plan_id", "plan_name", "start_date", months.alias("months")
    )


PLAN_MONTHS_SQL = _NEXT_SQL + """
SELECT n.customer_id, n.plan_id, p.plan_name, n.start_date,
       CAST((year(next_start_date) * 12 + month(next_start_date)) - (year(start_date) * 12 + month(start_date)) AS INTEGER) AS months
FROM n LEFT JOIN plans p ON n.plan_id = p.plan_id
"""


def journey(subs: DataFrame, plans: DataFrame, customer_ids=None) -> DataFrame:
    """Each chosen customer's plan history in order, numbered from 1."""
    h = history_with_next(subs, customer_ids, position="step")
    return h.join(_plan_names(plans), "plan_id", "left").select(
        "customer_id", F.col("step").cast("int"), "plan_id", "plan_name", "start_date"
    )


JOURNEY_SQL = _NEXT_SQL + """
SELECT n.customer_id, CAST(step AS INTEGER) AS step, n.plan_id, p.plan_name, n.start_date
FROM n LEFT JOIN plans p ON n.plan_id = p.plan_id
"""


def customer_count(subs: DataFrame) -> DataFrame:
    """Customers the service has ever had."""
    return subs.agg(F.count_distinct("customer_id").alias("customers"))


CUSTOMER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions"


def monthly_trials(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month (distinct rows)."""
    trials = subs.filter(F.col("plan_id") == TRIAL).select(*COLUMNS).distinct()
    return (
        trials.groupBy(F.trunc("start_date", "month").alias("month_start"))
        .agg(F.count("*").alias("trials"))
        .select("month_start", F.date_format("month_start", "MMMM").alias("month_name"), "trials")
    )


MONTHLY_TRIALS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE plan_id = 0)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start,
       strftime(date_trunc('month', start_date), '%B') AS month_name, COUNT(*) AS trials
FROM d GROUP BY 1, 2
"""


def events_after(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """Plan starts on or after 1 January of ``year + 1``, per plan (distinct rows)."""
    rows = subs.filter(F.col("start_date") >= F.lit(f"{year + 1}-01-01").cast("date"))
    counts = rows.select(*COLUMNS).distinct().groupBy("plan_id").agg(F.count("*").alias("events"))
    return counts.join(_plan_names(plans), "plan_id", "left").select("plan_id", "plan_name", "events")


EVENTS_AFTER_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE start_date >= DATE '2021-01-01')
SELECT d.plan_id, p.plan_name, COUNT(*) AS events FROM d LEFT JOIN plans p ON d.plan_id = p.plan_id
GROUP BY d.plan_id, p.plan_name
"""


def churn_rate(subs: DataFrame) -> DataFrame:
    """Churn rows (distinct) and their percent of all customers, one place."""
    d = subs.select(*COLUMNS).distinct()
    counts = d.agg(
        F.count_if(F.col("plan_id") == CHURN).alias("churned"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return counts.select(
        "churned", ratio(F.col("churned"), F.col("customers"), 1, 100).cast("decimal(5,1)").alias("churn_pct")
    )


CHURN_RATE_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
     c AS (SELECT COUNT(*) FILTER (WHERE plan_id = 4) AS churned, COUNT(DISTINCT customer_id) AS customers FROM d)
SELECT churned, CAST({half_up("churned", "customers", 1, 100)} AS DECIMAL(5,1)) AS churn_pct FROM c
"""


def trial_churn(subs: DataFrame, within_days: int = 7) -> DataFrame:
    """Customers with a cancellation 0..``within_days`` days after one of their trial starts.

    For each cancellation only the latest trial start on or before it can
    be closest, so the check runs on one row per customer and day: the
    latest trial day so far is carried forward over the customer's days
    (a window bounded by the calendar), and no trial is ever paired with
    every cancellation.  A trial and a cancellation on the same day count
    (gap 0), as the trial comes first in the plan order.
    """
    days = history(subs).groupBy("customer_id", "start_date").agg(
        F.max(F.col("plan_id") == TRIAL).alias("_trial"),
        F.max(F.col("plan_id") == CHURN).alias("_churn"),
    )
    upto = (
        Window.partitionBy("customer_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_trial = F.last(F.when(F.col("_trial"), F.col("start_date")), ignorenulls=True).over(upto)
    days = days.withColumn("_gap", F.datediff(F.col("start_date"), last_trial))
    quick = F.when(
        F.col("_churn") & (F.col("_gap") >= 0) & (F.col("_gap") <= within_days), F.col("customer_id")
    )
    counts = days.agg(
        F.count_distinct(quick).alias("churned"), F.count_distinct("customer_id").alias("customers")
    )
    return counts.select(
        "churned", ratio(F.col("churned"), F.col("customers"), 0, 100).cast("int").alias("churn_pct")
    )


TRIAL_CHURN_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
     q AS (SELECT DISTINCT c.customer_id FROM d t JOIN d c ON t.customer_id = c.customer_id
           WHERE t.plan_id = 0 AND c.plan_id = 4 AND c.start_date - t.start_date BETWEEN 0 AND 7),
     a AS (SELECT (SELECT COUNT(*) FROM q) AS churned, (SELECT COUNT(DISTINCT customer_id) FROM d) AS customers)
SELECT churned, CAST({half_up("churned", "customers", 0, 100)} AS INTEGER) AS churn_pct FROM a
"""


def post_trial_mix(subs: DataFrame) -> DataFrame:
    """The plan chosen right after each trial, as counts and percent of all customers."""
    h = history_with_next(subs)
    mix = (
        h.filter((F.col("plan_id") == TRIAL) & F.col("next_plan_id").isNotNull())
        .groupBy(F.col("next_plan_id").alias("next_plan_id"))
        .agg(F.count("*").alias("customers"))
    )
    total = subs.agg(F.count_distinct("customer_id")).scalar()
    return mix.select(
        "next_plan_id", "customers",
        ratio(F.col("customers"), total, 1, 100).cast("decimal(5,1)").alias("pct"),
    )


POST_TRIAL_MIX_SQL = _NEXT_SQL + f""",
     m AS (SELECT next_plan_id, COUNT(*) AS customers FROM n WHERE plan_id = 0 AND next_plan_id IS NOT NULL GROUP BY 1),
     t AS (SELECT COUNT(DISTINCT customer_id) AS total FROM subscriptions)
SELECT next_plan_id, customers, CAST({half_up("customers", "total", 1, 100)} AS DECIMAL(5,1)) AS pct FROM m, t
"""


def plan_snapshot(subs: DataFrame, plans: DataFrame, as_of: str = "2020-12-31") -> DataFrame:
    """Customers by the plan held at ``as_of`` and the percent on each plan.

    Each customer's latest row up to the date (latest start_date, then largest
    plan_id) is the maximum of one packed key: a single hash aggregation with
    map-side partial results and no join back to the maximum.
    """
    upto = subs.filter(F.col("start_date") <= F.lit(as_of).cast("date"))
    held = upto.groupBy("customer_id").agg(
        unpack_int(F.max(pack_date_int(F.col("start_date"), F.col("plan_id")))).alias("plan_id")
    )
    counts = held.groupBy("plan_id").agg(F.count("*").alias("customers"))
    w = Window.partitionBy()
    return counts.join(_plan_names(plans), "plan_id", "left").select(
        "plan_id", "plan_name", "customers",
        ratio(F.col("customers"), F.sum("customers").over(w), 1, 100).cast("decimal(5,1)").alias("pct"),
    )


PLAN_SNAPSHOT_SQL = f"""
WITH r AS (SELECT customer_id, plan_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
           FROM subscriptions WHERE start_date <= DATE '2020-12-31'),
     c AS (SELECT plan_id, COUNT(*) AS customers FROM r WHERE rn = 1 GROUP BY 1),
     t AS (SELECT SUM(customers) AS total FROM c)
SELECT c.plan_id, p.plan_name, c.customers, CAST({half_up("c.customers", "t.total", 1, 100)} AS DECIMAL(5,1)) AS pct
FROM c LEFT JOIN plans p ON c.plan_id = p.plan_id, t
"""


def annual_upgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct customers whose next plan after a non-annual plan is annual, started in ``year``."""
    h = history_with_next(subs)
    moved = h.filter(
        (F.col("plan_id") != ANNUAL)
        & (F.col("next_plan_id") == ANNUAL)
        & (F.year("next_start_date") == year)
    )
    return moved.agg(F.count_distinct("customer_id").alias("upgrades"))


ANNUAL_UPGRADES_SQL = _NEXT_SQL + """
SELECT COUNT(DISTINCT customer_id) AS upgrades FROM n
WHERE plan_id <> 3 AND next_plan_id = 3 AND year(next_start_date) = 2020
"""


def _days_to_annual(subs: DataFrame) -> DataFrame:
    firsts = subs.filter(F.col("plan_id").isin(TRIAL, ANNUAL)).groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("trial"),
        F.min(F.when(F.col("plan_id") == ANNUAL, F.col("start_date"))).alias("annual"),
    )
    return firsts.filter(F.col("trial").isNotNull() & F.col("annual").isNotNull()).select(
        "customer_id", F.datediff("annual", "trial").alias("days")
    )


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Mean days from first trial to first annual plan, rounded half up to a whole day."""
    return _days_to_annual(subs).agg(
        ratio(F.sum("days"), F.count("*"), 0).cast("int").alias("avg_days")
    )


_DAYS_SQL = """
WITH f AS (SELECT customer_id, MIN(start_date) FILTER (WHERE plan_id = 0) AS trial,
                  MIN(start_date) FILTER (WHERE plan_id = 3) AS annual
           FROM subscriptions GROUP BY 1),
     d AS (SELECT customer_id, annual - trial AS days FROM f WHERE trial IS NOT NULL AND annual IS NOT NULL)
"""

DAYS_TO_ANNUAL_SQL = _DAYS_SQL + f"""
SELECT CAST({signed_half_up("SUM(days)", "COUNT(*)", 0)} AS INTEGER) AS avg_days FROM d
"""


def upgrade_histogram(subs: DataFrame, width: int = 30) -> DataFrame:
    """Customers by ``width``-day period taken to reach the annual plan."""
    bucket = F.greatest(F.ceil(F.col("days") / F.lit(width)), F.lit(1)).cast("int")
    counts = _days_to_annual(subs).groupBy(bucket.alias("bucket")).agg(F.count("*").alias("customers"))
    period = F.when(F.col("bucket") == 1, F.lit(f"0 - {width} days")).otherwise(
        F.format_string("%d - %d days", width * (F.col("bucket") - 1) + 1, width * F.col("bucket"))
    )
    return counts.select("bucket", period.alias("period"), "customers")


UPGRADE_HISTOGRAM_SQL = _DAYS_SQL + """,
     b AS (SELECT CAST(greatest(ceil(days / 30), 1) AS INTEGER) AS bucket FROM d)
SELECT bucket, CASE WHEN bucket = 1 THEN '0 - 30 days'
                    ELSE CAST(30 * (bucket - 1) + 1 AS VARCHAR) || ' - ' || CAST(30 * bucket AS VARCHAR) || ' days' END AS period,
       COUNT(*) AS customers
FROM b GROUP BY bucket
"""


def downgrades(subs: DataFrame, from_plan: int = 2, to_plan: int = 1, through_year: int = 2020) -> DataFrame:
    """Distinct customers moving directly from ``from_plan`` to ``to_plan`` by the end of ``through_year``."""
    h = history_with_next(subs)
    moved = h.filter(
        (F.col("plan_id") == from_plan)
        & (F.col("next_plan_id") == to_plan)
        & (F.col("next_start_date") <= F.lit(f"{through_year}-12-31").cast("date"))
    )
    return moved.agg(F.count_distinct("customer_id").alias("downgrades"))


DOWNGRADES_SQL = _NEXT_SQL + """
SELECT COUNT(DISTINCT customer_id) AS downgrades FROM n
WHERE plan_id = 2 AND next_plan_id = 1 AND next_start_date <= DATE '2020-12-31'
"""


def plan_transitions(subs: DataFrame) -> DataFrame:
    """Count of every direct plan-to-plan move per year of the move."""
    h = history_with_next(subs).filter(F.col("next_plan_id").isNotNull())
    return h.groupBy(
        F.col("plan_id").alias("from_plan_id"),
        F.col("next_plan_id").alias("to_plan_id"),
        F.year("next_start_date").cast("int").alias("year"),
    ).agg(F.count("*").alias("moves"), F.count_distinct("customer_id").alias("customers"))


PLAN_TRANSITIONS_SQL = _NEXT_SQL + """
SELECT plan_id AS from_plan_id, next_plan_id AS to_plan_id, CAST(year(next_start_date) AS INTEGER) AS year,
       COUNT(*) AS moves, COUNT(DISTINCT customer_id) AS customers
FROM n WHERE next_plan_id IS NOT NULL GROUP BY 1, 2, 3
"""


def monthly_revenue(
    subs: DataFrame, plans: DataFrame, through: str = "2020-12-31",
    monthly_plans=(1, 2), annual_plans=(3,),
) -> DataFrame:
    """Payments per calendar month implied by the plan history, up to ``through``.

    A paid plan bills its price on its start date and then every month
    (monthly plans) or every 12 months (annual plans) while it is held:
    before the customer's next plan starts and not after ``through``.  A
    plan change stops the old plan's billing; nothing is prorated.  Each
    plan period is expanded into its billing dates (a handful per period),
    so the work grows with the history and no customer is gathered in one
    place.
    """
    limit = F.lit(through).cast("date")
    paid = list(monthly_plans) + list(annual_plans)
    h = history_with_next(subs).filter(
        F.col("plan_id").isin(paid) & (F.col("start_date") <= limit)
    )
    priced = h.join(plans.select("plan_id", "price"), "plan_id", "inner").filter(F.col("price") > 0)
    step = F.when(F.col("plan_id").isin(list(annual_plans)), 12).otherwise(1)
    end = F.least(F.coalesce(F.date_sub("next_start_date", 1), limit), limit)
    periods = priced.select(
        "customer_id", "plan_id", "price", "start_date", end.alias("_end"), step.alias("_step")
    ).filter(F.col("_end") >= F.col("start_date"))
    # Calendar months bound the number of bills (30 January also bills on 29 February); later ones are cut below.
    months = 12 * (F.year("_end") - F.year("start_date")) + F.month("_end") - F.month("start_date")
    count = (F.floor(months / F.col("_step")) + 1).cast("int")
    bills = (
        periods.select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("_k"))
        .select("customer_id", "price", "_end", F.add_months("start_date", F.col("_k") * F.col("_step")).alias("bill_date"))
        .filter(F.col("bill_date") <= F.col("_end"))
    )
    return bills.groupBy(F.trunc("bill_date", "month").alias("month_start")).agg(
        F.count("*").alias("payments"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("price").cast("decimal(14,2)").alias("revenue"),
    )


MONTHLY_REVENUE_SQL = _NEXT_SQL + """,
p AS (SELECT n.customer_id, n.plan_id, pl.price, n.start_date,
             least(coalesce(CAST(n.next_start_date - INTERVAL 1 DAY AS DATE), DATE '2020-12-31'), DATE '2020-12-31') AS e,
             CASE WHEN n.plan_id = 3 THEN 12 ELSE 1 END AS step
      FROM n JOIN plans pl ON n.plan_id = pl.plan_id
      WHERE n.plan_id IN (1, 2, 3) AND pl.price > 0 AND n.start_date <= DATE '2020-12-31'),
b AS (SELECT customer_id, price, CAST(start_date + to_months(CAST(k * step AS INTEGER)) AS DATE) AS bill_date, e
      FROM p, range(0, 400) AS r(k))
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month_start, COUNT(*) AS payments,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(price) AS DECIMAL(14,2)) AS revenue
FROM b WHERE bill_date <= e GROUP BY 1
"""


def _months_apart(later: Column, earlier: Column) -> Column:
    """Calendar months from the month of ``earlier`` to that of ``later``."""
    return 12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)


def payments(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """Every payment due in ``year``, with a credit for upgrades within a month already paid.

    Of a customer's changes on one day the largest plan counts, and it holds
    until the next such change.  Monthly plans are due on the start date and
    each month after it, the annual plan every 12 months; a day that a month
    lacks becomes its last day.  The first payment after a move from the
    starter plan is reduced by the starter price, unless a starter payment
    would have been due that day anyway.  Plans without a price are not paid.

    With one change per day left, a customer's history is bounded by the
    calendar, so the window over it can't grow with repeated events.
    """
    changes = subs.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    in_order = Window.partitionBy("customer_id").orderBy("start_date")
    held = changes.select(
        "*",
        F.lead("start_date").over(in_order).alias("_until"),
        F.lag("plan_id").over(in_order).alias("_old_plan"),
        F.lag("start_date").over(in_order).alias("_old_start"),
    ).filter(F.col("plan_id").isin(STARTER, PREMIUM, ANNUAL) & (F.year("start_date") <= year))
    starter_due = F.add_months("_old_start", _months_apart(F.col("start_date"), F.col("_old_start"))) == F.col("start_date")
    upgrade = (F.col("_old_plan") == STARTER) & F.col("plan_id").isin(PREMIUM, ANNUAL) & ~starter_due
    january = 12 * (year - F.year("start_date")) + 1 - F.month("start_date")
    due = held.select(
        "customer_id", "plan_id", "start_date", "_until", F.when(upgrade, STARTER).alias("_credit_plan"),
        F.explode(F.sequence(F.greatest(january, F.lit(0)), january + 11)).alias("_month"),
    ).filter((F.col("plan_id") != ANNUAL) | (F.col("_month") % 12 == 0))
    dated = due.withColumn("payment_date", F.add_months("start_date", F.col("_month"))).filter(
        F.col("_until").isNull() | (F.col("payment_date") < F.col("_until"))
    )
    credits = plans.select(F.col("plan_id").alias("_credit_plan"), F.col("price").alias("_credit"))
    credit = F.when(F.col("_month") == 0, F.col("_credit"))
    return (
        dated.join(plans.filter(F.col("price").isNotNull()), "plan_id", "inner")
        .join(credits, "_credit_plan", "left")
        .withColumn("credit", F.coalesce(credit, F.lit(0)).cast("decimal(12,2)"))
        .select("customer_id", "payment_date", "plan_id", "plan_name", "credit",
                (F.col("price") - F.col("credit")).cast("decimal(12,2)").alias("amount"))
    )


PAYMENTS_SQL = """
WITH c AS (SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions GROUP BY 1, 2),
n AS (SELECT *, LEAD(start_date) OVER w AS until, LAG(plan_id) OVER w AS old_plan, LAG(start_date) OVER w AS old_start
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
p AS (SELECT n.*, pl.plan_name, pl.price, k,
             CAST(start_date + to_months(CAST(k * CASE WHEN n.plan_id = 3 THEN 12 ELSE 1 END AS INTEGER)) AS DATE) AS payment_date,
             list_contains(list_transform(range(1, 200), lambda m: CAST(old_start + to_months(CAST(m AS INTEGER)) AS DATE)), start_date) AS starter_due
      FROM n JOIN plans pl ON n.plan_id = pl.plan_id, range(0, 200) AS r(k)
      WHERE n.plan_id IN (1, 2, 3) AND pl.price IS NOT NULL AND year(start_date) <= 2020),
q AS (SELECT *, CASE WHEN k = 0 AND old_plan = 1 AND plan_id IN (2, 3) AND NOT starter_due
                     THEN COALESCE((SELECT MAX(price) FROM plans WHERE plan_id = 1), 0) ELSE 0 END AS c
      FROM p WHERE year(payment_date) = 2020 AND (until IS NULL OR payment_date < until))
SELECT customer_id, payment_date, plan_id, plan_name, CAST(c AS DECIMAL(12,2)) AS credit,
       CAST(price - c AS DECIMAL(12,2)) AS amount FROM q
"""


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Per join month and month since: customers who hold a paid plan at the month's end.

    The last change in a month decides its end and holds until the customer's
    next month with a change.  A paid stretch adds one where it starts and
    takes one off where it ends, so the months in between are filled by a
    running total over the few rows per join month, not per customer.
    """
    latest = subs.groupBy("customer_id", F.trunc("start_date", "month").alias("month")).agg(
        F.max(pack_date_int(F.col("start_date"), F.col("plan_id"))).alias("_latest")
    )
    customer = Window.partitionBy("customer_id")
    stretches = latest.select(
        "month",
        F.min("month").over(customer).alias("cohort_month"),
        F.lead("month").over(customer.orderBy("month")).alias("_until"),
        unpack_int(F.col("_latest")).isin(STARTER, PREMIUM, ANNUAL).cast("int").alias("_paid"),
    )
    joined = (F.col("month") == F.col("cohort_month")).cast("int")
    steps = stretches.select("cohort_month", F.inline(F.array(
        F.struct(F.col("month").alias("at"), F.col("_paid").alias("change"), joined.alias("new")),
        F.struct(F.col("_until").alias("at"), (-F.col("_paid")).alias("change"), F.lit(0).alias("new")),
    ))).filter(F.col("at").isNotNull())
    changes = steps.groupBy(
        "cohort_month", _months_apart(F.col("at"), F.col("cohort_month")).cast("int").alias("month_no")
    ).agg(F.sum("change").alias("_change"), F.sum("new").alias("_new"))
    last = subs.agg(F.max("start_date")).scalar()
    months = changes.filter(F.col("month_no") == 0).select(
        "cohort_month", F.col("_new").alias("customers"),
        F.explode(F.sequence(F.lit(0), _months_apart(last, F.col("cohort_month")).cast("int"))).alias("month_no"),
    )
    so_far = Window.partitionBy("cohort_month").orderBy("month_no")
    return (
        months.join(changes.drop("_new"), ["cohort_month", "month_no"], "left")
        .withColumn("retained", F.coalesce(F.sum("_change").over(so_far), F.lit(0)).cast("bigint"))
        .select("cohort_month", "month_no", "customers", "retained",
                ratio(F.col("retained"), F.col("customers"), 1, 100).cast("decimal(5,1)").alias("retained_pct"))
    )


COHORT_RETENTION_SQL = f"""
WITH f AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month FROM subscriptions GROUP BY 1),
g AS (SELECT f.*, CAST(k AS INTEGER) AS month_no, CAST(cohort_month + to_months(CAST(k + 1 AS INTEGER)) AS DATE) AS month_after
      FROM f, range(0, 200) AS r(k)
      WHERE cohort_month + to_months(CAST(k AS INTEGER)) <= (SELECT MAX(start_date) FROM subscriptions)),
h AS (SELECT g.cohort_month, g.month_no, g.customer_id, s.plan_id,
             ROW_NUMBER() OVER (PARTITION BY g.customer_id, g.month_no ORDER BY s.start_date DESC, s.plan_id DESC) AS r
      FROM g JOIN subscriptions s ON s.customer_id = g.customer_id AND s.start_date < g.month_after),
a AS (SELECT cohort_month, month_no, COUNT(*) AS customers, COUNT(*) FILTER (WHERE plan_id IN (1, 2, 3)) AS retained
      FROM h WHERE r = 1 GROUP BY 1, 2)
SELECT *, CAST({half_up("retained", "customers", 1, 100)} AS DECIMAL(5,1)) AS retained_pct FROM a
"""


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy plans and subscriptions into typed tables; report rows written."""
    from tillroll.plans.loading import load_tables

    return load_tables(spark, data_dir, ["plans", "subscriptions"])


# --- (spark, data_dir) jobs ---------------------------------------------------


def _subs(spark, data_dir):
    return read_table(spark, data_dir, "subscriptions")


def _plans(spark, data_dir):
    return read_table(spark, data_dir, "plans")


def trial_length_job(spark, data_dir):
    return trial_length(_subs(spark, data_dir))


def plan_months_job(spark, data_dir):
    return plan_months(_subs(spark, data_dir), _plans(spark, data_dir))


def journey_job(spark, data_dir):
    return journey(_subs(spark, data_dir), _plans(spark, data_dir))


def customer_count_job(spark, data_dir):
    return customer_count(_subs(spark, data_dir))


def monthly_trials_job(spark, data_dir):
    return monthly_trials(_subs(spark, data_dir))


def events_after_job(spark, data_dir):
    return events_after(_subs(spark, data_dir), _plans(spark, data_dir))


def churn_rate_job(spark, data_dir):
    return churn_rate(_subs(spark, data_dir))


def trial_churn_job(spark, data_dir):
    return trial_churn(_subs(spark, data_dir))


def post_trial_mix_job(spark, data_dir):
    return post_trial_mix(_subs(spark, data_dir))


def plan_snapshot_job(spark, data_dir):
    return plan_snapshot(_subs(spark, data_dir), _plans(spark, data_dir))


def annual_upgrades_job(spark, data_dir):
    return annual_upgrades(_subs(spark, data_dir))


def days_to_annual_job(spark, data_dir):
    return days_to_annual(_subs(spark, data_dir))


def upgrade_histogram_job(spark, data_dir):
    return upgrade_histogram(_subs(spark, data_dir))


def downgrades_job(spark, data_dir):
    return downgrades(_subs(spark, data_dir))


def plan_transitions_job(spark, data_dir):
    return plan_transitions(_subs(spark, data_dir))


def monthly_revenue_job(spark, data_dir):
    return monthly_revenue(_subs(spark, data_dir), _plans(spark, data_dir))


def load_job(spark, data_dir):
    return load(spark, data_dir)


def payments_job(spark, data_dir, year: int = 2020):
    """Save the year's payments as table ``subscription_payments_<year>``; a rerun replaces that year's table."""
    return publish_table(payments(_subs(spark, data_dir), _plans(spark, data_dir), year), f"subscription_payments_{year}")


def cohort_retention_job(spark, data_dir):
    return cohort_retention(_subs(spark, data_dir))
