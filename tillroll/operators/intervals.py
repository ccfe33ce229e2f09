"""How many time spans overlap, without pairing spans with each other.

Every span is two events, one up and one down, and the number of spans under way is their running total. A key may
own a large share of all spans, so the total runs within one day of a key, over at most one row per second, and
each day starts from what earlier days have left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def daily_load(spans: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and day on which one of its spans starts or ends: ``started`` spans, the most ``at_once``, and
    ``busy_seconds`` with at least one under way.

    ``start`` and ``end`` are whole seconds since 1970; the end is not part of a span. ``day`` counts from 1970 too.
    Spans may cover many days; those that end before they start, or at that moment, are left out.
    """
    events = spans.filter(F.col("end") > F.col("start")).select(key, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )))
    moments = events.groupBy(key, "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    moments = moments.withColumn("day", F.floor(F.col("at") / DAY))
    today = Window.partitionBy(key, "day").orderBy("at")
    steps = moments.select(
        key, "day", "at", "change", "started", F.sum("change").over(today).alias("level"),
        (F.coalesce(F.lead("at").over(today), (F.col("day") + 1) * DAY) - F.col("at")).alias("seconds"),
    )
    levels = steps.groupBy(key, "day", "level").agg(
        F.sum("seconds").alias("seconds"), F.sum("change").alias("change"), F.sum("started").alias("started"), F.min("at").alias("at"))
    days = levels.groupBy(key, "day").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"),
        (F.min("at") - F.col("day") * DAY).alias("before"), F.max("level").alias("highest"),
        F.min("level").alias("lowest"), F.min_by("seconds", "level").alias("at_lowest"),
    )
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    # Levels count from the day's start. Nothing is under way where a level takes back all that was carried over,
    # and as the number under way is never negative, only the lowest level can do that.
    idle = F.when(F.col("carried") == 0, F.col("before")).otherwise(0) + F.when(F.col("carried") + F.col("lowest") == 0, F.col("at_lowest")).otherwise(0)
    most = F.when(F.col("before") > 0, F.greatest("highest", F.lit(0))).otherwise(F.col("highest"))
    return carried.select(key, "day", "started", (F.col("carried") + most).alias("at_once"), (DAY - idle).alias("busy_seconds"))
