"""The value in force at given moments, from a history of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(history: DataFrame, moments: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """``moments`` (``key``, date ``at``) with ``values`` of the key's latest history row up to that date.

    Rows of one date must be one change. Changes and moments form one stream per key, in order, along which the last
    values are carried forward. A key may have very many moments, so the stream is cut by month, and every
    month starts from the last change of earlier ones. Moments before a key's first change get nulls;
    repeated moments are answered each.
    """
    found = F.struct(*values)
    stream = history.select(key, at, found.alias("_found")).unionByName(
        moments.select(key, at, F.lit(None).cast(history.select(found.alias("v")).schema["v"].dataType).alias("_found")))
    stream = stream.withColumn("_month", F.trunc(at, "month"))
    # Changes come before moments of the same date.
    so_far = Window.partitionBy(key, "_month").orderBy(at, F.col("_found").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    months = stream.groupBy(key, "_month").agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), F.col(at))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(key, "_month", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    known = stream.select("*", F.last("_found", ignorenulls=True).over(so_far).alias("_now")).filter(F.col("_found").isNull())
    value = F.coalesce("_now", "_carried")
    return known.join(months, [key, "_month"]).select(key, at, *[value.getField(v).alias(v) for v in values])
