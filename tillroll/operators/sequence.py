"""Ordered histories per key: the next event after each event.

A key (a customer) may own a large share of all events, so no window here is
partitioned by the key alone over raw events.  Events are ordered by a day
and an int tie-break; a window over (key, day) finds the next event within
the same day, and a window over the key's *days* (one row per key and day,
so bounded by the calendar, not by the data) finds the first event of the
next day.  Joining the two gives the next event for every row.  On distinct
events a (key, day) group holds at most one row per tie-break value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_history(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct events; repeated copies collapse map-side before any shuffle."""
    return df.select(*columns).distinct()


def day_summary(df: DataFrame, key: str, day: str, tie: str) -> DataFrame:
    """One row per (key, day): first tie-break of the day and the events before the day.

    Adds ``_next_day`` and ``_next_day_tie`` (the key's next day with events
    and its first tie-break) and ``_before`` (events on earlier days).
    """
    days = df.groupBy(key, day).agg(F.min(tie).alias("_first_tie"), F.count("*").alias("_n"))
    by_key = Window.partitionBy(key).orderBy(day)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        key, day,
        F.lead(day).over(by_key).alias("_next_day"),
        F.lead("_first_tie").over(by_key).alias("_next_day_tie"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )


def with_next(
    df: DataFrame, key: str, day: str, tie: str, prefix: str = "next_", position: str | None = None
) -> DataFrame:
    """Add ``next_<tie>`` and ``next_<day>`` of the key's next event in (day, tie) order.

    The key's last event gets nulls.  With ``position``, also number the
    events 1, 2, ... in that order.
    """
    in_day = Window.partitionBy(key, day).orderBy(tie)
    rows = df.select(
        "*",
        F.lead(tie).over(in_day).alias("_next_tie"),
        F.lead(F.lit(True)).over(in_day).alias("_more_today"),
        F.row_number().over(in_day).alias("_pos_today"),
    )
    joined = rows.join(day_summary(df, key, day, tie), [key, day], "inner")
    today = F.col("_more_today").isNotNull()
    out = joined.select(
        *df.columns,
        F.when(today, F.col("_next_tie")).otherwise(F.col("_next_day_tie")).alias(prefix + tie),
        F.when(today, F.col(day)).otherwise(F.col("_next_day")).alias(prefix + day),
        (F.col("_before") + F.col("_pos_today")).cast("int").alias("_position"),
    )
    if position:
        return out.withColumnRenamed("_position", position)
    return out.drop("_position")


_LOW = 4294967296  # 2^32: room for any int below the date
_OFFSET = 2147483648  # 2^31: shifts an int to a non-negative value


def pack_date_int(day, value):
    """One ``bigint`` ordering first by ``day`` (a date), then by ``value`` (an int).

    ``max`` of the packed key picks the latest row and, on a tie, the largest
    value, while the aggregation stays in Spark's hash aggregate (a struct
    key would force a sort-based aggregate).
    """
    return F.unix_date(day).cast("bigint") * _LOW + (value.cast("bigint") + _OFFSET)


def unpack_int(packed):
    """The int half of :func:`pack_date_int`."""
    return (F.pmod(packed, F.lit(_LOW)) - _OFFSET).cast("int")
