"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, value: str, width: int = 1024) -> DataFrame:
    """For each distinct whole number in column ``value``: ``below``, the rows with a smaller one.

    Values are counted first. The counts are then added up within ranges of ``width`` values, and each range
    starts from the total of the ranges below it.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("_n")).withColumn("_range", F.floor(F.col(value) / width))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before(Window.orderBy("_range"))), F.lit(0)).alias("_lower"))
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_range").orderBy(value))), F.lit(0))
    return counts.select(value, "_range", inside.alias("_inside")).join(ranges, "_range").select(
        value, (F.col("_inside") + F.col("_lower")).alias("below"))
