"""Calendars without gaps, and totals that hold from one day to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_span(df: DataFrame, day: Column) -> Column:
    """First and last date of ``day`` over all rows, as one value to use in other expressions."""
    return df.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()


def every_day(groups: DataFrame, span: Column, name: str) -> DataFrame:
    """One row per row of ``groups`` and date of ``span``, both ends included; none if the span is empty."""
    days = F.sequence(span.getField("first").cast("date"), span.getField("last").cast("date"))
    return groups.select("*", F.explode(days).alias(name))


def filled(calendar: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``calendar`` with the numbers of ``values``, 0 where there are none."""
    return calendar.join(values, keys, "left").fillna(0, [c for c in values.columns if c not in keys])


def running_total(column: str, group: list[str], day: str) -> Column:
    """The sum of ``column`` up to each day of a group."""
    return F.sum(column).over(Window.partitionBy(*group).orderBy(day).rowsBetween(Window.unboundedPreceding, 0))
