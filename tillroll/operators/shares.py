"""Shares of a group total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio


def share_of_group(
    df: DataFrame, group: list[str], value: str, out: str, scale: int = 2, factor: int = 100
) -> DataFrame:
    """Add ``out = factor * value / sum(value) over group``, exact, rounded half up.

    Meant for aggregated rows (one per product, segment...), so the window
    sees few rows; an empty ``group`` means the grand total.
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return df.withColumn(out, ratio(F.col(value), F.sum(value).over(w), scale, factor))
