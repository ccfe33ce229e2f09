"""Global top-k and best-per-group selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    The order must end on a unique key so ties resolve the same way on every
    run.  Spark plans ``orderBy().limit()`` as TakeOrderedAndProject: each
    task keeps only its own best ``k`` rows, so no full sort or shuffle of the
    input happens.
    """
    return df.orderBy(*order).limit(k)


def top_ties(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their group; ties are all kept.

    ``rank() == 1`` lets Catalyst insert a WindowGroupLimit on both sides of
    the shuffle, so each map task forwards only its local leaders.  Call it on
    aggregated rows (one per group member), never on raw facts.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")
