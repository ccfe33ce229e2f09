"""Sets of two or three items bought together.

Each group's distinct items are collected once (with map-side partial
collection, so repeated copies and a group holding many rows collapse
before the shuffle) and sorted; subsets are then expanded with chained
generators over positions i < j (< l).  Groups are never paired with each
other and no single row ever holds all of a group's subsets, so any group
size is handled.  Items compare in Spark's order (code points for strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_sets(df: DataFrame, group: str, item: str) -> DataFrame:
    """``(group, _items)``: each group's distinct items as a sorted array."""
    return df.groupBy(group).agg(F.array_sort(F.collect_set(item)).alias("_items"))


def pairs_of(sets: DataFrame, group: str) -> DataFrame:
    """One row ``(group, item_1, item_2)`` per 2-subset of each set (``item_1 < item_2``)."""
    first = sets.filter(F.size("_items") >= 2).select(
        group, "_items", F.posexplode("_items").alias("_i", "item_1")
    )
    return first.select(
        group, "item_1", F.explode(F.slice("_items", F.col("_i") + 2, F.size("_items"))).alias("item_2")
    )


def triples_of(sets: DataFrame, group: str) -> DataFrame:
    """One row ``(group, item_1, item_2, item_3)`` per 3-subset of each set, in increasing order."""
    first = sets.filter(F.size("_items") >= 3).select(
        group, "_items", F.posexplode("_items").alias("_i", "item_1")
    )
    second = first.select(
        group,
        "_items",
        "item_1",
        F.posexplode(F.slice("_items", F.col("_i") + 2, F.size("_items"))).alias("_j", "item_2"),
        (F.col("_i") + 2).alias("_base"),
    )
    return second.select(
        group,
        "item_1",
        "item_2",
        F.explode(F.slice("_items", F.col("_base") + F.col("_j") + 1, F.size("_items"))).alias("item_3"),
    )


def combinations_of_two(df: DataFrame, group: str, item: str) -> DataFrame:
    """Every 2-subset of each group's distinct items."""
    return pairs_of(item_sets(df, group, item), group)


def combinations_of_three(df: DataFrame, group: str, item: str) -> DataFrame:
    """Every 3-subset of each group's distinct items."""
    return triples_of(item_sets(df, group, item), group)
