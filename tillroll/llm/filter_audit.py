"""How quality filters interact: what each removes in every order in which they can be applied.

A set of filters already applied is a state of the subset lattice, and applying one more is an edge. What an
edge removes doesn't depend on the order that led to its state, so the documents are counted once, by the set
of filters that they fail. Counting the paths into and out of every state then says how many orders use an
edge: that weighs a filter's removals over all orders, and each order's steps are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read

SPACE = "\\x20\\x09-\\x0D"
#: Filters by name; a document fails a filter when its condition holds.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbols",
}
COPIES = "E"


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters (as bits): the orders of reaching it from none, and of going on to all."""
    full = (1 << filters) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for f in range(filters):
            if not state >> f & 1:
                reach[state | 1 << f] += reach[state]
    for state in range(full, -1, -1):
        for f in range(filters):
            if not state >> f & 1:
                leave[state] += leave[state | 1 << f]
    return reach, leave


def failed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, part, a digest of the text, and ``failed``: the text filters that it fails, as bits."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    bare = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    words = rows.select("*", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+")).alias("words"))
    sizes = words.select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"),
        F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"), F.length("text").cast("long").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbols"))
    failed = sum((F.when(F.expr(c), 1 << k).otherwise(0) for k, c in enumerate(TEXT_FILTERS.values())), F.lit(0))
    return sizes.select("doc_id", "part", "digest", failed.alias("failed"))


def count_states(rows: DataFrame, copies_bit: int) -> DataFrame:
    """Documents (``n``, and the ``good`` and ``toxic`` ones) by part and failed filters.

    Among equal texts all but the one with the smallest doc_id also fail the filter of ``copies_bit``. Copies
    are added up before they meet, so a text with very many copies is a few rows by then.
    """
    copies = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    leads = F.row_number().over(Window.partitionBy("digest").orderBy("first")) == 1
    ranked = copies.select("*", leads.cast("long").alias("original"))
    split = ranked.select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("original").alias("n")),
        F.struct(F.col("failed").bitwiseOR(copies_bit).alias("failed"), (F.col("n") - F.col("original")).alias("n")))).alias("s"))
    return split.groupBy("part", "s.failed").agg(
        F.sum("s.n").alias("n"), F.sum(F.when(F.col("good"), F.col("s.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("s.n")).otherwise(0)).alias("toxic"))


def audit_orders(states: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of ``filters`` and step, from documents counted by ``failed`` (bits in the
    order of ``filters``): what the step keeps and removes, and the filter's removals over all orders.

    There are n! orders of n filters, so this is for a handful of them.
    """
    spark, n = states.sparkSession, len(filters)
    reach, leave = path_counts(n)
    edges = [(s, 1 << f, reach[s] * leave[s | 1 << f]) for s in range(1 << n) for f in range(n) if not s >> f & 1]
    steps = [("".join(filters[f] for f in order), k + 1, sum(1 << f for f in order[:k]), 1 << order[k])
             for order in permutations(range(n)) for k in range(n)]
    edges = spark.createDataFrame(pa.table(dict(zip(("applied", "filter", "orders"), map(list, zip(*edges))))))
    steps = spark.createDataFrame(pa.table(dict(zip(("filter_order", "step", "applied", "filter"), map(list, zip(*steps))))))

    # Every part meets every edge, also those that remove nothing there.
    codes = F.array(*[F.lit(s << n | 1 << f) for s in range(1 << n) for f in range(n) if not s >> f & 1])
    met = states.select("*", F.explode(codes).alias("code")).select(
        "part", "failed", "n", "good", "toxic", F.shiftright("code", n).cast("long").alias("applied"), (F.col("code") % (1 << n)).cast("long").alias("filter"))
    bit = F.col("filter")
    fails = F.col("failed").bitwiseAND(bit) != 0
    free = F.col("failed").bitwiseAND(F.col("applied")) == 0
    total = lambda column, when: F.sum(F.when(when, F.col(column)).otherwise(0))
    removed = met.groupBy("part", "applied", "filter").agg(
        total("n", free & ~fails).alias("kept"), total("n", free & fails).alias("removed"), total("n", ~free & fails).alias("redundant"),
        total("n", F.col("failed") == bit).alias("unique_fails"),
        total("good", free & fails).alias("good_lost"), total("toxic", free & fails).alias("toxic_lost"))
    weighed = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")).alias("shapley")
    return removed.join(edges, ["applied", "filter"]).select("*", weighed).join(steps, ["applied", "filter"]).select(
        "part", "filter_order", F.col("step").cast("int").alias("step"),
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The five text filters in all 120 orders, per source.

    ``labels`` (doc_id, quality, toxic) says which removed documents were good or toxic; documents without
    labels are neither. A null text counts as empty, a null source as an empty one. Of rows with the same text
    and the smallest doc_id, one counts as the original. Other columns play no part; without documents there
    are no rows.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_texts(docs).join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    return audit_orders(count_states(rows, 1 << len(TEXT_FILTERS)), [*TEXT_FILTERS, COPIES])


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from the documents of every source, in every order of filters."""
    return audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
