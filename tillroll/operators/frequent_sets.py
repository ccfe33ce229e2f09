"""Sets of items that many baskets share, of any size.

Sets grow by one item per level. A set can only be frequent if all its subsets are, so each level counts nothing
but sets whose subsets one item smaller have all been found, and the search stops when none is left.

Baskets are stored once, turned on their side: a row covers many baskets and has a bit string per item, one bit
per basket. A set's count is then the number of bits that its items' strings have in common. The baskets stay
with the executors. What reaches the driver are frequent sets, and their number depends on the support and
on the size of baskets (a basket's mean number of such subsets, divided by the support), not on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import staged

#: Baskets per row, and bytes of bit strings that one counting step looks at.
BASKETS, STEP = 1 << 14, 1 << 24


def bit_strings(baskets: DataFrame, items: int) -> DataFrame:
    """Rows of ``bits``: for each of ``items`` item numbers, which of up to BASKETS baskets hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, used = np.zeros((items, BASKETS), bool), 0
        for batch in batches:
            lists = batch.column(0)
            row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
            item = np.asarray(lists.flatten())
            at = 0
            while at < len(lists):
                take = min(len(lists) - at, BASKETS - used)
                some = (row >= at) & (row < at + take)
                grid[item[some], row[some] - at + used] = True
                at, used = at + take, used + take
                if used == BASKETS:
                    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(grid, axis=1).tobytes()])], ["bits"])
                    grid[:], used = False, 0
        if used:
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(grid, axis=1).tobytes()])], ["bits"])

    return baskets.select("items").mapInArrow(run, "bits binary")


def count_sets(strings: DataFrame, sets: np.ndarray, items: int) -> np.ndarray:
    """In how many baskets each row of ``sets`` (item numbers) is whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), np.int64)
        for batch in batches:
            for bits in batch.column(0):
                grid = np.frombuffer(bits.as_py(), np.uint64).reshape(items, -1)
                step = max(1, STEP // grid[0].nbytes)
                for k in range(0, len(sets), step):
                    some = sets[k:k + step]
                    common = grid[some[:, 0]]
                    for column in some.T[1:]:
                        common &= grid[column]
                    total[k:k + step] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = strings.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(sets), np.int64)
    counts[np.asarray(found["at"])] = np.asarray(found["n"])
    return counts


def larger_sets(found: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets one item larger than the ``found`` ones that have no subset missing there."""
    known, heads = set(found), {}
    for s in found:
        heads.setdefault(s[:-1], []).append(s[-1])
    grown = ((*head, a, b) for head, lasts in heads.items() for a, b in combinations(sorted(lasts), 2))
    return [s for s in grown if all(s[:k] + s[k + 1:] in known for k in range(len(s) - 2))]


def frequent_sets(baskets: DataFrame, items: int, least: int) -> DataFrame:
    """Every non-empty set that is part of at least ``least`` baskets, as a sorted array ``items``, with their
    number ``n``.

    ``baskets`` has an array ``items`` of distinct item numbers from 0 to ``items`` - 1 per basket.
    """
    strings = staged(bit_strings(baskets, items), "frequent_sets")
    result: dict[tuple[int, ...], int] = {}
    sets = [(k,) for k in range(items)]
    while sets:
        counts = count_sets(strings, np.array(sets), items)
        found = {s: n for s, n in zip(sets, counts.tolist()) if n >= least}
        result |= found
        sets = larger_sets(list(found))
    columns = {"items": pa.array(list(result), pa.list_(pa.int32())), "n": pa.array(list(result.values()), pa.int64())}
    return baskets.sparkSession.createDataFrame(pa.table(columns))
