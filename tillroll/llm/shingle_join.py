"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

A document's shingles are hashed into groups, and the counts per group are a point. Two documents can't
share more shingles than the sum of their points' coordinate minima, so an R-tree over the points finds the
few pairs that are worth comparing. Points meet in blocks, one for each shingle in the part of a set that
any similar set must touch; surviving pairs are compared shingle by shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import chunks, connected, flat_lists, map_texts, mix, read, repeated_keys, saved, whole_groups

#: Coordinates of a point, and entries of a tree node.
GROUPS, FAN = 256, 16
#: Words of a shingle.
WORDS = 5
CACHED = 200_000
#: Bytes of text that a worker cuts into shingles at a time.
TEXT_BYTES = 1 << 20
#: Larger blocks are searched by tree; in smaller ones all pairs are bounded at once.
SMALL = 24
#: Shingles that one task compares at a time; larger clusters are split and compared part by part.
CLUSTER = 16_000_000


class Shingler:
    """Sets of shingle hashes; remembers the hashes of words."""

    def __init__(self):
        self.seen: dict[bytes, int] = {}

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Sorted distinct shingles of each text. A text of fewer than WORDS words is one shingle."""
        if len(self.seen) > CACHED:
            self.seen = {}
        split = [t.lower().split() for t in texts]
        words = [w for s in split for w in s]
        self.seen.update((w, xxhash.xxh3_64_intdigest(w)) for w in set(words).difference(self.seen))
        each = np.fromiter(map(self.seen.__getitem__, words), np.uint64, len(words))
        shingles = np.zeros(max(0, len(each) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            shingles = mix(shingles + each[k : k + len(shingles)])
        out, start = [], 0
        for s in split:
            if len(s) >= WORDS:
                out.append(np.unique(shingles[start : start + len(s) - WORDS + 1]))
            else:
                out.append(mix(np.array([xxhash.xxh3_64_intdigest(b" ".join(s), len(s))], np.uint64)) if s else np.zeros(0, np.uint64))
            start += len(s)
        return out


def point(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts per group, at most 255 each, and what exceeds that in all."""
    count = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    return np.minimum(count, 255).astype(np.uint8), int(np.maximum(count - 255, 0).sum())


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shared shingles that two sets of these sizes need for the similarity."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """R-tree over points in order of set size; a node keeps its box's upper corner and its range of sizes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, excess: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.argsort(sizes, kind="stable")
        level = points[self.order], sizes[self.order], sizes[self.order], excess[self.order]
        self.levels = [level]
        while len(level[0]) > FAN:
            cuts = np.arange(0, len(level[0]), FAN)
            level = (np.maximum.reduceat(level[0], cuts), np.minimum.reduceat(level[1], cuts),
                     np.maximum.reduceat(level[2], cuts), np.maximum.reduceat(level[3], cuts))
            self.levels.append(level)

    def search(self, at: np.ndarray, size: int, excess: int) -> np.ndarray:
        """Points that may belong to sets similar to the one at ``at``."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in reversed(range(len(self.levels))):
            corner, least, most, over = (x[nodes] for x in self.levels[depth])
            near = (100 * most >= self.percent * size) & (self.percent * least <= 100 * size)
            nodes, corner, least, over = nodes[near], corner[near], least[near], over[near]
            shared = np.minimum(corner, at).sum(axis=1, dtype=np.int64) + np.minimum(over, excess)
            nodes = nodes[shared >= needed(np.maximum(least, -(-self.percent * size // 100)), size, self.percent)]
            if depth:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def spread(points: np.ndarray, sizes: np.ndarray, excess: np.ndarray, percent: int, similar=None) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a forest whose trees are the connected parts of the graph of surviving pairs.

    ``similar(k, others)`` confirms pairs; without it, all pairs that the tree lets through count.
    """
    tree, new = CountTree(points, sizes, excess, percent), np.ones(len(points), bool)
    left, right = [], []
    for root in range(len(points)):
        if not new[root]:
            continue
        new[root], waiting = False, [root]
        while waiting and new.any():
            k = waiting.pop()
            found = tree.search(points[k], int(sizes[k]), int(excess[k]))
            found = found[new[found]]
            if similar is not None and len(found):
                found = found[similar(k, found)]
            new[found] = False
            waiting += found.tolist()
            left.append(np.full(len(found), k)), right.append(found)
    return np.concatenate([np.zeros(0, int), *left]), np.concatenate([np.zeros(0, int), *right])


def link_block_rows(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Edges between rows that share a block and whose points allow the similarity."""
    key, row, sizes, excess = (table[c].to_numpy() for c in ("key", "row", "size", "excess"))
    points = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint8).reshape(-1, GROUPS)
    count = np.searchsorted(key, key, "right") - np.searchsorted(key, key)
    made = []
    small = np.flatnonzero(count <= SMALL)
    for gap in range(1, SMALL):
        a = small[small + gap < len(key)]
        a = a[key[a] == key[a + gap]]
        b = a + gap
        near = (100 * sizes[a] >= percent * sizes[b]) & (100 * sizes[b] >= percent * sizes[a])
        a, b = a[near], b[near]
        for k in range(0, len(a), 20_000):
            x, y = a[k : k + 20_000], b[k : k + 20_000]
            shared = np.minimum(points[x], points[y]).sum(axis=1, dtype=np.int64) + np.minimum(excess[x], excess[y])
            good = shared >= needed(sizes[x], sizes[y], percent)
            made.append((row[x[good]], row[y[good]]))
    for block in np.unique(key[count > SMALL]):
        own = slice(*np.searchsorted(key, [block, block + 1]))
        a, b = spread(points[own], sizes[own], excess[own], percent)
        made.append((row[own][a], row[own][b]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*made)) if made else (np.zeros(0, np.int64),) * 2
    return edge_batch(a, b)


def edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0], pa.int64()), pa.array(pairs[:, 1], pa.int64())], ["a", "b"])


def link_cluster(rows: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges between similar sets, enough to connect all that are connected."""
    sizes = np.array([len(s) for s in sets], np.int64)
    points, excess = zip(*map(point, sets))

    def similar(k: int, others: np.ndarray) -> np.ndarray:
        values = np.concatenate([sets[o] for o in others])
        spot = np.minimum(np.searchsorted(sets[k], values), len(sets[k]) - 1)
        shared = np.add.reduceat(sets[k][spot] == values, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        return shared >= needed(sizes[k], sizes[others], percent)

    a, b = spread(np.stack(points), sizes, np.array(excess), percent, similar)
    return rows[a], rows[b]


def frequent_shingles(texts: DataFrame, sample_docs: int, most: int) -> np.ndarray:
    """Shingles found in several of about ``sample_docs`` documents; at most ``most``."""
    def run(batches):
        shingler = Shingler()
        for batch in batches:
            for part in chunks(batch, 0):
                sets = shingler.sets([x or b"" for x in part.column(0).to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["shingle"])

    sample = texts.select("text").sample(min(1.0, sample_docs / max(1, texts.count())), seed=4)
    often = sample.mapInArrow(run, "shingle long").groupBy("shingle").count().where("count > 2")
    return np.sort(often.orderBy(F.desc("count"), "shingle").limit(most).toArrow()["shingle"].to_numpy().view(np.uint64))


def group_similar(docs: DataFrame, percent: int = 80, keep: tuple[str, ...] = ("doc_id",), sample_docs: int = 4_000) -> DataFrame:
    """Per document: struct ``doc`` of the ``keep`` columns, ``n_shingles``, ``component_id`` and ``first``.

    Documents link when their sets' Jaccard similarity is at least ``percent`` %; ``component_id`` is the
    smallest ``doc_id`` reachable by links, and ``first`` marks one row of each component: that id's first row.
    A null or empty text, or one of white space, has no shingles and links with nothing. Rows without an id
    come last in their component; if it has only such rows, its id is null.

    The sample only sets an order that keeps blocks small; the result is exact whatever it holds. ``docs`` should
    read stored files: row numbers must come out the same if a task runs again.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), docs["text"].cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((Shingler(), frequent_shingles(texts, sample_docs, 100_000)))

    def describe(batch_texts):
        shingler, often = shared.value
        sets = shingler.sets(batch_texts)
        prefix, points, excess, marks = [], [], [], []
        for s in sets:
            # Any set similar enough has one of these: all but the shingles it may lack, rare ones first.
            place = np.searchsorted(often, s)
            late = (often[np.minimum(place, len(often) - 1)] == s) if len(often) else np.zeros(len(s), bool)
            order = np.concatenate([s[~late], s[late]])
            prefix.append(order[: len(s) - -(-percent * len(s) // 100) + 1])
            p, e = point(s)
            points.append(p.tobytes()), excess.append(e)
            marks.append(xxhash.xxh3_128_digest(s.tobytes()))
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(excess, pa.int64()), pa.array(points, pa.binary()),
                pa.array(marks, pa.binary()), flat_lists(pa.array(np.concatenate(prefix).view(np.int64)), [len(p) for p in prefix])]

    numbered = docs.withColumn("doc", F.struct(*[docs[c] for c in keep])).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("id"), "doc", "text")
    described = saved(map_texts(numbered, describe, "size long, excess long, point binary, mark binary, keys array<long>",
                                ("row", "id", "doc"), binary=True, at_once=TEXT_BYTES).select(F.col("doc.row").alias("row"), F.col("doc.id").alias("id"), F.col("doc.doc").alias("doc"), "size", "excess", "point", "mark", "keys"))
    # Equal sets are one node from here on.
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    nodes = saved(described.where("size > 0").groupBy("mark").agg(F.min(order).alias("first")).select("mark", "first", F.col("first.row").alias("row")))
    single = described.join(nodes.select("row"), "row", "left_semi")
    pairs = saved(repeated_keys(single.select("row", "keys")))

    def blocks(rows: DataFrame) -> DataFrame:
        rows = rows.join(single.select("row", "size", "excess", "point"), "row")
        rows = rows.select("key", "row", "size", "excess", "point").repartition("key").sortWithinPartitions("key", "row")

        def run(batches):
            for table in whole_groups(batches, 40_000):
                yield link_block_rows(table, percent)

        return rows.mapInArrow(run, "a long, b long")

    # Most copies meet in the block of their smallest shared shingle. What that connects needs no second look.
    near = saved(blocks(pairs.groupBy("row").agg(F.min("key").alias("key"))))
    roots = connected(near)
    labelled = pairs.join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    open_ = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    clusters = connected(near.unionByName(blocks(pairs.join(open_.select("key"), "key", "left_semi"))))

    roots = connected(compare_clusters(texts, clusters, single.select("row", "size"), percent))
    labelled = nodes.join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    heads = labelled.groupBy("root").agg(F.min("first").alias("head"))
    named = labelled.join(heads, "root").select("mark", "head")
    out = described.select("row", "id", "doc", "size", F.when(F.col("size") > 0, F.col("mark")).alias("mark")).join(named, "mark", "left")
    return out.select("doc", F.col("size").alias("n_shingles"), F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
                      (F.col("head").isNull() | (F.col("head.row") == F.col("row"))).alias("first"))


def compare_clusters(texts: DataFrame, clusters: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Edges between similar sets of the same cluster.

    A cluster too large for one task is dealt into parts, and every two parts meet in a task of their own.
    """
    total = clusters.join(sizes, "row").groupBy("root").agg(F.ceil(2 * F.sum("size") / CLUSTER).alias("parts"))
    placed = clusters.join(total, "root").withColumn("part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("row"), "parts")).otherwise(0))
    other = F.explode(F.when(F.col("parts") > 1, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(F.lit(0).cast("long"))))
    placed = placed.select("row", "root", "part", other.alias("other"))
    placed = placed.select("row", F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("task"))
    placed = placed.distinct().groupBy("row").agg(F.collect_list("task").alias("tasks"))

    def shingle(batches):
        shingler = Shingler()
        for batch in batches:
            for part in chunks(batch, 1):
                sets = shingler.sets([x or b"" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array([s.tobytes() for s in sets], pa.binary())], ["row", "tasks", "shingles"])

    sets = texts.join(placed, "row").mapInArrow(shingle, "row long, tasks array<long>, shingles binary")
    sets = sets.select(F.explode("tasks").alias("task"), "row", "shingles").repartition("task").sortWithinPartitions("task", "row")

    def run(batches):
        for table in whole_groups(batches, 2_000):
            task, rows = table["task"].to_numpy(), table["row"].to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
            edges = np.flatnonzero(np.diff(task, prepend=task[0] - 1, append=task[-1] + 1))
            made = [link_cluster(rows[a:b], sets[a:b], percent) for a, b in zip(edges[:-1], edges[1:])]
            yield edge_batch(*(np.concatenate(x) for x in zip(*made)))

    return sets.mapInArrow(run, "a long, b long")


def shingle_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest document it is linked with."""
    return group_similar(read(spark, data_dir, "documents")).select("doc.doc_id", "n_shingles", "component_id")
