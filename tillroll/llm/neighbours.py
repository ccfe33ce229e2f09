"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt to lists around centroids. Within the lists that a query probes, vectors are rotated
at random and compared one block of columns at a time: a hypothesis test on the partial distance drops
a candidate as soon as it is unlikely to be among the nearest. Survivors get their exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import flat_lists, mix, ranges, read, saved

#: Columns compared between two tests, and how many standard deviations a test allows.
COLUMNS, DEVIATIONS = 16, 2.1
#: Candidates that one task compares with its queries.
BLOCK_ROWS = 20_000
#: Distances to centroids held at once.
CELLS = 4_000_000


def matrix(lists: pa.Array | pa.ChunkedArray, dtype=np.float32) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(lists), -1)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def closest(vectors: np.ndarray, centroids: np.ndarray, count: int = 1) -> np.ndarray:
    """The ``count`` nearest centroids of each vector, worked out for some vectors at a time."""
    step = max(1, CELLS // len(centroids))
    found = [np.zeros((0, count), np.int64)]
    for start in range(0, len(vectors), step):
        distance = squared(vectors[start : start + step], centroids)
        found.append(distance.argmin(axis=1)[:, None] if count == 1 else np.argsort(distance, axis=1, kind="stable")[:, :count])
    return np.concatenate(found)


@dataclass
class Lists:
    """Centroids of the lists, the share of a sample in each, and how many lists a query probes."""

    centroids: np.ndarray
    share: np.ndarray
    rotation: np.ndarray
    probes: int

    def blocks(self, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """First block and number of blocks of every list, for ``rows`` vectors in all: each list is cut by its own size."""
        count = np.ceil(self.share * rows / BLOCK_ROWS).clip(1).astype(np.int64)
        return np.cumsum(count) - count, count


def fit_lists(sample: np.ndarray, lists: int, near: int, cover: float = 0.97, seed: int = 0) -> Lists:
    """Cluster a sample; probe as many lists as hold ``cover`` of the sample's own nearest neighbours."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0].astype(np.float32)
    centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(10):
        own = closest(sample, centroids)[:, 0]
        count = np.bincount(own, minlength=len(centroids))
        total = np.stack([np.bincount(own, sample[:, k], len(centroids)) for k in range(sample.shape[1])], 1)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids).astype(np.float32)
    own = closest(sample, centroids)[:, 0]
    share = np.bincount(own, minlength=len(centroids)) / len(sample)
    asked = rng.choice(len(sample), min(200, len(sample)), replace=False)
    close = np.argsort(squared(sample[asked], sample), axis=1)[:, 1 : near + 1]
    order = np.argsort(np.argsort(squared(sample[asked], centroids), axis=1), axis=1)
    needed = np.take_along_axis(order, own[close], axis=1) + 1
    return Lists(centroids, share, rotation, int(np.quantile(needed, cover, method="higher")) if needed.size else len(centroids))


def scan(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, near: int) -> tuple[np.ndarray, ...]:
    """(query row, id, distance) of about the ``near`` nearest vectors of each query."""
    q, v = queries.astype(np.float32) @ rotation, vectors.astype(np.float32) @ rotation
    size = v.shape[1]
    # The nearest of a first few, by exact distance, bound what is still worth comparing.
    first = squared(q, v[: 8 * near])
    bound = np.partition(first, near - 1, axis=1)[:, near - 1] if len(v) > near else np.full(len(q), np.inf)
    found = []
    for start in range(0, len(q), 256):
        part, limit = q[start : start + 256], bound[start : start + 256]
        distance, seen = squared(part[:, :COLUMNS], v[:, :COLUMNS]), min(COLUMNS, size)
        row, at = np.nonzero(distance * (size / seen) <= (limit * (1 + DEVIATIONS / np.sqrt(seen)) ** 2)[:, None])
        distance = distance[row, at]
        while seen < size:
            block = slice(seen, min(seen + COLUMNS, size))
            distance = distance + ((part[row, block] - v[at, block]) ** 2).sum(axis=1)
            seen = block.stop
            slack = (1 + DEVIATIONS / np.sqrt(seen)) ** 2 if seen < size else 1.0001
            keep = distance * (size / seen) <= limit[row] * slack + 1e-6
            row, at, distance = row[keep], at[keep], distance[keep]
        exact = np.sqrt(((queries[start + row].astype(np.float64) - vectors[at]) ** 2).sum(axis=1))
        order = np.lexsort((ids[at], exact, row))
        row, at, exact = row[order], at[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < near
        found.append((start + row[top], ids[at[top]], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is finite, complete and not zero, of the most frequent length."""
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null")
    rows = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.where(F.exists("embedding", lambda x: x != 0))
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (size.n if size else 0))


def nearest(vectors: DataFrame, queries: DataFrame, near: int = 10, sample_rows: int = 20_000) -> DataFrame:
    """The ``near`` nearest vectors of each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``,
    ``score``; a query isn't its own neighbour, and ties go to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. Null, zero, incomplete and non-finite vectors take no
    part. A sample of about ``sample_rows`` vectors places the centroids; every vector is indexed. Of
    equal vectors only the smallest ids can be among the nearest, so only those are compared, and equal
    queries are answered once. Repeated rows with one id count as one.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    total = rows.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = matrix(rows.sample(min(1.0, sample_rows / total), seed=3).select("embedding").toArrow()["embedding"])
    if not len(sample):
        sample = matrix(rows.limit(1).toArrow()["embedding"])
    index = fit_lists(sample, int(np.ceil(np.sqrt(total) / 4)), near)
    shared = spark.sparkContext.broadcast(index)

    same = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = rows.dropDuplicates(["vec_id", "embedding"]).withColumn("place", F.row_number().over(same))
    candidates = candidates.where(F.col("place") <= near + 1).drop("place")
    asked = usable(queries).distinct()
    groups = asked.groupBy("embedding").agg(F.min("vec_id").alias("asked"))

    first, count = index.blocks(total)

    def hold(batches):
        for batch in batches:
            own = closest(matrix(batch.column(1)), shared.value.centroids)[:, 0] if len(batch) else np.zeros(0, int)
            # Which block of its list a vector goes to is up to its id.
            part = mix(batch.column(0).to_numpy().view(np.uint64)) % count[own].astype(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first[own] + part.astype(np.int64))], ["id", "embedding", "block"])

    def probe(lists: int):
        def run(batches):
            for batch in batches:
                if len(batch):
                    own = closest(matrix(batch.column(1)), shared.value.centroids, lists)
                    blocks = pa.array(ranges(first[own].ravel(), count[own].ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, flat_lists(blocks, count[own].sum(axis=1))], ["id", "embedding", "blocks"])
        return run

    held = candidates.select("vec_id", F.col("embedding").cast("array<float>")).mapInArrow(hold, "id long, embedding array<float>, block long")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"asked": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        row, ids, score = scan(matrix(right["embedding"]), matrix(left["embedding"]), left["id"].to_numpy(),
                               shared.value.rotation, near + 1)
        return pa.table({"asked": right["id"].to_numpy()[row], "vec_id": ids, "score": score})

    def search(some: DataFrame, lists: int) -> DataFrame:
        probing = some.select("asked", F.col("embedding").cast("array<float>")).mapInArrow(
            probe(lists), "id long, embedding array<float>, blocks array<long>").select("id", "embedding", F.explode("blocks").alias("block"))
        found = held.groupBy("block").cogroup(probing.groupBy("block")).applyInArrow(compare, "asked long, vec_id long, score double")
        best = Window.partitionBy("asked").orderBy("score", "vec_id")
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= near + 1)

    found = search(groups, index.probes)
    if index.probes < len(index.centroids):
        # A query whose lists hold too few vectors searches all lists.
        found = saved(found)
        enough = found.where(F.col("place") == near + 1).select("asked")
        short = groups.join(enough, "asked", "left_anti")
        if not short.isEmpty():
            found = found.join(enough, "asked", "left_semi").unionByName(search(short, len(index.centroids)))
    members = asked.join(groups, "embedding").select(F.col("vec_id").alias("query_id"), "asked")
    answers = found.join(members, "asked").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= near)


def neighbour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every row whose id is divisible by 100, among all rows."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
