"""What the corpus operators share: reading tables, mapping whole texts in Arrow batches,
shared scratch tables and vectorised hashing."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text that one computation handles at a time; a longer text is handled alone.
CHUNK_BYTES = 4 << 20

Texts = list  # of str or bytes; null texts arrive as empty ones

#: Folders written by ``saved`` in this session, by the table that reads them.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def chunks(batch: pa.RecordBatch, column: int, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose values in ``column`` hold about ``limit`` bytes each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, compute: Callable[[Texts], Sequence], fields: str, keep: Sequence[str] = ("doc_id",),
              text: str = "text", binary: bool = False, at_once: int = CHUNK_BYTES) -> DataFrame:
    """One output row per input row: the ``keep`` columns as struct ``doc`` and what ``compute``
    makes of the texts.

    ``compute`` gets a list of texts of about ``at_once`` bytes (``bytes`` if ``binary``; a null text is empty) and returns one
    list or Arrow array for each of ``fields`` (a DDL string). Keeping the input columns in a
    struct means that their names can't clash with the results'.
    """
    kept = F.struct(*[docs[c] for c in keep]).alias("doc")
    # A text that is kept anyway travels once.
    inside = list(keep).index(text) if text in keep and docs.schema[text].dataType == T.StringType() else None
    source = docs.select(kept) if inside is not None else docs.select(kept, docs[text].cast("binary" if binary else "string").alias("text"))
    results = T.StructType.fromDDL(fields)
    schema = T.StructType([source.schema["doc"], *results])
    types = [f.type for f in to_arrow_schema(results)]
    names = ["doc", *results.names]
    blank = b"" if binary else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if inside is not None:
                inner = batch.column(0).field(inside)
                batch = pa.RecordBatch.from_arrays([batch.column(0), inner.cast(pa.binary()) if binary else inner], ["doc", "text"])
            for part in chunks(batch, 1, at_once):
                made = compute([blank if x is None else x for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types))],
                    names)

    return source.mapInArrow(run, schema)


def scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Where that setting is absent, a local master gets a temporary folder; a cluster gets an error.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillroll-scratch-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root}/tillroll-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared scratch folder and read back, so that a lost executor
    costs no recomputation of what came before."""
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    return table


def stored(df: DataFrame) -> DataFrame:
    """``df`` saved, and the shuffle files behind it let go: those of all steps together outgrow the texts."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return saved(df)
    finally:
        conf.set(name, before)


def forget(table: DataFrame) -> None:
    """Delete the folder that ``saved`` wrote for ``table``. Nothing may read it afterwards, so whatever was
    made of it must have been saved itself. Other tables are left alone."""
    if path := FOLDERS.pop(table, None):
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file, read by the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def bucket_of(column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal digits: a fixed split into folds (null ids: -1)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus, F.lit(-1))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after another."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(np.asarray(starts, np.int64) - (ends - lengths), lengths)


def flat_lists(values: pa.Array, lengths: Sequence[int]) -> pa.Array:
    """An Arrow list column from concatenated values and each row's number of values."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class HashTable:
    """Open-addressing map from 64-bit keys to non-negative integers, looked up a whole array at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, -1, np.int32)
        keys, values = keys.astype(np.uint64), np.asarray(values, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.values[slot] < 0
            self.keys[slot[free]], self.values[slot[free]] = keys[free], values[free]
            left = self.keys[slot] != keys
            keys, values, slot = keys[left], values[left], (slot[left] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray, default: int = -1) -> np.ndarray:
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), default, np.int64)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            value = self.values[slot]
            hit = (self.keys[slot] == keys) & (value >= 0)
            out[left[hit]] = value[hit]
            on = ~hit & (value >= 0)
            left, keys, slot = left[on], keys[on], (slot[on] + 1) % len(self.keys)
        return out


def repeated_keys(keys: DataFrame) -> DataFrame:
    """(row, key) pairs from rows of ``row`` and a ``keys`` array, for keys that occur more than once overall.

    Counts are added up before the shuffle, and the join back to the pairs can be split where one key is
    frequent, so no task has to hold all rows of a key.
    """
    pairs = keys.select("row", F.explode("keys").alias("key"))
    often = pairs.groupBy("key").count().where("count > 1").select("key")
    return pairs.join(often, "key")


def whole_groups(batches: Iterator[pa.RecordBatch], enough: int, weight: str | None = None) -> Iterator[pa.Table]:
    """Tables of consecutive rows, sorted by their first column, that never split a group of equal values.

    A table closes once it has ``enough`` rows (or ``enough`` in column ``weight``).
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        key = batch.column(0).to_numpy()
        if size > enough and len(batch):
            last = held[-1].column(0)[-1].as_py()
            edges = np.flatnonzero(np.diff(key, prepend=last))
            if len(edges):
                cut = int(edges[0])
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        if len(batch):
            held.append(batch)
            size += len(batch) if weight is None else int(np.asarray(batch.column(batch.schema.get_field_index(weight))).sum())
    if held:
        yield pa.Table.from_batches(held)


def connected(edges: DataFrame) -> DataFrame:
    """(row, root) for every row of the ``a``-``b`` edges: root is the smallest row it is connected with.

    Alternates between linking each row's larger and its smaller neighbours to its smallest one, until
    nothing changes. Each round is saved, so a lost executor costs one round at most, and takes the place of the one before.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        older, edges = edges, saved(small.select("e.*").where("a <> b").distinct())
        forget(older)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("row"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("row"), F.col("b").alias("root")).distinct())
