"""Token ids of a corpus as compact files, in document order, and back.

Each file row is a block of consecutive documents that can be read by itself:

* ``vocabulary``: the block's distinct ids, most frequent first. A token is stored as its place in this list.
* ``control``: two bits per token, its place's length in bytes less one, four tokens to a byte.
* ``data``: the bytes of all places, least significant first, with nothing in between.
* ``doc_ids`` and ``sizes``: the documents in the block and their numbers of tokens.
* ``shard`` and ``before``: the task that wrote the block, and the tokens that it had written before.

Frequent ids take one byte, and as every block ranks its own ids, one pass over the texts is enough. Parquet
carries the blocks, so that any storage that Spark reaches will do, and a write that fails leaves no part of
it behind.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import chunks, flat_lists, ranges, read, scratch_dir, tokenizer_file

#: The split that byte-level tokenizer files without a pattern of their own stand for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Text encoded at a time.
TEXT_BYTES = 12 << 20
BLOCK = ("shard int, before long, doc_ids array<long>, sizes array<long>, vocabulary array<int>, "
         "control binary, data binary")
#: Lengths of the four tokens that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, then the rest."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def parse_vocabulary(content: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special strings with theirs, from a byte-level tokenizer's JSON file."""
    found = json.loads(content)
    model, split = found["model"], found["pre_tokenizer"]
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if (split["type"], split.get("add_prefix_space")) != ("ByteLevel", False) or merged != sorted(merged) or found.get("normalizer"):
        raise ValueError("only byte-level tokenizers whose ids follow their merges are supported")
    letters = byte_letters()
    return {bytes(map(letters.__getitem__, t)): k for t, k in model["vocab"].items() if t not in special}, special


class Encoder:
    """Encodes many texts at once: each distinct word of a batch once.

    A space before anything but white space starts a new pre-token, so texts can be cut there. Texts with
    special strings or with white space after a space are encoded whole.
    """

    def __init__(self, content: bytes):
        self.content, self.made = content, None

    def __getstate__(self):
        return self.content

    def __setstate__(self, content):
        self.__init__(content)

    def load(self) -> None:
        tokens, special = parse_vocabulary(self.content)
        self.made = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=special)
        self.length = np.zeros(max([*tokens.values(), *special.values()]) + 1, np.int64)
        self.length[list(tokens.values())] = [len(t) for t in tokens]
        self.whole = "|".join([r" [\s\v\x{85}\p{Z}]", " $", "^ ", *(f"\\Q{s}\\E" for s in special)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of all texts (no nulls) and each text's number of ids."""
        if self.made is None:
            self.load()
        whole = pc.match_substring_regex(texts, self.whole)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        edges = np.asarray(lists.offsets, np.int64) - lists.offsets[0].as_py()
        words = lists.flatten()
        # A text's first word follows no space; like whole texts, it is encoded by itself.
        first = np.zeros(len(words), bool)
        first[edges[:-1]] = True
        heads = pc.if_else(whole, texts, words.filter(pa.array(first))).to_pylist()
        heads = [self.made.encode_to_numpy(t, allowed_special="all") for t in heads]
        rest = words.filter(pa.array(~first)).dictionary_encode()
        ids = self.made.encode_to_numpy("".join([" " + w for w in rest.dictionary.to_pylist()]), disallowed_special=())
        ends = np.cumsum(np.asarray(pc.binary_length(rest.dictionary), np.int64) + 1)
        ends = np.searchsorted(np.cumsum(self.length[ids]), ends) + 1
        sizes = np.concatenate([np.diff(ends, prepend=0), [len(h) for h in heads]]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        piece = np.empty(len(words), np.int64)
        piece[first] = len(ends) + np.arange(len(heads))
        piece[~first] = np.asarray(rest.indices, np.int64)
        each = np.concatenate([[0], np.cumsum(sizes[piece])])
        return np.concatenate([ids, *heads]).astype(np.uint32)[ranges(starts[piece], sizes[piece])], np.diff(each[edges])


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Vocabulary, control and data bytes of a block's ids."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    vocabulary = used[np.argsort(-counts[used], kind="stable")]
    place = np.zeros(len(counts), "<u4")
    place[vocabulary] = np.arange(len(vocabulary))
    places = place[ids]
    more = sum((places >= 1 << bits).astype(np.uint8) for bits in (8, 16, 24))
    data = places.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    grid = np.concatenate([more, np.zeros(-len(more) % 4, np.uint8)]).reshape(-1, 4)
    control = grid[:, 0] | grid[:, 1] << 2 | grid[:, 2] << 4 | grid[:, 3] << 6
    return vocabulary, control.tobytes(), data.tobytes()


def unpack(vocabulary: np.ndarray, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids of a block of ``count`` tokens."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    start = np.cumsum(length) - length
    raw = np.frombuffer(data, np.uint8)
    place = raw[start].astype(np.int64)
    for k in range(1, 4):
        longer = np.flatnonzero(length > k)
        place[longer] |= raw[start[longer] + k].astype(np.int64) << 8 * k
    return vocabulary[place].astype("<u4")


def blocks_of(docs: pa.RecordBatch, ids: np.ndarray, sizes: np.ndarray, shard: int, before: int, most: int) -> Iterator[pa.RecordBatch]:
    """Whole documents in blocks of about ``most`` tokens."""
    ends = np.cumsum(sizes)
    part = (ends - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        start, end = int(ends[a] - sizes[a]), int(ends[b - 1])
        vocabulary, control, data = pack(ids[start:end])
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([before + start], pa.int64()), flat_lists(docs.column(0).slice(a, b - a), [b - a]),
             pa.array([sizes[a:b]], pa.list_(pa.int64())), pa.array([vocabulary], pa.list_(pa.int32())),
             pa.array([control], pa.binary()), pa.array([data], pa.binary())],
            ["shard", "before", "doc_ids", "sizes", "vocabulary", "control", "data"])


def write_tokens(docs: DataFrame, tokenizer: bytes, path: str, end_id: int | None = None, block_tokens: int = 1 << 20) -> None:
    """Encode whole texts and write their ids to the new folder ``path``, by ascending doc_id.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file; special strings inside a text are
    single tokens, as they are to its library. ``end_id`` follows every document. A block holds about
    ``block_tokens``; a longer document is a block of its own. A null or empty text has no
    other tokens. Rows that share a doc_id, or have none (they come first), stay separate documents, ordered
    by their texts' hash. Columns other than doc_id and text play no part. An empty table gives no blocks.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in chunks(batch, 1, TEXT_BYTES):
                ids, sizes = encoder.value.encode(pc.fill_null(part.column(1), ""))
                if end_id is not None:
                    ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                yield from blocks_of(part, ids, sizes, shard, before, block_tokens)
                before += len(ids)

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCK)
    # Blocks are large: look at the size of a row group after each of them.
    blocks.write.option("parquet.block.size.row.check.min", 1).option("parquet.page.size.row.check.min", 1).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: doc_id, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids``, unsigned 32-bit integers in little-endian bytes."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    # One row per task that wrote blocks, so this is small enough to reach all machines; the blocks stay where they are.
    shards = blocks.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                start, docs, sizes, vocabulary, control, data = (batch.column(c)[k] for c in range(6))
                sizes = np.asarray(sizes.values, np.int64)
                ids = unpack(np.asarray(vocabulary.values), control.as_py(), data.as_py(), int(sizes.sum()))
                ends = np.concatenate([[0], np.cumsum(sizes)])
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(ends[:-1] + start.as_py()), pa.array(sizes), texts.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("before") + F.col("earlier")).alias("start"), "doc_ids", "sizes", "vocabulary", "control", "data")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents, read them back, and return each document's place and checksum."""
    path = scratch_dir(spark)
    write_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path, end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
