"""Token counts of whole texts, without moving any pre-token between machines.

Two tiers answer each distinct pre-token: a compact hash table with the token counts of frequent
ones, broadcast once, and the tokenizer library for the rest. Each worker remembers the answers.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import PATTERN, pre_tokens, sums
from tillroll.llm.common import HashTable, map_texts, read, tokenizer_file

CACHED = 400_000
#: Splits like PATTERN inside these tokenizers.
SPLITTER = {"type": "ByteLevel", "add_prefix_space": False}


def load(content: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content.decode())


def hashes(pieces: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(p) for p in pieces), np.uint64, len(pieces))


def lengths(tokenizer, pieces: list[str]) -> np.ndarray:
    return np.array([len(e) for e in tokenizer.encode_batch(pieces, add_special_tokens=False)], np.int64)


class Counts:
    """Counts tokens in a worker: remembered pre-tokens, then the table, then the library."""

    def __init__(self, content: bytes, table: HashTable):
        self.content, self.table = content, table
        self.tokenizer, self.seen = None, {}

    def __getstate__(self):
        return self.content, self.table

    def __setstate__(self, state):
        self.__init__(*state)

    def count(self, texts: list[str]) -> list:
        if self.tokenizer is None:
            self.tokenizer = load(self.content)
            self.special = [t["content"] for t in json.loads(self.content)["added_tokens"]]
        total = np.zeros(len(texts), np.int64)
        for pieces, texts_in, counts in pre_tokens(texts):
            if len(self.seen) > CACHED:
                self.seen = {}
            if new := list(set(pieces).difference(self.seen)):
                size = self.table.get(hashes(new))
                rest = np.flatnonzero(size < 0)
                size[rest] = lengths(self.tokenizer, [new[k] for k in rest])
                self.seen.update(zip(new, size.tolist()))
            each = np.fromiter(map(self.seen.__getitem__, pieces), np.int64, len(pieces))
            np.add.at(total, texts_in, sums(each, counts))
        for k, text in enumerate(texts):
            if any(s in text for s in self.special):  # the library cuts these out before it splits
                total[k] = len(self.tokenizer.encode(text, add_special_tokens=False))
        return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(total, pa.int64())]


def frequent_pieces(docs: DataFrame, sample_docs: int, most: int) -> list[str]:
    """The ``most`` most frequent pre-tokens of about ``sample_docs`` documents, which all tasks draw and count."""
    share = min(1.0, sample_docs / max(1, docs.count()))

    def run(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(PATTERN.findall(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["piece", "n"])

    counts = docs.select("text").sample(share, seed=1).mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return sorted(r.piece for r in counts.orderBy(F.desc("n"), "piece").limit(most).collect())


def count_tokens(docs: DataFrame, tokenizer: bytes, keep: tuple[str, ...] = ("doc_id",), frequent: int = 1 << 16,
                 sample_docs: int = 2_000) -> DataFrame:
    """Per document: struct ``doc`` of the ``keep`` columns, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file. The counts are the library's
    for the whole text, without begin or end tokens; a special string inside a text is one token. A
    null text counts as empty. The sample only chooses which pre-tokens the table (at most
    ``frequent`` entries) answers; it can't change a count.
    """
    if {k: json.loads(tokenizer)["pre_tokenizer"].get(k) for k in SPLITTER} != SPLITTER:
        raise ValueError("only byte-level tokenizers without an added leading space are supported")
    common = frequent_pieces(docs, sample_docs, frequent)
    size = lengths(load(tokenizer), common)
    counts = docs.sparkSession.sparkContext.broadcast(Counts(tokenizer, HashTable(hashes(common), size)))
    return map_texts(docs, lambda texts: counts.value.count(texts), "n_bytes long, n_tokens long", keep)


def token_count_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counted = count_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
