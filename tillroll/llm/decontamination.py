"""Benchmark decontamination: find passages of benchmark items inside training documents.

Every shard of the corpus (a slice of one task's documents) gets an FM-index over its words. All
benchmark phrases are searched in it at once, backwards, with ranks from a wavelet matrix; sampled
suffix positions locate the occurrences, and overlapping ones merge into removal spans. The corpus
is read once and never shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import chunks, flat_lists, ranges, read

#: Lower-cases A-Z, keeps digits, letters and all non-ASCII bytes, and blanks the rest.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
#: Every so many text positions, the index keeps a suffix's position.
SAMPLE_EVERY = 8
SHARD_BYTES = 16 << 20


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order (prefix doubling)."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1 or step >= n:
            return order
        step *= 2


class FMIndex:
    """Backward search over integer symbols from 1 to ``largest``, with sampled suffix positions."""

    def __init__(self, symbols: np.ndarray, largest: int):
        text = np.append(symbols, 0)
        order = suffix_array(text)
        bwt = text[order - 1]
        self.bits = largest.bit_length()
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=(1 << self.bits)))])
        self.bwt = bwt
        self.ones, self.zeros, level = [], [], bwt
        for b in reversed(range(self.bits)):
            bit = (level >> b) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.sampled = order % SAMPLE_EVERY == 0
        # Positions are kept for the sampled rows alone, in the order of those rows.
        self.kept = np.flatnonzero(self.sampled)
        self.position = order[self.kept]

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``upto`` of the transformed text."""
        low = np.zeros_like(upto)
        for k, b in enumerate(reversed(range(self.bits))):
            one = ((symbol >> b) & 1).astype(bool)
            ones = self.ones[k]
            upto = np.where(one, self.zeros[k] + ones[upto], upto - ones[upto])
            low = np.where(one, self.zeros[k] + ones[low], low - ones[low])
        return upto - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each row of ``phrases``; empty if none does."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.bwt), np.int64)
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        high = np.maximum(low, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: step back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            symbol = self.bwt[rows[open_]]
            rows[open_] = self.first[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.position[np.searchsorted(self.kept, rows)] + steps


class Phrases:
    """The windows of some benchmark items, ready to be searched in any shard."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = sorted({i for i, _ in items if i is not None})
        number = {x: k for k, x in enumerate(self.names)}
        found: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[k : k + window]), set()).add(number.get(item, -1))
        self.by_length = []
        for length in sorted({len(p) for p in found}):
            own = [(p, sorted(s)) for p, s in found.items() if len(p) == length]
            grid = np.array([p for p, _ in own], np.int64)
            member = np.zeros(len(self.vocabulary) + 2, bool)
            member[grid.ravel()] = True
            counts = np.array([len(s) for _, s in own])
            self.by_length.append((length, grid, member, np.array([i for _, s in own for i in s]), counts))

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word positions and lengths of all occurrences, and (position, item) pairs, in a shard whose
        words are ``ids`` (1: not a benchmark word, or the end of a document)."""
        at, long, pairs = [], [], []
        for length, grid, member, items, counts in self.by_length:
            known = member[ids]
            edge = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
            start, size = edge[::2], edge[1::2] - edge[::2]
            start, size = start[size >= length], size[size >= length]
            if not len(start):
                continue
            # Only runs of benchmark words can hold a phrase; one separator stands after each run.
            where = ranges(start, size + 1)
            symbols = ids[np.minimum(where, len(ids) - 1)].copy()
            symbols[np.cumsum(size + 1) - 1] = 1
            index = FMIndex(symbols, len(member))
            low, high = index.search(grid)
            rows = ranges(low, high - low)
            phrase = np.repeat(np.arange(len(grid)), high - low)
            position = where[index.locate(rows)]
            at.append(position)
            long.append(np.full(len(position), length))
            first = np.cumsum(counts) - counts
            pairs.append(np.stack([np.repeat(position, counts[phrase]), items[ranges(first[phrase], counts[phrase])]]))
        if not at:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
        return np.concatenate(at), np.concatenate(long), np.concatenate(pairs, axis=1)


def byte_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges of runs of words, from the first word's start to the last one's end."""
    kept = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    return [(int(edge[2 * a]), int(edge[2 * b - 1])) for a, b in runs]


def search_shard(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """Per text: its number of words, the merged runs of hit words, and the items found."""
    get = phrases.vocabulary.get
    ids, sizes = [], []
    for text in texts:
        tokens = words(text)
        sizes.append(len(tokens))
        ids.append(np.fromiter(map(get, tokens, repeat(1)), np.int32, len(tokens)))
        ids.append(np.ones(1, np.int32))
    runs: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    if texts:
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        joined = np.concatenate(ids).astype(np.int64)
        at, length, pairs = phrases.search(joined)
        change = np.zeros(len(joined) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        hit = np.cumsum(change) > 0
        edge = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0))
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            doc = int(np.searchsorted(starts, a, "right")) - 1
            runs[doc].append((a - int(starts[doc]), b - int(starts[doc])))
        doc = np.searchsorted(starts, pairs[0], "right") - 1
        for d, i in np.unique(np.stack([doc, pairs[1]], axis=1), axis=0).tolist():
            if i >= 0:
                items[d].append(phrases.names[i])
    return sizes, runs, items


SPANS = "array<struct<start:int,end:int>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep: tuple[str, ...] = ("doc_id",),
                  block_items: int = 20_000) -> DataFrame:
    """Per document (struct ``doc`` of the ``keep`` columns): ``n_words``, ``n_hit`` (words inside an
    occurrence), ``items`` (sorted ids of the items found), ``spans`` (byte ranges to remove) and
    ``clean_text`` (the text without them; null where nothing was found).

    A phrase is ``window`` consecutive words of an item's text, or all of a shorter text. Items
    without words match nothing; an item with a null id removes text but isn't listed. Null texts
    have no words. The benchmark goes to the executors in blocks of at most ``block_items`` items;
    one Python worker searches a shard for all blocks in turn, so a large benchmark takes more time and
    memory but no more workers. Repeated rows of either table are treated alike.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null").distinct()
    blocks = max(1, -(-items.count() // block_items))
    phrases = []
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        phrases.append(spark.sparkContext.broadcast(Phrases([(r[0], bytes(r[1])) for r in block.collect()], window)))
    df = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), docs["text"].cast("binary").alias("text"))
    done = T.StructType([df.schema["doc"], *T.StructType.fromDDL(
        f"n_words long, n_hit long, items array<string>, spans {SPANS}, clean_text string")])
    return df.mapInArrow(lambda batches: _cut(_searched(batches, phrases)), done)


def _pairs(lists: list[list[tuple[int, int]]]) -> pa.Array:
    flat = [x for row in lists for x in row]
    both = [pa.array([x[i] for x in flat], pa.int32()) for i in (0, 1)]
    return flat_lists(pa.StructArray.from_arrays(both, ["start", "end"]), [len(x) for x in lists])


def _searched(batches, phrases):
    """Number of words, runs of hit words and items found of every text, for all blocks of phrases."""
    for batch in batches:
        for part in chunks(batch, 1, SHARD_BYTES):
            texts = [x or b"" for x in part.column(1).to_pylist()]
            sizes, runs, items = search_shard(texts, phrases[0].value)
            for block in phrases[1:]:
                _, more_runs, more_items = search_shard(texts, block.value)
                runs = [a + b for a, b in zip(runs, more_runs)]
                items = [a + b for a, b in zip(items, more_items)]
            yield part, sizes, runs, items


def _cut(searched):
    """Merge each document's runs and cut them out of its text."""
    for part, sizes, found, items in searched:
        hits, spans, clean = [], [], []
        for text, runs in zip(part.column(1), found):
            merged: list[tuple[int, int]] = []
            for a, b in sorted(runs):
                if merged and a <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
                else:
                    merged.append((a, b))
            hits.append(sum(b - a for a, b in merged))
            raw = text.as_py() if merged else b""
            cut = byte_spans(raw, merged) if merged else []
            spans.append(cut)
            edges = [0, *(x for s in cut for x in s), len(raw)]
            clean.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode() if cut else None)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()),
             pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())), _pairs(spans),
             pa.array(clean, pa.string())], ["doc", "n_words", "n_hit", "items", "spans", "clean_text"])


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
