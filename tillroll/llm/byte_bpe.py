"""Byte-level BPE: encode texts to token ids and decode ids to bytes, in numpy.

A text is split into pre-tokens, and each distinct pre-token is merged once per worker. Pre-tokens of
similar length form a padded matrix; in every round each row merges its leftmost pair of lowest rank,
looked up in a hash table, and rows without mergeable pairs leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import HashTable, flat_lists, map_texts, ranges, read, tokenizer_file

#: The split pattern published with these vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No character before this range is newer than the tokenizer libraries.
LATE = re.compile("[\u0558-\U0010ffff]")
NONE = np.iinfo(np.int32).max
#: Longest pre-token, in bytes, that goes into a matrix; a matrix holds lengths up to a power of two.
WIDEST = 64
CACHED = 150_000
#: Pre-tokens looked up at a time, which bounds a worker's memory however long a text is.
BLOCK = 1 << 17
#: Bytes of text encoded at a time.
TEXT_BYTES = 1 << 20


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 and a number."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}


@cache
def newer_characters() -> tuple[re.Pattern, regex.Pattern]:
    """Letters and digits that this Python's ``regex`` knows but the tokenizer libraries don't yet, and the split
    pattern that treats them as those libraries do, as neither."""
    from tokenizers.pre_tokenizers import ByteLevel

    split, every = ByteLevel(add_prefix_space=False), "".join(map(chr, [*range(0x558, 0xD800), *range(0xE000, 0x110000)]))
    known = [("a", c) for c in regex.findall(r"\p{L}", every)] + [("1", c) for c in regex.findall(r"\p{N}", every)]
    newer = "".join(c for before, c in known if unicodedata.category(c) == "Cn" and len(split.pre_tokenize_str(before + c)) > 1) or "\ue000"
    pattern = PATTERN.pattern.replace(r"[^\s\p{L}\p{N}]+", rf"(?:[^\s\p{{L}}\p{{N}}]|[{newer}])+")
    pattern = pattern.replace(r" ?\p{L}", rf" ?[\p{{L}}--[{newer}]]").replace(r" ?\p{N}", rf" ?[\p{{N}}--[{newer}]]")
    return re.compile(f"[{newer}]"), regex.compile("(?V1)" + pattern)


def splitter(text: str) -> regex.Pattern:
    """The pattern that splits ``text`` as the tokenizer libraries do."""
    if text.isascii() or not LATE.search(text):
        return PATTERN
    newer, pattern = newer_characters()
    return pattern if newer.search(text) else PATTERN


def pre_tokens(texts: list[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
    """All pre-tokens in order, in lists of about BLOCK, each with the numbers of the texts in it and
    how many pre-tokens come from each."""
    pieces, texts_in, counts = [], [], []
    for k, text in enumerate(texts):
        pattern = splitter(text)
        short = len(text) <= BLOCK
        for part in [pattern.findall(text)] if short else batched((m.group() for m in pattern.finditer(text)), BLOCK):
            pieces += part
            texts_in.append(k), counts.append(len(part))
            if len(pieces) >= BLOCK:
                yield pieces, texts_in, counts
                pieces, texts_in, counts = [], [], []
    yield pieces, texts_in, counts


def sums(values: np.ndarray, counts: list[int]) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` with ``counts`` elements each."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])


class TokenBytes:
    """The bytes of every token id, as one array."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {r: t for t, r in ranks.items()}
        self.size = np.zeros(max(tokens) + 1, np.int64)
        self.size[list(tokens)] = [len(t) for t in tokens.values()]
        self.start = np.cumsum(self.size) - self.size
        self.text = np.frombuffer(b"".join(tokens.get(k, b"") for k in range(len(self.size))), np.uint8)

    def join(self, lists: pa.ListArray) -> pa.Array:
        """What each list of ids stands for (a null list: null)."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        out = self.text[ranges(self.start[ids], self.size[ids])]
        size = sums(self.size[ids], np.asarray(pc.fill_null(pc.list_value_length(lists), 0), np.int64))
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        made = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(out)])
        return pc.if_else(pc.is_null(lists), None, made.cast(pa.binary()))


class Merger:
    """Merges pre-tokens by rank and remembers the ids of those seen."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = [(ranks[a] << 32 | ranks[b], r) for t, r in ranks.items() for k in range(1, len(t))
                  if (a := t[:k]) in ranks and (b := t[k:]) in ranks]
        self.pairs = HashTable(np.array([k for k, _ in halves], np.uint64), np.array([r for _, r in halves]))
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair; NONE where it doesn't merge or one side is padding (-1)."""
        key = (left.astype(np.int64) << 32) | np.maximum(right, 0)
        out = self.pairs.get(key.ravel(), NONE).reshape(key.shape)
        out[(left < 0) | (right < 0)] = NONE
        return out

    def merge_matrix(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, sizes and concatenated ids of the merged rows of a matrix padded with -1."""
        rows, done = np.arange(len(ids)), []
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            if (end := best == NONE).any():
                done.append((rows[end], (ids[end] >= 0).sum(axis=1), ids[end][ids[end] >= 0]))
                rows, ids, ranks, at, best = rows[~end], ids[~end], ranks[~end], at[~end], best[~end]
            if not len(rows):
                break
            every = np.arange(len(rows))
            ids[every, at] = best
            keep = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, keep + (keep > at[:, None]), axis=1)
            keep = keep[:-1]
            ranks = np.take_along_axis(ranks, keep + (keep >= at[:, None]), axis=1)
            for left in (at - 1, at):
                some = (left >= 0) & (left < ranks.shape[1])
                r, c = every[some], left[some]
                ranks[r, c] = self.rank(ids[r, c], ids[r, c + 1])
        return tuple(np.concatenate(x) for x in zip(*done))

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long pre-token, with a heap of pairs in place of a wide matrix."""
        ids: list[int] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        first = self.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, k, ids[k], ids[k + 1]) for k, r in enumerate(first) if r != NONE]
        heapq.heapify(heap)
        token = {r: t for t, r in self.ranks.items()} if heap else {}
        while heap:
            rank, k, a, b = heapq.heappop(heap)
            if ids[k] != a or (j := after[k]) < 0 or ids[j] != b:
                continue
            ids[k], ids[j], after[k] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = k
            for x, y in ((before[k], k), (k, after[k])):
                if x >= 0 and y >= 0 and (r := self.ranks.get(token[ids[x]] + token[ids[y]])) is not None:
                    heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return [x for x in ids if x >= 0]

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge pre-tokens not seen before."""
        names = list(pieces)
        raw = [p.encode() for p in names]
        length = np.array([len(x) for x in raw], np.int64)
        whole = np.array([self.ranks.get(x, -1) for x in raw], np.int64)
        order, sizes, ids = [np.flatnonzero(whole >= 0)], [np.ones((whole >= 0).sum(), np.int64)], [whole[whole >= 0]]
        width = 2
        while width <= WIDEST:
            some = np.flatnonzero((whole < 0) & (length <= width) & (length > width // 2 if width > 2 else length > 0))
            if len(some):
                grid = np.full((len(some), width), -1, np.int64)
                inside = np.arange(width) < length[some, None]
                grid[inside] = self.byte_ids[np.frombuffer(b"".join(raw[k] for k in some), np.uint8)]
                rows, size, out = self.merge_matrix(grid)
                order.append(some[rows]), sizes.append(size), ids.append(out)
            width *= 2
        for k in np.flatnonzero((whole < 0) & (length > WIDEST)).tolist():
            out = self.merge_long(raw[k])
            order.append(np.array([k])), sizes.append(np.array([len(out)])), ids.append(np.array(out))
        base = len(self.sizes)
        self.seen.update((names[k], base + i) for i, k in enumerate(np.concatenate(order).tolist()))
        size = np.concatenate(sizes)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(size) - size])
        self.sizes = np.concatenate([self.sizes, size])
        self.ids = np.concatenate([self.ids, np.concatenate(ids).astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of all texts and each text's number of ids."""
        ids, total = [], np.zeros(len(texts), np.int64)
        for pieces, texts_in, counts in pre_tokens(texts):
            if len(self.seen) > CACHED:
                self.forget()
            if new := set(pieces).difference(self.seen):
                self.learn(new)
            at = np.fromiter(map(self.seen.__getitem__, pieces), np.int64, len(pieces))
            size = self.sizes[at]
            np.add.at(total, texts_in, sums(size, counts))
            ids.append(self.ids[ranges(self.starts[at], size)])
        return np.concatenate(ids), total


def encode(docs: DataFrame, ranks: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of every whole text: struct ``doc`` of the ``keep`` columns, and ``ids``.

    ``ranks`` is the content of a rank file; special tokens are ordinary text. A null or empty text
    has no ids. Rows, repeated ones too, are encoded each by itself.
    """
    merger = docs.sparkSession.sparkContext.broadcast(_Lazy(ranks))

    def compute(texts):
        ids, sizes = merger.value.merger().encode(texts)
        return [flat_lists(pa.array(ids, pa.int32()), sizes)]

    return map_texts(docs, compute, "ids array<int>", keep, at_once=TEXT_BYTES)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``bytes``, what its ``ids`` stand for (null ids: null)."""
    def run(batches):
        tokens = TokenBytes(parse_ranks(ranks))
        for batch in batches:
            made = tokens.join(batch.column(batch.schema.get_field_index("ids")))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "bytes"])

    return encoded.mapInArrow(run, encoded.withColumn("bytes", F.lit(None).cast("binary")).schema)


def round_trip(docs: DataFrame, ranks: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What :func:`encode` and then :func:`decode` give, with one worker for both."""
    merger = docs.sparkSession.sparkContext.broadcast(_Lazy(ranks))

    def compute(texts):
        ids, sizes = merger.value.merger().encode(texts)
        lists = flat_lists(pa.array(ids, pa.int32()), sizes)
        return [lists, merger.value.tokens().join(lists)]

    return map_texts(docs, compute, "ids array<int>, bytes binary", keep, at_once=TEXT_BYTES)


class _Lazy:
    """A vocabulary that builds its tables once in each worker."""

    def __init__(self, content: bytes):
        self.content, self._merger, self._tokens = content, None, None

    def __getstate__(self):
        return self.content

    def __setstate__(self, content):
        self.__init__(content)

    def merger(self) -> Merger:
        if self._merger is None:
            self._merger = Merger(parse_ranks(self.content))
        return self._merger

    def tokens(self) -> TokenBytes:
        if self._tokens is None:
            self._tokens = TokenBytes(self.merger().ranks)
        return self._tokens


def round_trip_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    both = round_trip(read(spark, data_dir, "documents"), ranks)
    return both.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))
