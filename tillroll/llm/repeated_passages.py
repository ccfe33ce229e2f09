"""Exact removal of passages that repeat anywhere in a corpus, byte by byte.

A passage of ``length`` bytes is assigned to its anchor, the short string in it with the smallest hash, so
equal passages share an anchor wherever they are. Only text around anchors that occur more than once is
moved to meet its copies. There, suffixes are sorted by a merge sort whose comparisons binary-search the
common extension of two suffixes with prefix hashes; neighbours that look equal are compared byte by byte.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import chunks, flat_lists, mix, ranges, read, saved, stored, whole_groups

#: Bytes of an anchor.
ANCHOR = 24
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
#: Suffixes sorted at a time; the copies around one anchor always stay together.
SORTED = 200_000
#: An anchor with more runs of passages than this has them dealt by their own bytes.
CROWDED = 5_000
#: Crowded anchors, of 16 bytes each, that may be sent to every task.
BROADCAST_ROWS = 1_000_000


def power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages that share an anchor: (text, first passage's start, number of passages, anchor's
    start, anchor's hash), with starts in the concatenated texts."""
    size = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    hashes, width = {1: data + np.uint64(1)}, 1
    while width * 2 <= ANCHOR:
        h = hashes[width]
        hashes[2 * width] = h[: len(h) - width] * power(width) + h[width:]
        width *= 2
    rest = hashes[ANCHOR - width]
    # 24 = 16 + 8: the longer half's hash, shifted, plus the shorter one's.
    h = mix(hashes[width][: len(data) - ANCHOR + 1] * power(ANCHOR - width) + rest[width : width + len(data) - ANCHOR + 1])
    bits = np.uint64(max(1, int(len(h)).bit_length()))
    least = (h >> bits << bits) | np.arange(len(h), dtype=np.uint64)
    span, wide = 1, length - ANCHOR + 1
    while span * 2 <= wide:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    count = np.maximum(size - length + 1, 0)
    start = ranges(np.cumsum(size) - size, count)
    text = np.repeat(np.arange(len(texts)), count)
    place = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    return text[first], start[first], np.diff(np.append(first, len(start))), place[first], h[place[first]]


class Suffixes:
    """Suffixes of a text, compared over their first ``length`` bytes."""

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length = text, length
        # Prefix hashes with one weight per position: comparable after a shift to a common weight.
        self.weights = np.full(len(text) + 1, BASE, np.uint64)
        self.weights[0] = 1
        self.weights = np.cumprod(self.weights)
        self.prefix = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + np.uint64(1)) * self.weights[:-1], out=self.prefix[1:])

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the next ``size`` bytes at ``a`` and ``b`` have equal hashes."""
        left, right = self.prefix[a + size] - self.prefix[a], self.prefix[b + size] - self.prefix[b]
        return left * self.weights[b] == right * self.weights[a]

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix ``a`` sorts before, like or after ``b``."""
        low = np.where(self.same(a, b, self.length), self.length, 0)
        open_ = np.flatnonzero(low == 0)
        a, b = a[open_], b[open_]
        least, most = np.zeros(len(a), np.int64), np.full(len(a), self.length - 1)
        while (least < most).any():
            middle = (least + most + 1) // 2
            equal = self.same(a, b, middle)
            least, most = np.where(equal, middle, least), np.where(equal, most, middle - 1)
        out = np.zeros(len(low), np.int64)
        out[open_] = np.sign(self.text[a + least].astype(np.int64) - self.text[b + least].astype(np.int64))
        return out

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Stable order of the suffixes within each group (groups stand together), by merge sort.

        Each round merges neighbouring sorted runs: an element's new place is its own rank plus its rank in
        the other run, found by binary search, for all elements at once.
        """
        order = np.arange(len(starts))
        begin = np.searchsorted(group, group)
        size = np.searchsorted(group, group, "right") - begin
        width = 1
        while width < size.max(initial=0):
            some = np.flatnonzero(size > width)
            at = some - begin[some]
            run = at // width
            left = run % 2 == 0
            other = begin[some] + np.where(left, run + 1, run - 1) * width
            end = np.minimum(other + width, begin[some] + size[some])
            low, high = np.minimum(other, end), end
            item = starts[order[some]]
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                sign = self.compare(starts[order[middle]], item[open_])
                before = (sign < 0) | ((sign == 0) & ~left[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            rank = np.maximum(low - other, 0)
            place = begin[some] + (run - ~left) * width + at % width + rank
            moved = order.copy()
            moved[place] = order[some]
            order, width = moved, 2 * width
        return order

    def equal_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two suffixes agree byte by byte, for pairs whose hashes agree."""
        out = self.same(a, b, self.length)
        for k in range(0, self.length, 10):
            some = np.flatnonzero(out)
            near = np.arange(k, min(k + 10, self.length))
            out[some] = (self.text[a[some, None] + near] == self.text[b[some, None] + near]).all(axis=1)
        return out


def repeats(bodies: list[bytes], counts: np.ndarray, offsets: np.ndarray, key: np.ndarray, length: int) -> np.ndarray:
    """For every passage of every body, laid end to end: does it also start earlier?

    Bodies stand in the corpus's order within each ``key`` (keys stand together); ``offsets`` are the anchors'
    places in them. Equal passages have equal keys and lie equally far from their anchors.
    """
    size = np.array([len(b) for b in bodies], np.int64)
    inside = ranges(np.zeros(len(bodies)), counts)
    body = np.repeat(np.arange(len(bodies)), counts)
    starts = (np.cumsum(size) - size)[body] + inside
    number = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
    together = number[body] * (length + 1) + offsets[body] - inside
    order = np.argsort(together, kind="stable")
    suffixes = Suffixes(np.frombuffer(b"".join(bodies), np.uint8), length)
    order = order[suffixes.sort(starts[order], together[order])]
    later = np.flatnonzero(np.diff(together[order], prepend=-1) == 0)
    out = np.zeros(len(starts), bool)
    out[order[later]] = suffixes.equal_bytes(starts[order[later - 1]], starts[order[later]])
    return out


def find_repeats(docs: DataFrame, length: int = 100, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: struct ``doc`` of the ``keep`` columns, ``spans`` (merged byte ranges that lie in a
    ``length``-byte string which also starts earlier) and ``kept``, the remaining bytes.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document; null ids come last, and rows
    with one id follow the table's order. Passages never cross documents and are judged on the input. A null or
    empty text, or one shorter than ``length``, keeps everything. ``docs`` should read stored files: row numbers
    must come out the same if a task runs again.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in keep]).alias("doc"),
                        F.coalesce(docs["doc_id"].cast("long"), F.lit(last)).alias("rank"),
                        F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"))

    def mark(batches):
        for batch in batches:
            for part in chunks(batch, 3):
                text, *_, key = anchors(part.column(3).to_pylist(), length)
                # An anchor that repeats right here is known to repeat. One of its places, counting double, tells
                # the other batches; the rest stay away from the task that adds up the anchor.
                key = key.view(np.int64)
                _, first, back, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                away = first[back] != np.arange(len(key))
                spot = np.where(away, np.arange(len(key)) * 7919 + part.column(0).to_numpy()[text], key)
                fields = [pa.array(spot), pa.array(key), pa.array(np.minimum(times[back], 2), pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), flat_lists(pa.StructArray.from_arrays(fields, ["spot", "key", "n"]), np.bincount(text, minlength=len(part)))],
                    ["row", "places"])

    def judge(batches):
        for table in whole_groups(batches, 200_000):
            spot = table["spot"].to_numpy()
            first = np.flatnonzero(np.diff(spot, prepend=spot[0] - 1))
            total = np.add.reduceat(table["n"].to_numpy().astype(np.int64), first)
            yield from table.select(["row", "key"]).filter(pa.array(np.repeat(total, np.diff(np.append(first, len(spot)))) > 1)).to_batches()

    def cut(batches):
        for batch in batches:
            for part in chunks(batch, 3):
                yield from _bodies(part, length)

    def resolve(batches):
        for rows in whole_groups(batches, SORTED, "passages"):
            yield _spans(rows, length)

    places = texts.mapInArrow(mark, "row long, places array<struct<spot:long,key:long,n:int>>")
    places = places.select("row", F.inline("places")).select("spot", "key", "n", "row")
    keys = places.repartition("spot").sortWithinPartitions("spot").mapInArrow(judge, "row long, key long")
    # Saved, so that the shuffled anchors are gone before texts are shuffled.
    keys = stored(keys)
    crowded = saved(keys.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.col("key").alias("crowded")))
    # Broadcast, a crowded anchor's rows stay where they are; too many for that are joined by shuffling.
    keys = keys.join(F.broadcast(crowded) if crowded.count() <= BROADCAST_ROWS else crowded, "key", "left")
    keys = keys.groupBy("row").agg(F.collect_set("key").alias("keys"), F.collect_set("crowded").alias("crowded"))
    # One shuffle of the texts serves both steps that need them, as long as each step takes all columns.
    texts = texts.repartition("row")
    bodies = texts.join(keys, "row").mapInArrow(
        cut, "key long, rank long, row long, start int, passages int, anchor int, body binary")
    bodies = bodies.repartition("key").sortWithinPartitions("key", "rank", "row", "start")
    spans = bodies.mapInArrow(resolve, "row long, start int, end int")
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    both = texts.join(spans, "row", "left")
    done = both.select("doc", F.col("text").alias("kept"), F.lit(0).cast("long").alias("n_bytes"), "spans")
    return both.mapInArrow(_keep, done.schema)


BODY = ["key", "rank", "row", "start", "passages", "anchor", "body"]


def _bodies(part: pa.RecordBatch, length: int):
    """The text around repeated anchors. Of equal bodies in one batch only the first travels; the others are
    known to repeat and go out as spans, without text, under keys of their own. Around crowded anchors every
    passage travels by itself, under a hash of its bytes, so that one task needn't hold all surroundings."""
    texts = part.column(3).to_pylist()
    text, start, count, place, key = anchors(texts, length)
    shared = np.unique(part.column(4).flatten().to_numpy(zero_copy_only=False))
    key = key.view(np.int64)
    kept = np.flatnonzero(np.isin(key, shared))
    row, rank = part.column(0).to_numpy()[text[kept]], part.column(2).to_numpy()[text[kept]]
    begin = np.cumsum([0, *map(len, texts)])[text[kept]]
    order = np.lexsort((start[kept], row, rank))
    kept, row, rank, begin = kept[order], row[order], rank[order], begin[order]
    data, seen, bodies = b"".join(texts), set(), []
    for a, n in zip(start[kept].tolist(), count[kept].tolist()):
        body = data[a : a + n + length - 1]
        bodies.append(None if body in seen else body)
        seen.add(body)
    known = np.array([b is None for b in bodies], bool)
    own = np.where(known, mix(row.astype(np.uint64) + start[kept].astype(np.uint64)).view(np.int64), key[kept])
    columns = [own, rank, row, start[kept] - begin, count[kept], place[kept] - start[kept]]
    crowded = ~known & np.isin(key[kept], np.unique(part.column(5).flatten().to_numpy(zero_copy_only=False)))
    if crowded.any():
        some = np.flatnonzero(crowded)
        source, inside = np.repeat(some, count[kept][some]), ranges(np.zeros(len(some)), count[kept][some])
        single = [c[source] for c in columns]
        single[3], single[4], single[5] = single[3] + inside, np.ones_like(single[4]), single[5] - inside
        passages, seen = [], set()
        for n, (k, i) in enumerate(zip(source.tolist(), inside.tolist())):
            passage = bodies[k][i : i + length]
            new = passage not in seen
            passages.append(passage if new else None)
            seen.add(passage)
            single[0][n] = int.from_bytes(blake2b(passage if new else b"%d %d" % (single[2][n], single[3][n]), digest_size=8).digest(), "little", signed=True)
        columns = [np.concatenate([c[~crowded], d]) for c, d in zip(columns, single)]
        bodies = [b for b, c in zip(bodies, crowded.tolist()) if not c] + passages
    if bodies:
        types = [pa.int64()] * 3 + [pa.int32()] * 3
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types), pa.array(bodies, pa.binary())], BODY)


def _spans(rows: pa.Table, length: int) -> pa.RecordBatch:
    key, row, start, count, anchor = (rows[c].to_numpy() for c in ("key", "row", "start", "passages", "anchor"))
    bodies = rows["body"].to_pylist()
    whole, seen = np.zeros(len(bodies), bool), set()
    for k, (own, body) in enumerate(zip(key.tolist(), bodies)):
        whole[k] = body is None or (own, body) in seen
        seen.add((own, body))
    # Different bodies with one anchor may still share passages.
    left = np.flatnonzero(~whole)
    left = left[np.isin(key[left], key[left][1:][np.diff(key[left]) == 0])]
    made = [(row[whole], start[whole], start[whole] + count[whole] + length - 1)]
    for some in _portions(left, count, key):
        again = repeats([bodies[k] for k in some.tolist()], count[some], anchor[some], key[some], length)
        body = np.repeat(np.arange(len(some)), count[some])
        at = start[some][body] + ranges(np.zeros(len(some)), count[some])
        edge = np.flatnonzero((np.diff(again.astype(np.int8), prepend=0) != 0) | (np.diff(body, prepend=-1) != 0))
        first = edge[again[edge]]
        last = np.append(edge, len(again))[np.searchsorted(edge, first) + 1] - 1
        made.append((row[some][body[first]], at[first], at[last] + length))
    a, b, c = (np.concatenate(x) for x in zip(*made))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, pa.int32()), pa.array(c, pa.int32())], ["row", "start", "end"])


def _portions(rows: np.ndarray, count: np.ndarray, key: np.ndarray):
    """Split rows between keys into portions of about SORTED passages."""
    if len(rows):
        portion = (np.cumsum(count[rows]) - count[rows]) // SORTED
        new = np.diff(key[rows], prepend=key[rows[0]]) != 0
        portion = portion[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        yield from np.split(rows, np.flatnonzero(np.diff(portion)) + 1)


def _keep(batches):
    for batch in batches:
        for part in chunks(batch, 3):
            kept, size, spans = [], [], []
            for text, found in zip(part.column(3).to_pylist(), part.column(4).to_pylist()):
                merged: list[list[int]] = []
                for a, b in sorted((s["start"], s["end"]) for s in found or []):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                edges = [0, *(x for s in merged for x in s), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                size.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(kept, pa.binary()), pa.array(size, pa.int64()),
                                              pa.array(spans, part.column(4).type)], ["doc", "kept", "n_bytes", "spans"])


def repeated_passage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier 100-byte strings, and a digest of what is left."""
    found = find_repeats(read(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
