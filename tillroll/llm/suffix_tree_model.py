"""A language model over words: a probabilistic suffix tree.

Contexts of up to ``depth`` words are states of the tree. A context is kept only if its next words
diverge enough from those of its parent (the same context without its first word). Each state's
distribution is smoothed with its parent's, down to single-word frequencies, and every word of a text is
scored by the longest kept context before it.

The tree holds every n-gram that occurs at least twice, so it grows with the corpus, and it lives in
distributed tables. A text's score is a sum of one weight for each occurrence of an n-gram of the tree.
The weights of the most frequent n-grams are sent to all workers; the others are joined. N-grams whose hashes begin
alike are stored, shuffled and joined as one row of packed columns, as single rows cost far more time than the model itself.

Words and n-grams are known by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import HashTable, bucket_of, chunks, forget, map_texts, mix, read, stored

#: Stands after every text. No word is empty.
END = b""
END_KEY = hash_array(np.array([END], object))[0]
DISCOUNT = 0.75
#: An n-gram seen once says nothing about what usually follows.
LEAST = 2
#: Rare n-grams are looked up in this many parts, one after another, as all of them together outgrow the texts.
PARTS = 4
#: monotonically_increasing_id numbers the rows of each task in as many bits.
ROW_BITS = 33
#: Bits of a filter over hashes. A fuller filter lets more through and never drops anything.
FILTER_BITS = 28
#: A filter is made in slices, one for each value of a hash's first bits.
SLICE_BITS = 8
#: What packed columns hold; others hold floats.
KINDS = {"context": np.uint64, "tail": np.uint64, "key": np.uint64, "n": np.int64}
LEVEL = ("key", "n", "log", "base", "weight")
#: Rows that a task adds up before it passes them on.
FLUSH = 1_000_000
#: Words longer than this are hashed one by one.
LONG_WORD = 64
SPACES = bytes(chr(x) in " \t\n\v\f\r" for x in range(256))
#: The first bytes of eight, by their number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text followed by END, and the number of words of each."""
    joined = b"\n".join([*texts, b""]).lower()
    edges = np.flatnonzero(np.diff(np.frombuffer(joined.translate(SPACES), bool), prepend=True))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    # Eight bytes from every place on.
    eight = np.ndarray(len(joined), "<u8", joined + bytes(8), strides=(1,))
    words = mix(lengths.astype(np.uint64) * ODD ^ eight[starts] & FIRST_BYTES[np.minimum(lengths, 8)])
    more = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    for at in range(8, LONG_WORD, 8):
        words[more] = longer(words[more], eight[starts[more] + at] & FIRST_BYTES[np.minimum(lengths[more] - at, 8)])
        more = more[lengths[more] > at + 8]
    if len(long := np.flatnonzero(lengths > LONG_WORD)):
        words[long] = hash_array(np.array([joined[a:a + n] for a, n in zip(starts[long], lengths[long])], object), categorize=False)
    sizes = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in texts)]))) + 1
    keys = np.full(sizes.sum(), END_KEY)
    is_word = np.ones(len(keys), bool)
    is_word[np.cumsum(sizes) - 1] = False
    keys[is_word] = words
    return keys, sizes


def longer(context: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of all words but the last and of all but the first."""
    return mix(context * ODD + tail)


def places(sizes: np.ndarray) -> np.ndarray:
    """Every word's place in its text."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` from each edge to the next, as one binary value."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def columns_of(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [unpacked(table[c], KINDS.get(c, float)) for c in names]


def schema_of(*names: str) -> str:
    return ", ".join(["bucket int", *(f"{c} binary" for c in names)])


def order_of(keys: np.ndarray, shared: int = 0) -> np.ndarray:
    """What sorts ``keys``, whose first ``shared`` bits are equal. Sorting values is much faster than sorting
    places, so each key's place stands in for its last bits; should those matter, places are sorted."""
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys << np.uint64(shared) & ~places | np.arange(len(keys), dtype=np.uint64)) & places).astype(np.int64)
    ordered = keys[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(keys)


def dealt(keys: np.ndarray, bits: int, **columns: np.ndarray) -> pa.RecordBatch:
    """``columns`` by sorted ``keys``: a row for each value of the keys' first ``bits`` bits (``bucket``), with packed values."""
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(starts, len(keys))
    bucket = np.flatnonzero(np.diff(edges))
    edges = np.append(edges[bucket], len(keys))
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket.astype(np.int32)), **{c: packed(x, edges) for c, x in columns.items()}})


def by_key(keys: np.ndarray, bits: int, **columns: np.ndarray) -> pa.Table:
    """As ``dealt``, for keys in any order."""
    order = order_of(keys)
    return pa.Table.from_batches([dealt(keys[order], bits, **{c: x[order] for c, x in columns.items()})])


def key_filter(level: DataFrame, shorter: bool) -> np.ndarray:
    """A bit for every leading part of a hash that occurs in ``level``, in 64-bit words: of repeated n-grams if ``shorter``,
    else of those with a weight."""
    def deal(batches):
        for batch in batches:
            key, n, log, weight = columns_of(batch, "key", "n", "log", "weight")
            part = np.sort(key[(n >= LEAST) & ~np.isnan(log) if shorter else ~np.isnan(weight)])
            yield dealt(part, SLICE_BITS, places=(part >> np.uint64(64 - FILTER_BITS)).astype(np.uint32))

    def run(table):
        bits = np.zeros(1 << FILTER_BITS - SLICE_BITS, bool)
        bits[unpacked(table["places"], np.uint32) & np.uint32(len(bits) - 1)] = True
        return pa.table({"bucket": table["bucket"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    slices = level.mapInArrow(deal, schema_of("places"))
    made = stored(slices.groupBy("bucket").applyInArrow(run, "bucket int, bits binary"))
    found = made.toArrow()
    forget(made)
    out = np.zeros((1 << SLICE_BITS, 1 << FILTER_BITS - SLICE_BITS - 6), np.uint64)
    for at, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        out[at] = np.frombuffer(bits, np.uint64)
    return out.ravel()


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_counts(texts: DataFrame, flush: int = 2_000_000) -> DataFrame:
    """How often each word, and END, occurs. Tasks add up their own words before anything is shuffled."""
    def run(batches):
        for keys in gathered((word_keys(part)[0][:, None] for part in parts(batches)), flush):
            found, n = np.unique(keys[:, 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def parts(batches):
    for batch in batches:
        for part in chunks(batch, 0):
            yield [x or b"" for x in part.column(0).to_pylist()]


def gathered(arrays, enough: int):
    """Arrays joined until they have more than ``enough`` rows."""
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size > enough:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def gram_counts(texts: DataFrame, length: int, shorter, bits: int) -> DataFrame:
    """N-grams of ``length`` words that occur at least LEAST times, dealt by ``tail``: ``context`` (without the last
    word), ``tail`` (without the first) and ``n``. ``shorter`` filters n-grams one word shorter: both parts
    of a repeated n-gram are repeated. Tasks add up their own n-grams, and those that share the first ``bits`` of their
    hashes travel as one row."""
    def pairs(part):
        keys, sizes = word_keys(part)
        at = places(sizes)
        for _ in range(length - 2):
            keys[1:] = longer(keys[:-1], keys[1:])
        known = passes(shorter.value, keys)
        some = np.flatnonzero(known[1:] & known[:-1] & (at[1:] >= length - 1))
        return np.stack([keys[some], keys[some + 1]], 1)

    def run(batches):
        for found in gathered(map(pairs, parts(batches)), FLUSH):
            keys, context, tail, n = added_up(*found.T, np.ones(len(found), np.uint32))
            yield dealt(keys, bits, context=context, tail=tail, n=n.astype(np.uint32))

    def total(table):
        _, context, tail, n = added_up(*columns_of(table, "context", "tail"), unpacked(table["n"], np.uint32), bits)
        often = n >= LEAST
        return by_key(tail[often], bits, context=context[often], tail=tail[often], n=n[often])

    found = texts.mapInArrow(run, schema_of("context", "tail", "n"))
    return found.groupBy("bucket").applyInArrow(total, schema_of("context", "tail", "n"))


def added_up(context: np.ndarray, tail: np.ndarray, n: np.ndarray, shared: int = 0) -> tuple[np.ndarray, ...]:
    """Hash, context, tail and summed ``n`` of each distinct n-gram, by hash. All hashes share the first ``shared`` bits."""
    keys = longer(context, tail)
    order = order_of(keys, shared)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    n = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else n.astype(np.int64)
    return keys[first], context[order[first]], tail[order[first]], n


def shorter_ones(level: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the repeated n-grams of ``level``, and their values in ``column``."""
    key, n, log, values = columns_of(level, "key", "n", "log", column)
    some = np.flatnonzero((n >= LEAST) & ~np.isnan(log))
    some = some[np.argsort(key[some])]
    return key[some], values[some]


def linked(grams: DataFrame, level: DataFrame, bits: int) -> DataFrame:
    """``grams`` with the log-probability of their last word after the shorter context (``parent``), dealt by ``context``."""
    def link(grams, level):
        context, tail, n = columns_of(grams, "context", "tail", "n")
        keys, logs = shorter_ones(level, "log")
        parent = logs[np.searchsorted(keys, tail)]
        return by_key(context, bits, context=context, tail=tail, n=n, parent=parent)

    return grams.groupBy("bucket").cogroup(level.groupBy("bucket")).applyInArrow(link, schema_of("context", "tail", "n", "parent"))


def tested(grams: DataFrame, level: DataFrame, tokens: int, bits: int, last: bool) -> DataFrame:
    """The next level of the tree, dealt by ``key``: ``grams`` with ``n``, ``log`` (log-probability of the last word) and
    ``weight``, which is NaN where the context isn't kept. Kept contexts have a row of their own, with NaN as ``log``.

    Where a context is followed by a word it knows, the word's gain over the parent takes the place of the context's rest,
    the share that it leaves to its parent. ``level`` has the n-grams one word shorter. The ``last`` level is only
    looked up, so rows without weight are left out.
    """
    def test(grams, level):
        context, tail, n, parent = columns_of(grams, "context", "tail", "n", "parent")
        order = np.argsort(context)
        context, tail, n, parent = context[order], tail[order], n[order], parent[order]
        first = np.flatnonzero(np.append(True, context[1:] != context[:-1])[:len(context)])
        if not len(first):
            return by_key(context, bits, **dict.fromkeys(LEVEL, parent))
        contexts, totals = shorter_ones(level, "n")
        kinds, seen = np.diff(np.append(first, len(context))), np.add.reduceat(n, first)
        total = totals[np.searchsorted(contexts, context[first])]
        rest = 1 - (seen - DISCOUNT * kinds) / total
        own = np.log10((n - DISCOUNT) / np.repeat(total, kinds) + np.repeat(rest, kinds) * 10 ** parent)
        rest = np.log10(rest)
        # Kept if the divergence outweighs the cost of describing the context's own distribution.
        kept = np.add.reduceat(n * (own - parent), first) + (total - seen) * rest > 0.5 * kinds * np.log10(max(tokens, 2))
        is_kept, none = np.repeat(kept, kinds), np.full(kept.sum(), np.nan)
        weight = np.where(is_kept, own - parent - np.repeat(rest, kinds), np.nan)
        rows = [np.concatenate(x) for x in ((longer(context, tail), context[first][kept]), (n, total[kept]), (np.where(is_kept, own, parent), none),
                                            (np.zeros(len(n)), np.zeros(len(none))), (weight, rest[kept]))]
        if last:
            rows = [x[~np.isnan(rows[-1])] for x in rows]
        return by_key(rows[0], bits, **dict(zip(LEVEL, rows)))

    return grams.groupBy("bucket").cogroup(level.groupBy("bucket")).applyInArrow(test, schema_of(*LEVEL))


@dataclass
class Tree:
    """``levels`` have rows for each word and n-gram with a part in scores, to be added up: ``key``, ``n``, ``base`` (log10 of
    a word's count plus one, 0 for others) and ``weight`` (what an occurrence adds to the base score)."""

    levels: list[DataFrame]
    tokens: int
    distinct: int
    depth: int
    bits: int  # of a hash, that deal n-grams into groups of about a million tokens

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.levels)


def grow(texts: DataFrame, counts: DataFrame, depth: int) -> Tree:
    """Grow the tree from all ``texts``, one length of context after another."""
    context = texts.sparkSession.sparkContext
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bits = max(2, (tokens >> 20).bit_length())

    def words(batches):
        for part in gathered((np.stack([batch.column(c).to_numpy() for c in range(2)], 1) for batch in batches), FLUSH):
            key, n = part[:, 0].copy().view(np.uint64), part[:, 1].copy()
            base = np.log10(n + 1)
            yield from by_key(key, bits, key=key, n=n, log=base - np.log10(tokens + distinct + 1), base=base, weight=np.zeros(len(n))).to_batches()

    levels = [stored(counts.select("key", "n").mapInArrow(words, schema_of(*LEVEL)))]
    forget(counts)
    for length in range(2, depth + 2):
        # Whatever is part of a repeated n-gram is repeated itself.
        repeated = key_filter(levels[-1], True)
        if not repeated.any():
            break
        shared = context.broadcast(repeated)
        grams = stored(gram_counts(texts, length, shared, bits))
        # Every machine keeps a copy on disk until it is told otherwise.
        shared.destroy()
        # Stored between the two steps, so that the shuffle files of the first are gone before the second.
        both = stored(linked(grams, levels[-1], bits))
        forget(grams)
        levels.append(stored(tested(both, levels[-1], tokens, bits, length > depth)))
        forget(both)
    return Tree(levels, tokens, distinct, depth, bits)


@dataclass
class Frequent:
    """The most frequent rows of a tree's weights, and a filter of all of them."""

    table: HashTable
    base: np.ndarray  # by place in the table, and a last zero
    weight: np.ndarray
    every: np.ndarray
    depth: int

    def score(self, texts: list[bytes]) -> list[pa.Array]:
        """Per text: tokens; known ones, base and added weights as far as frequent; keys to look up."""
        keys, sizes = word_keys(texts)
        at, starts = places(sizes), np.cumsum(sizes) - sizes
        base, weight = np.zeros((2, len(keys)))
        grams, rare = np.empty((len(keys), self.depth + 1), np.uint64), np.zeros((len(keys), self.depth + 1), bool)
        for length in range(self.depth + 1):
            if length:
                keys[1:] = longer(keys[:-1], keys[1:])
            grams[:, length] = keys
            some = np.flatnonzero((at >= length) & passes(self.every, keys))
            found = self.table.get(keys[some])
            rare[some[found < 0], length] = True
            weight[some] += self.weight[found]
            if not length:
                base[some] = self.base[found]
        known, base, weight, lookups = (np.add.reduceat(x, starts, dtype=kind) for x, kind in (
            (base > 0, np.int64), (base, float), (weight, float), (rare.sum(1), np.int64)))
        return [pa.array(sizes, pa.int64()), pa.array(known), pa.array(base), pa.array(weight), packed(grams[rare], np.cumsum([0, *lookups]))]


def frequent(tree: Tree, share: float) -> Frequent:
    """Rows that make up ``share`` of all tokens each; at most 1 / share of each length can."""
    least = max(LEAST, share * tree.tokens)

    def often(batches):
        for batch in batches:
            key, n, base, weight = columns_of(batch, "key", "n", "base", "weight")
            some = (n >= least) & ~np.isnan(weight)
            yield pa.RecordBatch.from_pydict({"key": key[some].view(np.int64), "base": base[some], "weight": weight[some]})

    top = tree.rows.mapInArrow(often, "key long, base double, weight double").groupBy("key").agg(
        F.sum("base").alias("base"), F.sum("weight").alias("weight")).toArrow()
    return Frequent(HashTable(top["key"].to_numpy().view(np.uint64), np.arange(len(top))),
                    *(np.append(top[c].to_numpy(), 0.0) for c in ("base", "weight")), key_filter(tree.rows, False), tree.depth)


def looked_up(scored: DataFrame, tree: Tree, part: int) -> DataFrame:
    """What the ``rare`` keys of ``scored`` that belong to ``part`` add to each ``row``: ``known`` tokens, ``base`` and ``weight``.

    Keys travel to the weights, and weights back to the rows, many in one value: those that share the first bits of their
    hashes, and those whose rows were numbered by the same task (the bits of a row's number above ROW_BITS).
    """
    bits = tree.bits

    def ask(batches):
        for batch in batches:
            for few in chunks(batch, 1, 1 << 24):
                keys, sizes = unpacked(few.column(1), np.uint64), pc.binary_length(few.column(1)).to_numpy() // 8
                row = np.repeat(few.column(0).to_numpy(), sizes)
                task, here = row >> ROW_BITS, (keys >> np.uint64(64 - bits)) % np.uint64(PARTS) == part
                for one in np.unique(task):
                    some = np.flatnonzero(here & (task == one))
                    some = some[order_of(keys[some])]
                    offset = (row[some] & (1 << ROW_BITS) - 1).astype(np.uint32)
                    made = dealt(keys[some], bits, key=keys[some], row=offset)
                    yield made.append_column("task", pa.array(np.full(len(made), one)))

    def answer(asked, weights):
        if not len(asked) or not len(weights):
            return pa.schema([("task", pa.int64()), *((c, pa.binary()) for c in ("row", "base", "weight"))]).empty_table()
        key, base, weight = columns_of(weights, "key", "base", "weight")
        some = ~np.isnan(weight)
        known, at = np.unique(key[some], return_inverse=True)
        base, weight = np.bincount(at, base[some], len(known) + 1), np.bincount(at, weight[some], len(known) + 1)
        keys, row = unpacked(asked["key"], np.uint64), unpacked(asked["row"], np.uint32)
        at = np.searchsorted(known, keys)
        found = np.flatnonzero(np.append(known, 0)[at] == keys)
        edges = np.searchsorted(found, np.cumsum([0, *pc.binary_length(asked["key"]).to_pylist()]) // 8)
        return pa.table({"task": asked["task"], "row": packed(row[found], edges), "base": packed(base[at[found]], edges),
                         "weight": packed(weight[at[found]], edges)})

    def add(table):
        row, base, weight = (unpacked(table[c], kind) for c, kind in (("row", np.uint32), ("base", float), ("weight", float)))
        rows, at = np.unique(row, return_inverse=True)
        sums = [pa.array(np.bincount(at, x, len(rows))) for x in (base > 0, base, weight)]
        return pa.table([pa.array((table["task"][0].as_py() << ROW_BITS) + rows.astype(np.int64)), *sums], ["row", "known", "base", "weight"])

    asked = scored.select("row", "rare").mapInArrow(ask, "bucket int, key binary, row binary, task long")
    weights = tree.rows.where(F.col("bucket") % PARTS == part).select("bucket", "key", "base", "weight")
    answers = asked.groupBy("bucket").cogroup(weights.groupBy("bucket")).applyInArrow(
        answer, "task long, row binary, base binary, weight binary")
    return answers.groupBy("task").applyInArrow(add, "row long, known double, base double, weight double")


def score_texts(docs: DataFrame, training: DataFrame, depth: int = 2, share: float = 5e-7,
                keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document of ``docs``: struct ``doc`` of the ``keep`` columns, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in ``training``), ``train_tokens``, ``base_score`` (log10 probability from
    smoothed word frequencies alone) and ``score`` (log10 probability under the tree).

    Words are separated by ASCII white space; A-Z count as lower case. A null or empty text is one end
    token. With no training text at all, every token has probability 1. Repeated rows are learnt from and
    scored each by itself. ``share`` sets which n-grams are looked up without a join, not the result.
    """
    texts = training.select(F.col("text").cast("binary").alias("text"))
    tree = grow(texts, stored(word_counts(texts)), depth)
    shared = docs.sparkSession.sparkContext.broadcast(frequent(tree, share))
    scored = map_texts(docs, lambda x: shared.value.score(x),
                       "n_tokens long, n_known long, base double, weight double, rare binary", keep, binary=True)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    shared.destroy()
    found = [stored(looked_up(scored, tree, part)) for part in range(PARTS)]
    for table in tree.levels:
        forget(table)
    rare = reduce(DataFrame.unionByName, found).groupBy("row").agg(
        F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("weight").alias("more_weight"))
    both = scored.drop("rare").join(rare, "row", "left").na.fill(0, ["more_known", "more_base", "more_weight"])
    base = F.col("base") + F.col("more_base") - F.col("n_tokens") * float(np.log10(tree.tokens + tree.distinct + 1))
    return both.select("doc", "n_tokens", (F.col("n_known") + F.col("more_known").cast("long")).alias("n_known"),
                       F.lit(tree.tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                       (base + F.col("weight") + F.col("more_weight")).alias("score"))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from six of seven folds."""
    docs = read(spark, data_dir, "documents")
    scored = score_texts(docs, docs.where(bucket_of("doc_id", 7) != 2))
    return scored.select("doc.doc_id", (bucket_of("doc.doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
