"""Phrases of two or three words that stand together more often than their parts suggest.

Counting keeps one stream of word windows: a word with the two that follow it in its sentence. Sorted from the
first word on (prefix order), all occurrences of a word, a pair and a triple are neighbours, so one pass over
the stream counts all three and keeps only what is frequent. Scoring merges the resulting count stream with
itself: in prefix order for what a phrase begins with, in suffix order for what it ends with, and against longer
phrases for what contains it. These are sort-merge joins, which advance through two sorted streams in
lockstep and need no hash table in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import chunks, read, saved

#: Text cut into words at a time, and rows that go on at a time.
TEXT_BYTES, ROWS = 6 << 20, 1 << 16
#: Lower-case letters, one kind of space, and line feeds for everything that ends a piece of text.
LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t" + b".,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 10)
#: ``w1`` also names the language, before a line feed. ``n`` is four times the count, plus what crowded() says.
WINDOW = "w1 string, w2 string, w3 string, n long"
ROW = pa.schema([("w1", pa.string()), ("w2", pa.string()), ("w3", pa.string()), ("n", pa.int64())])


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts (no nulls), and the number of the piece that each stands in."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")
    text = np.frombuffer(joined[0].as_buffer().to_pybytes().translate(LETTERS), np.uint8)
    inside = (text != 32) & (text != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text[inside]))
    return words, np.searchsorted(np.flatnonzero(text == 10), starts)


def windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct windows of up to three words: the vocabulary, word numbers from 1 (0: the piece has
    ended) as three rows, and how often each window occurs."""
    words, piece = words_of(texts)
    coded = words.dictionary_encode()
    first = np.asarray(coded.indices, np.int64) + 1
    more = np.append(piece[1:] == piece[:-1], False)[: len(first)]
    second = np.where(more, np.roll(first, -1), 0)
    third = np.where(more, np.roll(second, -1), 0)
    size = len(coded.dictionary) + 1
    pairs = first * size + second
    if size**3 < 1 << 63:
        keys, n = np.unique(pairs * size + third, return_counts=True)
        pairs = keys // size
    else:
        pairs, place = np.unique(pairs, return_inverse=True)
        keys, n = np.unique(place * size + third, return_counts=True)
        pairs = pairs[keys // size]
    return coded.dictionary, np.stack([pairs // size, pairs % size, keys % size]), n


def crowded(words: pa.Array, ids: np.ndarray, singles: list[str], pairs: list[tuple[str, str]]) -> np.ndarray:
    """For each window: 1 if its first word is one of ``singles``, 2 if its first two are also in ``pairs``."""
    number = lambda names: np.asarray(pc.fill_null(pc.index_in(pa.array(names, pa.string()), words), -1), np.int64) + 1
    size = len(words) + 1
    left, right = number([a for a, _ in pairs]), number([b for _, b in pairs])
    known = (left * size + right)[(left > 0) & (right > 0)]
    one = np.isin(ids[0], number(singles))
    return one.astype(np.int32) + (one & np.isin(ids[0] * size + ids[1], known))


def window_stream(docs: DataFrame, hot: dict[str, tuple[list, list]]) -> DataFrame:
    """Word windows with their numbers, added up over several megabytes of text, and the number of all words as
    the count of an empty one. ``hot`` has the very frequent words and pairs of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 1, TEXT_BYTES):
                for lang in part.column(0).unique().to_pylist():
                    words, ids, n = windows(part.column(1).filter(pc.equal(part.column(0), lang)))
                    packed = 4 * n + crowded(words, ids, *hot.get(lang, ([], [])))
                    named = pc.binary_join_element_wise(lang, words, "\n")
                    yield pa.RecordBatch.from_pylist([{"w1": lang + "\n", "n": 4 * int(n.sum()) + 1}], ROW)
                    for k in range(0, len(n), ROWS):
                        some = slice(k, k + ROWS)
                        columns = [x.take(pa.array(w[some] - 1, mask=w[some] == 0)) for x, w in zip((named, words, words), ids)]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array(packed[some])], schema=ROW)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, WINDOW)


def very_frequent(docs: DataFrame, sample_docs: int, share: float) -> dict[str, tuple[list, list]]:
    """Words and pairs that begin more than ``share`` of a sample's windows: at most 1 / share of each."""
    sample = docs.sample(min(1.0, sample_docs / max(1, docs.count())), seed=1)
    pairs = saved(window_stream(sample, {}).where("w1 NOT LIKE '%\n'").groupBy("w1", "w2").agg(F.sum(F.shiftright("n", 2)).alias("n")))
    least = F.col("n") > share * (pairs.agg(F.sum("n")).first()[0] or 0)
    hot: dict[str, tuple[list, list]] = {}
    for r in pairs.groupBy("w1").agg(F.sum("n").alias("n")).where(least).collect():
        lang, word = r.w1.rsplit("\n", 1)
        hot.setdefault(lang, ([], []))[0].append(word)
    for r in pairs.where(least & F.col("w2").isNotNull()).collect():
        lang, word = r.w1.rsplit("\n", 1)
        hot[lang][1].append((word, r.w2))
    return hot


def count_prefixes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of words, pairs and triples from a window stream in prefix order.

    A count below ``least`` is left out if it is complete. Counts that may go on elsewhere are kept as they are:
    those at the ends of a batch, of crowded words and pairs, and of all words of a language (an empty phrase).
    """
    for batch in batches:
        if not len(batch):
            continue
        words = [pc.fill_null(batch.column(k), "") for k in range(3)]
        packed = np.asarray(batch.column(3))
        new = np.zeros(len(packed), bool)
        new[0] = True
        for size, column in enumerate(words, 1):
            new[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
            starts = np.flatnonzero(new)
            total = np.add.reduceat(packed >> 2, starts)
            keep = (total >= least) | (packed[starts] & 3 >= size)
            keep[[0, -1]] = True
            keep &= np.asarray(pc.not_equal(column, ""))[starts]
            at = pa.array(starts[keep])
            phrase = pc.binary_join_element_wise(*[c.take(at) for c in words[:size]], " ")
            yield pa.RecordBatch.from_arrays([phrase, pa.array(np.full(len(at), size, np.int32)), pa.array(total[keep])], ["phrase", "size", "n"])


def count_phrases(docs: DataFrame, least: int, sample_docs: int = 2_000, share: float = 1e-4) -> DataFrame:
    """Words, pairs and triples that occur at least ``least`` times in a language, with ``size`` and ``n``; the
    row of the empty phrase has the language's number of words.

    The windows of a word meet in one task, unless the word begins more than ``share`` of a sample's windows:
    then they are dealt out by their next words. The sample has no influence on counts.
    """
    hot = very_frequent(docs, sample_docs, share)
    crowd = F.col("n").bitwiseAND(3)
    stream = window_stream(docs, hot).repartition("w1", F.when(crowd > 0, F.col("w2")), F.when(crowd > 1, F.col("w3")))
    counts = stream.sortWithinPartitions("w1", "w2", "w3").mapInArrow(lambda b: count_prefixes(b, least), "phrase string, size int, n long")
    total = counts.groupBy("phrase", "size").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("phrase", "\n", -1)
    lang = F.left("phrase", F.length("phrase") - F.length(phrase) - 1)
    named = total.select(lang.alias("lang"), phrase.alias("phrase"), "size", "n")
    return named.where((F.col("n") >= least) | (F.col("phrase") == ""))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Every phrase of :func:`count_phrases` with the counts of its weakest cut and that cut's score.

    Cutting a phrase with count a into parts with counts l and r scores floor(1,000,000 a a / (l r)).
    """
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "size", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right"))
    part = lambda side, n: counts.where("size < 3 AND phrase <> ''").select("lang", F.col("phrase").alias(side), F.col("n").alias(n)).hint("merge")
    parted = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    weakest = F.min(F.struct(F.call_function("div", a * a * F.lit(1_000_000), l * r).alias("score"), "cut", "l", "r")).alias("weakest")
    return parted.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "weakest.l", "weakest.r", "weakest.score")


def without_fragments(scored: DataFrame, percent: int) -> DataFrame:
    """Drops pairs that occur within one triple in at least ``percent`` % of their cases."""
    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    longer = scored.where("size = 3").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    found = scored.join(longer.hint("merge"), ["lang", "phrase"], "left")
    return found.where(F.col("within").isNull() | (100 * F.col("within") < percent * F.col("a"))).drop("within")


def collocations(docs: DataFrame, least: int = 10, percent: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` collocations of each language: pairs and triples of words with ``least`` occurrences or more.

    Words are lower-case in A-Z, and phrases don't cross punctuation or line ends. Ties go to the more frequent
    phrase, then to the first in byte order. A null text has no words, a null lang is ``und``. Repeated rows
    count each, other columns play no part, and a text's length doesn't matter. A language without frequent
    phrases has no rows.
    """
    counts = saved(count_phrases(docs.select("lang", "text"), least))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_fragments(score_phrases(counts), percent).select("*", F.row_number().over(best).alias("rank")).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(read(spark, data_dir, "documents"))
