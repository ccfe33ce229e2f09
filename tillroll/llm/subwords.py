"""Hashed words and character n-grams, and bounded samples of labelled documents: what the text
classifiers have in common."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of, mix

PRIME = np.uint64(0x100000001B3)


def subwords(words: list[bytes], sizes: tuple[int, ...] = (3, 4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """(index of the word, hash) for every word as a whole and for its byte n-grams, with ``<`` and ``>``
    marking the word's ends."""
    text = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint64) + np.uint64(1)
    length = np.array([len(w) + 2 for w in words], np.int64)
    start = np.cumsum(length) - length
    owner = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(text)) - start[owner]
    powers = np.cumprod(np.full(int(length.max(initial=1)), PRIME, np.uint64))
    owners, hashes = [np.arange(len(words))], [np.add.reduceat(text * powers[place], start) if len(words) else text]
    for n in sizes:
        if len(text) < n:
            continue
        h = np.full(len(text) - n + 1, n, np.uint64)
        for k in range(n):
            h = h * PRIME + text[k : len(text) - n + 1 + k]
        inside = place[: len(h)] + n <= length[owner[: len(h)]]
        owners.append(owner[: len(h)][inside])
        hashes.append(h[inside])
    return np.concatenate(owners), mix(np.concatenate(hashes))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: tuple[int, int],
                    longest: int | None = None) -> tuple[DataFrame, tuple[int, int]]:
    """Texts to learn from: at most ``most`` label rows of classes 0 and 1, the same ones in every run, and how
    many training rows each class has in all. Fold ``held_out`` of ``folds`` (and rows without id or label)
    never take part; ``longest`` leaves out texts of more bytes."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where((bucket_of("doc_id", folds) != held_out) & F.col("label").isin(0, 1)).distinct()
    count = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most[c]) for c in (0, 1)]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    if longest:
        texts = texts.where(F.octet_length("text") <= longest)
    # At most sum(most) rows, so the broadcast is small at any scale.
    return texts.join(F.broadcast(parts[0].unionAll(parts[1])), "doc_id"), (count.get(0, 0), count.get(1, 0))
