"""Document quality from supervised subword embeddings.

A document is the average of learned vectors, one for each hashed word, character n-gram and word
repetition; a softmax layer turns the average into class probabilities. The vectors are trained by
stochastic gradient descent in numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of, flat_lists, map_texts, read
from tillroll.llm.subwords import labelled_sample, subwords

BUCKETS = 1 << 18
#: Bucket of the feature "this word repeats the one before it".
REPEAT = 0
CACHED = 300_000


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of a text and how often each occurs."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    names: dict[bytes, int] = {}
    ids = np.array([names.setdefault(w, len(names)) for w in words])
    owner, h = subwords(list(names))
    times = np.bincount(ids)[owner]
    bucket = (h % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    found, at = np.unique(np.append(bucket, REPEAT), return_inverse=True)
    count = np.bincount(at, np.append(times, 10 * (ids[1:] == ids[:-1]).sum()))
    return found[count > 0].astype(np.int32), count[count > 0].astype(np.float32)


@dataclass
class Model:
    """The trained layers folded into one number per feature: its vector's pull towards label 1."""

    pull: np.ndarray
    bias: float


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, prior: tuple[int, int], width: int = 8,
          steps: int = 12_000, rate: float = 0.5, seed: int = 0) -> Model:
    """Fit vectors and softmax layer, one document at a time, in at least ``steps`` steps with a linearly
    falling learning rate.

    Classes are sampled equally, so the intercept is moved to the classes' true shares (``prior``).
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    output, bias = np.zeros((2, width), np.float32), np.zeros(2, np.float32)
    epochs = -(-steps // max(1, len(labels)))
    done, total = 0, max(1, epochs * len(labels))
    for _ in range(epochs):
        for k in rng.permutation(len(labels)):
            ids, count = features[k]
            step, done = rate * (1 - done / total), done + 1
            share = count / max(1.0, count.sum())
            mean = share @ vectors[ids]
            z = output @ mean + bias
            p = np.exp(z - z.max())
            error = p / p.sum() - np.eye(2, dtype=np.float32)[labels[k]]
            back = error @ output
            output -= step * np.outer(error, mean)
            bias -= 0.1 * step * error
            # A share is far below 1, so the vectors take longer steps than the layer above.
            vectors[ids] -= (20 * step * share)[:, None] * back
    return Model(vectors @ (output[1] - output[0]), float(bias[1] - bias[0] + np.log((prior[1] + 1) / (prior[0] + 1))))


class Scorer:
    """Scores texts in a worker, remembering what each word adds."""

    def __init__(self, model: Model):
        self.model, self.seen = model, {}

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.__init__(model)

    def score(self, texts: list[bytes]) -> np.ndarray:
        words, ends = [], [0]
        for text in texts:
            words += text.split()
            ends.append(len(words))
        if len(self.seen) > CACHED:
            self.seen = {}
        if new := list(set(words).difference(self.seen)):
            owner, h = subwords(new)
            pull = self.model.pull[(h % np.uint64(BUCKETS - 1)).astype(np.int64) + 1]
            base = len(self.seen)
            self.seen.update(zip(new, range(base, base + len(new))))
            made = np.stack([np.bincount(owner, pull, len(new)), np.bincount(owner, minlength=len(new))])
            self.known = np.concatenate([self.known, made], axis=1) if base else made
        ids = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        repeat = np.diff(ids, prepend=-1) == 0
        repeat[np.array(ends[:-1], np.int64)[np.diff(ends) > 0]] = False
        value = np.zeros((2, len(words) + 1))
        if len(words):
            value[:, 1:] = self.known[:, ids] + 10 * repeat * np.array([[self.model.pull[REPEAT]], [1]])
        total = np.diff(np.cumsum(value, axis=1)[:, ends], axis=1)
        return 1 / (1 + np.exp(-(total[0] / np.maximum(total[1], 1) + self.model.bias)))


def fit(docs: DataFrame, labels: DataFrame, most: int = 2_000) -> Model:
    """Learn from at most ``most`` labelled rows outside fold 1 of 3, half of each class where possible."""
    sample, prior = labelled_sample(docs, labels, "quality", 3, 1, (most // 2, most // 2))

    def run(batches):
        for batch in batches:
            made = [document_features(x.as_py()) for x in batch.column(1)]
            lists = [flat_lists(pa.array(np.concatenate([np.zeros(0, t), *(m[i] for m in made)]), p), [len(m[i]) for m in made])
                     for i, t, p in ((0, np.int32, pa.int32()), (1, np.float32, pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *lists], ["doc_id", "label", "ids", "counts"])

    table = sample.mapInArrow(run, "doc_id long, label int, ids array<int>, counts array<float>").toArrow().sort_by("doc_id")
    rows = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(table["ids"], table["counts"])]
    return train(rows, table["label"].to_numpy(), prior)


def score_quality(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",), most: int = 2_000) -> DataFrame:
    """Per document: struct ``doc`` of the ``keep`` columns and ``score``, the probability of label 1.

    Only the text counts. A null or empty text gets the score of the classes' shares; so does every
    text if there are no labels to learn from (0.5 then).
    """
    scorer = docs.sparkSession.sparkContext.broadcast(Scorer(fit(docs, labels, most)))
    return map_texts(docs, lambda texts: [scorer.value.score(texts)], "score double", keep, binary=True)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the fold that no label was learnt from marked."""
    scored = score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc.doc_id", (bucket_of("doc.doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
