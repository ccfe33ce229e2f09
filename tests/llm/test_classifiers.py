"""Held-out accuracy of the text classifiers on made-up documents, and their odd inputs."""

import random

import numpy as np
import pytest

from tillroll.llm import quality, toxicity


def made_up(spark, mark, n=500):
    """Documents of random words; one in three holds words that begin with ``mark`` and has label 1."""
    rng = random.Random(4)
    syllables = ["ba", "ko", "ri", "mu", "te", "sol", "van", "é"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    docs, labels = [], []
    for k in range(n):
        words = [word() for _ in range(rng.randint(5, 120))]
        if k % 3 == 0:
            for _ in range(len(words) // 8 + 2):
                words.insert(rng.randint(0, len(words)), mark + word())
        docs.append((k, " ".join(words)))
        labels.append((k, int(k % 3 == 0), int(k % 3 == 0)))
    docs += [(n, None), (n + 1, ""), (None, "ba ko"), (0, docs[0][1]), (n + 2, "word " * 30_000)]
    labels += [(n, None, None), (None, 1, 1), (0, 1, 1)]
    frame = spark.createDataFrame([(i, t, -1.0) for i, t in docs], "doc_id long, text string, score double")
    return frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), len(docs)


@pytest.mark.parametrize("score,fold,held", [(quality.score_quality, 3, 1), (toxicity.score_toxicity, 5, 0)])
def test_held_out_documents(spark, score, fold, held):
    import zlib

    docs, labels, n = made_up(spark, "xug")
    rows = score(docs, labels).collect()
    assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
    own = [(r.doc.doc_id, r.score) for r in rows if r.doc.doc_id is not None and r.doc.doc_id < 500
           and zlib.crc32(str(r.doc.doc_id).encode()) % fold == held]
    assert np.mean([(s >= 0.5) == (i % 3 == 0) for i, s in own]) > 0.9


def test_no_labels_and_no_documents(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(make_docs(["a b"]), none).first().score == 0.5
    assert toxicity.score_toxicity(make_docs(["a b", None]), none).count() == 2
    assert quality.score_quality(make_docs([]).limit(0), none).count() == 0


def test_every_word_lies_in_a_window():
    sizes = np.array([0, 1, 23, 24, 25, 100, 41])
    place, text = toxicity.windows(sizes)
    assert np.array_equal(np.unique(place[place >= 0]), np.arange(sizes.sum()))
    assert np.array_equal(np.unique(text), np.arange(len(sizes)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = toxicity.Network.new(rng)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, label = rng.normal(size=(toxicity.WINDOW, 30, 8)), rng.integers(0, 2, 30).astype(float)

    def loss():
        states = np.concatenate([net.read(x @ net.weights["input" + w] + net.weights["bias" + w], w)[0] for w in "fb"], axis=2)
        logit = net.attend(states.astype(np.float64))[3]
        return np.mean(np.log1p(np.exp(logit)) - label * logit)

    for name, grad in net.gradients(x, label)[0].items():
        value, at = net.weights[name], tuple(rng.integers(0, n) for n in net.weights[name].shape)
        old = value[at]
        value[at] = old + 0.01
        up = loss()
        value[at] = old - 0.01
        assert abs(grad[at] - (up - loss()) / 0.02) < 1e-4, name
        value[at] = old


def test_jobs_cover_all_documents(spark, small):
    n = spark.read.parquet(f"{small}/documents.parquet").count()
    assert quality.quality_job(spark, small).count() == n
    assert toxicity.toxicity_job(spark, small).count() == n
