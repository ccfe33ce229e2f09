"""Recall of the adaptive scan against all distances, and its rules for ties and odd vectors."""

import numpy as np
import pytest

from tillroll.llm import neighbours
from tillroll.llm.neighbours import nearest, neighbour_job


def all_pairs(vectors, queries, near=10):
    ids = np.array(sorted(vectors))
    grid = np.array([vectors[i] for i in ids], np.float32).astype(np.float64)
    out = {}
    for q in queries:
        d = np.sqrt(((grid - np.array(vectors[q], np.float32).astype(np.float64)) ** 2).sum(1))
        order = [k for k in np.lexsort((ids, d)) if ids[k] != q][:near]
        out[q] = [(int(ids[k]), d[k]) for k in order]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 48)) * 4
    vectors = {k: (centres[k % clusters] + rng.normal(size=48)).tolist() for k in range(3000)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    got, want = answers(nearest(df, df.where("vec_id % 100 = 0"))), all_pairs(vectors, range(0, 3000, 100))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    for q in want:
        exact = dict(want[q])
        assert all(exact[i] == pytest.approx(s, abs=1e-12) for i, s in got[q] if i in exact)


def test_equal_vectors_and_unusable_rows(spark):
    nan = float("nan")
    rows = [(k, [1.0, 2.0, 3.0]) for k in range(300)] + [(300 + k, [float(k), 1.0, 0.0]) for k in range(1, 20)]
    rows += [(400, None), (500, [0.0, 0.0, 0.0]), (600, [nan, 1.0, 1.0]), (700, [1.0, None, 1.0]), (800, [1.0]), (None, [1.0, 1.0, 1.0]), (0, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as rank", "2 as list")
    got = answers(nearest(df, df.where("vec_id % 100 = 0")))
    assert set(got) == {0, 100, 200}
    assert got[0] == [(k, 0.0) for k in range(1, 11)]
    assert got[200] == [(k, 0.0) for k in range(10)]


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (5, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert answers(nearest(df, df.where("vec_id = 0"))) == {0: [(5, pytest.approx(2**0.5))]}
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_job_reaches_nine_tenths_recall(spark, small):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    got, want = answers(neighbour_job(spark, small)), all_pairs(vectors, [i for i in vectors if i % 100 == 0])
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * sum(map(len, want.values()))


def test_lonely_queries_search_further_and_crowded_lists_are_cut(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # A third of all rows are near copies of one vector; two queries lie far from everything and have lists of their own.
    vectors = {k: (rng.normal(size=8) * (0.001 if k % 3 == 0 else 1) + 50 * (k % 3)).tolist() for k in range(1, 3000)}
    vectors[0], vectors[3000] = [900.0] * 8, [-900.0] * 8
    centroids = np.array([[x] * 8 for x in (0, 50, 100, 900, -900)], np.float32)
    lists = neighbours.Lists(centroids, np.array([1, 1, 1, 0, 0]) / 3, np.eye(8, dtype=np.float32), 1)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "fit_lists", lambda *_: lists)
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    got = answers(nearest(df, df.where("vec_id % 1000 = 0")))
    want = all_pairs(vectors, [0, 1000, 2000, 3000])
    assert {q: [i for i, _ in a] for q, a in got.items()} == {q: [i for i, _ in a] for q, a in want.items()}


def test_lists_are_cut_by_their_own_size():
    index = neighbours.Lists(np.zeros((3, 2)), np.array([0.9, 0.1, 0.0]), np.eye(2), 1)
    first, count = index.blocks(10 * neighbours.BLOCK_ROWS)
    assert (first.tolist(), count.tolist()) == ([0, 9, 10], [9, 1, 1])
