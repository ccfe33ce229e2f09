"""Similar documents against all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest

from tillroll.llm import shingle_join
from tillroll.llm.common import connected
from tillroll.llm.shingle_join import CountTree, group_similar, point, shingle_group_job


def shingles(text):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def all_pairs(texts):
    """texts: {doc_id: text}. Returns doc_id -> (set size, smallest id reachable)."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            both = len(sets[i] & sets[j])
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def near_copies(rng, n):
    word = lambda: rng.choice("the of and to in a is that it for on was".split()) if rng.random() < 0.3 else f"w{rng.randint(0, 5000)}"
    common = " ".join(word() for _ in range(40))
    texts = []
    while len(texts) < n:
        words = [word() for _ in range(rng.randint(1, 150))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(" ".join(words) if rng.random() < 0.7 else " ".join(words + [common]))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("small,cluster", [(24, 16_000_000), (2, 900)])
def test_matches_all_pairs(spark, make_docs, monkeypatch, small, cluster):
    monkeypatch.setattr(shingle_join, "SMALL", small)
    monkeypatch.setattr(shingle_join, "CLUSTER", cluster)
    texts = near_copies(random.Random(small), 400) + [None, "", " \n", "one", "ONE", "one two", "x " * 4000]
    rows = group_similar(make_docs(texts)).collect()
    assert {r.doc.doc_id: (r.n_shingles, r.component_id) for r in rows} == all_pairs(dict(enumerate(texts)))
    assert len(rows) == len(texts)
    firsts = [r for r in rows if r["first"]]
    assert all(r.doc.doc_id == r.component_id for r in firsts)
    assert len(firsts) == len({r.component_id for r in rows})


def test_tree_never_loses_a_similar_set():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 4000).astype(np.uint64)
    sets = []
    for _ in range(60):
        base = rng.choice(pool, rng.integers(5, 900), replace=False)
        sets += [np.unique(np.where(rng.random(len(base)) < 0.08, rng.choice(pool, len(base)), base)) for _ in range(5)]
    points, excess = map(np.array, zip(*map(point, sets)))
    tree = CountTree(points, np.array([len(s) for s in sets]), excess, 80)
    for k, s in enumerate(sets):
        found = set(tree.search(points[k], len(s), excess[k]).tolist())
        for j, t in enumerate(sets):
            both = len(np.intersect1d(s, t))
            assert j in found or 100 * both < 80 * (len(s) + len(t) - both)


def test_connected_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 103), (103, 101), (7, 7)], "a long, b long")
    got = {r.row: r.root for r in connected(edges).collect()}
    assert got == {k: 0 for k in range(61)} | {100: 100, 101: 100, 103: 100}


def test_rows_with_equal_or_missing_ids(make_docs):
    text = "a b c d e f g h"
    rows = group_similar(make_docs([(None, text), (5, text), (5, text), (9, text + " "), (None, "other words")])).collect()
    assert sorted((r.component_id or 0, r["first"]) for r in rows) == [(0, True), (5, False), (5, False), (5, False), (5, True)]
    assert group_similar(make_docs(["x"]).limit(0)).count() == 0


def test_job_on_whole_table(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_group_job(spark, small).collect()} == all_pairs(texts)
