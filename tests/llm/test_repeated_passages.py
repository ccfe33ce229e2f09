"""Removed bytes against a dictionary of every string of the given length."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import repeated_passages
from tillroll.llm.repeated_passages import Suffixes, _bodies, anchors, find_repeats, repeated_passage_job


def plain(texts, length):
    """texts: bytes in the corpus's order. Returns each one's remaining bytes and number of removed runs."""
    seen, out = set(), []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if (s := text[k:k + length]) in seen:
                gone[k:k + length] = True
            seen.add(s)
        out.append((bytes(b for b, g in zip(text, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


def test_sort_orders_suffixes_like_bytes():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 900).astype(np.uint8)
    starts, group = np.sort(rng.integers(0, 860, 700)), np.sort(rng.integers(0, 9, 700))
    order = Suffixes(text, 40).sort(starts, group)
    want = sorted(range(700), key=lambda k: (group[k], text[starts[k]:starts[k] + 40].tobytes(), k))
    assert order.tolist() == want


@pytest.mark.parametrize("length, crowded", [(30, 5_000), (100, 5_000), (30, 3), (100, 3)])
def test_matches_dictionary(make_docs, monkeypatch, length, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rng = random.Random(length)
    word = lambda: rng.choice(["the ", "of ", "é ", "banana ", "xyz", "\n", "ab" * 9]) if rng.random() < 0.7 else f"{rng.random()} "
    passages = ["".join(word() for _ in range(rng.randint(2, 60))) for _ in range(12)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(rng.randint(0, 40))) for _ in range(120)]
    texts += [None, "", "a" * 500, "short", texts[3], texts[3], texts[5][7:], "ab" * 300]
    got = {r.doc.doc_id: (bytes(r.kept), len(r.spans)) for r in find_repeats(make_docs(texts).repartition(7, "doc_id"), length).collect()}
    assert [got[k] for k in range(len(texts))] == plain([(t or "").encode() for t in texts], length)


def test_surroundings_of_a_crowded_anchor_do_not_meet():
    line = b"All rights reserved, and this line stands in many different texts. "
    texts = [b"%0120d" % (k * 7919**9) + line + b"%0120d" % (k * 104729**9) for k in range(1, 40)]
    keys = anchors(texts, 100)[4].view(np.int64)
    found, times = np.unique(keys, return_counts=True)
    shared = [found[times >= 39].tolist()] * len(texts)
    ids = list(range(len(texts)))
    part = pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, ids, ids, texts, shared, shared)], list("abcdef"))
    rows = pa.Table.from_batches(_bodies(part, 100))
    assert shared[0] and np.unique(rows["key"].to_numpy(), return_counts=True)[1].max() == 1


def test_repeated_and_missing_ids(make_docs):
    text = "".join(f"{k} " for k in range(200))
    rows = find_repeats(make_docs([(None, text), (4, text), (4, text), (9, "x")])).collect()
    assert sorted(len(r.kept) for r in rows) == [0, 0, 1, len(text)]
    assert next(r for r in rows if len(r.kept) == len(text)).doc.doc_id == 4
    assert find_repeats(make_docs(["x"]).limit(0)).count() == 0


def test_job_on_whole_table(spark, small):
    docs = sorted((r.doc_id, r.text.encode()) for r in spark.read.parquet(f"{small}/documents.parquet").collect())
    want = {i: (len(t), len(t) - len(k), n, hashlib.sha256(k).hexdigest())
            for (i, t), (k, n) in zip(docs, plain([t for _, t in docs], 100))}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passage_job(spark, small).collect()}
    assert got == want
