"""Benchmark passages found by the index against a plain scan of every window."""

import random
import re

import numpy as np
import pytest

from tillroll.llm.decontamination import FMIndex, contamination_job, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=10):
    phrases = {}
    for item, text in items:
        w = tokens(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[k:k + window]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = tokens(text), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if (p := tuple(w[k:k + n])) in phrases:
                    hit.update(range(k, k + n))
                    found |= phrases[p]
        out[doc] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def test_index_counts_and_locates_every_occurrence():
    rng = np.random.default_rng(5)
    text = rng.integers(1, 5, 400)
    grid = rng.integers(1, 6, (60, 3))  # 5 isn't in the text
    low, high = (index := FMIndex(text, 9)).search(grid)
    for phrase, a, b in zip(grid, low, high):
        at = [k for k in range(398) if (text[k:k + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == at


@pytest.mark.parametrize("block", [20_000, 2])
def test_matches_plain_scan(spark, make_docs, block):
    rng = random.Random(7)
    word = lambda: rng.choice(["Ab", "cd", "é1", "x", "the", "Of"])
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([12, 25, 10, 3, 1, 0, 14, 14])]
    items += [(3, items[3][1]), (None, items[1][1]), (9, None), (2, "another text")]
    docs = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(40)]
    docs += ["z, " + items[0][1].replace(" ", "--") + " !z", items[1][1] * 2, "", None, "...", items[6][1], items[6][1]]
    got = find_passages(make_docs(docs), spark.createDataFrame(items, "item_id int, text string"), block_items=block)
    rows = {r.doc.doc_id: r for r in got.collect()}
    want = plain(enumerate(docs), items)
    assert {k: (r.n_words, r.n_hit, r["items"]) for k, r in rows.items()} == want
    for k, text in enumerate(docs):
        if want[k][1]:
            assert len(tokens(rows[k].clean_text)) >= want[k][0] - want[k][1] - 2 * len(rows[k].spans)
            cut = sum(s.end - s.start for s in rows[k].spans)
            assert len(rows[k].clean_text.encode()) == len(text.encode()) - cut
        else:
            assert rows[k].clean_text is None


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_passages(make_docs(["some text"]), none).first().n_hit == 0
    assert find_passages(make_docs([]).limit(0), none).count() == 0


def test_job_reports_whole_tables(spark, small):
    got = contamination_job(spark, small)
    assert got.count() == spark.read.parquet(f"{small}/documents.parquet").count()
    assert got.where("contaminated").count() > 0
