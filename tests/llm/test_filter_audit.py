"""The filter audit equals applying the filters one after another in every order."""

import re
from itertools import permutations

from tests.conftest import data_dir
from tillroll.llm import filter_audit


def brute_force(docs, labels):
    """docs: (doc_id, text, source); labels: doc_id -> (quality, toxic)."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    fails, parts = {}, {}
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text), "E": first[text] < i}.items() if bad}
        parts.setdefault(source or "", []).append(i)
    rows = []
    for part, ids in parts.items():
        lost = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = set(ids)
            for k, f in enumerate(order):
                failing = {i for i in ids if f in fails[i]}
                gone = left & failing
                lost[f] += len(gone)
                steps.append((part, "".join(order), k + 1, len(left - gone), len(gone), len(failing - left), sum(fails[i] == {f} for i in ids),
                              sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
                left -= gone
        rows += [(*s, lost[s[1][s[2] - 1]]) for s in steps]
    return sorted(rows)


def check(spark, docs, labels):
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS n", "'x' AS part", "true AS good")
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, filter_audit.audit_filters(frame.repartition(3), known).collect()))
    assert got == brute_force(docs, labels)


def test_equals_applying_filters_in_every_order(spark):
    # Made-up texts that fail different filters, with copies across sources.
    long = " ".join(f"w{k}" for k in range(250))
    texts = [None, "", "  \t", long, long, long + " #", "a b " * 150, "LOUD " * 250, long.upper(), long + " x", "A" * 500, "|", long]
    docs = [(50 - 3 * k, t, ["s", None, "", "t"][k % 4]) for k, t in enumerate(texts)]
    check(spark, docs, {50: (1, 0), 41: (1, 1), 38: (0, 1), 14: (None, 1), 999: (1, 1)})
    check(spark, [], {})


def test_equals_brute_force_on_a_corpus(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    got = sorted(map(tuple, filter_audit.filter_audit_job(spark, data_dir("sf0.001")).collect()))
    assert got == brute_force(docs, labels)


def test_every_order_passes_one_edge_per_step():
    reach, leave = filter_audit.path_counts(4)
    assert reach[-1] == leave[0] == 24 and all(reach[s] * leave[s] for s in range(16))
    assert sum(reach[s] * leave[s] for s in range(16) if s.bit_count() == 2) == 24
