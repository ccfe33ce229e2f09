"""Collocations equal a count of all phrases in memory."""

import re
from collections import Counter, defaultdict

import pyarrow as pa

from tillroll.llm import collocations


def brute_force(docs, least=10, percent=50, top=2000):
    """docs: (text, lang)."""
    count = defaultdict(Counter)
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                count[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    rows = []
    for lang, found in count.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        n, ranked = sum(a for p, a in found.items() if len(p) == 1), []
        for p, a in frequent.items():
            if any(100 * b >= percent * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:-1], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(rows)


def test_equals_brute_force_on_made_up_texts(spark, make_docs):
    texts = ["New York, new york\tNEW YORK: in new york city! " * 5, "a a a a a a a a a a a a a", "x.y;z\nx y\x0bx y\rx y " * 9, None, "", " ", "\t.\t,",
             "éa éa É b é\x00c " * 12, "of the | of the | of the cat # of the dog " * 7, "one"]
    docs = make_docs([(k % 7, t) for k, t in enumerate(texts * 2)]).selectExpr("*", "1 AS n", "'w' AS phrase").replace({"en": None}, subset="lang")
    got = sorted(map(tuple, collocations.collocations(docs.repartition(4), least=5, top=15).collect()))
    assert got == brute_force([(t, None) for t in texts * 2], least=5, top=15)
    assert collocations.collocations(make_docs([])).collect() == []


def test_equals_brute_force_on_a_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    got = sorted(map(tuple, collocations.collocation_job(spark, small).collect()))
    assert got == brute_force([(r.text, r.lang) for r in docs.collect()]) and len(got) > 100


def test_crowded_words_and_pairs_are_dealt_out(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    plain = collocations.count_phrases(docs, 10, share=1.0)
    dealt = collocations.count_phrases(docs, 10, share=1e-3)
    assert collocations.very_frequent(docs, 2000, 1e-3)["en"][1]
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, dealt.collect()), key=str)


def test_long_vocabularies_pack_in_two_steps():
    words = [f"w{k}" for k in range(2_100_000)]
    names, ids, n = collocations.windows(pa.array([" ".join(words), "w5 w6"]))
    assert len(n) == len(words) + 2 and ids.shape == (3, len(n))
    at = int((ids[0] == names.index("w5").as_py() + 1).argmax())
    assert [names[int(k) - 1].as_py() for k in ids[:, at] if k] in (["w5", "w6"], ["w5", "w6", "w7"])
