"""Personal data in made-up texts: the strict patterns as written, and what the trees add."""

import random
import re

import numpy as np

from tests.conftest import data_dir
from tillroll.llm.personal_data import KINDS, all_spans, boost, features, find_personal_data, personal_data_job, learn, loose_form, plain_spans, proposals, redact

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind, value):
    d = [int(c) for c in value if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in value.split("."))
    if kind == 2:
        total = sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(d)))
        return 16 <= len(d) <= 19 and total % 10 == 0
    return kind == 0 or 8 <= len(d) <= 15


def as_written(text):
    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]


def test_plain_spans_match_the_patterns_as_written():
    rng = random.Random(1)
    parts = ["a.b", "@", "x-1", ".", "com", " ", "+1", "(456)", "555-2186", "4111 1111 1111 1111", "10.0.0.1", "256.1.1.1",
             "999", "-", "é", "4111111111111111", "\n", "_", "1.2", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert plain_spans(text) == as_written(text), text


def test_long_runs_take_linear_time():
    assert plain_spans("a" * 300_000 + "1" * 300_000) == []


def test_trees_add_numbers_that_look_alike_in_context(spark):
    rng = random.Random(2)
    phone = lambda lead: f"{lead}{rng.randint(200, 999)} 555 {rng.randint(1000, 9999)}"
    texts = [f"word call {phone('+1 ')} now" for _ in range(600)] + [f"id {rng.randint(10, 99)}-{rng.randint(1000, 9999)} x" for _ in range(600)]
    rng.shuffle(texts)
    rows, right = [], []
    for t in texts:
        for s in proposals(t):
            rows.append(features(t, s)), right.append(any(k == s[0] and a < s[2] and s[1] < b for k, a, b in plain_spans(t)))
    trees = boost(np.array(rows, float), np.array(right, float))
    new, other = all_spans(["please call 456 555 2186 now", "id 45-6789 x"], trees)
    assert [(KINDS[k], a, b, plain) for k, a, b, plain in new] == [("phone", 12, 24, False)]
    assert other == []


def test_numbers_without_country_code_are_found_where_most_are_written_so(make_docs):
    # Made-up numbers and orders.
    rng = random.Random(4)
    phone = lambda: f"{rng.randint(200, 999)} 555 {rng.randint(1000, 9999)}"
    texts = [f"please call +1 {phone()} now" for _ in range(200)] + [f"please call {phone()} now" for _ in range(600)]
    texts += [f"order {rng.randint(10, 99)}-{rng.randint(1000, 9999)} came" for _ in range(300)]
    rows = {r.doc.doc_id: r.clean_text for r in find_personal_data(make_docs(texts)).collect()}
    assert all(rows[k] == "please call <phone> now" for k in range(800))
    assert all(rows[k] is None for k in range(800, 1100))


def test_rewritten_values_are_found_and_dates_and_numbers_stay(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    trees = learn(docs.where("doc_id % 2 = 0"))
    clean = lambda text: redact(text, all_spans([text], trees)[0])
    # Made-up sentences.
    for text in ("Released 12.05.2021, see page 3.", "order 4021-3312 came", "The years 1998 2001 2005 were wet", "a population of 12 500 000"):
        assert clean(text) == text
    assert clean("write to jane (at) example.org") == "write to <email>"
    found = []
    for text in (r.text or "" for r in docs.where("doc_id % 2 = 1").collect()):
        for kind, a, b in plain_spans(text):
            value, before = loose_form(kind, text[a:b], a), text[max(0, a - 90):a]
            spans = all_spans([before + value + text[b:b + 90]], trees)[0]
            found.append(any(k == kind and s < len(before) + len(value) and len(before) < e for k, s, e, _ in spans))
    assert len(found) > 200 and np.mean(found) > 0.9


def test_spaced_addresses_are_proposed_without_any_digit():
    # A made-up address.
    assert proposals("write to jane @ example.org") == [(0, 9, 27)]


def test_redaction_and_odd_rows(make_docs):
    texts = ["mail ab.1@c.example or +1 (456) 555-2186!", None, "", "nothing", "é 10.0.0.1", "é 10.0.0.1"]
    rows = {r.doc.doc_id: r for r in find_personal_data(make_docs(texts)).collect()}
    assert rows[0].clean_text == "mail <email> or <phone>!"
    assert [rows[k].clean_text for k in range(1, 6)] == [None, None, None, "é <ip>", "é <ip>"]
    assert find_personal_data(make_docs(["x"]).limit(0)).count() == 0


def test_job_counts_like_the_patterns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    want = {r.doc_id: tuple(sum(k == i for k, *_ in as_written(r.text)) for i in range(4)) for r in docs}
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data_job(spark, small).collect()}
    assert got == want and any(map(any, want.values()))
