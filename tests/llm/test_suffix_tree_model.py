"""The language model against plain counts, as a probability distribution, and on held-out text."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import common, suffix_tree_model
from tillroll.llm.suffix_tree_model import END, language_model_job, order_of, score_texts, word_keys


def tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [END]


def test_base_score_and_counts(spark, make_docs):
    train = ["The cat sat", "the cat\tate  É", None, "", "the dog ran", "the dog ran"]
    docs = train + ["cat unseen THE", "x " * 3000]
    seen = Counter(t for d in train for t in tokens(d))
    n, v = sum(seen.values()), len(seen)
    for share in (5e-7, 0.2):  # most words frequent; most words joined
        for r in score_texts(make_docs(docs), make_docs(train), share=share).collect():
            own = tokens(docs[r.doc.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in seen for t in own), n)
            assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in own))


@pytest.mark.parametrize("share", [5e-7, 0.2])
def test_next_word_probabilities_add_up_to_one(make_docs, share):
    train = ["a b c d", "a b c e", "b a d", "a b c d", "e e b c d"] * 40
    contexts, words = ["", "a", "a b", "a b c", "e b c", "d d"], list("abcde")
    model = Model(train, 3)
    assert len(model.kept) > 5 and any(len(c) == 3 for c in model.kept)
    texts = contexts + [f"{c} {w}" for c in contexts for w in words]
    score = {texts[r.doc.doc_id]: r.score for r in score_texts(make_docs(texts), make_docs(train), 3, share).collect()}
    for context in contexts:
        # P(next = w) from texts that end after w, without the end's own probability.
        start = score[context] - model.log(tokens(context)[:-1], END)
        end = 10 ** (score[context] - start)
        rest = sum(10 ** (score[f"{context} {w}"] - model.log(tokens(f"{context} {w}")[:-1], END) - start) for w in words)
        unseen = 1 / (model.tokens + model.distinct + 1)
        assert 1 - 2 * unseen <= end + rest <= 1 + 1e-9


class Model:
    """The tree in plain dictionaries: every n-gram that occurs twice counts, however large the corpus."""

    def __init__(self, texts, depth):
        self.depth, self.counts = depth, Counter()
        for words in map(tokens, texts):
            self.counts.update(tuple(words[k:k + n]) for n in range(1, depth + 2) for k in range(len(words) - n + 1))
        self.tokens = sum(n for g, n in self.counts.items() if len(g) == 1)
        self.distinct = sum(len(g) == 1 for g in self.counts)
        self.kept = {}
        following = {}
        for gram, n in self.counts.items():
            if len(gram) > 1 and n > 1:
                following.setdefault(gram[:-1], {})[gram[-1]] = n
        for context in sorted(following, key=len):
            total, next_ = self.counts[context], following[context]
            rest = 1 - sum(n - 0.75 for n in next_.values()) / total
            parent = {w: self.log(context[1:], w) for w in next_}
            own = {w: math.log10((n - 0.75) / total + rest * 10 ** parent[w]) for w, n in next_.items()}
            gain = sum(n * (own[w] - parent[w]) for w, n in next_.items()) + (total - sum(next_.values())) * math.log10(rest)
            if gain > 0.5 * len(next_) * math.log10(self.tokens):
                self.kept[context] = own, math.log10(rest)

    def log(self, before, word):
        before = tuple(before)[-self.depth:] if before else ()
        if not before:
            return math.log10((self.counts[(word,)] + 1) / (self.tokens + self.distinct + 1))
        own, rest = self.kept.get(before, ({}, 0))
        return own[word] if word in own else rest + self.log(before[1:], word)

    def score(self, text):
        words = tokens(text)
        return sum(self.log(words[:k], w) for k, w in enumerate(words))


def test_rare_contexts_count_in_a_large_corpus(make_docs):
    rng = random.Random(3)
    # Made-up words. With 400,000 tokens of filler a share of 1e-4 is 40 occurrences; these phrases have three.
    phrases = [f"p{k} q{k % 7} r{k} s{k}" for k in range(60)]
    train = phrases * 3 + [" ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(2000)) for _ in range(200)]
    model, docs = Model(train, 2), phrases + train[-3:] + ["q1 r1 new p2 q2 r3"]
    for r in score_texts(make_docs(docs), make_docs(train), share=1e-4).collect():
        assert r.score == pytest.approx(model.score(docs[r.doc.doc_id]))


def test_what_all_workers_got_is_deleted_after_use(spark, make_docs, monkeypatch):
    sent, broadcast = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: sent.append(broadcast(value)) or sent[-1])
    docs = make_docs(["a b c", "a b c"])
    assert score_texts(docs, docs).count() == 2
    assert len(sent) == 3 and not any(os.path.exists(x._path) for x in sent)


def test_the_tree_is_deleted_once_all_texts_are_scored(spark, make_docs, monkeypatch):
    made, new = [], common.scratch_dir
    monkeypatch.setattr(common, "scratch_dir", lambda session: made.append(new(session)) or made[-1])
    docs = make_docs(["a b c", "a b c"])
    scored = score_texts(docs, docs)
    left = [x for x in made if os.path.exists(x.removeprefix("file://"))]
    assert left and not any("key" in spark.read.parquet(x).columns for x in left)
    assert scored.count() == 2


def test_ngrams_travel_many_in_one_row(make_docs, monkeypatch):
    rows, stored = [], suffix_tree_model.stored

    def counted(df):
        table = stored(df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(suffix_tree_model, "stored", counted)
    docs = make_docs([" ".join(f"w{k}" for k in range(3000))] * 2)  # made-up words
    assert score_texts(docs, docs).count() == 2
    assert rows[0] == 3001 and max(rows[1:]) <= 256


def test_words_of_any_length_have_their_own_hash():
    # Made-up words, some with zero bytes at their end.
    words = [c * n + end for c in (b"a", b"\0", b"\xc3\xa9") for n in range(1, 150) for end in (b"", b"b", b"\0")]
    keys, sizes = word_keys([b" \t".join(words)])
    assert len(set(keys.tolist())) == len(set(words)) + 1 and sizes.tolist() == [len(words) + 1]
    keys, sizes = word_keys([b"", b" \x0b\x0cA\r\nb", b"a"])
    assert sizes.tolist() == [1, 3, 2] and keys[1] == keys[4] != keys[2] and keys[0] == keys[3] == keys[5]


@pytest.mark.parametrize("shared", [0, 8])
def test_hashes_that_differ_only_at_their_end_are_sorted(shared):
    keys = np.random.default_rng(1).permutation(5000).astype(np.uint64) // np.uint64(2)
    assert (keys[order_of(keys, shared)] == np.sort(keys)).all()


def test_empty_tables(spark, make_docs):
    none = make_docs(["x"]).limit(0)
    assert score_texts(none, make_docs(["a b"])).count() == 0
    assert score_texts(make_docs(["a b"]), none).first().score == 0


def test_job_beats_word_frequencies_on_held_out_documents(spark, small):
    rows = language_model_job(spark, small).collect()
    assert len(rows) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    assert sum(r.score - r.base_score for r in rows if r.held_out) > 0
