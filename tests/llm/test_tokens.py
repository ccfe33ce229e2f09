"""Encoding, decoding and counting against the public libraries."""

import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm import byte_bpe, token_counts
from tillroll.llm.common import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts():
    rng = random.Random(3)
    letters = "aàbcdehilnorstu éß \n\t 0123.,'!?-日本語🙂<|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    return texts + [None, "", " ", "\n\n  x", "a" * 3000, "abcdefgh" * 500, "=" * 130, " " * 200 + "end", "word " * 500,
                    "I'll they've it's 'tis", "x<|endoftext|>y", "<|endoftext|>", "same", "same",
                    # Letters and digits newer than the libraries, and a text longer than a block of pre-tokens.
                    "a\u0558b !\u0558 \u088f\u088f1 x\ua7ce\ua7ce, Ж\u0558", "word, it's " * 25_000]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})


def test_ids_equal_the_librarys_and_decode_back(make_docs, ranks, library):
    texts = odd_texts()
    rows = byte_bpe.decode(byte_bpe.encode(make_docs(texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc.doc_id] or ""
        assert r.ids == library.encode_ordinary(text), text[:50]
        assert bytes(r.bytes) == text.encode()


def test_counts_equal_the_librarys(make_docs):
    texts = odd_texts()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = token_counts.count_tokens(make_docs(texts), tokenizer_file("byte_bpe_50k.json"), frequent=64)
    for r in got.collect():
        text = texts[r.doc.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(own.encode(text, add_special_tokens=False))), text[:50]


def test_empty_table(make_docs, ranks):
    none = make_docs(["x"]).limit(0)
    assert byte_bpe.encode(none, ranks).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_jobs_cover_all_documents(spark, small, library):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = byte_bpe.round_trip_job(spark, small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = library.encode_ordinary(docs[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()
    counts = {r.doc_id: r.n_tokens for r in token_counts.token_count_job(spark, small).collect()}
    assert counts == {r.doc_id: r.n_tokens for r in rows}
