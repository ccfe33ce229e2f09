"""Token files hold what the tokenizer library gives, in document order."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_files
from tillroll.llm.common import scratch_dir, tokenizer_file

# Made-up texts with odd spacing, special strings and rare characters.
TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b", "a   b  ", "a\n b", "a \n b", "a\t \nb", "\nx y", "x\n\n y", "don't we'll  'tis", "it's 12 345,6!",
         "say <|endoftext|> now", "<|endoftext|>", "naïve café 東京 42", "a  b", "a   b", "x\x0b y \x0bz", "՘ ࢏1 ꟎b", "word " * 50 + "end"]


@pytest.fixture(scope="module")
def content():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(content):
    made = Tokenizer.from_str(content.decode())
    return lambda text: made.encode(text or "", add_special_tokens=False).ids


def test_encodes_like_the_library(content, library):
    ids, sizes = token_files.Encoder(content).encode(pa.array(TEXTS))
    ends = np.cumsum(sizes)
    assert [ids[e - s:e].tolist() for e, s in zip(ends, sizes)] == [library(t) for t in TEXTS]


def test_places_of_every_length_survive():
    ids = np.concatenate([np.arange(70_000), np.repeat([69_999, 5], [3, 2])]).astype(np.uint32)
    vocabulary, control, data = token_files.pack(ids)
    assert vocabulary[:2].tolist() == [69_999, 5]
    assert len(data) == 256 + 3 + 2 + 2 * (65_536 - 256) + 3 * (70_000 - 65_536)
    assert np.array_equal(token_files.unpack(vocabulary, control, data, len(ids)), ids)


def stored(spark, docs, content, **options):
    path = scratch_dir(spark)
    token_files.write_tokens(docs, content, path, **options)
    return [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist())
            for r in token_files.read_tokens(spark, path).collect()]


def test_files_hold_documents_in_order(spark, make_docs, content, library):
    texts = [None, "long text, " * 3000, *TEXTS]
    docs = make_docs([(97 * k % 41 - 5, t) for k, t in enumerate(texts)]).withColumnRenamed("lang", "ids")
    want, at = [], 0
    for k, text in sorted((97 * k % 41 - 5, t) for k, t in enumerate(texts)):
        ids = [*library(text), 2]
        want.append((k, at, len(ids), ids))
        at += len(ids)
    assert sorted(stored(spark, docs.repartition(5), content, end_id=2, block_tokens=64)) == want


def test_repeated_missing_and_no_documents(spark, make_docs, content, library):
    rows = stored(spark, make_docs([(3, "b"), (3, "b"), (3, "a"), (None, "c")]), content)
    rows.sort(key=lambda r: r[1])
    assert [r[0] for r in rows] == [None, 3, 3, 3]
    assert [r[1] for r in rows] == [0, *itertools.accumulate(r[2] for r in rows[:-1])]
    assert sorted(r[3] for r in rows) == sorted(map(library, "abbc"))
    assert stored(spark, make_docs([]), content) == []
