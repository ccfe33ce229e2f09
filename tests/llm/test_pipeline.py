"""The whole pipeline on the smallest tables, and its stages on odd rows."""

import corpus_pipeline
from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, small)
        docs = corpus_pipeline.saved(docs)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] == counts[3] == counts[4] > 0
    assert docs.where("text rlike '@mail[0-9]'").count() == 0
    assert docs.where("n_chars <> length(text)").count() == 0


def test_run_encodes_what_is_left(spark, small):
    out = run(spark, small)
    assert out.count() > 0 and out.where("not round_trip or size(ids) <> n_tokens").count() == 0


def test_odd_rows(spark, make_docs, small):
    docs = make_docs([None, "", (None, "a b c"), (None, None), (7, "a b c"), (7, "a b c"), "x" * 50_000])
    docs = docs.selectExpr("*", "1 as score", "2 as first", "'x' as clean_text", "3 as row")
    for name, stage in STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, small))
    assert docs.count() >= 5
