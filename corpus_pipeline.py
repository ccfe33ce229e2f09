"""From raw documents to training tokens.

Toxic documents go, one document of each group of near-duplicates stays, benchmark passages are cut out,
personal data is replaced, and what is left is encoded. Each stage takes ``(spark, docs, data_dir)`` and returns
the documents that go on, with the same columns; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, personal_data, shingle_join, toxicity
from tillroll.llm.common import read, saved, tokenizer_file


def with_clean_text(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents in struct ``doc`` with ``clean_text`` in place of their text where there is one."""
    text = F.coalesce("clean_text", "doc.text")
    new = {"text": text, "n_chars": F.when(F.col("clean_text").isNull(), F.col("doc.n_chars")).otherwise(F.length("clean_text").cast("long"))
           if "n_chars" in columns else None}
    return found.select(*[new[c].alias(c) if c in new else F.col("doc").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network scores below one half."""
    scored = toxicity.score_toxicity(docs, read(spark, data_dir, "labels"), tuple(docs.columns))
    return scored.where("score < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group connected by a shingle similarity of 0.8 or more; texts without words stay."""
    return shingle_join.group_similar(docs, keep=tuple(docs.columns)).where("first").select("doc.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the words that repeat benchmark items."""
    found = decontamination.find_passages(docs, read(spark, data_dir, "benchmark"), keep=tuple(docs.columns))
    return with_clean_text(found, docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return with_clean_text(personal_data.find_personal_data(docs, tuple(docs.columns)), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, their number, and whether they decode to its text again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = byte_bpe.round_trip(docs, ranks, ("doc_id", "lang", "source", "text"))
    exact = F.col("bytes") == F.coalesce(F.col("doc.text").cast("binary"), F.lit(b""))
    return both.select("doc.doc_id", "doc.lang", "doc.source", "ids", F.size("ids").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each stage's result is stored before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
