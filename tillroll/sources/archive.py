"""An archive that takes every batch of rows exactly once.

A batch is written to a folder of its own, split by month, and counts from the moment its commit record is there:
a small file that names the batch and the folder. A job that stops before that leaves a folder that nobody reads, and
a rerun writes a new one. A batch that is delivered again finds its record and adds nothing; should two jobs write the
same batch at once, the earlier record counts. Nothing that has been written is ever changed, so months without new
rows stay untouched.

    <archive>/lines/archive_attempt=<id>/archive_month=<first day>/...
    <archive>/commits/attempt=<id>/...
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.read import is_folder

COMMIT = "batch_id string, committed_at timestamp, attempt string"
PLACE = [T.StructField("archive_attempt", T.StringType()), T.StructField("archive_month", T.DateType())]


def commits(spark: SparkSession, archive: str) -> DataFrame:
    """Each batch that has been added (``batch_id``) and its folder (``attempt``)."""
    if not is_folder(spark, f"{archive}/commits"):
        return spark.createDataFrame([], "batch_id string, attempt string")
    records = spark.read.schema(COMMIT).parquet(f"{archive}/commits")
    return records.groupBy("batch_id").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))


def write_batch(rows: DataFrame, at: Column, archive: str) -> str:
    """Write ``rows`` by the month of ``at``, in a folder that doesn't count yet; returns its id."""
    attempt = uuid.uuid4().hex
    placed = rows.withColumn("archive_month", F.trunc(at, "month"))
    # Adaptive execution splits large months and keeps small ones in one file.
    placed.hint("rebalance", "archive_month").write.partitionBy("archive_month").parquet(f"{archive}/lines/archive_attempt={attempt}")
    return attempt


def commit_batch(spark: SparkSession, batch_id: str, attempt: str, archive: str) -> None:
    record = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.current_timestamp().alias("committed_at"))
    record.write.parquet(f"{archive}/commits/attempt={attempt}")


def append_batch(rows: DataFrame, at: Column, batch_id: str, archive: str) -> bool:
    """Add a batch, unless one with its id is already there. Returns whether it was added.

    ``at`` is the date that decides a row's month. All columns are kept as they are, equal rows too.
    """
    spark = rows.sparkSession
    if not commits(spark, archive).filter(F.col("batch_id") == batch_id).isEmpty():
        return False
    commit_batch(spark, batch_id, write_batch(rows, at, archive), archive)
    return True


def read_archive(spark: SparkSession, archive: str, schema: T.StructType) -> DataFrame:
    """All rows of committed batches, with ``archive_month``; a filter on it reads those months only."""
    if not is_folder(spark, f"{archive}/lines"):
        return spark.createDataFrame([], T.StructType([*schema, PLACE[1]]))
    rows = spark.read.schema(T.StructType([*schema, *PLACE])).parquet(f"{archive}/lines")
    added = commits(spark, archive).select(F.col("attempt").alias("archive_attempt"))
    return rows.join(added, "archive_attempt", "left_semi").drop("archive_attempt")
