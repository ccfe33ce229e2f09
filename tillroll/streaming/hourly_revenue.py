"""Hourly retail totals kept up to date as basket lines arrive.

Every micro-batch appends its own sums per (hour, transaction) to an update
log, tagged with the batch id.  Publishing adds the log up.  A line counts
whenever it arrives: nothing is kept in streaming state and nothing expires.
A replayed batch appends the same rows under the same id, and each id counts
once per transaction, so the totals are exactly-once.

All lines of a transaction share its time, so the number of transactions per
hour is the number of (hour, transaction) pairs in the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import publish_table
from tillroll.sources.read import read_stream
from tillroll.streaming.state import run_available, stream_home

TABLE = "retail_hourly_revenue"


def hour_of(ts: Column) -> Column:
    """``ts`` truncated to the hour, as ``timestamp_ntz`` (no zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def per_transaction_hour(lines: DataFrame) -> DataFrame:
    """Sums of one batch of lines per (hour, transaction)."""
    return lines.groupBy(hour_of(F.col("start_txn_time")).alias("hour_start"), "txn_id").agg(
        F.count("*").alias("lines"),
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(F.col("qty").cast("bigint") * F.col("price")).alias("revenue"),
    )


def resolve(log: DataFrame) -> DataFrame:
    """Hourly totals from the update log."""
    batches = log.dropDuplicates(["hour_start", "txn_id", "batch_id"])
    transactions = batches.groupBy("hour_start", "txn_id").agg(*[F.sum(c).alias(c) for c in ("lines", "quantity", "revenue")])
    return transactions.groupBy("hour_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("*").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def hourly_totals(lines: DataFrame) -> DataFrame:
    """The same totals computed on a whole batch table at once."""
    return lines.groupBy(hour_of(F.col("start_txn_time")).alias("hour_start")).agg(
        F.count("*").alias("lines"),
        F.count_distinct("txn_id").alias("transactions"),
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(F.col("qty").cast("bigint") * F.col("price")).alias("revenue"),
    )


HOURLY_TOTALS_SQL = """
SELECT date_trunc('hour', start_txn_time) AS hour_start, COUNT(*) AS lines, COUNT(DISTINCT txn_id) AS transactions,
       CAST(SUM(qty) AS BIGINT) AS quantity, CAST(SUM(qty * price) AS BIGINT) AS revenue
FROM basket_lines GROUP BY 1
"""


def append_sums(lines: DataFrame, batch_id: int, log_path: str) -> None:
    per_transaction_hour(lines).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_path)


def start(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None, trigger=None,
):
    """Start the streaming query; returns ``(query, log_path)``."""
    home = stream_home(spark, "retail_hourly_revenue", source_dir, root)
    log_path = f"{home}/updates"
    writer = (
        read_stream(spark, source_dir, "basket_lines", max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: append_sums(batch, batch_id, log_path))
        .option("checkpointLocation", f"{home}/checkpoint")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(), log_path


def run(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None,
) -> DataFrame:
    """Process every file that has arrived, then publish and return the hourly totals."""
    query, log_path = start(spark, source_dir, max_files_per_trigger, root)
    run_available(query)
    home = stream_home(spark, "retail_hourly_revenue", source_dir, root)
    return publish_table(resolve(spark.read.parquet(log_path)), TABLE, root=home)


def hourly_revenue_stream_job(spark, data_dir):
    return run(spark, data_dir)
