"""Basket lines archived by month as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.archive import append_batch, read_archive
from tillroll.sources.read import read_stream
from tillroll.sources.schemas import SCHEMAS
from tillroll.streaming.state import run_available, stream_home


def archive_lines(lines: DataFrame, batch_id: str, archive: str) -> bool:
    """Add one delivery of basket lines, late ones to their own months; a repeated delivery adds nothing."""
    return append_batch(lines, F.to_date("start_txn_time"), batch_id, archive)


def monthly_totals(spark: SparkSession, archive: str) -> DataFrame:
    """What the archive holds per month."""
    lines = read_archive(spark, archive, SCHEMAS["basket_lines"])
    return lines.groupBy(F.col("archive_month").alias("month_start")).agg(
        F.count("*").alias("lines"), F.count_distinct("txn_id").alias("transactions"),
        F.sum("qty").cast("bigint").alias("quantity"), F.sum(F.col("qty").cast("bigint") * F.col("price")).alias("revenue"))


MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', start_txn_time) AS DATE) AS month_start, COUNT(*) AS lines, COUNT(DISTINCT txn_id) AS transactions,
       CAST(SUM(qty) AS BIGINT) AS quantity, CAST(SUM(qty * price) AS BIGINT) AS revenue
FROM basket_lines GROUP BY 1
"""


def run(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Archive every file that has arrived and return the totals per month. A micro-batch is one delivery."""
    home = stream_home(spark, "basket_archive", source_dir, root)
    archive = f"{home}/archive"
    query = (
        read_stream(spark, source_dir, "basket_lines", max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: archive_lines(batch, str(batch_id), archive) and None)
        .option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start()
    )
    run_available(query)
    return monthly_totals(spark, archive)


def archive_stream_job(spark, data_dir):
    return run(spark, data_dir)
