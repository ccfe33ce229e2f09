"""Customers' visit streaks, corrected as late purchases arrive.

Every micro-batch appends its purchases per customer and date to a log, tagged with the batch id; a replayed batch
appends the same rows again, and each id counts once. A refresh recomputes the customers of new batches from
their whole log, so a late row can lengthen a streak or join two, and leaves all others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.activity import visit_streaks
from tillroll.sources import publish_table
from tillroll.sources.read import read_stream
from tillroll.streaming.state import previous_table, run_available, stream_home

TABLE = "loyalty_visit_streaks"


def append_visits(sales: DataFrame, batch_id: int, log_path: str) -> None:
    visits = sales.groupBy("customer_id", "order_date").agg(F.count("*").alias("purchases"))
    visits.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(log_path)


def refresh(previous: DataFrame | None, log: DataFrame, max_gap: int) -> DataFrame:
    """The streak table with the customers of later batches worked out anew; ``batch_id`` is the last one merged."""
    merged = previous.agg(F.max("batch_id")).first()[0] if previous is not None else None
    newest = log.agg(F.max("batch_id")).scalar()
    if merged is not None:
        touched = log.filter(F.col("batch_id") > merged).select("customer_id").distinct()
        log = log.join(touched, "customer_id", "left_semi")
    once = log.dropDuplicates(["customer_id", "order_date", "batch_id"])
    visits = once.groupBy("customer_id", "order_date").agg(F.sum("purchases").alias("purchases"))
    streaks = visit_streaks(visits, max_gap)
    if merged is not None:
        streaks = previous.drop("batch_id").join(touched, "customer_id", "left_anti").unionByName(streaks)
    return streaks.withColumn("batch_id", newest)


def run(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None, max_gap: int = 14) -> DataFrame:
    """Take in every purchase file that has arrived, then publish and return the streaks."""
    home = stream_home(spark, f"{TABLE}-{max_gap}", source_dir, root)
    log_path = f"{home}/visits"
    query = (
        read_stream(spark, source_dir, "diner_sales", max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: append_visits(batch, batch_id, log_path))
        .option("checkpointLocation", f"{home}/checkpoint").trigger(availableNow=True).start()
    )
    run_available(query)
    return publish_table(refresh(previous_table(spark, TABLE, home), spark.read.parquet(log_path), max_gap), TABLE, root=home).drop("batch_id")


def visit_streaks_stream_job(spark, data_dir):
    return run(spark, data_dir)
