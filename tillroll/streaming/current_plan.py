"""Each customer's current plan, merged from subscription events as they arrive.

Events may arrive in any order and more than once.  Each micro-batch appends
its distinct events to a log, partitioned by batch; no streaming state is kept.
A refresh finds the customers with events in batches that the published table
``subscription_current_plan`` hasn't merged yet, recomputes them from all their
distinct events and leaves the other customers' rows as they are.  Replaying a
batch repeats events that are already there, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import publish_table
from tillroll.sources.read import read_stream
from tillroll.streaming.state import previous_table, run_available, stream_home

TABLE = "subscription_current_plan"

EVENT = ["customer_id", "plan_id", "start_date"]


def per_customer(events: DataFrame) -> DataFrame:
    """Latest plan, number of distinct events and last batch of every customer."""
    return (
        events.groupBy(*EVENT).agg(F.max("batch_id").alias("batch_id"))
        .groupBy("customer_id")
        .agg(F.count("*").alias("changes"), F.max(F.struct("start_date", "plan_id")).alias("_latest"), F.max("batch_id").alias("batch_id"))
        .select("customer_id", "_latest.plan_id", "_latest.start_date", "changes", "batch_id")
    )


def upsert(previous: DataFrame | None, log: DataFrame) -> DataFrame:
    """The previous table with the customers of later batches recomputed from the whole log."""
    last = previous.agg(F.max("batch_id")).first()[0] if previous is not None else None
    if last is None:
        return per_customer(log)
    touched = log.filter(F.col("batch_id") > F.lit(last)).select("customer_id").distinct()
    changed = per_customer(log.join(touched, "customer_id", "left_semi"))
    return previous.join(touched, "customer_id", "left_anti").unionByName(changed)


CURRENT_PLAN_SQL = """
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn,
                  COUNT(*) OVER (PARTITION BY customer_id) AS changes FROM d)
SELECT customer_id, plan_id, start_date, changes FROM r WHERE rn = 1
"""


def start(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None, trigger=None):
    """Start the streaming query; returns ``(query, log_path)``."""
    home = stream_home(spark, "subscription_current_plan", source_dir, root)
    log_path = f"{home}/updates"

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select(*EVENT).distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(log_path)

    events = read_stream(spark, source_dir, "subscriptions", max_files_per_trigger)
    writer = (
        events.writeStream.foreachBatch(append_updates)
        .option("checkpointLocation", f"{home}/checkpoint")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(), log_path


def run(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Merge every event file that has arrived, then publish and return the current-plan table."""
    query, log_path = start(spark, source_dir, max_files_per_trigger, root)
    run_available(query)
    home = stream_home(spark, "subscription_current_plan", source_dir, root)
    merged = upsert(previous_table(spark, TABLE, home), spark.read.parquet(log_path))
    return publish_table(merged, TABLE, root=home).drop("batch_id")


def current_plan_upsert_job(spark, data_dir):
    return run(spark, data_dir)
