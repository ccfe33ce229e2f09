"""Clean runner records as they arrive.

Each new ``runner_orders`` file is cleaned with the same expressions as the
batch job and appended to a Parquet file sink.  The file sink commits every
micro-batch in its own metadata log together with the checkpoint, so after a
crash the batch is redone and readers only ever see committed files: every
order appears exactly once.  When the same order may land again in another
file, ``dedupe_orders=True`` also drops repeated order ids in the stream
(state keyed by order id, kept for as long as the query runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.delivery import clean_runs
from tillroll.sources.read import read_stream
from tillroll.streaming.state import run_available, stream_home


def start(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None,
    trigger=None, dedupe_orders: bool = False,
):
    """Start the streaming query; returns ``(query, sink_path)``."""
    job = "delivery_runs_stream_unique" if dedupe_orders else "delivery_runs_stream"
    home = stream_home(spark, job, source_dir, root)
    stream = clean_runs(read_stream(spark, source_dir, "runner_orders", max_files_per_trigger))
    if dedupe_orders:
        stream = stream.dropDuplicates(["order_id"])
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{home}/data")
        .option("checkpointLocation", f"{home}/checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(), f"{home}/data"


def run(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, root: str | None = None,
    dedupe_orders: bool = False,
) -> DataFrame:
    """Process every file that has arrived, then return the cleaned table."""
    query, sink = start(spark, source_dir, max_files_per_trigger, root, dedupe_orders=dedupe_orders)
    run_available(query)
    return spark.read.parquet(sink)


def runs_stream_clean_job(spark, data_dir):
    return run(spark, data_dir)
