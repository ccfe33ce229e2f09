"""How busy the runners are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.intervals import daily_load
from tillroll.plans.delivery import _CLEAN_SQL, clean_runs
from tillroll.sources import read_table


def runner_workload(runs: DataFrame) -> DataFrame:
    """Per runner and day with a pickup: deliveries, most orders carried at once and seconds on the road.

    ``runs`` are cleaned runner records; a run is under way from its pickup for its whole duration, also past
    midnight. Runs without a pickup time or duration don't count.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start = F.timestamp_diff("SECOND", epoch, F.col("pickup_time"))
    spans = runs.filter((F.col("duration") > 0) & F.col("pickup_time").isNotNull()).select(
        "runner_id", start.alias("start"), (start + 60 * F.col("duration").cast("bigint")).alias("end"))
    return daily_load(spans, "runner_id").filter(F.col("started") > 0).select(
        "runner_id", F.date_from_unix_date(F.col("day").cast("int")).alias("work_date"), F.col("started").alias("deliveries"),
        F.col("at_once").alias("most_at_once"), F.col("busy_seconds").cast("bigint").alias("busy_seconds"))


RUNNER_WORKLOAD_SQL = _CLEAN_SQL + """,
r AS (SELECT runner_id, CAST(epoch(pickup_time) AS BIGINT) AS s, CAST(epoch(pickup_time) AS BIGINT) + 60 * CAST(duration AS BIGINT) AS e
      FROM runs WHERE duration > 0 AND pickup_time IS NOT NULL),
d AS (SELECT runner_id, s // 86400 AS day, COUNT(*) AS deliveries FROM r GROUP BY 1, 2),
c AS (SELECT d.runner_id, d.day, greatest(r.s, d.day * 86400) AS s, least(r.e, (d.day + 1) * 86400) AS e
      FROM d JOIN r ON r.runner_id = d.runner_id AND r.s < (d.day + 1) * 86400 AND r.e > d.day * 86400),
m AS (SELECT runner_id, day, MAX(n) AS most_at_once
      FROM (SELECT a.runner_id, a.day, a.s, COUNT(DISTINCT b.rowid) AS n
            FROM c a JOIN (SELECT *, ROW_NUMBER() OVER () AS rowid FROM c) b
              ON a.runner_id = b.runner_id AND a.day = b.day AND b.s <= a.s AND b.e > a.s GROUP BY 1, 2, 3)
      GROUP BY 1, 2),
w AS (SELECT *, MAX(e) OVER (PARTITION BY runner_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM c),
b AS (SELECT runner_id, day, CAST(SUM(greatest(e - greatest(s, COALESCE(covered, s)), 0)) AS BIGINT) AS busy_seconds FROM w GROUP BY 1, 2)
SELECT runner_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS work_date, deliveries, most_at_once, busy_seconds
FROM d JOIN m USING (runner_id, day) JOIN b USING (runner_id, day)
"""


def runner_workload_job(spark, data_dir):
    return runner_workload(clean_runs(read_table(spark, data_dir, "runner_orders")))
