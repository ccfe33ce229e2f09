"""Retail figures per day, on a calendar without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.operators.calendar import date_span, every_day, filled
from tillroll.plans.retail import line_revenue
from tillroll.plans.sqlfrag import signed_half_up
from tillroll.sources import read_table


def daily_trend(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per day and segment, with the mean of seven days and the change from a week before.

    Days and segments without sales have rows too. Lines are added up per day and product before they meet the
    catalogue; the windows run over calendar days, not lines.
    """
    day = F.to_date("start_txn_time")
    sold = lines.groupBy(day.alias("sales_date"), "prod_id").agg(F.sum("qty").alias("quantity"), F.sum(line_revenue()).alias("revenue"))
    segments = products.select(F.col("product_id").alias("prod_id"), "segment_name")
    sums = sold.join(segments, "prod_id").groupBy("sales_date", "segment_name").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    calendar = every_day(products.select("segment_name").distinct(), date_span(lines, day), "sales_date")
    by_day = Window.partitionBy("segment_name").orderBy("sales_date")
    week = by_day.rowsBetween(-6, 0)
    earlier = F.lag("revenue", 7).over(by_day)
    mean = F.when(F.count("*").over(week) == 7, ratio(F.sum("revenue").over(week), F.lit(7), 2))
    return filled(calendar, sums, ["sales_date", "segment_name"]).select(
        "sales_date", "segment_name", "quantity", "revenue", mean.cast("decimal(20,2)").alias("avg_revenue_7d"),
        ratio(F.col("revenue") - earlier, earlier, 1, 100).cast("decimal(20,1)").alias("change_pct"))


DAILY_TREND_SQL = f"""
WITH c AS (SELECT CAST(unnest(generate_series(CAST(MIN(start_txn_time) AS DATE), CAST(MAX(start_txn_time) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d
           FROM basket_lines),
s AS (SELECT DISTINCT segment_name FROM product_details),
v AS (SELECT CAST(start_txn_time AS DATE) AS d, segment_name, SUM(qty) AS q, SUM(qty * basket_lines.price) AS r
      FROM basket_lines JOIN product_details ON prod_id = product_id GROUP BY 1, 2),
f AS (SELECT c.d, s.segment_name, CAST(COALESCE(q, 0) AS BIGINT) AS q, CAST(COALESCE(r, 0) AS BIGINT) AS r
      FROM c CROSS JOIN s LEFT JOIN v ON v.d = c.d AND v.segment_name = s.segment_name),
w AS (SELECT a.d, a.segment_name, COUNT(*) AS days, SUM(b.r) AS total, SUM(CASE WHEN b.d = a.d - 7 THEN b.r END) AS ago
      FROM f a JOIN f b ON a.segment_name = b.segment_name AND b.d BETWEEN a.d - 7 AND a.d GROUP BY 1, 2)
SELECT f.d AS sales_date, f.segment_name, f.q AS quantity, f.r AS revenue,
       CAST(CASE WHEN days >= 7 THEN {signed_half_up("(total - COALESCE(ago, 0))", "7", 2)} END AS DECIMAL(20,2)) AS avg_revenue_7d,
       CAST({signed_half_up("(f.r - ago)", "ago", 1, 100)} AS DECIMAL(20,1)) AS change_pct
FROM f JOIN w USING (d, segment_name)
"""


def daily_trend_job(spark, data_dir):
    return daily_trend(read_table(spark, data_dir, "basket_lines"), read_table(spark, data_dir, "product_details"))
