"""Links between the raw tables: rows whose key is missing or points at nothing.

Later joins drop such rows silently.  The audit counts them per link and
sets them aside, unchanged, in a table of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import publish_table, read_table

# Source table and column, target table and column.
LINKS = [
    ("diner_sales", "product_id", "menu", "product_id"),
    ("customer_orders", "pizza_id", "pizza_menu", "pizza_id"),
    ("customer_orders", "order_id", "runner_orders", "order_id"),
    ("runner_orders", "order_id", "customer_orders", "order_id"),
    ("runner_orders", "runner_id", "runners", "runner_id"),
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("basket_lines", "prod_id", "product_details", "product_id"),
]


def unlinked(source: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Rows of ``source``, repeated ones too, whose ``column`` is null or absent from the target column."""
    keys = target.select(F.col(target_column).alias(column))
    return source.join(keys, column, "left_anti").select(source.columns)


def orphan_key_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null keys and orphans per link; each link's rows go to table ``unlinked_<table>_<column>``."""
    reports = []
    for table, column, target, target_column in LINKS:
        source = read_table(spark, data_dir, table)
        found = unlinked(source, column, read_table(spark, data_dir, target), target_column)
        reports.append(publish_table(found, f"unlinked_{table}_{column}").agg(
            F.lit(f"{table}.{column}").alias("source"), F.lit(f"{target}.{target_column}").alias("target"),
            source.agg(F.count("*")).scalar().alias("total_rows"),
            F.count_if(F.col(column).isNull()).alias("null_rows"),
            F.count(column).alias("orphan_rows"), F.count_distinct(column).alias("orphan_keys"),
        ))
    return reduce(DataFrame.unionByName, reports)


ORPHAN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS source, '{target}.{key}' AS target, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE {column} IS NULL) AS null_rows, COUNT({column}) FILTER (WHERE NOT found) AS orphan_rows,
       COUNT(DISTINCT {column}) FILTER (WHERE NOT found) AS orphan_keys
FROM (SELECT {column}, {column} IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) AS found FROM {table})"""
    for table, column, target, key in LINKS
)
