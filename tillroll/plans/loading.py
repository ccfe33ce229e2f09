"""Load raw tables into typed tables.

Each table is read with its declared schema (the job fails on a missing
column or a changed type), written unchanged -- repeated rows, nulls and
unknown ids included -- and published as ``tillroll.<name>``.  The result
reports the rows written per table, counted from the written copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import publish_table, read_table


def load_tables(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    counts = []
    for name in names:
        written = publish_table(read_table(spark, data_dir, name), name)
        counts.append(written.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def load_summary_sql(names: list[str]) -> str:
    """Plain SQL giving the rows a load of ``names`` must report."""
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, COUNT(*) AS rows FROM {n}" for n in names
    )


LOYALTY_LOAD_SQL = load_summary_sql(["diner_sales", "menu", "members"])
SUBSCRIPTION_LOAD_SQL = load_summary_sql(["plans", "subscriptions"])
RETAIL_LOAD_SQL = load_summary_sql(["product_details", "basket_lines"])
