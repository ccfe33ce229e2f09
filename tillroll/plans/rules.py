"""What customers tend to add to a basket."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.operators.frequent_sets import frequent_sets
from tillroll.sources import read_table


def purchase_rules(lines: DataFrame, products: DataFrame, min_support: str = "0.01", min_confidence: str = "0.3") -> DataFrame:
    """Rules "baskets with these products also hold that one", with support, confidence and lift.

    ``min_support`` is a share of all transactions, ``min_confidence`` one of those that hold the set; both are
    compared exactly. Products below the support can't be in any rule. The others are few (at most
    the mean basket size divided by the support), so they are numbered and baskets become short int arrays.
    """
    every = lines.agg(F.count_distinct("txn_id")).first()[0]
    least = max(1, ceil(Decimal(min_support) * every))
    known = products.select(F.col("product_id").alias("prod_id")).distinct()
    bought = lines.filter(F.col("qty") >= 1).select("txn_id", "prod_id").join(known, "prod_id", "left_semi")
    counts = bought.distinct().groupBy("prod_id").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    names = sorted(r.prod_id for r in counts.collect())
    ids = F.lit(names) if names else F.array().cast("array<string>")
    number = F.array_position(ids, F.col("prod_id")).cast("int") - 1
    baskets = bought.filter(number >= 0).groupBy("txn_id").agg(F.collect_set(number).alias("items"))
    sets = frequent_sets(baskets, len(names), least)

    one = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("_then"), F.col("n").alias("_with_then"))
    split = sets.filter(F.size("items") > 1).select("items", "n", F.explode("items").alias("_then"))
    split = split.select(F.array_remove("items", F.col("_then")).alias("items"), "_then", F.col("n").alias("transactions"))
    rules = split.join(sets.withColumnRenamed("n", "_with_if"), "items").join(one, "_then")
    rules = rules.filter(F.col("transactions") >= F.lit(Decimal(min_confidence)) * F.col("_with_if"))
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    independent = wide("_with_if") * wide("_with_then")
    lift = F.call_function("div", 2 * 10_000 * wide("transactions") * F.lit(every).cast("decimal(15,0)") + independent, 2 * independent)
    name = lambda code: F.element_at(ids, code + 1)
    return rules.select(
        F.array_join(F.transform("items", name), ",").alias("if_products"), name(F.col("_then")).alias("then_product"), "transactions",
        ratio(F.col("transactions"), F.lit(every), 4).cast("decimal(6,4)").alias("support"),
        ratio(F.col("transactions"), F.col("_with_if"), 4).cast("decimal(6,4)").alias("confidence"),
        (lift.cast("decimal(20,0)") / 10_000).cast("decimal(20,4)").alias("lift"))


def purchase_rules_job(spark, data_dir):
    return purchase_rules(read_table(spark, data_dir, "basket_lines"), read_table(spark, data_dir, "product_details"))
