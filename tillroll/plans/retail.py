"""Retail basket analytics: revenue, discounts, shares, penetration, baskets.

Inputs are ``basket_lines`` (one row per product line of a transaction) and
``product_details`` (the catalogue).  Rules used throughout:

* revenue of a line is ``qty * price`` at the price charged on the line,
  before discount;
* discount of a line is ``discount / 100 * qty * price`` (discount is a
  percent), summed exactly as ``sum(discount * qty * price) / 100``;
* identical lines are separate sales and all count.

Plans aggregate the fact table down to one row per product (or transaction)
*before* joining the 30-row catalogue, so the shuffle carries partial
aggregates, not lines, and the join is against a tiny table that Spark's size
estimate broadcasts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.operators import combinations_of_three, share_of_group, top_k, top_ties
from tillroll.operators.combinations import item_sets
from tillroll.plans.sqlfrag import half_up, signed_half_up
from tillroll.sources import publish_table, read_table


def line_revenue() -> Column:
    return F.col("qty").cast("bigint") * F.col("price")


def line_discount_cents() -> Column:
    """100 x the discount amount of a line, an exact integer."""
    return F.col("discount").cast("bigint") * F.col("qty") * F.col("price")


def cents_to_money(total_cents: Column) -> Column:
    return (total_cents.cast("decimal(22,0)") / 100).cast("decimal(20,2)")


def member_status() -> Column:
    return (
        F.when(F.col("member"), F.lit("Member"))
        .when(~F.col("member"), F.lit("Not a Member"))
        .otherwise(F.lit(None).cast("string"))
    )


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "basket_lines"), read_table(spark, data_dir, "product_details")


# --- whole-table totals -----------------------------------------------------


def total_quantity(lines: DataFrame) -> DataFrame:
    """Units sold over every line."""
    return lines.agg(F.sum("qty").cast("bigint").alias("quantity"))


TOTAL_QUANTITY_SQL = "SELECT CAST(SUM(qty) AS BIGINT) AS quantity FROM basket_lines"


def total_revenue(lines: DataFrame) -> DataFrame:
    """Revenue before discount over every line."""
    return lines.agg(F.sum(line_revenue()).alias("revenue"))


TOTAL_REVENUE_SQL = "SELECT CAST(SUM(qty * price) AS BIGINT) AS revenue FROM basket_lines"


def total_discount(lines: DataFrame) -> DataFrame:
    """Exact total discount (two decimal places by construction)."""
    return lines.agg(cents_to_money(F.sum(line_discount_cents())).alias("discount"))


TOTAL_DISCOUNT_SQL = (
    "SELECT CAST(SUM(CAST(discount AS HUGEINT) * qty * price) / 100 AS DECIMAL(20,2)) AS discount "
    "FROM basket_lines"
)


def transaction_count(lines: DataFrame) -> DataFrame:
    """Exact number of distinct transactions."""
    return lines.agg(F.count_distinct("txn_id").alias("transactions"))


TRANSACTION_COUNT_SQL = "SELECT COUNT(DISTINCT txn_id) AS transactions FROM basket_lines"


def avg_basket_size(lines: DataFrame) -> DataFrame:
    """Mean number of distinct products per transaction, rounded half up.

    The distinct count runs as two aggregations with map-side partial
    results, so even a transaction holding a large share of all lines is
    reduced before it is shuffled.
    """
    per_txn = (
        lines.select("txn_id", "prod_id")
        .groupBy("txn_id")
        .agg(F.count_distinct("prod_id").alias("n"))
    )
    return per_txn.agg(ratio(F.sum("n"), F.count("*"), 0).cast("bigint").alias("avg_products"))


AVG_BASKET_SIZE_SQL = f"""
WITH t AS (SELECT txn_id, COUNT(DISTINCT prod_id) AS n FROM basket_lines GROUP BY txn_id)
SELECT CAST({half_up("SUM(n)", "COUNT(*)", 0)} AS BIGINT) AS avg_products FROM t
"""


def avg_discount(lines: DataFrame) -> DataFrame:
    """Mean discount amount per transaction.

    The mean of per-transaction sums equals the grand total over the number
    of transactions, so one aggregate suffices.
    """
    return lines.agg(
        ratio(F.sum(line_discount_cents()), F.count_distinct("txn_id") * 100, 2)
        .cast("decimal(12,2)")
        .alias("avg_discount")
    )


AVG_DISCOUNT_SQL = f"""
WITH t AS (SELECT txn_id, SUM(CAST(discount AS HUGEINT) * qty * price) AS c FROM basket_lines GROUP BY txn_id)
SELECT CAST({half_up("SUM(c)", "COUNT(*) * 100", 2)} AS DECIMAL(12,2)) AS avg_discount FROM t
"""


# --- membership -------------------------------------------------------------


def member_split(lines: DataFrame) -> DataFrame:
    """Percent of transactions having a line of each membership status."""
    pairs = lines.select(member_status().alias("member_status"), "txn_id").distinct()
    by_status = pairs.groupBy("member_status").agg(F.count("*").alias("n"))
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    return by_status.select(
        "member_status", ratio(F.col("n"), total, 1, 100).cast("decimal(5,1)").alias("pct")
    )


_STATUS_SQL = (
    "CASE WHEN member THEN 'Member' WHEN NOT member THEN 'Not a Member' ELSE NULL END"
)

MEMBER_SPLIT_SQL = f"""
WITH p AS (SELECT DISTINCT {_STATUS_SQL} AS member_status, txn_id FROM basket_lines),
     g AS (SELECT member_status, COUNT(*) AS n FROM p GROUP BY member_status),
     t AS (SELECT COUNT(DISTINCT txn_id) AS total FROM basket_lines)
SELECT member_status, CAST({half_up("n", "total", 1, 100)} AS DECIMAL(5,1)) AS pct FROM g, t
"""


def member_avg_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per transaction for members, non-members and unknown status."""
    return (
        lines.groupBy(member_status().alias("member_status"))
        .agg(F.sum(line_revenue()).alias("rev"), F.count_distinct("txn_id").alias("n"))
        .select("member_status", ratio(F.col("rev"), F.col("n"), 2).cast("decimal(14,2)").alias("avg_revenue"))
    )


MEMBER_AVG_REVENUE_SQL = f"""
WITH g AS (SELECT {_STATUS_SQL} AS member_status, SUM(qty * price) AS rev, COUNT(DISTINCT txn_id) AS n
           FROM basket_lines GROUP BY 1)
SELECT member_status, CAST({half_up("rev", "n", 2)} AS DECIMAL(14,2)) AS avg_revenue FROM g
"""


# --- product analyses ---------------------------------------------------------


def sales_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of a known product with its name, segment and category."""
    cat = products.select(
        F.col("product_id").alias("prod_id"), "product_name", "segment_name", "category_name"
    )
    return lines.join(cat, "prod_id", "inner").select(
        "prod_id", "qty", "price", "discount", "member", "txn_id", "start_txn_time",
        "product_name", "segment_name", "category_name",
    )


SALES_DETAILS_SQL = """
SELECT l.prod_id, l.qty, l.price, l.discount, l.member, l.txn_id, l.start_txn_time,
       p.product_name, p.segment_name, p.category_name
FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
"""


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product id: quantity, revenue and discount in hundredths (partial aggregation)."""
    return lines.groupBy("prod_id").agg(
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum(line_discount_cents()).alias("discount_cents"),
    )


def _with_catalogue(totals: DataFrame, products: DataFrame) -> DataFrame:
    cat = products.select(
        F.col("product_id").alias("prod_id"), "product_name", "segment_name", "category_name"
    )
    return totals.join(cat, "prod_id", "inner")


def top_products(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` catalogue products with the highest revenue."""
    ranked = _with_catalogue(product_totals(lines), products)
    return top_k(
        ranked.select(F.col("prod_id").alias("product_id"), "product_name", "revenue"),
        k,
        F.col("revenue").desc(),
        F.col("product_id").asc(),
    )


TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, CAST(SUM(l.qty * l.price) AS BIGINT) AS revenue
FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY revenue DESC, p.product_id LIMIT 3
"""


def _group_totals(lines: DataFrame, products: DataFrame, level: str) -> DataFrame:
    return (
        _with_catalogue(product_totals(lines), products)
        .groupBy(level)
        .agg(
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast("bigint").alias("revenue"),
            cents_to_money(F.sum("discount_cents")).alias("discount"),
        )
    )


def segment_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity, revenue and discount per segment (known products only)."""
    return _group_totals(lines, products, "segment_name")


def category_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity, revenue and discount per category (known products only)."""
    return _group_totals(lines, products, "category_name")


def _group_totals_sql(level: str) -> str:
    return f"""
SELECT p.{level}, CAST(SUM(l.qty) AS BIGINT) AS quantity, CAST(SUM(l.qty * l.price) AS BIGINT) AS revenue,
       CAST(SUM(CAST(l.discount AS HUGEINT) * l.qty * l.price) / 100 AS DECIMAL(20,2)) AS discount
FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
GROUP BY p.{level}
"""


SEGMENT_TOTALS_SQL = _group_totals_sql("segment_name")
CATEGORY_TOTALS_SQL = _group_totals_sql("category_name")


def _named_product_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    return _with_catalogue(product_totals(lines), products)


def segment_top_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Highest-revenue product(s) of each segment; ties all kept."""
    ranked = top_ties(_named_product_revenue(lines, products), ["segment_name"], "revenue")
    return ranked.select("segment_name", "product_name", "revenue")


def category_top_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Highest-revenue product(s) of each category; ties all kept."""
    ranked = top_ties(_named_product_revenue(lines, products), ["category_name"], "revenue")
    return ranked.select("category_name", "product_name", "revenue")


def _top_product_sql(level: str) -> str:
    return f"""
WITH r AS (SELECT p.product_id, p.product_name, p.{level}, SUM(l.qty * l.price) AS revenue
           FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
           GROUP BY p.product_id, p.product_name, p.{level}),
     m AS (SELECT {level}, MAX(revenue) AS best FROM r GROUP BY {level})
SELECT r.{level}, r.product_name, CAST(r.revenue AS BIGINT) AS revenue
FROM r JOIN m ON r.{level} = m.{level} AND r.revenue = m.best
"""


SEGMENT_TOP_PRODUCT_SQL = _top_product_sql("segment_name")
CATEGORY_TOP_PRODUCT_SQL = _top_product_sql("category_name")


def product_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold product's percent of its segment's revenue."""
    named = _named_product_revenue(lines, products)
    return share_of_group(named, ["segment_name"], "revenue", "pct").select(
        "segment_name", "product_name", "revenue", F.col("pct").cast("decimal(5,2)")
    )


PRODUCT_SHARE_SQL = f"""
WITH r AS (SELECT p.product_id, p.product_name, p.segment_name, SUM(l.qty * l.price) AS revenue
           FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
           GROUP BY 1, 2, 3),
     s AS (SELECT segment_name, SUM(revenue) AS total FROM r GROUP BY 1)
SELECT r.segment_name, r.product_name, CAST(r.revenue AS BIGINT) AS revenue,
       CAST({half_up("r.revenue", "s.total", 2, 100)} AS DECIMAL(5,2)) AS pct
FROM r JOIN s USING (segment_name)
"""


def segment_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each segment's percent of its category's revenue."""
    seg = (
        _named_product_revenue(lines, products)
        .groupBy("category_name", "segment_name")
        .agg(F.sum("revenue").cast("bigint").alias("revenue"))
    )
    return share_of_group(seg, ["category_name"], "revenue", "pct").select(
        "category_name", "segment_name", "revenue", F.col("pct").cast("decimal(5,2)")
    )


SEGMENT_SHARE_SQL = f"""
WITH r AS (SELECT p.category_name, p.segment_name, SUM(l.qty * l.price) AS revenue
           FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id GROUP BY 1, 2),
     c AS (SELECT category_name, SUM(revenue) AS total FROM r GROUP BY 1)
SELECT r.category_name, r.segment_name, CAST(r.revenue AS BIGINT) AS revenue,
       CAST({half_up("r.revenue", "c.total", 2, 100)} AS DECIMAL(5,2)) AS pct
FROM r JOIN c USING (category_name)
"""


def category_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's percent of all revenue, unknown products in the total."""
    totals = product_totals(lines)
    grand = totals.agg(F.sum("revenue")).scalar()
    cat = (
        _with_catalogue(totals, products)
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return cat.select(
        "category_name", ratio(F.col("revenue"), grand, 2, 100).cast("decimal(5,2)").alias("pct")
    )


CATEGORY_SHARE_SQL = f"""
WITH r AS (SELECT p.category_name, SUM(l.qty * l.price) AS revenue
           FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id GROUP BY 1),
     t AS (SELECT SUM(qty * price) AS total FROM basket_lines)
SELECT r.category_name, CAST({half_up("r.revenue", "t.total", 2, 100)} AS DECIMAL(5,2)) AS pct FROM r, t
"""


def _bought_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (product, transaction) pairs with at least one unit bought.

    The de-duplication aggregates map-side before shuffling, so repeated
    copies of a line, or one transaction holding a large share of all
    lines, collapse before they reach the network.
    """
    return lines.filter(F.col("qty") >= 1).select("prod_id", "txn_id").distinct()


def penetration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fraction of all transactions that bought at least one unit of each product."""
    holders = _bought_pairs(lines).groupBy("prod_id").agg(F.count("*").alias("n"))
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    cat = products.select(F.col("product_id").alias("prod_id"), "product_name")
    return holders.join(cat, "prod_id", "inner").select(
        F.col("prod_id").alias("product_id"),
        "product_name",
        ratio(F.col("n"), total, 4).cast("decimal(6,4)").alias("penetration"),
    )


PENETRATION_SQL = f"""
WITH h AS (SELECT prod_id, COUNT(DISTINCT txn_id) AS n FROM basket_lines WHERE qty >= 1 GROUP BY 1),
     t AS (SELECT COUNT(DISTINCT txn_id) AS total FROM basket_lines)
SELECT p.product_id, p.product_name, CAST({half_up("h.n", "t.total", 4)} AS DECIMAL(6,4)) AS penetration
FROM h JOIN product_details p ON h.prod_id = p.product_id, t
"""


def _coded_catalogue(products: DataFrame) -> DataFrame:
    """Catalogue with ``code``: the product name's rank in code-point order.

    Baskets are expanded on these small ints (fixed-width aggregation keys)
    and names are attached to the results only.  A window over the 30-row
    lookup, never over facts.
    """
    return products.select(
        F.col("product_id").alias("prod_id"),
        "product_name",
        F.dense_rank().over(Window.orderBy("product_name")).alias("code"),
    )


def _bought_codes(lines: DataFrame, coded: DataFrame) -> DataFrame:
    """(txn_id, code) of every line with qty >= 1 of a catalogue product."""
    return (
        lines.filter(F.col("qty") >= 1)
        .select("txn_id", "prod_id")
        .join(coded.select("prod_id", "code"), "prod_id", "inner")
    )


def _name_codes(best: DataFrame, coded: DataFrame, n: int) -> DataFrame:
    names = coded.select("code", "product_name").distinct()
    for i in range(1, n + 1):
        best = best.join(
            names.select(F.col("code").alias(f"item_{i}"), F.col("product_name").alias(f"product_{i}")),
            f"item_{i}",
        )
    return best


def top_combination(lines: DataFrame, products: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most frequent sets of three distinct products in one transaction.

    Each basket's distinct products become a sorted array of name codes; all
    its 3-subsets are expanded and counted with map-side partial aggregation
    (the number of distinct triples is bounded by the catalogue, not by the
    data).  Names are attached to the ``k`` winners only.
    """
    coded = _coded_catalogue(products)
    triples = combinations_of_three(_bought_codes(lines, coded), "txn_id", "code")
    counted = triples.groupBy("item_1", "item_2", "item_3").agg(F.count("*").alias("transactions"))
    best = top_k(counted, k, F.col("transactions").desc(), F.col("item_1"), F.col("item_2"), F.col("item_3"))
    return _name_codes(best, coded, 3).select("product_1", "product_2", "product_3", "transactions").orderBy(
        F.col("transactions").desc(), "product_1", "product_2", "product_3"
    )


TOP_COMBINATION_SQL = """
WITH b AS (SELECT DISTINCT l.txn_id, p.product_name AS name
           FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id WHERE l.qty >= 1)
SELECT a.name AS product_1, b2.name AS product_2, c.name AS product_3, COUNT(*) AS transactions
FROM b a JOIN b b2 ON a.txn_id = b2.txn_id AND a.name < b2.name
         JOIN b c ON a.txn_id = c.txn_id AND b2.name < c.name
GROUP BY 1, 2, 3
ORDER BY transactions DESC, product_1, product_2, product_3 LIMIT 1
"""


def basket_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of catalogue products bought together, with support and lift.

    A transaction holds a product when it has a line of it with qty >= 1.
    ``transactions`` counts baskets holding both; ``support`` is that share
    of all transactions (4 places); ``lift`` is
    ``pair * all / (baskets with product 1 * baskets with product 2)``, above
    1 when the pair occurs more often than independent choices would give.
    Names are ordered ``product_1 < product_2``.
    """
    coded = _coded_catalogue(products)
    baskets = item_sets(_bought_codes(lines, coded), "txn_id", "code")
    # One pass counts pairs and, as (a, a) "pairs", the baskets holding each product.
    first = baskets.select("_items", F.posexplode("_items").alias("_i", "item_1"))
    counted = (
        first.select("item_1", F.explode(F.slice("_items", F.col("_i") + 1, F.size("_items"))).alias("item_2"))
        .groupBy("item_1", "item_2")
        .agg(F.count("*").alias("transactions"))
    )
    pairs = counted.filter(F.col("item_1") < F.col("item_2"))
    singles = counted.filter(F.col("item_1") == F.col("item_2")).select(
        F.col("item_1").alias("code"), F.col("transactions").alias("n")
    )
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    s1 = singles.select(F.col("code").alias("item_1"), F.col("n").alias("n1"))
    s2 = singles.select(F.col("code").alias("item_2"), F.col("n").alias("n2"))
    joined = _name_codes(pairs.join(s1, "item_1").join(s2, "item_2"), coded, 2)
    return joined.select(
        "product_1", "product_2", "transactions",
        ratio(F.col("transactions"), total, 4).cast("decimal(6,4)").alias("support"),
        _lift(F.col("transactions"), total, F.col("n1"), F.col("n2")).alias("lift"),
    )


def _lift(both: Column, total: Column, n1: Column, n2: Column) -> Column:
    """``both * total / (n1 * n2)`` rounded half up to 4 places, in whole numbers of up to 38 digits."""
    wide = "decimal(38,0)"
    expected = (n1.cast("decimal(19,0)") * n2.cast("decimal(19,0)")).cast(wide)
    doubled = (both.cast("decimal(19,0)") * total.cast("decimal(19,0)")).cast(wide) * F.lit(20_000) + expected
    steps = F.call_function("div", doubled.cast(wide), (expected * 2).cast(wide))
    return (steps.cast("decimal(16,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(12,4)")


BASKET_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT l.txn_id, p.product_name AS name
           FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id WHERE l.qty >= 1),
     s AS (SELECT name, COUNT(*) AS n FROM b GROUP BY 1),
     t AS (SELECT COUNT(DISTINCT txn_id) AS total FROM basket_lines),
     p AS (SELECT x.name AS product_1, y.name AS product_2, COUNT(*) AS transactions
           FROM b x JOIN b y ON x.txn_id = y.txn_id AND x.name < y.name GROUP BY 1, 2)
SELECT p.product_1, p.product_2, p.transactions,
       CAST({half_up("p.transactions", "t.total", 4)} AS DECIMAL(6,4)) AS support,
       CAST({half_up("p.transactions * t.total", "s1.n * s2.n", 4)} AS DECIMAL(12,4)) AS lift
FROM p JOIN s s1 ON s1.name = p.product_1 JOIN s s2 ON s2.name = p.product_2, t
"""


def transaction_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("txn_id").agg(F.sum(line_revenue()).alias("revenue"))


def revenue_percentiles(lines: DataFrame, ps=(0.25, 0.5, 0.75)) -> DataFrame:
    """Interpolated percentiles of revenue per transaction.

    Spark's exact ``percentile`` keeps a count per distinct value, so its
    state grows with the number of distinct revenues, not with transactions.
    """
    q = F.percentile(F.col("revenue"), F.array(*[F.lit(float(p)) for p in ps]))
    out = transaction_revenue(lines).agg(q.alias("_q"))
    return out.select(*[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(ps)])


REVENUE_PERCENTILES_SQL = """
WITH t AS (SELECT txn_id, SUM(qty * price) AS revenue FROM basket_lines GROUP BY txn_id)
SELECT quantile_cont(revenue, 0.25) AS p25, quantile_cont(revenue, 0.5) AS p50,
       quantile_cont(revenue, 0.75) AS p75 FROM t
"""


def revenue_percentiles_approx(lines: DataFrame, ps=(0.25, 0.5, 0.75), eps: float = 0.01) -> DataFrame:
    """Approximate percentiles of revenue per transaction within rank error ``eps``.

    ``percentile_approx`` merges fixed-size quantile sketches, so memory stays
    bounded whatever the input size.  Its accuracy parameter is set ten times
    finer than ``eps`` to leave a margin.
    """
    accuracy = max(100, int(round(10 / eps)))
    q = F.percentile_approx(F.col("revenue"), [float(p) for p in ps], accuracy)
    out = transaction_revenue(lines).agg(q.alias("_q"))
    return out.select(*[F.col("_q")[i].cast("bigint").alias(f"p{round(p * 100)}") for i, p in enumerate(ps)])


def transaction_count_approx(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct transactions per month and overall (``month_start`` null).

    One HyperLogLog sketch is built per month; the overall figure is the
    union of the monthly sketches, so the lines are scanned once.  The sketch
    size is chosen so that its standard error is well under ``rsd``.
    """
    lg_k = min(21, max(4, math.ceil(math.log2((1.04 / rsd) ** 2)) + 1))
    monthly = lines.groupBy(
        F.trunc(F.to_date("start_txn_time"), "month").alias("month_start")
    ).agg(F.hll_sketch_agg("txn_id", lg_k).alias("_sk"))
    per_month = monthly.select("month_start", F.hll_sketch_estimate("_sk").alias("transactions"))
    overall = monthly.agg(
        F.lit(None).cast("date").alias("month_start"),
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("transactions"),
    )
    return per_month.unionByName(overall)


def product_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per catalogue product: units, revenue, discount, segment share, penetration."""
    totals = product_totals(lines)
    holders = _bought_pairs(lines).groupBy("prod_id").agg(F.count("*").alias("transactions"))
    all_txn = lines.agg(F.count_distinct("txn_id")).scalar()
    cat = products.select(
        F.col("product_id").alias("prod_id"), "product_name", "segment_name", "category_name"
    )
    base = (
        cat.join(totals, "prod_id", "left")
        .join(holders, "prod_id", "left")
        .select(
            "prod_id", "product_name", "segment_name", "category_name",
            F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
            cents_to_money(F.coalesce("discount_cents", F.lit(0))).alias("discount"),
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        )
    )
    shared = share_of_group(base, ["segment_name"], "revenue", "segment_pct")
    return shared.select(
        F.col("prod_id").alias("product_id"),
        "product_name", "segment_name", "category_name", "quantity", "revenue", "discount",
        F.col("segment_pct").cast("decimal(5,2)"),
        "transactions",
        F.coalesce(ratio(F.col("transactions"), all_txn, 4), F.lit(0)).cast("decimal(6,4)").alias("penetration"),
    )


PRODUCT_REPORT_SQL = f"""
WITH t AS (SELECT prod_id, SUM(qty) AS quantity, SUM(qty * price) AS revenue,
                  SUM(CAST(discount AS HUGEINT) * qty * price) AS dc
           FROM basket_lines GROUP BY 1),
     h AS (SELECT prod_id, COUNT(DISTINCT txn_id) AS n FROM basket_lines WHERE qty >= 1 GROUP BY 1),
     a AS (SELECT COUNT(DISTINCT txn_id) AS total FROM basket_lines),
     b AS (SELECT p.product_id, p.product_name, p.segment_name, p.category_name,
                  COALESCE(t.quantity, 0) AS quantity, COALESCE(t.revenue, 0) AS revenue,
                  COALESCE(t.dc, 0) AS dc, COALESCE(h.n, 0) AS transactions
           FROM product_details p LEFT JOIN t ON t.prod_id = p.product_id
                                  LEFT JOIN h ON h.prod_id = p.product_id),
     s AS (SELECT segment_name, SUM(revenue) AS seg FROM b GROUP BY 1)
SELECT b.product_id, b.product_name, b.segment_name, b.category_name,
       CAST(b.quantity AS BIGINT) AS quantity, CAST(b.revenue AS BIGINT) AS revenue,
       CAST(b.dc / 100 AS DECIMAL(20,2)) AS discount,
       CAST({half_up("b.revenue", "s.seg", 2, 100)} AS DECIMAL(5,2)) AS segment_pct,
       CAST(b.transactions AS BIGINT) AS transactions,
       CAST(COALESCE({half_up("b.transactions", "a.total", 4)}, 0) AS DECIMAL(6,4)) AS penetration
FROM b JOIN s USING (segment_name), a
"""


REPORT_LEVELS = ("total", "category", "segment", "product")


def monthly_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, discount and growth per month: in total and per category, segment and product.

    Money is added up per month and product before the catalogue is joined.
    Transactions are counted from one row per month and transaction with the
    set of its catalogue products, which the catalogue bounds, so one shuffle
    serves the distinct counts of all levels.  Lines of unknown products
    count in the total only.
    """
    month = F.trunc(F.to_date("start_txn_time"), "month").alias("month_start")
    names = products.select(
        F.col("product_id").alias("prod_id"),
        F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_name").alias("name")) for level in REPORT_LEVELS[1:]]).alias("_levels"),
    )
    every = F.array(F.struct(F.lit("total").alias("level"), F.lit("all").alias("name")))
    sums = (
        lines.groupBy(month, "prod_id")
        .agg(F.sum("qty").alias("_qty"), F.sum(line_revenue()).alias("_revenue"), F.sum(line_discount_cents()).alias("_cents"))
        .join(names, "prod_id", "left")
        .select("month_start", "_qty", "_revenue", "_cents", F.inline(F.concat(every, F.coalesce("_levels", F.array()))))
        .groupBy("month_start", "level", "name")
        .agg(F.sum("_qty").alias("quantity"), F.sum("_revenue").alias("revenue"), F.sum("_cents").alias("_cents"))
    )
    baskets = (
        lines.select(month, "txn_id", "prod_id").join(names, "prod_id", "left")
        .groupBy("month_start", "txn_id").agg(F.flatten(F.collect_set("_levels")).alias("_levels"))
        .select("month_start", "txn_id", F.inline(F.array_distinct(F.concat(every, "_levels"))))
        .groupBy("month_start", "level", "name").agg(F.count("txn_id").alias("transactions"))
    )
    by_month = Window.partitionBy("level", "name").orderBy("month_start")
    follows = F.lag("month_start").over(by_month) == F.add_months("month_start", -1)
    previous = F.when(follows, F.lag("revenue").over(by_month))
    discount = cents_to_money(F.col("_cents"))
    return sums.join(baskets, ["month_start", "level", "name"], "inner").select(
        "month_start", "level", "name", "transactions", "quantity", "revenue",
        discount.alias("discount"), (F.col("revenue") - discount).cast("decimal(20,2)").alias("net_revenue"),
        ratio(F.col("revenue") - previous, previous, 1, 100).cast("decimal(20,1)").alias("growth_pct"),
    ).orderBy("month_start", F.array_position(F.lit(list(REPORT_LEVELS)), F.col("level")), F.desc("revenue"), "name")


MONTHLY_REPORT_SQL = f"""
WITH l AS (SELECT b.*, CAST(date_trunc('month', start_txn_time) AS DATE) AS month_start, category_name, segment_name, product_name
           FROM basket_lines b LEFT JOIN product_details p ON b.prod_id = p.product_id),
u AS (SELECT 1 AS o, 'total' AS level, 'all' AS name, * FROM l
      UNION ALL SELECT 2, 'category', category_name, * FROM l WHERE category_name IS NOT NULL
      UNION ALL SELECT 3, 'segment', segment_name, * FROM l WHERE segment_name IS NOT NULL
      UNION ALL SELECT 4, 'product', product_name, * FROM l WHERE product_name IS NOT NULL),
a AS (SELECT month_start, o, level, name, COUNT(DISTINCT txn_id) AS transactions, CAST(SUM(qty) AS BIGINT) AS quantity,
             CAST(SUM(qty * price) AS BIGINT) AS revenue, SUM(CAST(discount AS BIGINT) * qty * price) AS cents
      FROM u GROUP BY 1, 2, 3, 4)
SELECT a.month_start, a.level, a.name, a.transactions, a.quantity, a.revenue,
       CAST(CAST(a.cents AS DECIMAL(20,2)) / 100 AS DECIMAL(20,2)) AS discount,
       CAST(a.revenue - CAST(a.cents AS DECIMAL(20,2)) / 100 AS DECIMAL(20,2)) AS net_revenue,
       CAST({signed_half_up("(a.revenue - b.revenue)", "b.revenue", 1, 100)} AS DECIMAL(20,1)) AS growth_pct
FROM a LEFT JOIN a b ON a.level = b.level AND a.name = b.name AND b.month_start = a.month_start - INTERVAL 1 MONTH
ORDER BY a.month_start, a.o, a.revenue DESC, a.name
"""


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the catalogue and basket lines into typed tables; report rows written."""
    from tillroll.plans.loading import load_tables

    return load_tables(spark, data_dir, ["product_details", "basket_lines"])


# --- (spark, data_dir) jobs ---------------------------------------------------


def total_quantity_job(spark, data_dir):
    return total_quantity(read_table(spark, data_dir, "basket_lines"))


def total_revenue_job(spark, data_dir):
    return total_revenue(read_table(spark, data_dir, "basket_lines"))


def total_discount_job(spark, data_dir):
    return total_discount(read_table(spark, data_dir, "basket_lines"))


def transaction_count_job(spark, data_dir):
    return transaction_count(read_table(spark, data_dir, "basket_lines"))


def avg_basket_size_job(spark, data_dir):
    return avg_basket_size(read_table(spark, data_dir, "basket_lines"))


def avg_discount_job(spark, data_dir):
    return avg_discount(read_table(spark, data_dir, "basket_lines"))


def member_split_job(spark, data_dir):
    return member_split(read_table(spark, data_dir, "basket_lines"))


def member_avg_revenue_job(spark, data_dir):
    return member_avg_revenue(read_table(spark, data_dir, "basket_lines"))


def sales_details_job(spark, data_dir):
    """Join lines to the catalogue and save the result as table ``retail_sales_details``."""
    return publish_table(sales_details(*_tables(spark, data_dir)), "retail_sales_details")


def top_products_job(spark, data_dir):
    return top_products(*_tables(spark, data_dir))


def segment_totals_job(spark, data_dir):
    return segment_totals(*_tables(spark, data_dir))


def segment_top_product_job(spark, data_dir):
    return segment_top_product(*_tables(spark, data_dir))


def category_totals_job(spark, data_dir):
    return category_totals(*_tables(spark, data_dir))


def category_top_product_job(spark, data_dir):
    return category_top_product(*_tables(spark, data_dir))


def product_share_job(spark, data_dir):
    return product_share(*_tables(spark, data_dir))


def segment_share_job(spark, data_dir):
    return segment_share(*_tables(spark, data_dir))


def category_share_job(spark, data_dir):
    return category_share(*_tables(spark, data_dir))


def penetration_job(spark, data_dir):
    return penetration(*_tables(spark, data_dir))


def top_combination_job(spark, data_dir):
    return top_combination(*_tables(spark, data_dir))


def revenue_percentiles_job(spark, data_dir):
    return revenue_percentiles(read_table(spark, data_dir, "basket_lines"))


def revenue_percentiles_approx_job(spark, data_dir):
    return revenue_percentiles_approx(read_table(spark, data_dir, "basket_lines"))


def transaction_count_approx_job(spark, data_dir):
    return transaction_count_approx(read_table(spark, data_dir, "basket_lines"))


def basket_pairs_job(spark, data_dir):
    return basket_pairs(*_tables(spark, data_dir))


def product_report_job(spark, data_dir):
    return product_report(*_tables(spark, data_dir))


def load_job(spark, data_dir):
    return load(spark, data_dir)


def monthly_report_job(spark, data_dir):
    return monthly_report(*_tables(spark, data_dir))
