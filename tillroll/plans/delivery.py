"""Pizza delivery operations: cleaning, order and runner metrics, toppings, pricing.

Raw inputs arrive as the source systems write them:

* ``customer_orders`` -- one row per pizza; no key (identical rows are two
  identical pizzas); ``exclusions``/``extras`` are free-text lists of topping
  ids in many spellings;
* ``runner_orders`` -- one row per order handed to a runner; pickup time,
  distance and duration are text with units and several spellings of
  "missing";
* ``runners``, and the lookups ``pizza_menu`` (recipe as an id list) and
  ``pizza_toppings``.

:func:`clean_items` and :func:`clean_runs` turn them into typed rows (lists
become ``array<int>``, missing values become null).  Both are pure
projections, so every analysis applies them inline and Catalyst fuses the
cleaning into the scan stage.  An order is *delivered* when its cleaned
distance is > 0 and *timed* when its cleaned duration is > 0.

Labels and ingredient lists are built once per distinct (pizza,
exclusions, extras) variant -- ids exploded, joined to the topping lookup
and regrouped on the small variant table -- and then attached to the items,
so no lookup is gathered on the driver and the work per item is one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    cleaned_text,
    digit_ids,
    first_int,
    first_number,
    format_hms,
    keyed_rating,
    ratio,
    timestamp_or_null,
)
from tillroll.operators import top_k
from tillroll.plans.sqlfrag import half_up, signed_half_up
from tillroll.sources import publish_table, read_table

PRICES = {1: 12}
DEFAULT_PRICE = 10
EXTRA_PRICE = 1
PAY_RATE = "0.30"

# Labels of the 1-to-5 customer rating scale.
RATING_LABELS = [
    (1, "Very Unsatisfied"),
    (2, "Unsatisfied"),
    (3, "Neutral"),
    (4, "Satisfied"),
    (5, "Very Satisfied"),
]


# --- cleaning -------------------------------------------------------------------


def clean_items(raw: DataFrame) -> DataFrame:
    """Typed pizza rows with ``exclusions``/``extras`` as ``array<int>`` (never null)."""
    return raw.select(
        "order_id", "customer_id", "pizza_id",
        digit_ids(F.col("exclusions")).alias("exclusions"),
        digit_ids(F.col("extras")).alias("extras"),
        "order_time",
    )


def clean_runs(raw: DataFrame) -> DataFrame:
    """Typed runner records: timestamp pickup, decimal km, whole minutes, reason or null."""
    return raw.select(
        "order_id", "runner_id",
        timestamp_or_null(F.col("pickup_time")).alias("pickup_time"),
        first_number(F.col("distance")).alias("distance"),
        first_int(F.col("duration")).alias("duration"),
        cleaned_text(F.col("cancellation")).alias("cancellation"),
    )


_CLEAN_SQL = r"""
WITH items AS (
  SELECT order_id, customer_id, pizza_id,
         list_transform(regexp_extract_all(coalesce(exclusions, ''), '[0-9]+'), lambda x: TRY_CAST(x AS INTEGER)) AS exclusions,
         list_transform(regexp_extract_all(coalesce(extras, ''), '[0-9]+'), lambda x: TRY_CAST(x AS INTEGER)) AS extras,
         order_time
  FROM customer_orders),
runs AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_matches(trim(pickup_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(regexp_extract(coalesce(distance, ''), '[0-9]+(\.[0-9]+)?', 0), '') AS DECIMAL(9,2)) AS distance,
         TRY_CAST(NULLIF(regexp_extract(coalesce(duration, ''), '[0-9]+', 0), '') AS INTEGER) AS duration,
         CASE WHEN trim(cancellation) <> '' AND lower(trim(cancellation)) <> 'null' THEN trim(cancellation) END AS cancellation
  FROM runner_orders),
recipes AS (
  SELECT pizza_id, pizza_name,
         list_transform(regexp_extract_all(toppings, '[0-9]+'), lambda x: TRY_CAST(x AS INTEGER)) AS ids
  FROM pizza_menu)
"""

CLEAN_ITEMS_SQL = _CLEAN_SQL + "SELECT * FROM items"
CLEAN_RUNS_SQL = _CLEAN_SQL + "SELECT * FROM runs"


def recipes(menu: DataFrame) -> DataFrame:
    """``pizza_menu`` with the recipe parsed to ``ids`` (any length and spacing)."""
    return menu.select("pizza_id", "pizza_name", digit_ids(F.col("toppings")).alias("ids"))


def delivered_orders(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("distance") > 0).select("order_id")


def _price(prices: dict, default: int) -> Column:
    expr = None
    for pid, price in prices.items():
        cond = F.col("pizza_id") == pid
        expr = F.when(cond, price) if expr is None else expr.when(cond, price)
    return (expr.otherwise(default) if expr is not None else F.lit(default)).cast("bigint")


def shift_registration(runners: DataFrame, years: int = -1) -> DataFrame:
    """Registration dates moved by ``years`` calendar years (29 Feb falls back to 28 Feb)."""
    return runners.select(
        "runner_id", F.add_months("registration_date", 12 * years).alias("registration_date")
    )


SHIFT_REGISTRATION_SQL = """
SELECT runner_id, CAST(registration_date - INTERVAL 1 YEAR AS DATE) AS registration_date FROM runners
"""


# --- counts ---------------------------------------------------------------------


def item_count(items: DataFrame) -> DataFrame:
    """Pizzas ordered, every row counted (cancelled orders and unknown pizzas included)."""
    return items.agg(F.count("*").alias("items"))


ITEM_COUNT_SQL = "SELECT COUNT(*) AS items FROM customer_orders"


def order_count(items: DataFrame) -> DataFrame:
    """Distinct customer orders."""
    return items.agg(F.count_distinct("order_id").alias("orders"))


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS orders FROM customer_orders"


def orders_by_runner(runs: DataFrame) -> DataFrame:
    """Delivered orders per runner."""
    return runs.filter(F.col("distance") > 0).groupBy("runner_id").agg(F.count("*").alias("delivered"))


ORDERS_BY_RUNNER_SQL = _CLEAN_SQL + """
SELECT runner_id, COUNT(*) AS delivered FROM runs WHERE distance > 0 GROUP BY 1
"""


def _delivered_counts(items: DataFrame, runs: DataFrame, *keys) -> DataFrame:
    """Delivered pizzas counted per ``keys`` (names or aliased columns), as ``n``.

    Pizzas are first counted per order and key with map-side partial
    aggregation, so an order holding many pizzas reaches the join with the
    delivered orders as a few rows; the counts are then summed per key.
    """
    per_order = items.groupBy("order_id", *keys).agg(F.count("*").alias("n"))
    delivered = per_order.join(delivered_orders(runs), "order_id", "left_semi")
    key_columns = [c for c in per_order.columns if c not in ("order_id", "n")]
    return delivered.groupBy(*key_columns).agg(F.sum("n").cast("bigint").alias("n"))


def items_by_product(items: DataFrame, runs: DataFrame, menu: DataFrame) -> DataFrame:
    """Delivered pizzas per kind on the menu."""
    counts = _delivered_counts(items, runs, "pizza_id")
    return counts.join(menu.select("pizza_id", "pizza_name"), "pizza_id", "inner").select(
        "pizza_id", "pizza_name", F.col("n").alias("delivered")
    )


ITEMS_BY_PRODUCT_SQL = _CLEAN_SQL + """
SELECT m.pizza_id, m.pizza_name, COUNT(*) AS delivered
FROM items i JOIN runs r ON i.order_id = r.order_id AND r.distance > 0
JOIN pizza_menu m ON i.pizza_id = m.pizza_id GROUP BY 1, 2
"""


def customer_product_mix(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Pizzas per customer and kind, cancelled orders included."""
    counts = items.groupBy("customer_id", "pizza_id").agg(F.count("*").alias("items"))
    return counts.join(menu.select("pizza_id", "pizza_name"), "pizza_id", "inner").select(
        "customer_id", "pizza_name", "items"
    )


CUSTOMER_PRODUCT_MIX_SQL = """
SELECT o.customer_id, m.pizza_name, COUNT(*) AS items
FROM customer_orders o JOIN pizza_menu m ON o.pizza_id = m.pizza_id GROUP BY 1, 2
"""


def _order_sizes(items: DataFrame) -> DataFrame:
    """Per order: number of pizza rows, customer and earliest order time."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.max("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
    )


def largest_order(items: DataFrame, runs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` timed orders with the most pizzas."""
    timed = runs.filter(F.col("duration") > 0).select("order_id")
    sized = _order_sizes(items).join(timed, "order_id", "left_semi")
    return top_k(
        sized.select("order_id", "customer_id", "items"), k, F.col("items").desc(), F.col("order_id")
    )


LARGEST_ORDER_SQL = _CLEAN_SQL + """
SELECT i.order_id, MAX(i.customer_id) AS customer_id, COUNT(*) AS items
FROM items i WHERE i.order_id IN (SELECT order_id FROM runs WHERE duration > 0)
GROUP BY i.order_id ORDER BY items DESC, i.order_id LIMIT 1
"""


def changed_items(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered pizzas per customer with at least one change and with none."""
    changed = ((F.size("exclusions") > 0) | (F.size("extras") > 0)).alias("_changed")
    counts = _delivered_counts(items, runs, "customer_id", changed)
    return counts.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("_changed"), F.col("n"))), F.lit(0)).cast("bigint").alias("changed"),
        F.coalesce(F.sum(F.when(~F.col("_changed"), F.col("n"))), F.lit(0)).cast("bigint").alias("unchanged"),
    )


CHANGED_ITEMS_SQL = _CLEAN_SQL + """
SELECT i.customer_id,
       COUNT(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS changed,
       COUNT(*) FILTER (WHERE len(exclusions) = 0 AND len(extras) = 0) AS unchanged
FROM items i JOIN runs r ON i.order_id = r.order_id AND r.distance > 0 GROUP BY 1
"""


def both_changes(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra."""
    both = ((F.size("exclusions") > 0) & (F.size("extras") > 0)).alias("_both")
    counts = _delivered_counts(items, runs, both)
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_both"), F.col("n"))), F.lit(0)).cast("bigint").alias("items"))


BOTH_CHANGES_SQL = _CLEAN_SQL + """
SELECT COUNT(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS items
FROM items i JOIN runs r ON i.order_id = r.order_id AND r.distance > 0
"""


def hourly_volume(items: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of the day, as written (no time zone shift)."""
    return items.groupBy(F.hour("order_time").cast("int").alias("hour_of_day")).agg(
        F.count("*").alias("items")
    )


HOURLY_VOLUME_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS items FROM customer_orders GROUP BY 1
"""


def weekday_volume(items: DataFrame) -> DataFrame:
    """Pizzas (not orders) per day of the week, by full English day name."""
    return items.groupBy(F.date_format("order_time", "EEEE").alias("weekday")).agg(
        F.count("*").alias("items")
    )


WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS weekday, COUNT(*) AS items FROM customer_orders GROUP BY 1
"""


def weekly_signups(runners: DataFrame, anchor: str = "2020-01-01", years: int = -1) -> DataFrame:
    """Runner sign-ups per 7-day period counted from ``anchor`` (dates shifted first)."""
    shifted = shift_registration(runners, years)
    week = (F.floor(F.datediff("registration_date", F.lit(anchor).cast("date")) / 7) + 1).cast("int")
    return shifted.groupBy(week.alias("week")).agg(F.count("*").alias("runners"))


WEEKLY_SIGNUPS_SQL = """
SELECT CAST(floor((CAST(registration_date - INTERVAL 1 YEAR AS DATE) - DATE '2020-01-01') / 7) + 1 AS INTEGER) AS week,
       COUNT(*) AS runners FROM runners GROUP BY 1
"""


# --- times, distances and speeds ----------------------------------------------------


def _waits(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Timed orders with a pickup and at least one pizza: wait seconds and pizza count."""
    counted = runs.filter((F.col("duration") > 0) & F.col("pickup_time").isNotNull())
    return counted.join(_order_sizes(items), "order_id", "inner").withColumn(
        "wait", F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    )


def pickup_wait(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean order-to-pickup seconds per runner, weighted per pizza and per order."""
    return _waits(items, runs).groupBy("runner_id").agg(
        ratio(F.sum(F.col("wait") * F.col("items")), F.sum("items"), 2).cast("decimal(12,2)").alias("avg_seconds_by_item"),
        ratio(F.sum("wait"), F.count("*"), 2).cast("decimal(12,2)").alias("avg_seconds_by_order"),
    )


_WAITS_SQL = _CLEAN_SQL + """,
sizes AS (SELECT order_id, COUNT(*) AS items, MAX(customer_id) AS customer_id, MIN(order_time) AS order_time
          FROM items GROUP BY 1),
waits AS (SELECT r.*, s.items, s.customer_id, s.order_time, date_diff('second', s.order_time, r.pickup_time) AS wait
          FROM runs r JOIN sizes s ON r.order_id = s.order_id
          WHERE r.duration > 0 AND r.pickup_time IS NOT NULL)
"""

PICKUP_WAIT_SQL = _WAITS_SQL + f"""
SELECT runner_id,
       CAST({signed_half_up("SUM(wait * items)", "SUM(items)", 2)} AS DECIMAL(12,2)) AS avg_seconds_by_item,
       CAST({signed_half_up("SUM(wait)", "COUNT(*)", 2)} AS DECIMAL(12,2)) AS avg_seconds_by_order
FROM waits GROUP BY 1
"""


def prep_time_by_size(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean order-to-pickup time by number of pizzas in the order."""
    g = _waits(items, runs).groupBy("items").agg(F.sum("wait").alias("_s"), F.count("*").alias("_n"))
    return g.select(
        "items",
        ratio(F.col("_s"), F.col("_n"), 2).cast("decimal(12,2)").alias("avg_seconds"),
        format_hms(ratio(F.col("_s"), F.col("_n"), 0)).alias("avg_hms"),
    )


PREP_TIME_BY_SIZE_SQL = _WAITS_SQL + f""",
g AS (SELECT items, SUM(wait) AS s, COUNT(*) AS n FROM waits GROUP BY 1),
h AS (SELECT items, s, n, CAST({signed_half_up("s", "n", 0)} AS BIGINT) AS secs FROM g)
SELECT items, CAST({signed_half_up("s", "n", 2)} AS DECIMAL(12,2)) AS avg_seconds,
       (CASE WHEN secs < 0 THEN '-' ELSE '' END) ||
       lpad(CAST(abs(secs) // 3600 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((abs(secs) // 60) % 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(abs(secs) % 60 AS VARCHAR), 2, '0') AS avg_hms
FROM h
"""


def customer_distance(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, weighted per pizza and per order."""
    counted = runs.filter((F.col("duration") > 0) & F.col("distance").isNotNull())
    rows = counted.join(_order_sizes(items), "order_id", "inner")
    return rows.groupBy("customer_id").agg(
        ratio(F.sum(F.col("distance") * F.col("items")), F.sum("items"), 2, num_scale=2).cast("decimal(9,2)").alias("avg_km_by_item"),
        ratio(F.sum("distance"), F.count("*"), 2, num_scale=2).cast("decimal(9,2)").alias("avg_km_by_order"),
    )


CUSTOMER_DISTANCE_SQL = _CLEAN_SQL + f""",
sizes AS (SELECT order_id, COUNT(*) AS items, MAX(customer_id) AS customer_id FROM items GROUP BY 1),
d AS (SELECT s.customer_id, s.items, CAST(r.distance * 100 AS BIGINT) AS cm
      FROM runs r JOIN sizes s ON r.order_id = s.order_id WHERE r.duration > 0 AND r.distance IS NOT NULL)
SELECT customer_id,
       CAST({half_up("SUM(cm * items)", "SUM(items) * 100", 2)} AS DECIMAL(9,2)) AS avg_km_by_item,
       CAST({half_up("SUM(cm)", "COUNT(*) * 100", 2)} AS DECIMAL(9,2)) AS avg_km_by_order
FROM d GROUP BY 1
"""


def duration_range(runs: DataFrame) -> DataFrame:
    """Longest minus shortest timed duration, compared as integers."""
    timed = runs.filter(F.col("duration") > 0)
    return timed.agg((F.max("duration") - F.min("duration")).cast("int").alias("range_minutes"))


DURATION_RANGE_SQL = _CLEAN_SQL + """
SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS range_minutes FROM runs WHERE duration > 0
"""


def duration_summary(runs: DataFrame) -> DataFrame:
    """Shortest, mean (2 places) and longest timed duration."""
    timed = runs.filter(F.col("duration") > 0)
    return timed.agg(
        F.min("duration").alias("shortest_minutes"),
        ratio(F.sum("duration"), F.count("*"), 2).cast("decimal(9,2)").alias("mean_minutes"),
        F.max("duration").alias("longest_minutes"),
    )


DURATION_SUMMARY_SQL = _CLEAN_SQL + f"""
SELECT MIN(duration) AS shortest_minutes, CAST({half_up("SUM(duration)", "COUNT(*)", 2)} AS DECIMAL(9,2)) AS mean_minutes,
       MAX(duration) AS longest_minutes FROM runs WHERE duration > 0
"""


def _speed() -> Column:
    return ratio(F.col("distance") * 60, F.col("duration"), 2, num_scale=2).cast("decimal(9,2)")


def speed(runs: DataFrame) -> DataFrame:
    """km/h of each timed delivery, exact and rounded half up."""
    timed = runs.filter((F.col("duration") > 0) & F.col("distance").isNotNull())
    return timed.select("order_id", "runner_id", _speed().alias("speed_kmh"))


SPEED_SQL = _CLEAN_SQL + f"""
SELECT order_id, runner_id,
       CAST({half_up("CAST(distance * 100 AS BIGINT) * 60", "duration * 100", 2)} AS DECIMAL(9,2)) AS speed_kmh
FROM runs WHERE duration > 0 AND distance IS NOT NULL
"""


def success_rate(runs: DataFrame) -> DataFrame:
    """Whole-percent share of each runner's orders that were delivered."""
    g = runs.groupBy("runner_id").agg(
        F.count_if(F.col("distance") > 0).alias("_d"), F.count("*").alias("_n")
    )
    return g.select("runner_id", ratio(F.col("_d"), F.col("_n"), 0, 100).cast("int").alias("success_pct"))


SUCCESS_RATE_SQL = _CLEAN_SQL + f"""
SELECT runner_id, CAST({half_up("COUNT(*) FILTER (WHERE distance > 0)", "COUNT(*)", 0, 100)} AS INTEGER) AS success_pct
FROM runs GROUP BY 1
"""


# --- toppings -------------------------------------------------------------------


def recipe_ingredients(menu: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per pizza and distinct known topping of its standard recipe."""
    parsed = recipes(menu).select(
        "pizza_id", "pizza_name", F.explode(F.array_distinct("ids")).alias("topping_id")
    )
    return parsed.join(toppings, "topping_id", "inner").select(
        "pizza_id", "pizza_name", "topping_id", "topping_name"
    )


RECIPE_INGREDIENTS_SQL = _CLEAN_SQL + """
SELECT DISTINCT r.pizza_id, r.pizza_name, t.topping_id, t.topping_name
FROM recipes r, unnest(r.ids) AS u(id) JOIN pizza_toppings t ON t.topping_id = u.id
"""


def _top_topping(items: DataFrame, toppings: DataFrame, column: str, measure: str, k: int) -> DataFrame:
    counts = (
        items.select(F.explode(column).alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.count("*").alias(measure))
    )
    named = counts.join(toppings, "topping_id", "inner").select("topping_id", "topping_name", measure)
    return top_k(named, k, F.col(measure).desc(), F.col("topping_id"))


def top_extra(items: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` toppings added as extras most often (all orders)."""
    return _top_topping(items, toppings, "extras", "times_added", k)


def top_exclusion(items: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` toppings removed most often (all orders)."""
    return _top_topping(items, toppings, "exclusions", "times_excluded", k)


def _top_topping_sql(column: str, measure: str) -> str:
    return _CLEAN_SQL + f"""
SELECT t.topping_id, t.topping_name, COUNT(*) AS {measure}
FROM items i, unnest(i.{column}) AS u(id) JOIN pizza_toppings t ON t.topping_id = u.id
GROUP BY 1, 2 ORDER BY {measure} DESC, t.topping_id LIMIT 1
"""


TOP_EXTRA_SQL = _top_topping_sql("extras", "times_added")
TOP_EXCLUSION_SQL = _top_topping_sql("exclusions", "times_excluded")


def _order_topping_list(items, toppings, column, distinct, ids_name, prefix):
    """Per order: known topping ids of ``column`` in id order, as ids and as names.

    Ids are exploded and joined to the lookup (Spark broadcasts it by its
    size estimate, or shuffles when it is large); each order's list is
    collected once, bounded by the order's own size.
    """
    ids = items.select("order_id", F.explode(column).alias("topping_id"))
    named = ids.join(toppings, "topping_id", "inner").select(
        "order_id", F.struct("topping_id", "topping_name").alias("_t")
    )
    collect = F.collect_set if distinct else F.collect_list
    per_order = named.groupBy("order_id").agg(F.array_sort(collect("_t")).alias("_ts"))
    return per_order.select(
        "order_id",
        F.array_join(F.transform("_ts", lambda t: t["topping_id"].cast("string")), ",").alias(ids_name),
        F.concat(F.lit(prefix), F.array_join(F.transform("_ts", lambda t: t["topping_name"]), ", ")).alias("label"),
    )


def order_extras(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each order's extras (repeats kept) as ids and as ``Extra - A, B``."""
    return _order_topping_list(items, toppings, "extras", False, "extra_ids", "Extra - ")


def order_exclusions(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each order's distinct exclusions as ids and as ``Exclude - A, B``."""
    return _order_topping_list(items, toppings, "exclusions", True, "exclusion_ids", "Exclude - ")


ORDER_EXTRAS_SQL = _CLEAN_SQL + """
SELECT i.order_id, string_agg(CAST(t.topping_id AS VARCHAR), ',' ORDER BY t.topping_id) AS extra_ids,
       'Extra - ' || string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS label
FROM items i, unnest(i.extras) AS u(id) JOIN pizza_toppings t ON t.topping_id = u.id GROUP BY 1
"""

ORDER_EXCLUSIONS_SQL = _CLEAN_SQL + """,
e AS (SELECT DISTINCT i.order_id, t.topping_id, t.topping_name
           FROM items i, unnest(i.exclusions) AS u(id) JOIN pizza_toppings t ON t.topping_id = u.id)
SELECT order_id, string_agg(CAST(topping_id AS VARCHAR), ',' ORDER BY topping_id) AS exclusion_ids,
       'Exclude - ' || string_agg(topping_name, ', ' ORDER BY topping_id) AS label
FROM e GROUP BY 1
"""


def extra_recipe_flag(items: DataFrame, toppings: DataFrame, menu: DataFrame) -> DataFrame:
    """For every known extra on a menu pizza: does the base recipe hold several toppings?"""
    multi = recipes(menu).select("pizza_id", (F.size(F.array_distinct("ids")) > 1).alias("multi_topping"))
    extras = items.select("order_id", "pizza_id", F.explode("extras").alias("topping_id"))
    extras = extras.join(toppings.select("topping_id"), "topping_id", "left_semi")
    return extras.join(multi, "pizza_id", "inner").select("order_id", "topping_id", "multi_topping")


EXTRA_RECIPE_FLAG_SQL = _CLEAN_SQL + """
SELECT i.order_id, u.id AS topping_id, len(list_distinct(r.ids)) > 1 AS multi_topping
FROM items i, unnest(i.extras) AS u(id)
JOIN pizza_toppings t ON t.topping_id = u.id JOIN recipes r ON r.pizza_id = i.pizza_id
"""


VARIANT = ["pizza_id", "exclusions", "extras"]


def _topping_names(toppings: DataFrame) -> Column:
    """The whole topping lookup as one map value, id to name: a few rows, whatever the number of orders."""
    known = toppings.filter("topping_id is not null and topping_name is not null").select(F.struct("topping_id", "topping_name").alias("t"))
    return known.agg(F.map_from_entries(F.collect_list("t"))).scalar()


def _names(ids: Column, names: Column) -> Column:
    """Names of the distinct known ids, in id order."""
    known = F.filter(F.array_sort(F.array_distinct(ids)), lambda x: F.array_contains(F.map_keys(names), x))
    return F.transform(known, lambda x: F.element_at(names, x))


def _section(names: Column, title: str) -> Column:
    present = F.coalesce(F.size(names), F.lit(0)) > 0
    return F.when(present, F.concat(F.lit(title), F.array_join(names, ", "))).otherwise(F.lit(""))


def item_labels(items: DataFrame, menu: DataFrame, toppings: DataFrame) -> DataFrame:
    """``Name[ - Exclude A, B][ - Extra C]`` for every pizza on the menu."""
    rows = items.join(menu.select("pizza_id", "pizza_name"), "pizza_id", "inner").withColumn("_names", _topping_names(toppings))
    return rows.select(
        "order_id",
        F.concat(
            F.col("pizza_name"),
            _section(_names(F.col("exclusions"), F.col("_names")), " - Exclude "),
            _section(_names(F.col("extras"), F.col("_names")), " - Extra "),
        ).alias("label"),
    )


ITEM_LABELS_SQL = _CLEAN_SQL + """,
n AS (SELECT i.*, row_number() OVER () AS rid FROM items i),
ex AS (SELECT rid, string_agg(topping_name, ', ' ORDER BY topping_id) AS names
       FROM (SELECT DISTINCT n.rid, t.topping_id, t.topping_name FROM n, unnest(n.exclusions) AS u(id)
             JOIN pizza_toppings t ON t.topping_id = u.id) GROUP BY rid),
xt AS (SELECT rid, string_agg(topping_name, ', ' ORDER BY topping_id) AS names
       FROM (SELECT DISTINCT n.rid, t.topping_id, t.topping_name FROM n, unnest(n.extras) AS u(id)
             JOIN pizza_toppings t ON t.topping_id = u.id) GROUP BY rid)
SELECT n.order_id, m.pizza_name || coalesce(' - Exclude ' || ex.names, '') || coalesce(' - Extra ' || xt.names, '') AS label
FROM n JOIN pizza_menu m ON n.pizza_id = m.pizza_id
LEFT JOIN ex ON ex.rid = n.rid LEFT JOIN xt ON xt.rid = n.rid
"""


def _ingredient_counts(variants: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per variant and known topping: count = 1 if in the recipe and not excluded, plus times added.

    ``variants`` carries the parsed recipe ``ids``; only toppings with a
    count above 0 appear.
    """
    not_excluded = F.filter(F.array_distinct("ids"), lambda x: ~F.array_contains(F.col("exclusions"), x))
    kept = variants.select(*VARIANT, F.explode(not_excluded).alias("topping_id"))
    added = variants.select(*VARIANT, F.explode("extras").alias("topping_id"))
    return (
        kept.unionByName(added)
        .join(toppings, "topping_id", "inner")
        .groupBy(*VARIANT, "topping_id", "topping_name")
        .agg(F.count("*").alias("n"))
    )


def ingredient_list(items: DataFrame, menu: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each pizza's ingredients alphabetically with counts, as ``Name: 2xA, B``.

    Each row is worked out by itself from its own lists, the recipe and the topping lookup.
    """
    rows = items.join(recipes(menu), "pizza_id", "inner").withColumn("_names", _topping_names(toppings))
    kept = F.filter(F.array_distinct("ids"), lambda x: ~F.array_contains(F.col("exclusions"), x))
    rows = rows.withColumn("_all", F.concat(kept, F.col("extras")))
    known = F.filter(F.array_distinct("_all"), lambda x: F.array_contains(F.map_keys("_names"), x))

    def part(x: Column) -> Column:
        name, n = F.element_at(F.col("_names"), x), F.size(F.filter("_all", lambda y: y == x))
        text = F.when(n >= 2, F.concat(n.cast("string"), F.lit("x"), name)).otherwise(name)
        return F.struct(F.lower(name).alias("_sort"), name.alias("_name"), text.alias("_text"))

    listed = F.array_join(F.transform(F.array_sort(F.transform(known, part)), lambda p: p["_text"]), ", ")
    return rows.select("order_id", F.concat(F.col("pizza_name"), F.lit(": "), listed).alias("ingredients"))


_INGREDIENTS_SQL = _CLEAN_SQL + """,
n AS (SELECT i.*, r.pizza_name, r.ids, row_number() OVER () AS rid FROM items i JOIN recipes r ON i.pizza_id = r.pizza_id),
parts AS (SELECT rid, id, 1 AS c FROM (SELECT DISTINCT n.rid, u.id, n.exclusions FROM n, unnest(n.ids) AS u(id))
          WHERE NOT list_contains(exclusions, id)
          UNION ALL
          SELECT n.rid, u.id, 1 AS c FROM n, unnest(n.extras) AS u(id)),
cnt AS (SELECT p.rid, t.topping_id, t.topping_name, SUM(c) AS c
        FROM parts p JOIN pizza_toppings t ON t.topping_id = p.id GROUP BY 1, 2, 3)
"""

INGREDIENT_LIST_SQL = _INGREDIENTS_SQL + """
SELECT n.order_id, n.pizza_name || ': ' || coalesce(
         (SELECT string_agg(CASE WHEN c >= 2 THEN CAST(c AS VARCHAR) || 'x' || topping_name ELSE topping_name END,
                            ', ' ORDER BY lower(topping_name), topping_name)
          FROM cnt WHERE cnt.rid = n.rid), '') AS ingredients
FROM n
"""


def ingredient_usage(items: DataFrame, runs: DataFrame, menu: DataFrame, toppings: DataFrame) -> DataFrame:
    """Total quantity of each ingredient in delivered pizzas.

    Delivered pizzas are first counted per variant (pizza, exclusions,
    extras); the ingredient arithmetic then runs once per variant and is
    weighted by its count.
    """
    delivered = _delivered_counts(items, runs, *VARIANT).withColumnRenamed("n", "_items")
    variants = delivered.join(recipes(menu), "pizza_id", "inner")
    counts = _ingredient_counts(variants.drop("_items"), toppings)
    weighted = counts.join(delivered, VARIANT, "inner")
    return weighted.groupBy("topping_id", "topping_name").agg(
        F.sum(F.col("n") * F.col("_items")).cast("bigint").alias("quantity")
    )


INGREDIENT_USAGE_SQL = _CLEAN_SQL + """,
d AS (SELECT i.* FROM items i JOIN runs r ON i.order_id = r.order_id AND r.distance > 0),
n AS (SELECT d.*, r.ids, row_number() OVER () AS rid FROM d JOIN recipes r ON d.pizza_id = r.pizza_id),
parts AS (SELECT rid, id, 1 AS c FROM (SELECT DISTINCT n.rid, u.id, n.exclusions FROM n, unnest(n.ids) AS u(id))
          WHERE NOT list_contains(exclusions, id)
          UNION ALL
          SELECT n.rid, u.id, 1 AS c FROM n, unnest(n.extras) AS u(id))
SELECT t.topping_id, t.topping_name, CAST(SUM(c) AS BIGINT) AS quantity
FROM parts p JOIN pizza_toppings t ON t.topping_id = p.id GROUP BY 1, 2
"""


# --- revenue -------------------------------------------------------------------------


def _revenue_parts(items, runs, prices, default_price):
    """Base revenue of delivered pizzas and extras counted on all and on delivered orders.

    Pizzas are summed per order and kind first, so the join with delivered
    orders carries one row per order and kind.
    """
    per_order = items.groupBy("order_id", "pizza_id").agg(
        F.count("*").alias("n"), F.sum(F.size("extras")).alias("x")
    )
    marked = per_order.join(
        delivered_orders(runs).withColumn("_d", F.lit(True)), "order_id", "left"
    ).withColumn("_d", F.coalesce(F.col("_d"), F.lit(False)))
    return marked.agg(
        F.coalesce(F.sum(F.when(F.col("_d"), _price(prices, default_price) * F.col("n"))), F.lit(0)).alias("base"),
        F.coalesce(F.sum("x"), F.lit(0)).alias("extras_all"),
        F.coalesce(F.sum(F.when(F.col("_d"), F.col("x"))), F.lit(0)).alias("extras_delivered"),
    )


def revenue(items: DataFrame, runs: DataFrame, prices: dict = PRICES, default_price: int = DEFAULT_PRICE) -> DataFrame:
    """List-price revenue of delivered pizzas."""
    counts = _delivered_counts(items, runs, "pizza_id")
    earned = F.sum(_price(prices, default_price) * F.col("n"))
    return counts.agg(F.coalesce(earned, F.lit(0)).cast("bigint").alias("revenue"))


REVENUE_SQL = _CLEAN_SQL + """
SELECT CAST(COALESCE(SUM(CASE WHEN i.pizza_id = 1 THEN 12 ELSE 10 END), 0) AS BIGINT) AS revenue
FROM items i JOIN runs r ON i.order_id = r.order_id AND r.distance > 0
"""


def revenue_with_extras(
    items: DataFrame, runs: DataFrame, prices: dict = PRICES, default_price: int = DEFAULT_PRICE,
    extra_price: int = EXTRA_PRICE,
) -> DataFrame:
    """Delivered revenue plus a charge per extra: on all orders, and on delivered orders only."""
    p = _revenue_parts(items, runs, prices, default_price)
    return p.select(
        (F.col("base") + extra_price * F.col("extras_all")).cast("bigint").alias("revenue_all_extras"),
        (F.col("base") + extra_price * F.col("extras_delivered")).cast("bigint").alias("revenue_delivered_extras"),
    )


REVENUE_WITH_EXTRAS_SQL = _CLEAN_SQL + """,
m AS (SELECT i.*, (i.order_id IN (SELECT order_id FROM runs WHERE distance > 0)) AS d FROM items i)
SELECT CAST(COALESCE(SUM(CASE WHEN d THEN CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END ELSE 0 END), 0) + COALESCE(SUM(len(extras)), 0) AS BIGINT) AS revenue_all_extras,
       CAST(COALESCE(SUM(CASE WHEN d THEN CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras) ELSE 0 END), 0) AS BIGINT) AS revenue_delivered_extras
FROM m
"""


def net_revenue(
    items: DataFrame, runs: DataFrame, prices: dict = PRICES, default_price: int = DEFAULT_PRICE,
    rate: str = PAY_RATE,
) -> DataFrame:
    """Delivered revenue minus runner pay per minute and per kilometre of timed orders."""
    base = revenue(items, runs, prices, default_price)
    pay = runs.filter(F.col("duration") > 0).agg(
        F.coalesce(F.sum("duration"), F.lit(0)).cast("decimal(20,0)").alias("minutes"),
        F.coalesce(F.sum("distance"), F.lit(0)).cast("decimal(22,2)").alias("km"),
    )
    r = F.lit(rate).cast("decimal(5,2)")
    total = pay.withColumn("revenue", base.select(F.col("revenue").cast("decimal(20,0)")).scalar())
    return total.select(
        (F.col("revenue") - r * F.col("minutes")).cast("decimal(14,2)").alias("net_by_minute"),
        (F.col("revenue") - r * F.col("km")).cast("decimal(14,2)").alias("net_by_km"),
    )


NET_REVENUE_SQL = _CLEAN_SQL + """,
b AS (SELECT COALESCE(SUM(CASE WHEN i.pizza_id = 1 THEN 12 ELSE 10 END), 0) AS revenue
      FROM items i JOIN runs r ON i.order_id = r.order_id AND r.distance > 0),
p AS (SELECT COALESCE(SUM(duration), 0) AS minutes, COALESCE(SUM(distance), 0) AS km FROM runs WHERE duration > 0)
SELECT CAST(revenue - 0.30 * minutes AS DECIMAL(14,2)) AS net_by_minute,
       CAST(revenue - 0.30 * km AS DECIMAL(14,2)) AS net_by_km FROM b, p
"""


# --- ratings and reports -----------------------------------------------------------


def ratings_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATING_LABELS, "rating_id int, rating string")


def rated_runs(runs: DataFrame, seed: int = 1) -> DataFrame:
    """Cleaned runs with a repeatable ``rating_id`` on delivered orders (null otherwise)."""
    rating = F.when(F.col("distance") > 0, keyed_rating(F.lit(str(seed)), F.col("order_id")))
    return runs.withColumn("rating_id", rating.cast("int"))


def ratings(runs: DataFrame, seed: int = 1) -> DataFrame:
    """Order, runner, rating id and its label."""
    spark = runs.sparkSession
    labels = ratings_lookup(spark)
    return rated_runs(runs, seed).join(labels, "rating_id", "left").select(
        "order_id", "runner_id", "rating_id", "rating"
    )


RATINGS_SQL = _CLEAN_SQL + """,
r AS (SELECT order_id, runner_id,
             CASE WHEN distance > 0 THEN CAST((('0x' || substr(md5('1:' || CAST(order_id AS VARCHAR)), 1, 8))::UBIGINT) % 5 + 1 AS INTEGER) END AS rating_id
      FROM runs)
SELECT order_id, runner_id, rating_id,
       CASE rating_id WHEN 1 THEN 'Very Unsatisfied' WHEN 2 THEN 'Unsatisfied' WHEN 3 THEN 'Neutral'
                      WHEN 4 THEN 'Satisfied' WHEN 5 THEN 'Very Satisfied' END AS rating
FROM r
"""


def order_report(items: DataFrame, runs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per timed delivery: customer, runner, rating, times, wait, speed, pizzas."""
    rated = rated_runs(runs, seed).filter(
        (F.col("duration") > 0) & F.col("distance").isNotNull() & F.col("pickup_time").isNotNull()
    )
    rows = rated.join(_order_sizes(items), "order_id", "inner")
    wait = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    return rows.select(
        "customer_id", "order_id", "runner_id", "rating_id", "order_time", "pickup_time",
        format_hms(wait).alias("wait_hms"), "duration", _speed().alias("speed_kmh"), "items",
    )


ORDER_REPORT_SQL = _CLEAN_SQL + f""",
sizes AS (SELECT order_id, COUNT(*) AS items, MAX(customer_id) AS customer_id, MIN(order_time) AS order_time FROM items GROUP BY 1),
w AS (SELECT s.customer_id, r.order_id, r.runner_id,
             CAST((('0x' || substr(md5('1:' || CAST(r.order_id AS VARCHAR)), 1, 8))::UBIGINT) % 5 + 1 AS INTEGER) AS rating_id,
             s.order_time, r.pickup_time, date_diff('second', s.order_time, r.pickup_time) AS secs,
             r.duration, r.distance, s.items
      FROM runs r JOIN sizes s ON r.order_id = s.order_id
      WHERE r.duration > 0 AND r.distance IS NOT NULL AND r.pickup_time IS NOT NULL)
SELECT customer_id, order_id, runner_id, CASE WHEN distance > 0 THEN rating_id END AS rating_id, order_time, pickup_time,
       (CASE WHEN secs < 0 THEN '-' ELSE '' END) ||
       lpad(CAST(abs(secs) // 3600 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((abs(secs) // 60) % 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(abs(secs) % 60 AS VARCHAR), 2, '0') AS wait_hms,
       duration,
       CAST({half_up("CAST(distance * 100 AS BIGINT) * 60", "duration * 100", 2)} AS DECIMAL(9,2)) AS speed_kmh,
       items
FROM w
"""


def runner_scorecard(runners: DataFrame, items: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per registered runner: orders, deliveries, success, mean speed and wait."""
    per_runner = runs.groupBy("runner_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("distance") > 0).alias("delivered"),
    )
    speeds = speed(runs).groupBy("runner_id").agg(
        ratio(F.sum("speed_kmh"), F.count("*"), 2, num_scale=2).cast("decimal(9,2)").alias("avg_speed_kmh")
    )
    waits = pickup_wait(items, runs).select("runner_id", F.col("avg_seconds_by_order").alias("avg_wait_seconds"))
    out = (
        runners.join(per_runner, "runner_id", "left")
        .join(speeds, "runner_id", "left")
        .join(waits, "runner_id", "left")
    )
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    delivered = F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint")
    return out.select(
        "runner_id", "registration_date", orders.alias("orders"), delivered.alias("delivered"),
        ratio(delivered, orders, 0, 100).cast("int").alias("success_pct"),
        "avg_speed_kmh", "avg_wait_seconds",
    )


RUNNER_SCORECARD_SQL = _WAITS_SQL + f""",
pr AS (SELECT runner_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE distance > 0) AS delivered FROM runs GROUP BY 1),
sp AS (SELECT runner_id, CAST({half_up("CAST(distance * 100 AS BIGINT) * 60", "duration * 100", 2)} AS DECIMAL(9,2)) AS kmh
       FROM runs WHERE duration > 0 AND distance IS NOT NULL),
sa AS (SELECT runner_id, CAST({half_up("SUM(CAST(kmh * 100 AS BIGINT))", "COUNT(*) * 100", 2)} AS DECIMAL(9,2)) AS avg_speed_kmh FROM sp GROUP BY 1),
wa AS (SELECT runner_id, CAST({signed_half_up("SUM(wait)", "COUNT(*)", 2)} AS DECIMAL(12,2)) AS avg_wait_seconds FROM waits GROUP BY 1)
SELECT r.runner_id, r.registration_date, CAST(COALESCE(pr.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(pr.delivered, 0) AS BIGINT) AS delivered,
       CAST({half_up("COALESCE(pr.delivered, 0)", "COALESCE(pr.orders, 0)", 0, 100)} AS INTEGER) AS success_pct,
       sa.avg_speed_kmh, wa.avg_wait_seconds
FROM runners r LEFT JOIN pr ON r.runner_id = pr.runner_id LEFT JOIN sa ON r.runner_id = sa.runner_id
LEFT JOIN wa ON r.runner_id = wa.runner_id
"""


def runner_weekly(items: DataFrame, runs: DataFrame, anchor: str = "2020-01-01") -> DataFrame:
    """Per runner and 7-day period of the order date: orders, deliveries and mean speed.

    An order is dated by its earliest pizza's ``order_time``; ``week`` counts
    7-day periods from ``anchor`` (week 1 starts on it, earlier dates give 0
    or below).  Orders without pizzas have no date and are left out.
    ``avg_speed_kmh`` is the mean of the orders' rounded speeds, rounded
    half up, over timed orders with a distance (null when there are none).
    """
    dated = runs.join(_order_sizes(items).select("order_id", "order_time"), "order_id", "inner")
    week = (F.floor(F.datediff(F.to_date("order_time"), F.lit(anchor).cast("date")) / 7) + 1).cast("int")
    timed = (F.col("duration") > 0) & F.col("distance").isNotNull()
    return dated.groupBy("runner_id", week.alias("week")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("distance") > 0).alias("delivered"),
        ratio(F.sum(F.when(timed, _speed())), F.count_if(timed), 2, num_scale=2).cast("decimal(9,2)").alias("avg_speed_kmh"),
    )


RUNNER_WEEKLY_SQL = _CLEAN_SQL + f""",
sizes AS (SELECT order_id, MIN(order_time) AS order_time FROM items GROUP BY 1),
d AS (SELECT r.*, CAST(floor((CAST(s.order_time AS DATE) - DATE '2020-01-01') / 7) + 1 AS INTEGER) AS week,
             CASE WHEN r.duration > 0 AND r.distance IS NOT NULL
                  THEN CAST({half_up("CAST(r.distance * 100 AS BIGINT) * 60", "r.duration * 100", 2)} AS DECIMAL(9,2)) END AS kmh
      FROM runs r JOIN sizes s ON r.order_id = s.order_id)
SELECT runner_id, week, COUNT(*) AS orders, COUNT(*) FILTER (WHERE distance > 0) AS delivered,
       CAST({half_up("SUM(CAST(kmh * 100 AS BIGINT))", "COUNT(kmh) * 100", 2)} AS DECIMAL(9,2)) AS avg_speed_kmh
FROM d GROUP BY 1, 2
"""


def service_level(items: DataFrame, runs: DataFrame, target_minutes: int = 60) -> DataFrame:
    """Per order date: the share of orders at the door within ``target_minutes``, and door-to-door times.

    An order's time runs from its earliest pizza's ``order_time`` to pickup
    plus the drive.  Orders that were cancelled, never assigned or have no
    times count as missed.
    """
    timed = (F.col("duration") > 0) & F.col("pickup_time").isNotNull()
    seconds = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time")) + 60 * F.col("duration").cast("bigint")
    orders = (
        _order_sizes(items).select("order_id", "order_time")
        .join(runs.select("order_id", "pickup_time", "duration"), "order_id", "left")
        .select(F.to_date("order_time").alias("order_date"), F.when(timed, seconds).cast("bigint").alias("_seconds"))
    )
    return orders.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        F.count("_seconds").alias("timed"),
        F.count_if(F.col("_seconds") <= 60 * target_minutes).alias("on_time"),
        ratio(F.count_if(F.col("_seconds") <= 60 * target_minutes), F.count("*"), 1, 100).cast("decimal(5,1)").alias("on_time_pct"),
        ratio(F.sum("_seconds"), F.count("_seconds"), 2).cast("decimal(12,2)").alias("avg_seconds"),
        F.min("_seconds").alias("min_seconds"),
        F.max("_seconds").alias("max_seconds"),
    )


SERVICE_LEVEL_SQL = _CLEAN_SQL + f""",
o AS (SELECT order_id, MIN(order_time) AS placed FROM items GROUP BY 1),
t AS (SELECT CAST(placed AS DATE) AS order_date,
             CASE WHEN duration > 0 AND pickup_time IS NOT NULL THEN date_diff('second', placed, pickup_time) + 60 * CAST(duration AS BIGINT) END AS s
      FROM o LEFT JOIN runs r ON r.order_id = o.order_id),
a AS (SELECT order_date, COUNT(*) AS orders, COUNT(s) AS timed, COUNT(*) FILTER (WHERE s <= 3600) AS on_time, SUM(s) AS total,
             MIN(s) AS min_seconds, MAX(s) AS max_seconds FROM t GROUP BY 1)
SELECT order_date, orders, timed, on_time, CAST({half_up("on_time", "orders", 1, 100)} AS DECIMAL(5,1)) AS on_time_pct,
       CAST({signed_half_up("total", "timed", 2)} AS DECIMAL(12,2)) AS avg_seconds, min_seconds, max_seconds
FROM a
"""


def add_product(
    menu: DataFrame, toppings: DataFrame, pizza_id: int = 3, name: str = "Supreme",
    topping_ids: list[int] | None = None, current: DataFrame | None = None,
) -> DataFrame:
    """The menu after adding (or replacing) one pizza with its recipe.

    ``current`` is the stored menu to merge into (rows keyed by pizza_id);
    input menu rows and the new pizza replace stored rows with the same id.
    Without ``topping_ids`` the recipe is every known topping.
    """
    parsed = menu.select(
        "pizza_id", "pizza_name", F.array_sort(F.array_distinct(digit_ids(F.col("toppings")))).alias("toppings")
    )
    if topping_ids is None:
        ids = toppings.agg(F.array_sort(F.collect_set("topping_id")).alias("toppings"))
    else:
        ids = toppings.sparkSession.range(1).select(
            F.array_sort(F.array_distinct(F.array(*[F.lit(int(t)) for t in topping_ids]))).alias("toppings")
        )
    new = ids.select(F.lit(pizza_id).cast("int").alias("pizza_id"), F.lit(name).alias("pizza_name"), "toppings")
    source = parsed.join(new.select("pizza_id"), "pizza_id", "left_anti").unionByName(new)
    if current is None:
        return source
    kept = current.select("pizza_id", "pizza_name", "toppings").join(source.select("pizza_id"), "pizza_id", "left_anti")
    return kept.unionByName(source)


ADD_PRODUCT_SQL = _CLEAN_SQL + """
SELECT pizza_id, pizza_name, list_sort(list_distinct(ids)) AS toppings FROM recipes WHERE pizza_id <> 3
UNION ALL
SELECT 3, 'Supreme', list_sort(list(topping_id)) FROM pizza_toppings
"""


# --- (spark, data_dir) jobs ---------------------------------------------------------


def _items(spark, data_dir):
    return clean_items(read_table(spark, data_dir, "customer_orders"))


def _runs(spark, data_dir):
    return clean_runs(read_table(spark, data_dir, "runner_orders"))


def _lookup(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def clean_items_job(spark, data_dir):
    """Clean ``customer_orders`` and save it as table ``delivery_items``."""
    return publish_table(_items(spark, data_dir), "delivery_items")


def clean_runs_job(spark, data_dir):
    """Clean ``runner_orders`` and save it as table ``delivery_runs``."""
    return publish_table(_runs(spark, data_dir), "delivery_runs")


def shift_registration_job(spark, data_dir):
    """Save the shifted runners as table ``delivery_runners`` (never over the input)."""
    return publish_table(shift_registration(_lookup(spark, data_dir, "runners")), "delivery_runners")


def item_count_job(spark, data_dir):
    return item_count(read_table(spark, data_dir, "customer_orders"))


def order_count_job(spark, data_dir):
    return order_count(read_table(spark, data_dir, "customer_orders"))


def orders_by_runner_job(spark, data_dir):
    return orders_by_runner(_runs(spark, data_dir))


def items_by_product_job(spark, data_dir):
    return items_by_product(_items(spark, data_dir), _runs(spark, data_dir), _lookup(spark, data_dir, "pizza_menu"))


def customer_product_mix_job(spark, data_dir):
    return customer_product_mix(_items(spark, data_dir), _lookup(spark, data_dir, "pizza_menu"))


def largest_order_job(spark, data_dir):
    return largest_order(_items(spark, data_dir), _runs(spark, data_dir))


def changed_items_job(spark, data_dir):
    return changed_items(_items(spark, data_dir), _runs(spark, data_dir))


def both_changes_job(spark, data_dir):
    return both_changes(_items(spark, data_dir), _runs(spark, data_dir))


def hourly_volume_job(spark, data_dir):
    return hourly_volume(_items(spark, data_dir))


def weekday_volume_job(spark, data_dir):
    return weekday_volume(_items(spark, data_dir))


def weekly_signups_job(spark, data_dir):
    return weekly_signups(_lookup(spark, data_dir, "runners"))


def pickup_wait_job(spark, data_dir):
    return pickup_wait(_items(spark, data_dir), _runs(spark, data_dir))


def prep_time_by_size_job(spark, data_dir):
    return prep_time_by_size(_items(spark, data_dir), _runs(spark, data_dir))


def customer_distance_job(spark, data_dir):
    return customer_distance(_items(spark, data_dir), _runs(spark, data_dir))


def duration_range_job(spark, data_dir):
    return duration_range(_runs(spark, data_dir))


def duration_summary_job(spark, data_dir):
    return duration_summary(_runs(spark, data_dir))


def speed_job(spark, data_dir):
    return speed(_runs(spark, data_dir))


def success_rate_job(spark, data_dir):
    return success_rate(_runs(spark, data_dir))


def recipe_ingredients_job(spark, data_dir):
    return recipe_ingredients(_lookup(spark, data_dir, "pizza_menu"), _lookup(spark, data_dir, "pizza_toppings"))


def top_extra_job(spark, data_dir):
    return top_extra(_items(spark, data_dir), _lookup(spark, data_dir, "pizza_toppings"))


def order_extras_job(spark, data_dir):
    return order_extras(_items(spark, data_dir), _lookup(spark, data_dir, "pizza_toppings"))


def extra_recipe_flag_job(spark, data_dir):
    return extra_recipe_flag(
        _items(spark, data_dir), _lookup(spark, data_dir, "pizza_toppings"), _lookup(spark, data_dir, "pizza_menu")
    )


def top_exclusion_job(spark, data_dir):
    return top_exclusion(_items(spark, data_dir), _lookup(spark, data_dir, "pizza_toppings"))


def order_exclusions_job(spark, data_dir):
    return order_exclusions(_items(spark, data_dir), _lookup(spark, data_dir, "pizza_toppings"))


def item_labels_job(spark, data_dir):
    return item_labels(
        _items(spark, data_dir), _lookup(spark, data_dir, "pizza_menu"), _lookup(spark, data_dir, "pizza_toppings")
    )


def revenue_job(spark, data_dir):
    return revenue(_items(spark, data_dir), _runs(spark, data_dir))


def revenue_with_extras_job(spark, data_dir):
    return revenue_with_extras(_items(spark, data_dir), _runs(spark, data_dir))


def ratings_job(spark, data_dir):
    """Save the ratings lookup (``delivery_ratings``) and the rated runs (``delivery_rated_runs``)."""
    runs = _runs(spark, data_dir)
    publish_table(ratings_lookup(spark), "delivery_ratings")
    publish_table(rated_runs(runs), "delivery_rated_runs")
    return ratings(runs)


def order_report_job(spark, data_dir):
    """Save the report as table ``delivery_order_report``."""
    return publish_table(order_report(_items(spark, data_dir), _runs(spark, data_dir)), "delivery_order_report")


def net_revenue_job(spark, data_dir):
    return net_revenue(_items(spark, data_dir), _runs(spark, data_dir))


def add_product_job(spark, data_dir):
    """Save the given menu with the new pizza merged in as table ``delivery_menu``, replacing an earlier copy."""
    merged = add_product(_lookup(spark, data_dir, "pizza_menu"), _lookup(spark, data_dir, "pizza_toppings"))
    return publish_table(merged, "delivery_menu")


def ingredient_list_job(spark, data_dir):
    return ingredient_list(
        _items(spark, data_dir), _lookup(spark, data_dir, "pizza_menu"), _lookup(spark, data_dir, "pizza_toppings")
    )


def ingredient_usage_job(spark, data_dir):
    return ingredient_usage(
        _items(spark, data_dir), _runs(spark, data_dir),
        _lookup(spark, data_dir, "pizza_menu"), _lookup(spark, data_dir, "pizza_toppings"),
    )


def runner_weekly_job(spark, data_dir):
    return runner_weekly(_items(spark, data_dir), _runs(spark, data_dir))


def service_level_job(spark, data_dir):
    return service_level(_items(spark, data_dir), _runs(spark, data_dir))


def runner_scorecard_job(spark, data_dir):
    return runner_scorecard(_lookup(spark, data_dir, "runners"), _items(spark, data_dir), _runs(spark, data_dir))
