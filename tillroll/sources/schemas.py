"""Declared schemas of the twelve raw tables.

Every business column is nullable; the promises about non-null columns are
checked by the analyses where they matter, not enforced here.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    # loyalty
    "diner_sales": _schema(
        ("customer_id", StringType()), ("order_date", DateType()), ("product_id", IntegerType())
    ),
    "menu": _schema(
        ("product_id", IntegerType()), ("product_name", StringType()), ("price", IntegerType())
    ),
    "members": _schema(("customer_id", StringType()), ("join_date", DateType())),
    # delivery
    "customer_orders": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("pizza_id", IntegerType()),
        ("exclusions", StringType()),
        ("extras", StringType()),
        ("order_time", TimestampNTZType()),
    ),
    "runner_orders": _schema(
        ("order_id", LongType()),
        ("runner_id", LongType()),
        ("pickup_time", StringType()),
        ("distance", StringType()),
        ("duration", StringType()),
        ("cancellation", StringType()),
    ),
    "runners": _schema(("runner_id", LongType()), ("registration_date", DateType())),
    "pizza_menu": _schema(
        ("pizza_id", IntegerType()), ("pizza_name", StringType()), ("toppings", StringType())
    ),
    "pizza_toppings": _schema(("topping_id", IntegerType()), ("topping_name", StringType())),
    # subscription
    "plans": _schema(
        ("plan_id", IntegerType()), ("plan_name", StringType()), ("price", DecimalType(5, 2))
    ),
    "subscriptions": _schema(
        ("customer_id", LongType()), ("plan_id", IntegerType()), ("start_date", DateType())
    ),
    # retail
    "product_details": _schema(
        ("product_id", StringType()),
        ("price", IntegerType()),
        ("product_name", StringType()),
        ("category_id", IntegerType()),
        ("segment_id", IntegerType()),
        ("style_id", IntegerType()),
        ("category_name", StringType()),
        ("segment_name", StringType()),
        ("style_name", StringType()),
    ),
    "basket_lines": _schema(
        ("prod_id", StringType()),
        ("qty", IntegerType()),
        ("price", IntegerType()),
        ("discount", IntegerType()),
        ("member", BooleanType()),
        ("txn_id", StringType()),
        ("start_txn_time", TimestampNTZType()),
    ),
}
