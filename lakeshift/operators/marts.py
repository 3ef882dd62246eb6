"""The denormalized order summary and its parts.

One row per order x matching customer x matching payment; a missing
customer or payment gives one row with those columns null.  Item counts are
aggregated per order *before* the join (lines and distinct products), so the
join never multiplies item rows.

Join plan: orders meet customers on ``customer_id`` (broadcast when the
measured customers side is under the broadcast threshold, otherwise a
shuffle join whose skewed guest-customer partition adaptive execution
splits), then payments and item counts on ``order_id``; the two
``order_id`` joins are adjacent so they share one partitioning, and the
item counts come out of their aggregation already partitioned by
``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.codec import decode_money, micros_to_timestamp
from lakeshift.spec import ORDERS, PAYMENTS

SUMMARY_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_city",
    "customer_country",
    "order_date",
    "order_status",
    "total_amount",
    "payment_method",
    "payment_status",
    "payment_amount",
    "paid_at",
    "item_count",
    "unique_product_count",
    "updated_at",
]

SUMMARY_TYPES = dict.fromkeys(("order_id", "customer_id", "item_count", "unique_product_count"), T.LongType()) | dict.fromkeys(
    ("order_date", "paid_at", "updated_at"), T.TimestampType()) | dict.fromkeys(("total_amount", "payment_amount"), T.DecimalType(15, 2))
SUMMARY_SCHEMA = T.StructType([T.StructField(c, SUMMARY_TYPES.get(c, T.StringType())) for c in SUMMARY_COLUMNS])


def _money(name: str, spec) -> F.Column:
    c = spec.column(name)
    return decode_money(name, c.precision, c.scale)


def decoded_orders(orders: DataFrame, *others: str) -> DataFrame:
    """Orders in logical types: amount to decimal, dates to instants; ``others`` are kept as they are."""
    return orders.select(
        "order_id",
        "customer_id",
        micros_to_timestamp("order_date").alias("order_date"),
        "status",
        _money("total_amount", ORDERS).alias("total_amount"),
        micros_to_timestamp("updated_at").alias("updated_at"),
        *others,
    )


def decoded_payments(payments: DataFrame) -> DataFrame:
    """Payments in logical types for the summary, without the payment id."""
    return payments.select(
        "order_id",
        "payment_method",
        "payment_status",
        _money("amount", PAYMENTS).alias("amount"),
        micros_to_timestamp("paid_at").alias("paid_at"),
    )


def item_counts(items: DataFrame) -> DataFrame:
    """Per order: item lines (non-null item ids) and distinct non-null products."""
    return items.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        F.count_distinct("product_id").alias("unique_product_count"),
    )


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's details; a missing customer leaves them null."""
    c = customers.select("customer_id", "first_name", "last_name", "email", "city", "country")
    return orders.select("order_id", "customer_id", "status").join(c, "customer_id", "left").select(
        "order_id", "customer_id", "status", "first_name", "last_name", "email", "city", "country"
    )


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order with each of its payments; one row with nulls when it has none."""
    p = payments.select("payment_id", "order_id", "payment_method", "payment_status", "amount", "paid_at")
    return orders.select("order_id", "total_amount").join(p, "order_id", "left").select(
        "order_id", "total_amount", "payment_id", "payment_method", "payment_status", "amount", "paid_at"
    )


def order_summary(orders: DataFrame, customers: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """The denormalized order summary over current-state tables (wire-encoded input)."""
    o = decoded_orders(orders)
    c = customers.select(
        "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("email").alias("customer_email"),
        F.col("city").alias("customer_city"),
        F.col("country").alias("customer_country"),
    )
    p = decoded_payments(payments).withColumnRenamed("amount", "payment_amount")
    joined = (
        o.join(c, "customer_id", "left")
        .join(p, "order_id", "left")
        .join(item_counts(items), "order_id", "left")
    )
    return joined.select(*[F.col(c) if c != "order_status" else F.col("status").alias(c) for c in SUMMARY_COLUMNS])
