"""Dashboard summaries: one row per customer, one row per product.

Facts are aggregated per id before they meet the dimension, so a customer with
a third of all orders is combined where its rows are read, and no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.codec import decode_money, micros_to_timestamp
from lakeshift.spec import SPECS

# Room for ten billion of the largest amounts.
TOTAL = "decimal(25,2)"


def amount(table: str, column: str) -> F.Column:
    declared = SPECS[table].column(column)
    return decode_money(column, declared.precision, declared.scale)


def customer_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer row with the number, total amount and date range of its orders.

    Amounts that don't decode are left out of the total.  Customers without orders have nulls.
    """
    bought = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum(amount("orders", "total_amount")).cast(TOTAL).alias("ordered_amount"),
        micros_to_timestamp(F.min("order_date")).alias("first_order_date"),
        micros_to_timestamp(F.max("order_date")).alias("last_order_date"),
    )
    return customers.select("customer_id", "first_name", "last_name", "email", "city", "country").join(
        bought, "customer_id", "left")


def product_demand(products: DataFrame, inventory: DataFrame, items: DataFrame) -> DataFrame:
    """Every product row with its stock on hand over all inventory rows and what was ordered of it."""
    on_hand = inventory.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.sum("quantity").alias("inventory_quantity"))
    ordered = items.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units_ordered"),
        F.sum(amount("order_items", "subtotal")).cast(TOTAL).alias("ordered_amount"),
    )
    catalogue = products.select("product_id", "product_name", "category", amount("products", "price").alias("price"), "stock")
    return catalogue.join(on_hand, "product_id", "left").join(ordered, "product_id", "left")
