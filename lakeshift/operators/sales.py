"""Sales tables: totals by day, country and category, and orders with the customer's address of the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.operators.marts import decoded_orders
from lakeshift.operators.summaries import TOTAL, amount
from lakeshift.operators.timeline import nearest

DAY_MICROS = 86_400_000_000


def utc_day(micros: Column) -> Column:
    """The UTC calendar day of epoch microseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY_MICROS)).cast("int"))


def sales_cube(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and amount per day, country and category, and their totals per day.

    Distinct orders can't be added up over categories, so each total is counted by itself.  Takes
    current tables in wire encoding.  Items without a current order are left out; an unknown country
    or category is null, which a row that covers all of them tells apart by its flag.
    """
    bought = orders.select("order_id", "customer_id", utc_day(F.col("order_date")).alias("order_day"))
    # One row per order and product first: a single order may have many lines.
    lines = items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(amount("order_items", "subtotal")).alias("amount"))
    sold = (
        lines.join(bought, "order_id")
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    day, country, category = F.col("order_day"), F.col("country"), F.col("category")
    totals = sold.groupingSets([[day, country, category], [day, country], [day, category], [day]], day, country, category).agg(
        (F.grouping("country") == 1).alias("all_countries"),
        (F.grouping("category") == 1).alias("all_categories"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("amount").cast(TOTAL).alias("amount"),
    )
    return totals.select("order_day", "all_countries", "country", "all_categories", "category", "order_count", "units", "amount")


def orders_as_sold(orders: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Each current order with city and country of its customer when the order was placed.

    ``customer_versions`` have ``customer_id``, ``valid_from``, ``valid_to`` (milliseconds), ``city`` and
    ``country``.  The log starts with customers that existed before, so a customer's first version also
    holds for earlier orders.  The address is null when the order has no date or no version held then.
    """
    version = F.struct("valid_from", "valid_to", "city", "country")
    began = customer_versions.select("customer_id", F.col("valid_from").alias("at"), version.alias("version"))
    first = began.groupBy("customer_id").agg(F.lit(None).cast("long").alias("at"), F.min("version").alias("version"))
    # Whole milliseconds below the order's time compare with whole milliseconds as the exact time does.
    placed = F.expr("(order_date - pmod(order_date, 1000)) div 1000")
    wire = orders.select("customer_id", placed.alias("at"), F.struct(*orders.columns).alias("sold"))
    dated = F.col("at").isNotNull() & F.col("customer_id").isNotNull()

    # One timeline a customer; at one instant its versions come before its orders.
    timeline = began.unionByName(first).unionByName(wire.where(dated), allowMissingColumns=True)
    timeline = timeline.withColumn("asks", F.col("sold").isNotNull().cast("int"))
    found = nearest(timeline, ["customer_id"], ["at", "asks"], "version", "held").where("asks = 1")
    held = F.when(F.col("held.valid_to").isNull() | (F.col("held.valid_to") > F.col("at")), F.col("held"))
    placed_orders = found.select("sold.*", held.alias("held")).unionByName(wire.where(~dated).select("sold.*"), allowMissingColumns=True)
    return decoded_orders(placed_orders, "held").select(
        "order_id", "customer_id", "order_date", F.col("status").alias("order_status"), "total_amount",
        F.col("held.city").alias("customer_city"), F.col("held.country").alias("customer_country"),
        F.col("held.valid_from").alias("customer_valid_from"))
