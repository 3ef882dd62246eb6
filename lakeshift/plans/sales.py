"""Sales tables for dashboards, from the raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators import sales
from lakeshift.operators.envelope import decode_all_tables
from lakeshift.plans.gold import write_summary
from lakeshift.plans.history import versions
from lakeshift.plans.refresh import Refresh
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.sources.storage import run_dir
from lakeshift.spec import CUSTOMERS, ORDERS, SPECS

CUBE_TABLES = ("orders", "order_items", "customers", "products")


def sales_cube_job(spark: SparkSession, messages_path: str, root: str) -> DataFrame:
    """Bring four current tables under ``root`` up to date and replace the sales table beside them."""
    chain = Refresh(root, [SPECS[n] for n in CUBE_TABLES], summary=False)
    chain.run(read_messages(spark, messages_path))
    return write_summary(sales.sales_cube(*[chain.tables[n].read(spark) for n in CUBE_TABLES]), f"{root}/sales_cube")


def gold_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and amount per day, country and product category, with totals."""
    return sales_cube_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "sales_cube"))


def orders_as_sold_job(spark: SparkSession, messages_path: str, root: str) -> DataFrame:
    """Bring the current orders under ``root`` up to date and replace the table of orders as sold."""
    messages = read_messages(spark, messages_path)
    chain = Refresh(root, [ORDERS], summary=False)
    chain.run(messages)
    events = decode_all_tables(messages, [CUSTOMERS]).select("*", "after.city", "after.country")
    customers = versions(events, carry=("city", "country")).withColumnRenamed("record_key", "customer_id")
    return write_summary(sales.orders_as_sold(chain.tables["orders"].read(spark), customers), f"{root}/orders_as_sold")


def gold_orders_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's city and country at the time of the order."""
    return orders_as_sold_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "orders_as_sold"))
