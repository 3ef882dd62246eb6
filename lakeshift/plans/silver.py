"""Silver: current state of each replicated table from its change events.

All messages taken as one batch are applied to empty targets: per table and
record key the winning event (greatest ``ts_ms``, nulls lowest, then offset,
then partition) decides; the key is live when the winner inserts, updates
or is a snapshot read, and its row is the winner's after image, still in
wire encoding.  Deletes and unknown operations leave the key absent.

The six-table job is in :mod:`lakeshift.plans.refresh`.  Where several tables are decoded here, one
JSON parse and one aggregation serve them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.codec import decode_money, micros_to_timestamp
from lakeshift.operators import changes as ch
from lakeshift.operators.envelope import decode_all_tables, decode_envelope, record_key
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.sources.storage import CurrentTable, run_dir
from lakeshift.spec import SHOP_TABLES, SPECS, TableSpec

WINNER_COLUMNS = ["operation", "event_timestamp", "partition", "offset"]


def table_events(messages: DataFrame, spec: TableSpec, prefix: str = "shopdb", schema: str = "public") -> DataFrame:
    """Keyed change events of one table: ``record_key``, winner columns, ``after``."""
    events = decode_envelope(messages.filter(F.col("topic") == spec.topic(prefix, schema)), spec)
    return events.select(
        record_key(spec).alias("record_key"),
        F.col("op").alias("operation"),
        F.col("ts_ms").alias("event_timestamp"),
        "partition",
        "offset",
        "after",
    )


def winners(events: DataFrame, group: tuple[str, ...] = ("record_key",)) -> DataFrame:
    """The winning event per key among keyed events."""
    carry = [c for c in events.columns if c not in group]
    return ch.latest_per_key(events, list(group), carry)


def live_rows(spec: TableSpec, won: DataFrame) -> DataFrame:
    """Wire rows of the keys whose winner is an upsert."""
    return won.filter(F.col("operation").isin(*ch.UPSERT_OPS)).select(
        *[F.col("after").getField(c).alias(c) for c in spec.column_names]
    )


def current_table(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Current state of one table, in wire encoding, from its messages."""
    return live_rows(spec, winners(table_events(messages, spec)))


def write_current(spark: SparkSession, rows: DataFrame, spec: TableSpec, target: str, batch: str | None = None,
                  keep_event_time: bool = False) -> CurrentTable:
    """Replace the table at ``target`` with a batch's result, unless it has applied ``batch`` before.

    An empty result is still written, with the row schema, so a batch
    without upserts leaves a readable, empty target rather than none.
    """
    table = CurrentTable(target, spec.state_schema(keep_event_time))
    table.commit(rows, batch)
    return table


def silver_table_job(spark: SparkSession, messages_path: str, spec: TableSpec, target: str) -> DataFrame:
    """Build one table's current state from its messages and write it to ``target``."""
    rows = current_table(read_messages(spark, messages_path), spec)
    return write_current(spark, rows, spec, target).read(spark)


def _silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    target = f"{run_dir(spark, 'silver')}/{name}"
    return silver_table_job(spark, table_path(data_dir, "cdc_messages"), SPECS[name], target)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers from the customers topic, values still wire-encoded."""
    return _silver(spark, data_dir, "customers")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products from the products topic, values still wire-encoded."""
    return _silver(spark, data_dir, "products")


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current inventory from the inventory topic; the hot stock row is reduced
    map-side like every other key."""
    return _silver(spark, data_dir, "inventory")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders from the orders topic, values still wire-encoded."""
    return _silver(spark, data_dir, "orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order items from the order_items topic, values still wire-encoded."""
    return _silver(spark, data_dir, "order_items")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payments from the payments topic, values still wire-encoded."""
    return _silver(spark, data_dir, "payments")


# -- all six tables -------------------------------------------------------------
def all_table_winners(messages: DataFrame, specs=SHOP_TABLES, carry: tuple[str, ...] = ("after",)) -> DataFrame:
    """Winner per (table, key) over the messages of all table topics, in one shuffle.

    ``carry`` lists what is shuffled besides the winner's operation and position.
    """
    events = decode_all_tables(messages, specs)
    return ch.latest_per_key(
        events.select("table_name", "record_key", *WINNER_COLUMNS, *carry),
        ["table_name", "record_key"],
        [*WINNER_COLUMNS, *carry],
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes, upserts and ignored keys per table for all messages as one batch."""
    won = all_table_winners(read_messages(spark, table_path(data_dir, "cdc_messages")), carry=())
    counts = ch.change_counts(won)
    tables = spark.createDataFrame([(s.name,) for s in SHOP_TABLES], "table_name string")
    return tables.join(counts, "table_name", "left").select(
        "table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("deletes", "upserts", "ignored")]
    )


# -- decoded current state --------------------------------------------------------
def decode_row(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Wire rows to logical values: money to decimal, microseconds to instants."""
    cols = []
    for c in spec.columns:
        if c.kind == "money":
            cols.append(decode_money(c.name, c.precision, c.scale).alias(c.name))
        elif c.kind == "timestamp":
            cols.append(micros_to_timestamp(c.name).alias(c.name))
        else:
            cols.append(F.col(c.name))
    return rows.select(*cols)


def customers_current_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers decoded to logical types, straight from the topic messages."""
    messages = read_messages(spark, table_path(data_dir, "cdc_messages"))
    return decode_row(current_table(messages, SPECS["customers"]), SPECS["customers"])


def products_current_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current product catalogue with price as a decimal and times as instants."""
    messages = read_messages(spark, table_path(data_dir, "cdc_messages"))
    return decode_row(current_table(messages, SPECS["products"]), SPECS["products"])


def orders_current_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with the amount as a decimal and dates as instants."""
    messages = read_messages(spark, table_path(data_dir, "cdc_messages"))
    return decode_row(current_table(messages, SPECS["orders"]), SPECS["orders"])

