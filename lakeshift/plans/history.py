"""What the change log tells about the past: row versions, and references that had no parent at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.operators import changes as ch
from lakeshift.operators.envelope import decode_all_tables, project_images
from lakeshift.operators.timeline import nearest
from lakeshift.sources.concurrency import run_all
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.sources.storage import CurrentTable, fresh_path, run_dir, written_down
from lakeshift.spec import FOREIGN_KEYS, ORDERS, SHOP_TABLES, TableSpec

KEYS = ["table_name", "record_key"]
EVENT = ["operation", "partition", "offset"]
DAY_MS = 86_400_000


def versions(events: DataFrame, carry: tuple[str, ...] = ("after",)) -> DataFrame:
    """Every version of every row, with the time span [valid_from, valid_to) in which it held.

    ``events`` are keyed events of all tables.  Of events with one time only the last counts.  A version ends when the
    next event of its key begins, whatever that does; the newest has no end.  The events are decoded once and written down.
    """
    counted = ch.latest_per_key(events, [*KEYS, "event_timestamp"], [*EVENT, *carry], order=("offset", "partition"), skip_null_keys=False)
    counted = written_down(counted, "counted_events").where(F.col("record_key").isNotNull())
    ends = nearest(counted, KEYS, ["event_timestamp"], "event_timestamp", "valid_to", later=True)
    return ends.where(F.col("operation").isin(*ch.UPSERT_OPS)).select(
        *KEYS, F.col("event_timestamp").alias("valid_from"), "valid_to", *EVENT, *carry)


def history_table(root: str, spec: TableSpec) -> CurrentTable:
    """The history of one table: its wire columns, the time span of each version and the event that began it."""
    span = [("valid_from", T.LongType()), ("valid_to", T.LongType()), ("operation", T.StringType()),
            ("partition", T.IntegerType()), ("offset", T.LongType()), ("record_key", T.LongType())]
    return CurrentTable(f"{root}/{spec.name}", T.StructType([*spec.row_schema.fields, *[T.StructField(f"_{n}", t) for n, t in span]]))


def row_versions_job(spark: SparkSession, messages_path: str, root: str) -> DataFrame:
    """Write the history table of each replicated table under ``root``; returns all spans."""
    found = versions(decode_all_tables(read_messages(spark, messages_path)))
    staged = fresh_path(root, "_versions")
    found.write.mode("errorifexists").partitionBy("table_name").parquet(staged)
    found = spark.read.parquet(staged)
    span = ["valid_from", "valid_to", *EVENT, "record_key"]

    def write(spec: TableSpec) -> DataFrame:
        table = history_table(root, spec)
        own = found.where(F.col("table_name") == spec.name).select(
            project_images(F.col("after"), spec).alias("row"), *[F.col(c).alias(f"_{c}") for c in span])
        table.commit(own.select("row.*", *[f"_{c}" for c in span]))
        return table.read(spark).select(F.lit(spec.name).alias("table_name"), *[F.col(f"_{c}").alias(c) for c in span])

    written = run_all([lambda s=spec: write(s) for spec in SHOP_TABLES])
    return reduce(DataFrame.unionByName, written).select(*KEYS, "valid_from", "valid_to", *EVENT)


def row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each replicated row with the time span in which it held."""
    return row_versions_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "history"))


def orphan_changes(messages: DataFrame) -> DataFrame:
    """Child changes with a reference and a time: (constraint_name, event_timestamp, orphan).

    ``orphan`` is true when the parent was absent at that time: deleted by its last event so far, or never seen.
    Copies of a message count once.
    """
    # One digest stands for the message's place and bytes; the lengths keep its parts apart.
    parts = [F.col("topic").cast("binary"), F.col("partition").cast("string").cast("binary"), F.col("key"), F.col("value")]
    lengths = F.concat_ws(",", *[F.coalesce(F.length(p).cast("string"), F.lit("none")) for p in parts]).cast("binary")
    copy = F.unhex(F.sha2(F.concat(lengths, F.lit(b":"), *[F.coalesce(p, F.lit(b"")) for p in parts]), 256))
    events = decode_all_tables(messages.withColumn("copy", copy), keep=("copy",))
    reference = F.array(*[
        F.when((F.col("table_name") == spec.name) & F.col("operation").isin("c", "u"),
               F.struct(F.lit(fk.name).alias("constraint_name"), F.lit(fk.parent).alias("table_name"),
                        F.col("after").getField(fk.column).alias("record_key")))
        for spec in SHOP_TABLES for fk in FOREIGN_KEYS if fk in spec.foreign_keys
    ])
    references = F.filter(reference, lambda r: r.isNotNull() & r["record_key"].isNotNull())
    events = written_down(events.select(*KEYS, "event_timestamp", *EVENT, "copy", references.alias("references")), "references")
    nothing = F.lit(None)
    changes = events.where(F.col("event_timestamp").isNotNull()).select("copy", "event_timestamp", F.inline("references"))
    # Dealt out first: nearly all messages differ, so a task that drops copies holds as many as it reads.
    children = changes.repartition("copy").distinct().select(
        "constraint_name", *KEYS, "event_timestamp", F.lit(1).alias("child"), nothing.cast("boolean").alias("present"))
    parents = ch.latest_per_key(
        events.where(F.col("table_name").isin(*{fk.parent for fk in FOREIGN_KEYS})), [*KEYS, "event_timestamp"], ["operation"],
        order=("offset", "partition"), skip_null_keys=False)
    parents = parents.where(F.col("record_key").isNotNull()).select(
        nothing.cast("string").alias("constraint_name"), *KEYS, "event_timestamp", F.lit(0).alias("child"),
        F.coalesce(F.col("operation").isin(*ch.UPSERT_OPS), F.lit(False)).alias("present"))
    # At one instant the parent's event comes first.
    known = nearest(parents.unionByName(children), KEYS, ["event_timestamp", "child"], "present", "parent_present")
    return known.where("child = 1").select(
        "constraint_name", "event_timestamp", (~F.coalesce("parent_present", F.lit(False))).alias("orphan"))


def orphan_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key and UTC day, the child changes and those whose parent was absent at the time."""
    found = orphan_changes(read_messages(spark, table_path(data_dir, "cdc_messages")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("event_timestamp") / DAY_MS).cast("int"))
    return found.groupBy("constraint_name", day.alias("day")).agg(
        F.count("*").alias("changes"), F.count_if("orphan").alias("orphans"))


def stays(found: DataFrame, value: str) -> DataFrame:
    """Successive row versions with an equal ``value``, each beginning when the one before ends, as one stay.

    A gap between two versions ends the stay.  Returns ``record_key``, ``value``, ``entered_at``, ``left_at``
    (null while the stay lasts) and ``versions``.
    """
    span = found.select("record_key", "valid_from", "valid_to", value, F.struct("valid_to", value).alias("_own"))
    after = nearest(span, ["record_key"], ["valid_from"], "_own", "_last")
    goes_on = F.col("_last").isNotNull() & F.col("_last.valid_to").eqNullSafe(F.col("valid_from")) & F.col(f"_last.{value}").eqNullSafe(F.col(value))
    # A struct, since the first version may begin at no known time.
    begun = after.withColumn("_begin", F.when(~goes_on, F.struct("valid_from"))).drop("_own", "_last")
    dealt = nearest(begun, ["record_key"], ["valid_from"], "_begin", "_earlier").withColumn("_begin", F.coalesce("_begin", "_earlier"))
    return dealt.groupBy("record_key", "_begin", value).agg(
        F.max(F.struct("valid_from", "valid_to"))["valid_to"].alias("left_at"), F.count("*").alias("versions"),
    ).select("record_key", value, F.col("_begin.valid_from").alias("entered_at"), "left_at", "versions")


def order_status_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each order stayed in each status."""
    events = decode_all_tables(read_messages(spark, table_path(data_dir, "cdc_messages")), [ORDERS])
    found = versions(events.withColumn("status", F.col("after.status")), carry=("status",))
    return stays(found, "status").withColumnRenamed("record_key", "order_id")


def summary_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order summary row, the events that set its order, customer, payment and items."""
    from lakeshift.plans.refresh import SUMMARY_TABLES, Refresh
    from lakeshift.spec import SPECS

    chain = Refresh(run_dir(spark, "lineage"), [SPECS[n] for n in SUMMARY_TABLES], summary=False)
    chain.run(read_messages(spark, table_path(data_dir, "cdc_messages")))
    return summary_sources(*[chain.tables[name].events(spark).where("row is not null") for name in SUMMARY_TABLES])


def summary_sources(orders: DataFrame, customers: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """One row per summary row (order and payment) and event that it depends on; takes each table's current events."""

    def source(name: str, events: DataFrame, **links: str) -> DataFrame:
        event = F.struct(F.lit(name).alias("table_name"), "record_key", "operation", "event_timestamp", "partition", "offset")
        return events.select(event.alias("source"), *[F.col(f"row.{column}").alias(link) for link, column in links.items()])

    bought = source("orders", orders, order="order_id", customer="customer_id").withColumn("order_id", F.col("source.record_key"))
    paid = source("payments", payments, order="order_id").select("order", F.col("source").alias("payment"))
    rows = bought.join(paid, "order", "left").withColumn("payment_id", F.col("payment.record_key"))
    by_customer = rows.join(source("customers", customers, customer="customer_id").select("customer", F.col("source").alias("buyer")), "customer", "left")
    own = by_customer.select("order_id", "payment_id", F.explode(F.array("source", "payment", "buyer")).alias("source")).where("source is not null")
    lines = rows.select("order", "order_id", "payment_id").join(source("order_items", items, order="order_id"), "order")
    return own.unionByName(lines.select("order_id", "payment_id", "source")).select("order_id", "payment_id", "source.*")
