"""The whole chain from messages to the order summary, run again and again on the same targets.

Each run takes the messages that no earlier run has seen, appends them to the change logs,
applies the logged rows to the current-state tables and rebuilds the summary.  What a run
covers is written down first, as offsets per topic and partition.  A run that stopped half-way is
finished by the next one with just the messages it had planned, and its finished steps are left out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.operators import marts
from lakeshift.operators.envelope import decode_all_tables
from lakeshift.plans.state import ShopTables
from lakeshift.sources.keyed import BUCKETS
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.sources.storage import CurrentTable, run_dir
from lakeshift.spec import SHOP_TABLES, SPECS, TableSpec, union_row_schema

SUMMARY_TABLES = ("orders", "customers", "payments", "order_items")
PROGRESS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("after", T.LongType()),
    T.StructField("upto", T.LongType()),
])


def log_schema(specs: Iterable[TableSpec] = SHOP_TABLES) -> T.StructType:
    """Rows of the change logs: images with the fields of all tables, record key and table."""
    row = union_row_schema(specs)
    fields = [("kafka_key", T.StringType()), ("before", row), ("after", row), ("operation", T.StringType()),
              ("event_timestamp", T.LongType()), ("topic", T.StringType()), ("partition", T.IntegerType()),
              ("offset", T.LongType()), ("kafka_timestamp", T.TimestampType()), ("record_key", T.LongType()),
              ("processed_at", T.TimestampType()), ("table_name", T.StringType())]
    return T.StructType([T.StructField(n, t) for n, t in fields])


class Refresh:
    """The stored results of the chain under ``root``, and the runs that extend them."""

    def __init__(self, root: str, specs: Iterable[TableSpec] = SHOP_TABLES, buckets: int = BUCKETS, summary: bool = True):
        self.specs = list(specs)
        self.progress = CurrentTable(f"{root}/progress", PROGRESS)
        self.done = CurrentTable(f"{root}/done", T.StructType([T.StructField("run", T.LongType())]))
        self.logs = CurrentTable(f"{root}/logs", log_schema(self.specs), ("table_name",))
        self.tables = ShopTables(f"{root}/current", self.specs, buckets)
        self.summary = CurrentTable(f"{root}/order_summary", marts.SUMMARY_SCHEMA) if summary else None

    def _plan(self, messages: DataFrame) -> int | None:
        """The number of the run to do, None when there is nothing new."""
        spark = messages.sparkSession
        last = self.progress.current_version(spark)
        if last is not None and not self.done.has_applied(spark, f"run/{last}"):
            return last
        topics = [s.topic() for s in self.specs]
        ends = messages.where(F.col("topic").isin(topics)).groupBy("topic", "partition").agg(F.max("offset").alias("end"))
        before = self.progress.read(spark).select("topic", "partition", F.col("upto").alias("after"))
        plan = ends.join(before, ["topic", "partition"], "full_outer").select(
            "topic", "partition", "after", F.greatest("end", "after").alias("upto"))
        rows = plan.collect()  # one row a topic partition
        if all(r.after is not None and r.after >= r.upto for r in rows):
            return None
        self.progress.commit(spark.createDataFrame(rows, PROGRESS))
        return self.progress.current_version(spark)

    def run(self, messages: DataFrame) -> bool:
        """Bring everything up to date with ``messages``, all that are there; False when none is new."""
        spark = messages.sparkSession
        run = self._plan(messages)
        if run is None:
            return False
        batch = f"run/{run}"
        if not self.logs.has_applied(spark, batch):
            plan = F.broadcast(self.progress.read(spark, run))  # one row a topic partition
            new = messages.join(plan, ["topic", "partition"]).where(
                (F.col("after").isNull() | (F.col("offset") > F.col("after"))) & (F.col("offset") <= F.col("upto"))).select(*messages.columns)
            self.logs.commit(decode_all_tables(new, self.specs).withColumn("processed_at", F.current_timestamp()), batch)
        self.apply(self.logs.read_batch(spark, batch), batch)
        self.done.commit(spark.createDataFrame([(run,)], self.done.schema), batch)
        return True

    def apply(self, logged: DataFrame, batch: str) -> None:
        """Apply the logged rows of one run to the tables and the summary; finished steps are left out."""
        self.tables.apply(logged, batch)
        if self.summary is not None:
            self.summary.commit(self.order_summary(logged.sparkSession), batch)

    def order_summary(self, spark: SparkSession) -> DataFrame:
        """The order summary as the current tables give it."""
        return marts.order_summary(*[self.tables[name].read(spark) for name in SUMMARY_TABLES])


def until(messages: DataFrame, cut: str) -> DataFrame:
    """The messages that the broker received before ``cut`` (UTC)."""
    return messages.where(F.unix_micros("timestamp") < F.unix_micros(F.lit(f"{cut}+00:00").cast("timestamp")))


def incremental_refresh(spark: SparkSession, data_dir: str, cut: str = "2026-03-15 00:00:00") -> DataFrame:
    """The order summary after two runs: the messages up to ``cut`` (UTC), then those that came since."""
    messages = read_messages(spark, table_path(data_dir, "cdc_messages"))
    chain = Refresh(run_dir(spark, "refresh"))
    chain.run(until(messages, cut))
    chain.run(messages)
    return chain.summary.read(spark)


def order_summary_from_messages_job(spark: SparkSession, messages_path: str, root: str) -> DataFrame:
    """Bring the logs, four current tables and the order summary under ``root`` up to date; returns the summary."""
    chain = Refresh(root, [SPECS[n] for n in SUMMARY_TABLES])
    chain.run(read_messages(spark, messages_path))
    return chain.summary.read(spark)


def order_summary_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order summary built straight from the raw topic messages."""
    return order_summary_from_messages_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "summary_from_messages"))


def silver_all_tables_job(spark: SparkSession, messages_path: str, root: str) -> DataFrame:
    """Bring the logs and all six current tables under ``root`` up to date.

    Returns, per live key, the table, key, operation, time and position of the event that set its row.
    """
    chain = Refresh(root, summary=False)
    chain.run(read_messages(spark, messages_path))
    return chain.tables.live(spark)


def silver_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of all six replicated tables; reports the winner per live key."""
    return silver_all_tables_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "silver_all"))
