"""Realigning current-state tables with a full copy of the source after messages were lost.

Replaying a snapshot repairs missing inserts and updates, but never removes a row that the source has
deleted.  Here the stored tables are compared with the copy, and what differs is written as change
messages, deletes included, which then take the usual way into the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.envelope import decode_all_tables
from lakeshift.plans.bronze import SNAPSHOT_TS_MS
from lakeshift.plans.refresh import Refresh, until
from lakeshift.plans.state import ShopTables
from lakeshift.sources.messages import MESSAGE_COLUMNS, read_messages, table_path
from lakeshift.sources.storage import run_dir
from lakeshift.spec import TableSpec

KEEP_NULLS = {"ignoreNullFields": "false"}


def table_differences(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key whose rows differ: ``record_key, operation, changed_columns, after``.

    Both inputs have one ``record_key`` and ``row`` per live key.  ``operation`` turns the old
    state into the new one; ``changed_columns`` is null but for updates.
    """
    both = old.select("record_key", F.col("row").alias("old")).join(new.select("record_key", F.col("row").alias("after")), "record_key", "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(spec.column_names)]))
    operation = F.when(F.col("old").isNull(), "c").when(F.col("after").isNull(), "d").when(F.size(changed) > 0, "u")
    return both.select("record_key", operation.alias("operation"), F.when(operation == "u", changed).alias("changed_columns"), "after").where(
        "operation IS NOT NULL")


def difference_messages(differences: DataFrame, spec: TableSpec, ts_ms: int) -> DataFrame:
    """The differences as messages on the table's topic, with ``ts_ms`` as their event time.

    The key stands in ``before`` wherever ``after`` does not hold it, as in a delete.
    """
    key = F.struct(F.col("record_key").alias(spec.key))
    before = F.when(F.col("after").getField(spec.key).isNull(), key)
    event = F.struct(before.alias("before"), "after", F.col("operation").alias("op"), F.lit(ts_ms).cast("long").alias("ts_ms"))
    return differences.select(
        F.lit(spec.name).alias("table_name"), "record_key", "operation", "changed_columns",
        F.to_json(key).cast("binary").alias("key"), F.to_json(event, KEEP_NULLS).cast("binary").alias("value"),
        F.lit(spec.topic()).alias("topic"))


def reconcile(tables: ShopTables, copy: ShopTables, messages_path: str, spark: SparkSession, ts_ms: int) -> DataFrame:
    """Bring ``tables`` to the state of ``copy``; returns the differences that there were.

    They are written to ``messages_path`` first and read from there, so what is applied is what was recorded.
    """
    def live(state: ShopTables, name: str) -> DataFrame:
        return state[name].events(spark).where("row IS NOT NULL")

    found = reduce(DataFrame.unionByName, [
        difference_messages(table_differences(live(tables, name), live(copy, name), spec), spec, ts_ms) for name, spec in tables.specs.items()])
    numbered = found.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.timestamp_millis(F.lit(ts_ms))})
    numbered.write.mode("errorifexists").parquet(messages_path)
    written = read_messages(spark, messages_path).select(*MESSAGE_COLUMNS)
    tables.apply(decode_all_tables(written, tables.specs.values()), messages_path)
    return spark.read.parquet(messages_path).select("table_name", "record_key", "operation", "changed_columns")


def snapshot_reconciliation(spark: SparkSession, data_dir: str, cut: str = "2026-03-15 00:00:00") -> DataFrame:
    """What tables that got no messages since ``cut`` (UTC) lack, against the state after all messages."""
    messages = read_messages(spark, table_path(data_dir, "cdc_messages"))
    root = run_dir(spark, "reconcile")
    stale, fresh = Refresh(f"{root}/stale", summary=False), Refresh(f"{root}/fresh", summary=False)
    stale.run(until(messages, cut))
    fresh.run(messages)
    return reconcile(stale.tables, fresh.tables, f"{root}/differences", spark, SNAPSHOT_TS_MS)
