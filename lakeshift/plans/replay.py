"""Snapshot replay: a full snapshot re-applied to the table it was taken from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import changes as ch
from lakeshift.operators.envelope import decode_envelope, record_key, snapshot_messages
from lakeshift.plans.bronze import SNAPSHOT_TS_MS
from lakeshift.sources.messages import read_state, table_path
from lakeshift.sources.storage import CurrentTable, fresh_path, run_dir
from lakeshift.spec import PRODUCTS


def snapshot_changes(rows: DataFrame, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Snapshot messages of the keyed rows, decoded back into keyed change events.

    Each message gets a distinct offset, as it would on the topic.
    """
    messages = snapshot_messages(rows.filter(F.col(PRODUCTS.key).isNotNull()), PRODUCTS, ts_ms).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    events = decode_envelope(messages, PRODUCTS)
    return events.select(
        record_key(PRODUCTS).alias(PRODUCTS.key), F.col("op").alias("operation"),
        F.col("ts_ms").alias("event_timestamp"), "partition", "offset", "after",
    )


def apply_snapshot(target: DataFrame, changes: DataFrame) -> DataFrame:
    won = ch.latest_per_key(changes, [PRODUCTS.key], ["operation", "event_timestamp", "partition", "offset", "after"])
    rows = won.select(
        F.col(PRODUCTS.key), *[F.col("after").getField(c).alias(c) for c in PRODUCTS.column_names[1:]], "operation"
    )
    return ch.apply_changes(target, rows, PRODUCTS.key)


def snapshot_replay_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a snapshot of the products table to it twice, as two batches."""
    table = CurrentTable(f"{run_dir(spark, 'snapshot_replay')}/products", PRODUCTS.state_schema())
    table.commit(read_state(spark, table_path(data_dir, "cur_products"), "products"))
    changes = snapshot_changes(table.read(spark))
    changes_path = fresh_path(table.path, "_snapshot")
    changes.write.mode("errorifexists").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    for _ in range(2):
        table.commit(apply_snapshot(table.read(spark), changes))
    return table.read(spark)
