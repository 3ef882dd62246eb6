"""Applying change events batch by batch, and what batching changes.

The change events are applied to the current-state tables (:mod:`lakeshift.plans.state`).
Batches are applied strictly in order, each committed before the next one starts.  A batch
that the tables have applied before is recognised by its source and id and
skipped, so a replay after a crash changes nothing.

Within a batch the latest event per key wins.  Across batches there is by default no
time check: a late event in a later batch overwrites newer state, and can
revive a deleted key.  :func:`silver_order_safe` applies the same batches by event time instead.  :func:`final_state_closed_form` computes the same
end state in two aggregations without running the batches, which is how
:func:`late_event_keys` finds the keys where batching changed the answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import changes as ch
from lakeshift.operators.envelope import decode_all_tables
from lakeshift.plans.silver import WINNER_COLUMNS
from lakeshift.plans.state import STATE_KEYS, ShopTables
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.sources.storage import run_dir, written_down
from lakeshift.spec import SHOP_TABLES

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: F.Column) -> F.Column:
    """Days since 1970-01-01 of an instant, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def keyed_events(messages: DataFrame, specs=SHOP_TABLES) -> DataFrame:
    """Decoded events of all tables with their UTC broker day; events without a
    record key are dropped by the winner aggregation."""
    return decode_all_tables(messages, specs, before_keys_only=True).select(
        *STATE_KEYS, *WINNER_COLUMNS, "after", utc_day(F.col("kafka_timestamp")).alias("batch_day")
    )


def apply_in_batches(spark: SparkSession, events: DataFrame, tables: ShopTables, batch_column: str = "batch_day",
                     replay: bool = False, source: str | None = None, by_event_time: bool = False) -> ShopTables:
    """Apply events batch by batch in ``batch_column`` order, committing each.

    A batch is known by ``source`` and its ``batch_column`` value.  Without a ``source`` every call is
    a new one, so its batches are always applied.  With ``replay`` every batch is
    submitted a second time right after its commit, as a restart between a
    batch's write and its checkpoint would; the tables have applied it, so nothing changes.

    The events are read once: the winners per key of all batches are stored first, apart for each
    batch and table, since they don't depend on what the tables hold.
    """
    source = source or uuid.uuid4().hex
    tables.ensure(spark)
    stored_by = (batch_column, "table_name")
    won = written_down(batch_winners(events, batch_column).hint("rebalance", *stored_by), "winners", stored_by)
    for value in [r[0] for r in won.select(batch_column).distinct().orderBy(batch_column).collect()]:
        batch = won.filter(F.col(batch_column) == F.lit(value)).drop(batch_column)
        for _ in range(2 if replay else 1):
            tables.apply_winners(batch, f"{source}/{value}", by_event_time)
    return tables


def batchwise_job(spark: SparkSession, messages_path: str, root: str, replay: bool = False,
                  by_event_time: bool = False) -> ShopTables:
    """Apply the table-topic events day by day (UTC broker day) to empty tables."""
    events = keyed_events(read_messages(spark, messages_path))
    tables = apply_in_batches(spark, events, ShopTables(f"{root}/current"), replay=replay, by_event_time=by_event_time)
    tables.settle(spark)
    return tables


def silver_batchwise_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state after applying each UTC day of messages as one micro-batch."""
    return batchwise_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "daily")).live(spark)


def silver_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily batches with every batch submitted twice; the replay is a no-op."""
    return batchwise_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "replay"), replay=True).live(spark)


def silver_order_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily batches applied by event time: late events neither revive nor overwrite newer rows.

    One row per key ever seen, with the event last in effect and whether the key has a row.
    """
    tables = batchwise_job(spark, table_path(data_dir, "cdc_messages"), run_dir(spark, "order_safe"), by_event_time=True)
    return tables.events(spark)


# -- the same end state without running the batches --------------------------------------
def final_state_closed_form(events: DataFrame, batch_column: str = "batch_day") -> DataFrame:
    """End state of :func:`apply_in_batches` computed declaratively.

    A key's state is set by its winner in the last batch whose winner is an
    insert, update, snapshot read or delete (other operations change
    nothing); it is live when that winner is not a delete.
    """
    return closed_form_from_batch_winners(batch_winners(events, batch_column), batch_column)


def batch_winners(events: DataFrame, batch_column: str = "batch_day", carry: tuple[str, ...] = ("after",)) -> DataFrame:
    """The winning event per key and batch, with its ``carry`` columns."""
    return ch.latest_per_key(events, [*STATE_KEYS, batch_column], [*WINNER_COLUMNS, *carry])


def closed_form_from_batch_winners(per_batch: DataFrame, batch_column: str = "batch_day", carry: tuple[str, ...] = ("after",)) -> DataFrame:
    effective = per_batch.filter(F.col("operation").isin(ch.DELETE_OP, *ch.UPSERT_OPS))
    last = ch.latest_per_key(effective, STATE_KEYS, [*WINNER_COLUMNS, *carry], order=(batch_column,))
    return last.filter(F.col("operation").isin(*ch.UPSERT_OPS))


def late_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose daily-batch state differs from the event-time state.

    Both answers come from one aggregation of the events per key and day:
    the event-time winner of a key is the latest of its daily winners, and
    the daily-batch state is the winner of its last effective day.
    """
    messages = read_messages(spark, table_path(data_dir, "cdc_messages"))
    per_batch = batch_winners(keyed_events(messages), carry=())
    batch = closed_form_from_batch_winners(per_batch, carry=()).select(
        *STATE_KEYS, F.col("operation").alias("batch_operation"), F.col("offset").alias("batch_offset"),
        F.col("partition").alias("_bp"))
    event = ch.latest_per_key(per_batch, STATE_KEYS, WINNER_COLUMNS).filter(
        F.col("operation").isin(*ch.UPSERT_OPS)).select(
        *STATE_KEYS, F.col("operation").alias("event_operation"), F.col("offset").alias("event_offset"),
        F.col("partition").alias("_ep"))
    both = batch.join(event, STATE_KEYS, "full_outer")
    differs = (
        F.col("batch_offset").isNull() | F.col("event_offset").isNull()
        | (F.col("batch_offset") != F.col("event_offset")) | (F.col("_bp") != F.col("_ep"))
    )
    return both.filter(differs).select(*STATE_KEYS, "batch_operation", "batch_offset", "event_operation",
                                       "event_offset")
