"""Bronze: raw topic messages to typed, append-only change logs.

Also the message-level tools around that layer: text projection, topic
routing, schema-free peeks, per-topic counts, quarantine of broken
messages, detection of producer redeliveries, the multiplexed log that
gives all tables one shape, and snapshot messages from a current table.
None of these shuffles except the counts and the redelivery grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import envelope as env
from lakeshift.operators.audits import redeliveries
from lakeshift.sources.messages import read_change_log, read_messages, read_state, stream_messages, stream_path, table_path
from lakeshift.sources.storage import run_dir
from lakeshift.spec import SHOP_TABLES, SPECS, TableSpec
from lakeshift.streaming.bronze_stream import run_log_streams, start_log_stream

SNAPSHOT_TS_MS = 1772323200000
PEEK_PATHS = {
    "operation": "$.payload.op",
    "customer_id": "$.payload.after.customer_id",
    "city": "$.payload.after.city",
}


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "cdc_messages"))


def _topic(messages: DataFrame, name: str) -> DataFrame:
    return messages.filter(F.col("topic") == SPECS[name].topic())


# -- change logs ------------------------------------------------------------------
def read_logs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The union of per-table change logs, reduced to the shared lineage columns."""
    parts = [env.log_summary(read_change_log(spark, p, SPECS[n]), SPECS[n]) for n, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def bronze_all_tables_job(spark: SparkSession, messages_folder: str, log_root: str, checkpoint_root: str,
                          glob: str | None = None) -> DataFrame:
    """Append each table topic's messages to that table's own typed change log under ``log_root``.

    One bounded stream per table reads only its topic; its checkpoint makes a
    rerun append only messages not yet written.  Returns the logs' lineage columns.
    """
    paths = run_log_streams(spark, lambda spec: stream_messages(spark, messages_folder, glob), log_root,
                            checkpoint_root)
    return read_logs(spark, paths)


def bronze_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change logs of the six tables from the raw messages, every message kept."""
    root = run_dir(spark, "bronze")
    return bronze_all_tables_job(spark, stream_path(data_dir, "cdc_messages"), f"{root}/logs", f"{root}/checkpoints")


def bronze_stream_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change-log streams of all tables as they run continuously, here until the messages are read."""
    root = run_dir(spark, "bronze_stream")
    return bronze_all_tables_job(spark, stream_path(data_dir, "cdc_messages"), f"{root}/logs", f"{root}/checkpoints")


def _single_log(spark: SparkSession, data_dir: str, name: str, bare: bool) -> DataFrame:
    root = run_dir(spark, f"bronze_{name}")
    q = start_log_stream(
        stream_messages(spark, stream_path(data_dir, "cdc_messages")), SPECS[name], f"{root}/log", f"{root}/checkpoint",
        bounded=True, bare=bare,
    )
    q.awaitTermination()
    schema = SPECS[name].event_schema if bare else SPECS[name].log_schema
    return spark.read.schema(schema).parquet(f"{root}/log")


def bronze_customers_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers topic as the ten-column change log with message lineage."""
    return _single_log(spark, data_dir, "customers", bare=False)


def bronze_bare_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers topic read as bare events into the four-column log."""
    return _single_log(spark, data_dir, "customers", bare=True)


# -- decoding views --------------------------------------------------------------
def decode_wrapped_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders messages parsed from the event under ``payload`` only."""
    return env.decode_envelope(_topic(_messages(spark, data_dir), "orders"), SPECS["orders"], "wrapped")


def decode_envelope_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments messages in either envelope shape, naming the shape found."""
    return env.decode_envelope(_topic(_messages(spark, data_dir), "payments"), SPECS["payments"], "auto",
                               with_shape=True)


def message_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages with key and value as UTF-8 text."""
    return env.project_messages(_messages(spark, data_dir))


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-topic messages tagged with their table; heartbeats and unlisted topics dropped."""
    return env.route_topics(_messages(spark, data_dir)).select("table_name", "topic", "partition", "offset")


def event_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation, customer id and city pulled from raw customers messages by JSON path."""
    return env.event_peek(_topic(_messages(spark, data_dir), "customers"), PEEK_PATHS)


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic, every topic and every message counted."""
    return _messages(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def broken_messages_job(spark: SparkSession, messages_path: str, quarantine: str) -> DataFrame:
    """Write undecodable table-topic messages, raw, to a quarantine folder."""
    env.broken_messages(read_messages(spark, messages_path)).write.mode("append").parquet(quarantine)
    return spark.read.parquet(quarantine)


def broken_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages that do not decode into a change event, with the reason."""
    return broken_messages_job(spark, table_path(data_dir, "cdc_messages"), f"{run_dir(spark, 'quarantine')}/broken")


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once: equal key and value bytes in one topic partition."""
    return redeliveries(_messages(spark, data_dir), f"{run_dir(spark, 'redelivered')}/groups")


# -- multiplexed log ---------------------------------------------------------------
def multiplex(decoded: DataFrame, specs=SHOP_TABLES) -> DataFrame:
    """All tables' changes in one shape: images as JSON text of each table's
    declared fields (null fields left out), plus a table tag.

    ``decoded`` is the output of :func:`env.decode_all_tables`.
    """
    before = F.lit(None).cast("string")
    after = F.lit(None).cast("string")
    for spec in specs:
        is_t = F.col("table_name") == spec.name
        before = F.when(is_t, F.to_json(env.project_images(F.col("before"), spec))).otherwise(before)
        after = F.when(is_t, F.to_json(env.project_images(F.col("after"), spec))).otherwise(after)
    return decoded.select(
        "table_name",
        before.alias("before_json"),
        after.alias("after_json"),
        "operation",
        "event_timestamp",
        "offset",
    )


def demultiplex(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """One table's rows of the multiplexed log, with typed images restored."""
    row = spec.row_schema
    return tagged.filter(F.col("table_name") == spec.name).select(
        F.from_json("before_json", row).alias("before"),
        F.from_json("after_json", row).alias("after"),
        "operation",
        "event_timestamp",
        "offset",
    )


def multiplex_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six tables' change logs as one log with JSON images and a table tag."""
    return multiplex(env.decode_all_tables(_messages(spark, data_dir)))


def demultiplex_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders rows of the multiplexed log with typed images."""
    return demultiplex(multiplex_log(spark, data_dir), SPECS["orders"])


# -- snapshot ------------------------------------------------------------------------
def snapshot_events(spark: SparkSession, data_dir: str, ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Every current products row as a snapshot-read change message."""
    rows = read_state(spark, table_path(data_dir, "cur_products"), "products")
    return env.snapshot_messages(rows, SPECS["products"], ts_ms)
