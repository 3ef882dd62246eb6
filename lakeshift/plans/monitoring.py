"""Monitoring of the change stream itself: volume and lateness per table and day.

Both read the raw messages once and aggregate per (table, UTC broker day),
so they run as one scan, one JSON parse and one small shuffle of partial
aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.envelope import decode_all_tables
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.sources.storage import run_dir
from lakeshift.spec import SHOP_TABLES

# An event counts as late when the broker received it more than an hour after
# its event time: later than any reasonable micro-batch interval.
LATE_AFTER_MS = 3_600_000


def broker_day(ts) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events per table, UTC broker day and operation (null for undecodable messages)."""
    events = decode_all_tables(read_messages(spark, table_path(data_dir, "cdc_messages")))
    return events.groupBy("table_name", broker_day(F.col("kafka_timestamp")).alias("day"), "operation").agg(
        F.count(F.lit(1)).alias("events"))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and UTC broker day: events with an event time, how many arrived
    late, and the largest and mean delay between event time and broker time."""
    events = decode_all_tables(read_messages(spark, table_path(data_dir, "cdc_messages")))
    lag = (F.unix_millis(F.col("kafka_timestamp")) - F.col("event_timestamp")).alias("lag_ms")
    timed = events.filter(F.col("event_timestamp").isNotNull()).select(
        "table_name", broker_day(F.col("kafka_timestamp")).alias("day"), lag)
    return timed.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_ms") > LATE_AFTER_MS).alias("late_events"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.round(F.avg("lag_ms"), 3).alias("mean_lag_ms"),
    )


# Keys reported per table by the churn report.
CHURN_TOP = 10


def key_churn(spark: SparkSession, data_dir: str, top: int = CHURN_TOP) -> DataFrame:
    """Per table, the ``top`` keys with the most change events and their share of the table's events.

    Hot keys (a flash-sale stock row, a guest customer) are what skews the
    per-key jobs; this report finds them.  Counts are combined map-side and
    written once; the top keys of each table come from an ordered limit
    (each task keeps its best rows), so no table is gathered into one task.
    """
    events = decode_all_tables(read_messages(spark, table_path(data_dir, "cdc_messages")))
    counts = events.groupBy("table_name", "record_key").agg(F.count(F.lit(1)).alias("events"))
    # Written once: the per-table reports below read it instead of re-running the parse.
    staged = f"{run_dir(spark, 'key_churn')}/counts"
    counts.write.mode("errorifexists").parquet(staged)
    counts = spark.read.parquet(staged).filter(F.col("record_key").isNotNull())
    totals = counts.groupBy("table_name").agg(F.sum("events").alias("_total"))
    tops = []
    for spec in SHOP_TABLES:
        tops.append(counts.filter(F.col("table_name") == spec.name)
                    .orderBy(F.col("events").desc(), F.col("record_key").asc()).limit(top))
    ranked = reduce(DataFrame.unionByName, tops).join(F.broadcast(totals), "table_name")
    return ranked.select(
        "table_name", "record_key", "events",
        F.round(F.col("events") / F.col("_total"), 6).alias("share"),
    )


def log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition of the customers change log: rows written twice and offsets missing between the first and the last.

    A crash can write a batch twice, and a source that tolerates lost offsets leaves gaps without an error.
    Copies are merged per offset first, so a partition with most of the log is spread over all tasks.
    """
    log = spark.read.parquet(table_path(data_dir, "customer_log"))
    offsets = log.groupBy("topic", "partition", "offset").agg(F.count("*").alias("copies"))
    found = offsets.groupBy("topic", "partition").agg(
        F.sum("copies").alias("log_rows"), F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
    )
    return found.select(
        "topic", "partition", "log_rows", "messages", (F.col("log_rows") - F.col("messages")).alias("repeated_rows"),
        "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
    )
