"""Readers for change messages, change logs and current-state tables.

Messages have the topic-reader shape ``key binary, value binary, topic
string, partition int, offset long, timestamp timestamp``.  They come either
from a message broker (the ``kafka`` source, when its connector is on the
classpath) or from Parquet files holding the same columns, read as a batch
or as a file stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshift.spec import SPECS, TableSpec

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Current-state tables as stored: the wire row, and for customers the
# event time of the change that set the row.
STATE_EVENT_TIME = {"customers": True}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """:func:`table_path` as file streams take it, whether the table is one file or a folder of files.

    A stream refuses the plain path of a single file, but not a pattern that only this file matches.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_messages(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Messages stored as Parquet, with the declared message schema.

    ``partitions`` deals the rows out before they are decoded, for stores whose
    few files can't be split; it costs a shuffle of all messages.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return messages.repartition(partitions) if partitions else messages


def read_topics(spark: SparkSession, servers: str, topics: Iterable[str], starting: str = "earliest",
                ending: str = "latest") -> DataFrame:
    """Bounded read of broker topics from ``starting`` to ``ending`` offsets.

    Needs the ``kafka`` data source on the classpath.
    """
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
        .select(*MESSAGE_COLUMNS)
    )


def stream_topic(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic (or comma-separated topics) as a stream from the earliest offset,
    tolerating expired offsets.

    Needs the ``kafka`` data source on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        # Split topic partitions over the cores (no shuffle) so decoding is not
        # limited to one task per topic partition.
        .option("minPartitions", str(spark.sparkContext.defaultParallelism))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*MESSAGE_COLUMNS)


def stream_messages(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Message files arriving in ``folder`` as a stream, under the message schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_change_log(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """A table's change log; with a spec, under the spec's declared log schema,
    otherwise with the schema stored in its files."""
    if spec is None:
        return spark.read.parquet(path)
    return spark.read.schema(spec.log_schema).parquet(path)


def read_state(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A current-state table stored as plain Parquet under its declared row schema."""
    spec = SPECS[name]
    return spark.read.schema(spec.state_schema(STATE_EVENT_TIME.get(name, False))).parquet(path)
