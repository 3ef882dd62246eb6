"""Bronze streams: topic messages to append-only change logs, one query per table.

Each table's topic is its own streaming query with its own checkpoint, as
topics are read independently from a broker.  The Parquet file sink commits
a micro-batch's files in its metadata log before the checkpoint records the
batch, so a batch replayed after a crash is recognised by its id and its
rows are not written twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.operators.envelope import bare_log, bronze_log
from lakeshift.spec import SHOP_TABLES, TableSpec

DEFAULT_INTERVAL = "10 seconds"


def _trigger(writer, bounded: bool, interval: str):
    return writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=interval)


def start_log_stream(
    messages: DataFrame,
    spec: TableSpec,
    log_path: str,
    checkpoint: str,
    bounded: bool = True,
    interval: str = DEFAULT_INTERVAL,
    bare: bool = False,
    prefix: str = "shopdb",
    schema: str = "public",
) -> StreamingQuery:
    """Start the stream appending one table's decoded messages to its change log."""
    own = messages.filter(F.col("topic") == spec.topic(prefix, schema))
    log = bare_log(own, spec) if bare else bronze_log(own, spec)
    writer = (
        log.writeStream.format("parquet")
        .outputMode("append")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .queryName(f"bronze_{spec.name}_{uuid.uuid4().hex[:8]}")
    )
    return _trigger(writer, bounded, interval).start()


def run_log_streams(
    spark: SparkSession,
    source: Callable[[TableSpec], DataFrame],
    log_root: str,
    checkpoint_root: str,
    specs: Iterable[TableSpec] = SHOP_TABLES,
    bounded: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> dict[str, str]:
    """Run one change-log stream per table, all started together.

    ``source(spec)`` returns a fresh streaming message DataFrame for each
    table's query: the table's own topic from a broker, or a message folder
    that the query filters by topic.
    A bounded run processes all available input and waits for every query;
    an unbounded run ends when any query ends and stops the others.
    Returns the log folder of each table.
    """
    queries, paths = [], {}
    try:
        for spec in specs:
            paths[spec.name] = f"{log_root}/{spec.name}"
            queries.append(
                start_log_stream(source(spec), spec, paths[spec.name], f"{checkpoint_root}/{spec.name}", bounded, interval)
            )
        if bounded:
            for q in queries:
                q.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
    return paths
