"""Silver streams: change logs to current-state tables, one micro-batch at a time.

The six table logs are read as one stream of keyed events whose after images
share one row struct.  Each micro-batch is applied in one step to all tables, of
which it rewrites only the parts that it has keys in.  A commit carries the stream's id and the batch's number: a micro-batch
replayed after a crash finds its own and only finishes what is missing, while a new stream
on existing tables always applies its batches.

State lives in the tables, not in a streaming state store: the checkpoint
only records which log files each batch covered.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.envelope import record_key
from lakeshift.plans.silver import WINNER_COLUMNS
from lakeshift.plans.state import ShopTables
from lakeshift.sources.storage import CurrentTable
from lakeshift.spec import SHOP_TABLES, SPECS, TableSpec, union_row_schema

DEFAULT_INTERVAL = "10 seconds"


def multiplexed_stream(spark: SparkSession, log_paths: dict[str, str],
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-table change-log folders as one stream of keyed events.

    ``max_files_per_trigger`` bounds each table's share of a micro-batch, so
    a backlog is worked off in batches of bounded size.
    """
    parts = []
    for name, path in log_paths.items():
        reader = spark.readStream.schema(SPECS[name].log_schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        parts.append(keyed_changes(reader.parquet(path), SPECS[name]))
    return reduce(DataFrame.unionByName, parts)


def keyed_changes(log: DataFrame, spec: TableSpec, specs=SHOP_TABLES) -> DataFrame:
    """A table's change log as keyed events, the after image widened to the fields of all tables."""
    after = F.col("after")
    fields = [
        (after.getField(f.name) if f.name in spec.column_names else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in union_row_schema(specs)
    ]
    return log.select(
        F.lit(spec.name).alias("table_name"), record_key(spec).alias("record_key"), *WINNER_COLUMNS,
        F.when(after.isNotNull(), F.struct(*fields)).alias("after"),
    )


def stream_id(spark: SparkSession) -> str:
    """The id that the running stream keeps in its checkpoint; a fixed word outside streams."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def run_silver_stream(spark: SparkSession, log_paths: dict[str, str], root: str, bounded: bool = True,
                      interval: str = DEFAULT_INTERVAL, max_files_per_trigger: int | None = None) -> ShopTables:
    """Stream the change logs into the current tables under ``root``.

    Layout: ``tables/<name>``, ``tables/_reports`` (changes applied per batch) and ``checkpoint``.
    """
    tables = ShopTables(f"{root}/tables")
    tables.ensure(spark)

    def step(changes: DataFrame, batch_id: int) -> None:
        if not changes.isEmpty():
            tables.apply(changes, f"{stream_id(changes.sparkSession)}/{batch_id}")

    writer = (
        multiplexed_stream(spark, log_paths, max_files_per_trigger).writeStream.foreachBatch(step)
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName(f"silver_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=interval)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"silver stream failed: {query.exception()}")
    return tables


class ApplyToCustomers:
    """The per-batch step of the customers stream: one-pass apply, one commit."""

    def __init__(self, target: CurrentTable, apply):
        self.target = target
        self.apply = apply

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not batch.isEmpty():
            self.target.commit(self.apply(self.target.read(spark), batch), f"{stream_id(spark)}/{batch_id}")


def run_customers_stream(spark: SparkSession, log_folder: str, target: CurrentTable, checkpoint: str, apply,
                         glob: str | None = None, bounded: bool = True, interval: str = DEFAULT_INTERVAL) -> None:
    """Stream a customers change log into ``target``, taking the schema from the existing log files."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = reader.parquet(log_folder).schema
    source = spark.readStream.schema(schema)
    if glob:
        source = source.option("pathGlobFilter", glob)
    writer = (
        source.parquet(log_folder).writeStream.foreachBatch(ApplyToCustomers(target, apply))
        .option("checkpointLocation", checkpoint)
        .queryName(f"silver_customers_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=interval)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"customers stream failed: {query.exception()}")
