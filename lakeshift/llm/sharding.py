"""Contiguous, byte-balanced shards from global prefix sums.

Every row's position in the total byte count is the total of the partitions
before its own plus the running sum inside it.  Cutting that line at equal
targets gives shards that are contiguous in storage order and differ by at
most about one row's size.  Only row ids and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table, stored

# Rows of one partition are summed in runs of this many, so that one large
# partition does not become one large window.
RUN_ROWS = 1 << 14


def assign_shards(rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    ``size`` is a column of positive byte counts.  The row order is the order
    in which the rows are stored.  Repeated rows and null ids are rows like any
    other; an empty input gives an empty result.  Columns of ``rows`` named
    ``size``, ``shard`` or ``slot`` are replaced.  ``rows`` should hold ids
    and sizes only: all its columns are written once and shuffled once.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("size", "shard", "slot")]
    # The upper bits of the id are the partition, the lower 33 the row's place in it.
    fixed = stored(
        rows.select(F.struct(*kept).alias("row"), size.cast("long").alias("size"), F.monotonically_increasing_id().alias("place")),
        "shard-sizes",
    ).withColumn("run", F.expr(f"place div {RUN_ROWS}"))

    runs = fixed.groupBy("run").agg(F.sum("size").alias("run_bytes"), F.count("*").alias("run_rows"))
    runs = runs.withColumn("part", F.expr(f"run div {(1 << 33) // RUN_ROWS}"))
    parts = runs.groupBy("part").agg(F.sum("run_bytes").alias("part_bytes"), F.sum("run_rows").alias("part_rows"))
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = parts.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before_part), F.lit(0)).alias("part_start"),
        F.coalesce(F.sum("part_rows").over(before_part), F.lit(0)).alias("part_first"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
    )
    before_run = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        runs.join(parts, "part").select(
            "run",
            (F.col("part_start") + F.coalesce(F.sum("run_bytes").over(before_run), F.lit(0))).alias("run_start"),
            (F.col("part_first") + F.coalesce(F.sum("run_rows").over(before_run), F.lit(0))).alias("run_first"),
            "total",
        ),
        "shard-starts",
    )

    inside = Window.partitionBy("run").orderBy("place")
    placed = stored(
        fixed.withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside) - 1)
        .join(starts, "run")
        # The middle of the row decides, so a cut is off by half a row at most.
        .withColumn("middle", 2 * (F.col("run_start") + F.col("upto")) - F.col("size"))
        .select(
            "row", "size",
            F.least(F.lit(shards - 1), F.expr(f"cast(cast(middle as decimal(38, 0)) * {shards} div (2 * total) as int)")).alias("shard"),
            (F.col("run_first") + F.col("nth")).alias("index"),
        ),
        "shard-rows",
    )
    firsts = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", "size", "shard", (F.col("index") - F.col("first")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal UTF-8 bytes.

    A document counts its bytes plus one; a null text has none.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = docs.select("doc_id", F.crc32(text).alias("text_crc32"), (F.length(text) + 1).cast("long").alias("size"))
    return assign_shards(sizes, F.col("size"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
