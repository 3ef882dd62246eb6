"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.sources.messages import table_path
from lakeshift.sources.storage import run_dir

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# What Python workers get at once: whole texts and shingle sets are large, and a very
# long document can stand in every row of a batch.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint location and read it back.

    Cuts the lineage with files that survive the loss of any executor, fixes
    values that a recomputation could change, and gives the planner real sizes.
    The session keeps the batch limits: what the caller writes next runs the same functions on whole texts.
    """
    spark = df.sparkSession
    for setting, value in BATCH_LIMITS.items():
        spark.conf.set(setting, value)
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_rank(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 on in the given order.

    Rows are dealt by ranges of the order, so no task sorts more than its range; only one
    count a range is summed up.  Exactly equal rows get consecutive ranks.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of the id are the range, the lower 33 the row's place in it.
    placed = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        "rank", F.col("_start") + within + 1).drop("_part", "_start", "_place")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them when it has fewer.

    The choice depends on the key alone, so it is the same in every run.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(1 << 30)) < int(rows / total * (1 << 30)))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``rows`` labelled documents outside the held-out quarter.

    The sampled labels are few by construction, so they are broadcast and the
    documents are read without a shuffle.  Ids with contradictory labels and
    null labels are left out.
    """
    clean = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_most"))
        .where("label = _most")
        .select("doc_id", "label")
    )
    sample = hash_sample(clean, "doc_id", rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
