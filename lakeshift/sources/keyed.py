"""Current-state tables split by key, so that a batch rewrites only the parts it touches.

A row belongs to one of a fixed number of buckets by the hash of its key.  A merge adds the
batch's changes as a layer to the buckets that it has keys in, so its cost depends on the batch, not
on the table; readers take each key from the layer that counts.  Now and then a bucket's layers are written as one.

Deleted keys stay as rows without values.  They keep the time of the event that deleted
them, which late events are compared with, and an emptied bucket needs no special case.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.operators.changes import DELETE_OP, UPSERT_OPS, WINNER_ORDER, latest_per_key
from lakeshift.sources.storage import CurrentTable, glob_paths, resolve_current

BUCKETS = 16
# The kinds of layers of a part: all its keys, or a batch that counts by its place among batches or by event time.
WHOLE, BY_BATCH, BY_TIME = "whole", "batch", "time"
# A part with this many layers is written whole before the next one is added.
MAX_LAYERS = 32
# What is kept of the event that set a key's row, besides the row.
SET_BY = ["record_key", "operation", "event_timestamp", "partition", "offset"]
SET_BY_TYPES = [T.LongType(), T.StringType(), T.LongType(), T.IntegerType(), T.LongType()]


def is_live(operation: Column) -> Column:
    return operation.isin(*UPSERT_OPS)


class BucketedTable(CurrentTable):
    """A table at ``path`` in ``buckets`` parts by a key; a commit replaces the parts that it holds rows of.

    Choose ``buckets`` so that one holds some 100 MB when the table is full-grown; it can't
    change later, since a key would then move to another bucket.
    """

    def __init__(self, path: str, stored: T.StructType, buckets: int = BUCKETS):
        self.stored, self.buckets = stored, buckets
        self.part = f"bucket_of_{buckets}"
        super().__init__(path, T.StructType([*stored.fields, T.StructField(self.part, T.IntegerType())]), (self.part,))

    def bucket(self, key: str = "record_key") -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def parts(self, spark: SparkSession) -> dict[int, str]:
        """Bucket -> folder of its newest committed content."""
        committed = {path: version for version, path in self._committed(spark).items()}
        newest: dict[int, tuple[int, str]] = {}
        for folder in glob_paths(spark, f"{self.path}/v=*/bucket_of_*"):
            attempt, name = folder.rsplit("/", 1)
            version = committed.get(f"{self.path}/{attempt.rsplit('/', 1)[1]}")
            part, bucket = name.split("=")
            if version is None:
                continue
            if part != self.part:
                raise ValueError(f"{self.path} is stored as {part}, not {self.part}")
            newest[int(bucket)] = max(newest.get(int(bucket), (-1, "")), (version, folder))
        return {bucket: folder for bucket, (_, folder) in newest.items()}

    def contents(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The stored rows of the given buckets (default: all)."""
        wanted = None if buckets is None else set(buckets)
        folders = [folder for bucket, folder in sorted(self.parts(spark).items()) if wanted is None or bucket in wanted]
        return spark.read.schema(self.stored).parquet(*folders) if folders else spark.createDataFrame([], self.stored)


class KeyedTable(BucketedTable):
    """A current-state table at ``path`` in ``buckets`` parts by record key.

    A part is one whole layer and the layers that later batches added to it.
    """

    def __init__(self, path: str, row: T.StructType, buckets: int = BUCKETS):
        self.row = row
        set_by = [T.StructField(f"_{n}", t) for n, t in zip(SET_BY, SET_BY_TYPES)]
        super().__init__(path, T.StructType([*row.fields, *set_by, T.StructField("_rank", T.LongType())]), buckets)
        self.schema = T.StructType([*self.schema.fields, T.StructField("_layer", T.StringType())])
        self.partition_by = (self.part, "_layer")

    def layers(self, spark: SparkSession) -> dict[int, list[tuple[str, str]]]:
        """Bucket -> kind and folder of its newest whole layer and of those added since, oldest first."""
        self.parts(spark)  # refuses a table with another number of buckets
        committed = {path.rsplit("/", 1)[1] for path in self._committed(spark).values()}
        found: dict[int, list[tuple[str, str]]] = {}
        for folder in sorted(glob_paths(spark, f"{self.path}/v=*/{self.part}=*/_layer=*")):
            attempt, bucket, kind = (name.split("=", 1)[1] for name in folder.rsplit("/", 3)[1:])
            if f"v={attempt}" in committed:
                added = [] if kind == WHOLE else found.get(int(bucket), [])
                found[int(bucket)] = [*added, (kind, folder)]
        return found

    def contents(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """One stored row per key of the given buckets (default: all)."""
        wanted = None if buckets is None else set(buckets)
        layers = [found for bucket, found in sorted(self.layers(spark).items()) if wanted is None or bucket in wanted]
        if not layers:
            return spark.createDataFrame([], self.stored)
        rows = spark.read.schema(self.stored).parquet(*[folder for found in layers for _, folder in found])
        if all(len(found) == 1 for found in layers):
            return rows
        return self._newest(rows, ["_record_key"]).select(*self.stored.names)

    def _newest(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Of the rows of several layers, the one that counts per key."""
        order = ("_rank", *[f"_{n}" for n in WINNER_ORDER])
        return latest_per_key(rows, keys, [n for n in self.stored.names if n != "_record_key"], order=order)

    def settle(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> None:
        """Write the given buckets (default: all with several layers) as one whole layer each."""
        wanted = None if buckets is None else set(buckets)
        layered = [found for b, found in self.layers(spark).items() if (len(found) > 1 if wanted is None else b in wanted)]
        if layered:
            rows = spark.read.schema(self.stored).parquet(*[folder for found in layered for _, folder in found])
            # Dealt out by part before the newest rows are found, so that they are written where they are; a key
            # has at most one row a layer, so no key is frequent.
            rows = self._newest(rows.withColumn(self.part, self.bucket("_record_key")).repartition(self.part), [self.part, "_record_key"])
            self.commit(rows.withColumn("_rank", F.lit(0).cast("long")).withColumn("_layer", F.lit(WHOLE)))

    def ensure(self, spark: SparkSession) -> None:
        """Create the table empty when it does not exist: one file without rows, which holds the columns."""
        if not self.exists(spark):
            CurrentTable(self.path, self.schema).commit(spark.createDataFrame([], self.schema))

    def events(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """One row per key ever applied: ``SET_BY`` and ``row``, null for deleted keys."""
        row = f"named_struct({', '.join(f"'{c}', `{c}`" for c in self.row.names)})"
        live = ", ".join(f"'{op}'" for op in UPSERT_OPS)
        return self.contents(spark, buckets).selectExpr(*[f"_{n} AS {n}" for n in SET_BY], f"CASE WHEN _operation IN ({live}) THEN {row} END AS row")

    def read(self, spark: SparkSession, version: int | None = None, event_time: bool = False) -> DataFrame:
        """The rows of the live keys; with ``event_time``, each with the time of the event that set it.

        Only the newest content can be read, so ``version`` must be left out.
        """
        if version is not None:
            raise ValueError("a keyed table has no whole versions")
        extra = ["event_timestamp"] if event_time else []
        return self.events(spark).where(is_live(F.col("operation"))).select("row.*", *extra)

    def merge(self, changes: DataFrame, batch: str | None = None, touched: Iterable[int] | None = None,
              by_event_time: bool = False) -> bool:
        """Apply ``changes`` (``SET_BY`` and ``row``, one per key) and commit the buckets they touch.

        An upsert replaces the row, a delete removes it, other operations change nothing.  With
        ``by_event_time`` a change counts only if it is later than what its key has seen, and other operations
        remove the row too; the order and grouping of batches then makes no difference.
        A ``batch`` that the table has applied before is left out.  ``touched`` are the buckets of the changes, if known.
        """
        spark = changes.sparkSession
        if batch is not None and self.has_applied(spark, batch):
            return False
        if not by_event_time:
            changes = changes.where(F.col("operation").isin(DELETE_OP, *UPSERT_OPS))
        if touched is None:
            touched = [r[0] for r in changes.select(self.bucket()).distinct().collect()]  # at most ``buckets``
        touched = list(touched)
        if not touched:
            return False
        kind = BY_TIME if by_event_time else BY_BATCH
        found = self.layers(spark)
        # Event times decide only between layers that no order of batches has ranked.
        full = [b for b in touched if len(found.get(b, [])) >= MAX_LAYERS or (by_event_time and BY_BATCH in dict(found.get(b, [])))]
        self.settle(spark, full)
        rank = 0 if by_event_time else self.next_version(spark) + 1
        rows = changes.selectExpr(*[f"{n} AS _{n}" for n in SET_BY], *[f"row.`{c}`" for c in self.row.names])
        rows = rows.withColumn("_rank", F.lit(rank).cast("long")).withColumn("_layer", F.lit(kind))
        return self.commit(rows.withColumn(self.part, self.bucket("_record_key")).repartition(self.part), batch)


def read_current(spark: SparkSession, location: str, event_time: bool = False) -> DataFrame:
    """The current rows of a stored table, whether plain Parquet, in whole versions or split by key.

    ``event_time`` adds the time of the event that set each row, where the table is split by key.
    """
    location = location.rstrip("/")
    split = glob_paths(spark, f"{location}/v=*/bucket_of_*")
    stored = spark.read.parquet(split[0] if split else resolve_current(spark, location))
    if "_record_key" not in stored.columns:
        return stored
    row = T.StructType([f for f in stored.schema if f.name not in {f"_{n}" for n in [*SET_BY, "rank", "layer"]} and not f.name.startswith("bucket_of_")])
    part = split[0].rsplit("/", 1)[1].split("=")[0] if split else next(c for c in stored.columns if c.startswith("bucket_of_"))
    return KeyedTable(location, row, int(part.rsplit("_", 1)[1])).read(spark, event_time=event_time)
