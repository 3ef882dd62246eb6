"""The current state of all replicated tables, kept up to date batch by batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.operators import changes as ch
from lakeshift.sources.concurrency import run_all
from lakeshift.sources.keyed import BUCKETS, SET_BY, KeyedTable, is_live
from lakeshift.sources.storage import CurrentTable, written_down
from lakeshift.spec import SHOP_TABLES, TableSpec

STATE_KEYS = ["table_name", "record_key"]

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("deletes", T.LongType()),
    T.StructField("upserts", T.LongType()),
    T.StructField("ignored", T.LongType()),
    T.StructField("batch", T.StringType()),
])


def batch_changes(events: DataFrame) -> DataFrame:
    """The winning event per table and key of one batch."""
    return ch.latest_per_key(events, STATE_KEYS, [*SET_BY[1:], "after"])


class ShopTables:
    """The current-state tables under ``root``, one folder each, and the report of what batches changed.

    ``events`` given to :meth:`apply` have ``table_name``, ``record_key``, the event's operation,
    time and position, and ``after``, an image with the fields of all tables.
    """

    def __init__(self, root: str, specs: Iterable[TableSpec] = SHOP_TABLES, buckets: int = BUCKETS):
        self.specs = {s.name: s for s in specs}
        self.tables = {s.name: KeyedTable(f"{root}/{s.name}", s.row_schema, buckets) for s in self.specs.values()}
        self.reports = CurrentTable(f"{root}/_reports", REPORT_SCHEMA)
        self.ensured = False

    def __getitem__(self, name: str) -> KeyedTable:
        return self.tables[name]

    def ensure(self, spark: SparkSession) -> None:
        """Create the tables that don't exist, empty."""
        if not self.ensured:
            run_all([lambda t=t: t.ensure(spark) for t in self.tables.values()])
        self.ensured = True

    def apply(self, events: DataFrame, batch: str, by_event_time: bool = False) -> None:
        """Apply one batch to every table that it changes, and report the changes.

        Each table commits on its own.  A batch that comes again, because a run stopped half-way, is
        applied only where it is missing.
        """
        if not self.reports.has_applied(events.sparkSession, batch):  # written last
            self.apply_winners(written_down(batch_changes(events), "winners", ("table_name",)), batch, by_event_time)

    def apply_winners(self, won: DataFrame, batch: str, by_event_time: bool = False) -> None:
        """:meth:`apply` for a batch already reduced to the winning event per table and key.

        ``won`` is read several times, so it should be stored rows.
        """
        spark = won.sparkSession
        self.ensure(spark)
        if self.reports.has_applied(spark, batch):
            return
        bucket = next(iter(self.tables.values())).bucket()
        counts = ch.change_counts(won.withColumn("bucket", bucket), ["table_name", "bucket"]).collect()  # tables times buckets
        touched = defaultdict(list)
        for r in counts:
            if by_event_time or r.deletes + r.upserts:
                touched[r.table_name].append(r.bucket)

        def merge(name: str) -> None:
            image = ", ".join(f"'{c}', after.{c}" for c in self.specs[name].column_names)
            own = won.where(F.col("table_name") == name).selectExpr(*SET_BY, f"if(after IS NULL, NULL, named_struct({image})) AS row")
            self.tables[name].merge(own, batch, touched[name], by_event_time)

        run_all([lambda n=name: merge(n) for name in self.tables if name in touched])
        if counts:
            names = sorted({r.table_name for r in counts})
            report = [(n, *[sum(r[c] for r in counts if r.table_name == n) for c in ("deletes", "upserts", "ignored")], batch) for n in names]
            self.reports.commit(spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1), batch)

    def settle(self, spark: SparkSession) -> None:
        """Write what batches have added to the tables' parts into whole parts."""
        run_all([lambda t=t: t.settle(spark) for t in self.tables.values()])

    def events(self, spark: SparkSession) -> DataFrame:
        """Per table and key ever seen, the event last applied and whether the key has a row."""
        return reduce(DataFrame.unionByName, [
            table.events(spark).select(F.lit(name).alias("table_name"), *SET_BY, is_live(F.col("operation")).alias("live"))
            for name, table in self.tables.items()
        ])

    def live(self, spark: SparkSession) -> DataFrame:
        """Per live key of every table, the event that set its row."""
        return self.events(spark).where("live").drop("live")
