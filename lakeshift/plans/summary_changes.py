"""The order summary kept up to date row by row, with a table of what each run changed.

A run finds the orders that its messages affect, through the state before and after it: a changed
customer affects all orders of that customer, a moved payment the order that it left and the one it joined.
Only these orders are summarised again.  Rows that differ are recorded as changes, and only
the buckets that hold such rows are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.operators import marts
from lakeshift.plans.refresh import SUMMARY_TABLES, Refresh, until
from lakeshift.plans.state import ShopTables
from lakeshift.sources.keyed import BUCKETS, BucketedTable
from lakeshift.sources.messages import read_messages, table_path
from lakeshift.sources.storage import CurrentTable, run_dir
from lakeshift.spec import SPECS

CHANGES_SCHEMA = T.StructType([T.StructField("change", T.StringType()), *marts.SUMMARY_SCHEMA.fields])
COLUMNS = marts.SUMMARY_COLUMNS


def affected_orders(logged: DataFrame, tables: ShopTables) -> DataFrame:
    """The ids of orders that show something of the logged changes' keys in the present state of ``tables``."""
    spark = logged.sparkSession
    changed = logged.select("table_name", "record_key").where("record_key IS NOT NULL").distinct()

    def rows(name: str) -> DataFrame:
        keys = changed.where(F.col("table_name") == name).select("record_key")
        return tables[name].events(spark).where("row IS NOT NULL").join(keys, "record_key", "left_semi").select("row.*")

    orders = tables["orders"].read(spark).select("order_id", "customer_id")
    of_customers = orders.join(rows("customers").select("customer_id"), "customer_id", "left_semi")
    return reduce(DataFrame.union, [d.select("order_id") for d in (rows("orders"), rows("payments"), rows("order_items"), of_customers)]).distinct()


def only(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of the given orders; a missing id counts as an id."""
    return rows.join(orders.select(F.col("order_id").alias("_wanted")), F.col("order_id").eqNullSafe(F.col("_wanted")), "left_semi")


def net_rows(added: DataFrame, removed: DataFrame, columns: list[str], dealt_by: str | None = None) -> DataFrame:
    """How often each row is in ``added`` more than in ``removed``, as ``times``; rows in balance are left out.

    With ``dealt_by``, rows with one value of that column stay together in one partition.
    """
    both = added.select(*columns, F.lit(1).alias("_n")).union(removed.select(*columns, F.lit(-1).alias("_n")))
    both = both.repartition(dealt_by) if dealt_by else both
    return both.groupBy(*columns).agg(F.sum("_n").alias("times")).where("times <> 0")


class SummaryTable(BucketedTable):
    """The order summary in parts by order."""

    def __init__(self, path: str, buckets: int = BUCKETS):
        # A part always holds one row that is no summary row, so that it can become empty.
        super().__init__(path, T.StructType([*marts.SUMMARY_SCHEMA.fields, T.StructField("_is_row", T.BooleanType())]), buckets)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The present summary rows; earlier versions aren't whole, so ``version`` must be left out."""
        if version is not None:
            raise ValueError("a table in parts has no whole versions")
        return self.contents(spark).where("_is_row").select(*COLUMNS)

    def change(self, changes: DataFrame, batch: str) -> None:
        """Take out the deleted rows and put in the inserted ones, once for each ``batch``."""
        spark = changes.sparkSession
        touched = [r[0] for r in changes.select(self.bucket("order_id")).distinct().collect()]  # at most ``buckets``
        if not touched or self.has_applied(spark, batch):
            return
        old = self.contents(spark, touched).where("_is_row").select(*COLUMNS)
        inserted, deleted = [changes.where(F.col("change") == kind).select(*COLUMNS) for kind in ("insert", "delete")]
        added, removed = [d.withColumns({self.part: self.bucket("order_id"), "_is_row": F.lit(True)}) for d in (old.union(inserted), deleted)]
        marks = spark.createDataFrame([(b, False) for b in touched], f"{self.part} int, _is_row boolean")
        columns = self.schema.names
        rows = net_rows(added.unionByName(marks, allowMissingColumns=True), removed, columns, self.part)
        self.commit(rows.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))), batch)


class TrackedRefresh(Refresh):
    """The chain from messages to the order summary, which changes the summary only where messages affect it."""

    def __init__(self, root: str, buckets: int = BUCKETS):
        super().__init__(root, [SPECS[n] for n in SUMMARY_TABLES], buckets, summary=False)
        self.affected = CurrentTable(f"{root}/affected_orders", T.StructType([T.StructField("order_id", T.LongType())]))
        self.changes = CurrentTable(f"{root}/order_summary_changes", CHANGES_SCHEMA)
        self.summary = SummaryTable(f"{root}/order_summary", buckets)

    def apply(self, logged: DataFrame, batch: str) -> None:
        spark = logged.sparkSession
        # The state before the run is gone once its tables are written, so what it tells is kept.
        self.tables.ensure(spark)
        self.affected.commit(affected_orders(logged, self.tables), batch)
        self.tables.apply(logged, batch)
        if not self.changes.has_applied(spark, batch):
            orders = self.affected.read_batch(spark, batch).union(affected_orders(logged, self.tables)).distinct()
            bought, customers, payments, items = [self.tables[n].read(spark) for n in SUMMARY_TABLES]
            new = marts.order_summary(only(bought, orders), customers, only(payments, orders), only(items, orders))
            net = net_rows(new, only(self.summary.read(spark), orders), COLUMNS)
            kind = F.when(F.col("times") > 0, "insert").otherwise("delete")
            self.changes.commit(net.select(F.explode(F.array_repeat(kind, F.abs("times").cast("int"))).alias("change"), *COLUMNS), batch)
        self.summary.change(self.changes.read_batch(spark, batch), batch)


def order_summary_changes(spark: SparkSession, data_dir: str, cut: str = "2026-03-15 00:00:00") -> DataFrame:
    """The summary rows that the messages since ``cut`` (UTC) removed and added."""
    messages = read_messages(spark, table_path(data_dir, "cdc_messages"))
    chain = TrackedRefresh(run_dir(spark, "summary_changes"))
    chain.run(until(messages, cut))
    first = chain.changes.current_version(spark)
    chain.run(messages)
    last = chain.changes.current_version(spark)
    return chain.changes.read(spark) if last != first else spark.createDataFrame([], CHANGES_SCHEMA)
