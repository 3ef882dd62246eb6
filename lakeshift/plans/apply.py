"""Applying a batch of customer change-log rows to the current customers table.

The customers log is the ten-column Bronze log; the target keeps, with each
row, the event time of the change that set it.  Each step of one batch's
application is available on its own (keys, winners, deletes, upserts, the
two merges) and as the single-pass apply the Silver stream uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import changes as ch
from lakeshift.sources.messages import read_state, table_path
from lakeshift.sources.storage import CurrentTable, run_dir
from lakeshift.spec import CUSTOMERS

KEY = CUSTOMERS.key
ROW = CUSTOMERS.column_names
STATE_SCHEMA = CUSTOMERS.state_schema(keep_event_time=True)
HISTORY_CUSTOMER = 3
LOOKUP_CUSTOMER = 9


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers change log, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, "customer_log"))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_state(spark, table_path(data_dir, "cur_customers"), "customers")


# -- keys and winners ----------------------------------------------------------------
def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both record keys of every change: from the images, and by operation."""
    return read_log(spark, data_dir).select(
        "partition",
        "offset",
        "operation",
        ch.key_by_image(KEY).alias("key_by_image"),
        ch.key_by_operation(KEY).alias("key_by_operation"),
    )


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with the after image's fields and the before key lifted to columns."""
    return ch.flatten_changes(read_log(spark, data_dir), ROW, KEY)


def winners_by_image(log: DataFrame, carry: tuple[str, ...] = ("after",)) -> DataFrame:
    """Winning change per customer key, keyed from the after image, else the before image.

    ``carry`` lists what is shuffled besides the winner's operation and position.
    """
    columns = ["operation", "event_timestamp", "partition", "offset", *carry]
    return ch.latest_per_key(log.select(ch.key_by_image(KEY).alias(KEY), *columns), [KEY], columns)


def winners_by_operation(log: DataFrame) -> DataFrame:
    """Winning change per customer key, keyed from the before image for deletes."""
    keyed = log.select(
        ch.key_by_operation(KEY).alias(KEY), "operation", "event_timestamp", "partition", "offset", "after"
    )
    return ch.latest_per_key(keyed, [KEY], ["operation", "event_timestamp", "partition", "offset", "after"])


def latest_event_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning change per customer key of the whole log as one batch."""
    return winners_by_image(read_log(spark, data_dir), carry=())


def deletes_of(won: DataFrame) -> DataFrame:
    return won.filter(F.col("operation") == ch.DELETE_OP).select(KEY)


def upserts_of(won: DataFrame) -> DataFrame:
    """Rows set by upsert winners: the after image plus the applied event time."""
    return won.filter(F.col("operation").isin(*ch.UPSERT_OPS)).select(
        *[F.col("after").getField(c).alias(c) for c in ROW], "event_timestamp"
    )


def delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys whose latest change is a delete."""
    return deletes_of(winners_by_image(read_log(spark, data_dir), carry=()))


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows the batch inserts or replaces, with their event time."""
    return upserts_of(winners_by_image(read_log(spark, data_dir)))


# -- merges -----------------------------------------------------------------------
def load_target(spark: SparkSession, data_dir: str, name: str) -> CurrentTable:
    """A managed copy of the current customers table to merge into."""
    table = CurrentTable(f"{run_dir(spark, name)}/customers", STATE_SCHEMA)
    table.commit(read_customers(spark, data_dir))
    return table


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's winning rows into the customers table, then replace the table."""
    table = load_target(spark, data_dir, "merge_upsert")
    rows = upserts_of(winners_by_image(read_log(spark, data_dir)))
    table.commit(ch.merge_upsert(table.read(spark), rows, KEY))
    return table.read(spark)


def merge_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the batch's deleted keys from the customers table, then replace the table."""
    table = load_target(spark, data_dir, "merge_delete")
    keys = deletes_of(winners_by_image(read_log(spark, data_dir), carry=()))
    table.commit(ch.merge_delete(table.read(spark), keys, KEY))
    return table.read(spark)


def apply_batch(target: DataFrame, log: DataFrame) -> DataFrame:
    """One batch of the customers log applied to the customers table in one pass.

    Keys by operation; a ``d`` winner removes the row, ``c``/``u``/``r``
    replaces or inserts the after image plus event time, anything else
    leaves the key alone.
    """
    won = winners_by_operation(log).select(
        F.col(KEY), *[F.col("after").getField(c).alias(c) for c in ROW if c != KEY], "event_timestamp", "operation"
    )
    return ch.apply_changes(target, won, KEY)


def silver_customers_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole customers log as one batch to the current customers table."""
    table = load_target(spark, data_dir, "customers_apply")
    table.commit(apply_batch(table.read(spark), read_log(spark, data_dir)))
    return table.read(spark)


def target_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first batch holding only deletes creates the absent target empty."""
    table = CurrentTable(f"{run_dir(spark, 'bootstrap')}/customers", STATE_SCHEMA)
    log = read_log(spark, data_dir).filter(F.col("operation") == ch.DELETE_OP)
    table.ensure(spark)
    table.commit(apply_batch(table.read(spark), log))
    return table.read(spark)


# -- lookups ------------------------------------------------------------------------
def key_change_history(spark: SparkSession, data_dir: str, customer_id: int = HISTORY_CUSTOMER) -> DataFrame:
    """Every change of one customer in the log, replayed copies included."""
    log = read_log(spark, data_dir)
    return log.filter(ch.key_by_image(KEY) == F.lit(customer_id)).select(
        "operation", "event_timestamp", "partition", "offset", "kafka_timestamp",
        F.col("after.city").alias("city"), F.col("after.email").alias("email"),
    )


def key_lookup(spark: SparkSession, data_dir: str, customer_id: int = LOOKUP_CUSTOMER) -> DataFrame:
    """One customer's current row by key: name, city and the applied event time."""
    return read_customers(spark, data_dir).filter(F.col(KEY) == F.lit(customer_id)).select(
        KEY, "first_name", "city", "event_timestamp"
    )
