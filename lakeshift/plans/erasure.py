"""Erasing the personal data of deleted customers from the append-only change log.

The log otherwise keeps every name and address that a customer ever had.  Keys, operations, times
and positions stay, so the log gives the same current state as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.codec import single_json
from lakeshift.operators.changes import key_by_image
from lakeshift.plans.apply import KEY, deletes_of, read_log, winners_by_image
from lakeshift.sources.storage import CurrentTable, run_dir
from lakeshift.spec import CUSTOMERS

PERSONAL = ("first_name", "last_name", "email", "city", "country")


def _message_key(text: Column) -> Column:
    """The customer id in a message key's JSON, at top level or under ``payload``; null if it is no integer."""
    parsed = F.from_json(single_json(text), f"{KEY} long, payload struct<{KEY}: long>")
    return F.coalesce(parsed[KEY], parsed["payload"][KEY])


def erase_deleted(log: DataFrame) -> DataFrame:
    """The customers log without personal data of customers whose latest change is a delete.

    ``erased`` marks their rows, also those without images, which the message key tells apart.  Customers that
    came back after a delete keep all their rows.
    """
    gone = deletes_of(winners_by_image(log, carry=())).select(F.col(KEY).alias("_gone"))
    owned = log.withColumn("_owner", F.coalesce(key_by_image(KEY), _message_key(F.col("kafka_key"))))
    marked = owned.join(gone, F.col("_owner") == F.col("_gone"), "left").withColumn("erased", F.col("_gone").isNotNull())

    def image(name: str) -> Column:
        kept = F.struct(*[
            (F.when(~F.col("erased"), F.col(f"{name}.{c}")) if c in PERSONAL else F.col(f"{name}.{c}")).alias(c) for c in CUSTOMERS.column_names])
        return F.when(F.col(name).isNotNull(), kept).alias(name)

    return marked.select(*[image(c) if c in ("before", "after") else c for c in log.columns], "erased")


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers log anew without the personal data of deleted customers.

    The log that was read stays where it is: nothing here removes files that it was given.  Remove it
    once its readers have moved to the new log, as it still holds the data.
    """
    log = CurrentTable(f"{run_dir(spark, 'erasure')}/customers_log", T.StructType([*CUSTOMERS.log_schema, T.StructField("erased", T.BooleanType())]))
    log.commit(erase_deleted(read_log(spark, data_dir)))
    return log.read(spark)
