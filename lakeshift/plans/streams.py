"""Streaming jobs as bounded runs: all available input, then stop.

The same runners take a processing-time trigger (every 10 seconds by
default) for continuous operation; see :mod:`lakeshift.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.plans import apply as customer_apply
from lakeshift.sources.messages import stream_messages, stream_path
from lakeshift.sources.storage import run_dir
from lakeshift.streaming.bronze_stream import run_log_streams
from lakeshift.streaming.silver_stream import run_customers_stream, run_silver_stream


def silver_stream_all_tables_job(spark: SparkSession, messages_folder: str, root: str, glob: str | None = None,
                                 bounded: bool = True) -> DataFrame:
    """Messages to change logs (one stream per table), then the logs to the
    current tables (one stream for all tables).  Returns the live keys with
    the event that set each."""
    paths = run_log_streams(spark, lambda spec: stream_messages(spark, messages_folder, glob), f"{root}/logs",
                            f"{root}/bronze_checkpoints", bounded=bounded)
    return run_silver_stream(spark, paths, f"{root}/silver", bounded=bounded).live(spark)


def silver_stream_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six current-state tables kept by the Silver stream over the change logs."""
    return silver_stream_all_tables_job(spark, stream_path(data_dir, "cdc_messages"), run_dir(spark, "silver_stream"))


def silver_stream_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers change log streamed into the current customers table."""
    target = customer_apply.load_target(spark, data_dir, "customers_stream")
    run_customers_stream(spark, stream_path(data_dir, "customer_log"), target, f"{target.path}_checkpoint",
                         customer_apply.apply_batch)
    return target.read(spark)
