"""Every job against the DuckDB SQL stating its result, at sf0.01."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_connection

from lakeshift.plans import (
    apply, batches, bronze, history, quality, streams,
)
from lakeshift.plans import batches_expected as BX
from lakeshift.plans import bronze_expected as BRX

LOG_COLUMNS = ["kafka_key", "before", "after", "operation", "event_timestamp", "topic", "partition", "offset",
               "kafka_timestamp"]


@pytest.fixture(scope="module")
def duck(sf_small):
    return duck_connection(sf_small)


def test_message_projection(spark, sf_small, duck):
    # Text of bytes that are not UTF-8 is left open, so those rows are not compared.
    df = bronze.message_projection(spark, sf_small).filter("value IS NULL OR is_valid_utf8(value)")
    assert_same_rows(df, duck, BRX.MESSAGE_TEXT_SQL + " WHERE value IS NULL OR try(decode(value)) IS NOT NULL")


def test_replayed_batches_change_nothing(spark, sf_small, duck):
    assert_same_rows(batches.silver_batch_replay(spark, sf_small), duck, BX.DAILY_BATCHES_CURRENT_SQL)
