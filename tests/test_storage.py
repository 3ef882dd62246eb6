"""Versioned current-state tables: commits, replays, crashed attempts."""

from __future__ import annotations

import os
import uuid

from lakeshift.session import storage_conf
from lakeshift.sources.storage import CurrentTable, check_location, merge_statement, resolve_current, shared_root


def test_versions_commit_once_and_never_delete(spark):
    root = f"{shared_root(spark)}/table-{uuid.uuid4().hex}"
    table = CurrentTable(root, spark.createDataFrame([], "k long, v string").schema)
    assert not table.exists(spark) and table.read(spark).count() == 0
    table.ensure(spark)
    assert table.committed_versions(spark) == [0]
    assert table.commit(spark.createDataFrame([(1, "a")], table.schema), "stream/1")
    # A replay of the batch is recognised and leaves the committed rows alone.
    assert not table.commit(spark.createDataFrame([(9, "z")], table.schema), "stream/1")
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, "a")]
    # A crashed attempt (no _SUCCESS marker) is never read; the next attempt commits beside it.
    crashed = f"{root}/v=000000002.crashed"
    os.makedirs(crashed.replace("file:", ""), exist_ok=True)
    assert table.current_version(spark) == 1
    assert table.commit(spark.createDataFrame([(2, "b")], table.schema))
    assert [tuple(r) for r in spark.read.parquet(resolve_current(spark, root)).collect()] == [(2, "b")]
    assert os.path.isdir(crashed.replace("file:", ""))


def test_check_location(spark):
    assert check_location(spark, f"{shared_root(spark)}/probe-{uuid.uuid4().hex}") == 2


def test_merge_statement_is_valid_sql(spark):
    statement = merge_statement("delta.`/shop/order_lines`", "batch", ["order_id", "line"], ["order_id", "line", "quantity"])
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement).toString()
    assert "MergeIntoTable" in plan
    assert "'t.order_id = 's.order_id" in plan and "'t.line = 's.line" in plan


def test_storage_settings_come_from_the_environment():
    assert storage_conf({}) == {}
    # The key and address are made up for this test.
    conf = storage_conf({"AWS_ACCESS_KEY_ID": "made-up", "AWS_ENDPOINT_URL": "http://store:9000"})
    assert conf == {
        "spark.hadoop.fs.s3a.access.key": "made-up",
        "spark.hadoop.fs.s3a.endpoint": "http://store:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
