"""Streams on small made-up message files: restart, micro-batches, replays."""

from __future__ import annotations

import shutil
import uuid

from builders import customer, event, message, messages_df

from lakeshift.plans.bronze import bronze_all_tables_job, read_logs
from lakeshift.sources.messages import stream_messages
from lakeshift.plans.state import ShopTables
from lakeshift.sources.keyed import read_current
from lakeshift.sources.storage import list_dir, shared_root
from lakeshift.streaming.bronze_stream import run_log_streams
from lakeshift.streaming.silver_stream import keyed_changes, run_silver_stream
from lakeshift.spec import CUSTOMERS, SHOP_TABLES


def _root(spark):
    return f"{shared_root(spark)}/stream-{uuid.uuid4().hex}"


def _bronze(spark, root):
    return run_log_streams(spark, lambda spec: stream_messages(spark, f"{root}/inbox"), f"{root}/logs",
                           f"{root}/ckpt")


def _arrive(spark, root, rows):
    messages_df(spark, rows).write.mode("append").parquet(f"{root}/inbox")


def _drop_last_commit(spark, checkpoint):
    ids = sorted(int(n) for n in list_dir(spark, f"{checkpoint}/commits") if n.isdigit())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/{ids[-1]}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)


def test_bronze_restart_neither_loses_nor_repeats(spark):
    root = _root(spark)
    _arrive(spark, root, [message(event("c", customer(1), ts=1), 1), message("garbage", 2),
                          message('{"ts_ms":5}', 3, topic="__heartbeat.shopdb")])
    paths = _bronze(spark, root)
    for name in paths:
        _drop_last_commit(spark, f"{root}/ckpt/{name}")
    _arrive(spark, root, [message(event("u", customer(1, city="Oslo"), ts=2), 4),
                          message(event("c", {"order_id": 7}, ts=3), 5, topic="shopdb.public.orders")])
    paths = _bronze(spark, root)
    rows = sorted((r.table_name, r.offset, r.operation) for r in read_logs(spark, paths).collect())
    assert rows == [("customers", 1, "c"), ("customers", 2, None), ("customers", 4, "u"), ("orders", 5, "c")]


def _silver_state(spark, root):
    tables = run_silver_stream(spark, {n: f"{root}/logs/{n}" for n in ("customers",)}, f"{root}/silver")
    return {r.record_key: (r.operation, r.row.city) for r in tables["customers"].events(spark).collect() if r.row}


def test_insert_update_delete_as_three_batches_and_as_one(spark):
    # The insert, update and delete of one customer (id 4), as separate micro-batches.
    steps = [
        [message(event("c", customer(4, first="Test", city="Jakarta"), ts=1), 1)],
        [message(event("u", customer(4, first="Updated", city="Bandung"), ts=2), 2)],
        [message(event("d", None, {"customer_id": 4}, ts=3), 3)],
    ]
    root = _root(spark)
    seen = []
    for rows in steps:
        _arrive(spark, root, rows)
        _bronze(spark, root)
        seen.append(_silver_state(spark, root))
    assert seen == [{4: ("c", "Jakarta")}, {4: ("u", "Bandung")}, {}]
    root = _root(spark)
    _arrive(spark, root, [r for rows in steps for r in rows])
    _bronze(spark, root)
    assert _silver_state(spark, root) == {}


def test_late_event_in_later_batch_overwrites(spark):
    root = _root(spark)
    _arrive(spark, root, [message(event("u", customer(1, city="new"), ts=20), 1)])
    _bronze(spark, root)
    assert _silver_state(spark, root) == {1: ("u", "new")}
    _arrive(spark, root, [message(event("u", customer(1, city="old"), ts=10), 2)])
    _bronze(spark, root)
    assert _silver_state(spark, root) == {1: ("u", "old")}


def test_replayed_batch_changes_nothing(spark):
    root = _root(spark)
    _arrive(spark, root, [message(event("c", customer(1, city="a"), ts=1), 1)])
    paths = _bronze(spark, root)
    tables = ShopTables(f"{root}/tables")
    tagged = keyed_changes(spark.read.schema(CUSTOMERS.log_schema).parquet(paths["customers"]), CUSTOMERS)
    tables.apply(tagged, "stream/0")
    first = tables.live(spark).collect()
    tables.apply(tagged.union(tagged), "stream/0")
    tables.apply(tagged.limit(0), "stream/1")
    assert tables.live(spark).collect() == first and len(first) == 1
    assert [r.city for r in read_current(spark, f"{root}/tables/customers").collect()] == ["a"]


def test_each_log_stores_its_own_row_schema_and_feeds_the_silver_stream(spark):
    root = _root(spark)
    _arrive(spark, root, [message(event("c", customer(1, city="Oslo"), ts=1), 1), message("garbage", 2),
                          message(event("c", {"order_id": 7, "status": "new"}, ts=3), 3, topic="shopdb.public.orders")])
    assert bronze_all_tables_job(spark, f"{root}/inbox", f"{root}/logs", f"{root}/ckpt").count() == 3
    for spec in SHOP_TABLES:
        stored = spark.read.parquet(f"{root}/logs/{spec.name}").schema
        assert [(f.name, f.dataType) for f in stored["after"].dataType] == [(f.name, f.dataType) for f in spec.row_schema]
    tables = run_silver_stream(spark, {s.name: f"{root}/logs/{s.name}" for s in SHOP_TABLES}, f"{root}/silver")
    assert sorted((r.table_name, r.record_key) for r in tables.live(spark).collect()) == [("customers", 1), ("orders", 7)]


def test_new_checkpoint_on_an_existing_table_applies_its_batches(spark):
    from lakeshift.plans.apply import STATE_SCHEMA, apply_batch
    from lakeshift.sources.storage import CurrentTable
    from lakeshift.streaming.silver_stream import run_customers_stream

    root = _root(spark)
    target = CurrentTable(f"{root}/customers", STATE_SCHEMA)
    target.ensure(spark)  # bootstrapped empty before any stream
    for i in (1, 2):
        rows = [message(event("c", customer(i, city=f"city {i}"), ts=i), i)]
        messages_df(spark, rows).write.parquet(f"{root}/inbox{i}")
        log = run_log_streams(spark, lambda spec: stream_messages(spark, f"{root}/inbox{i}"), f"{root}/logs{i}",
                              f"{root}/ckpt{i}", [CUSTOMERS])["customers"]
        for _ in range(2):  # the second run finds nothing new
            run_customers_stream(spark, log, target, f"{root}/apply{i}", apply_batch)
    assert {r.customer_id: r.city for r in target.read(spark).collect()} == {1: "city 1", 2: "city 2"}


def test_customers_only_batch_creates_all_tables_and_reports_on_replay(spark):
    root = _root(spark)
    _arrive(spark, root, [message(event("c", customer(1), ts=1), 1)])
    paths = _bronze(spark, root)
    changes = keyed_changes(spark.read.schema(CUSTOMERS.log_schema).parquet(paths["customers"]), CUSTOMERS)
    tables = ShopTables(f"{root}/tables")
    for _ in range(2):
        tables.apply(changes, "stream/0")
    assert read_current(spark, f"{root}/tables/orders").count() == 0
    tables.apply(keyed_changes(spark.read.schema(CUSTOMERS.log_schema).parquet(paths["customers"]), CUSTOMERS), "stream/1")
    # Reports of later batches are added to the earlier ones.
    report = tables.reports.history(spark).collect()
    assert sorted((r.table_name, r.upserts, r.batch) for r in report) == [("customers", 1, "stream/0"), ("customers", 1, "stream/1")]


def test_batch_jobs_run_again_on_the_same_target(spark):
    from lakeshift.plans.refresh import order_summary_from_messages_job, silver_all_tables_job

    root = _root(spark)
    for i in (1, 2):
        _arrive(spark, root, [message(event("c", {"order_id": i, "status": "new"}, ts=i), i, topic="shopdb.public.orders")])
        silver_all_tables_job(spark, f"{root}/inbox", f"{root}/current")
        assert read_current(spark, f"{root}/current/current/orders").count() == i
        assert order_summary_from_messages_job(spark, f"{root}/inbox", f"{root}/summary").count() == i


def test_streams_read_a_table_kept_as_one_file_or_as_a_folder(spark):
    from lakeshift.plans.apply import STATE_SCHEMA
    from lakeshift.plans.bronze import bronze_all_tables
    from lakeshift.plans.streams import silver_stream_customers

    root = _root(spark)
    messages_df(spark, [message(event("c", customer(i), ts=i), i) for i in (1, 2)]).repartition(2).write.parquet(f"{root}/cdc_messages.parquet")
    assert bronze_all_tables(spark, root).count() == 2
    log = run_log_streams(spark, lambda spec: stream_messages(spark, f"{root}/cdc_messages.parquet"), f"{root}/logs", f"{root}/ckpt", [CUSTOMERS])
    spark.read.parquet(log["customers"]).repartition(2).write.parquet(f"{root}/customer_log.parquet")
    spark.createDataFrame([], STATE_SCHEMA).write.parquet(f"{root}/cur_customers.parquet")
    assert {r.customer_id for r in silver_stream_customers(spark, root).collect()} == {1, 2}

    single = _root(spark)
    for name in ("cdc_messages", "customer_log", "cur_customers"):
        rows = spark.read.parquet(f"{root}/{name}.parquet").coalesce(1)
        rows.write.parquet(f"{single}/parts/{name}")
        part = next(n for n in list_dir(spark, f"{single}/parts/{name}") if n.startswith("part-"))
        local = f"{single}/parts/{name}/{part}".removeprefix("file:")
        shutil.copy(local, f"{single}/{name}.parquet".removeprefix("file:"))
    assert bronze_all_tables(spark, single).count() == 2
    assert {r.customer_id for r in silver_stream_customers(spark, single).collect()} == {1, 2}
