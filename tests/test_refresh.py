"""The chain from messages to the summary, run again, stopped half-way and with small batches.  All rows are made up."""

from __future__ import annotations

import uuid

import pytest
from builders import customer, event, message, messages_df

from lakeshift.plans.refresh import Refresh
from lakeshift.sources.keyed import KeyedTable, read_current
from lakeshift.sources.storage import CurrentTable, glob_paths, shared_root
from lakeshift.spec import CUSTOMERS


def order(oid, cid, status="new"):
    return {"order_id": oid, "customer_id": cid, "order_date": 1, "status": status, "total_amount": "AA==", "updated_at": 1}


def orders(op, after, offset, before=None):
    return message(event(op, after, before, ts=offset), offset, topic="shopdb.public.orders")


FIRST = [message(event("c", customer(1), ts=1), 1), orders("c", order(7, 1), 1), orders("c", order(8, 1), 2), message("garbage", 2)]
LATER = [orders("u", order(7, 1, "paid"), 3), orders("d", None, 4, {"order_id": 8}), message(event("u", customer(1, city="Oslo"), ts=9), 3)]


def contents(spark, chain):
    return (sorted(map(repr, chain.summary.read(spark).collect())), sorted(map(repr, chain.tables.events(spark).collect())),
            sorted((r.topic, r.offset) for r in chain.logs.history(spark).collect()))


def test_each_message_is_applied_once(spark):
    chain = Refresh(f"{shared_root(spark)}/refresh-{uuid.uuid4().hex}", buckets=4)
    assert chain.run(messages_df(spark, FIRST)) and chain.summary.read(spark).count() == 2
    assert chain.run(messages_df(spark, FIRST + LATER))
    after = contents(spark, chain)
    assert [(r.order_id, r.order_status, r.customer_city) for r in chain.summary.read(spark).collect()] == [(7, "paid", "Oslo")]
    assert len(after[2]) == len(FIRST + LATER)
    assert not chain.run(messages_df(spark, FIRST + LATER)) and contents(spark, chain) == after
    assert {r.event_timestamp for r in read_current(spark, chain.tables["customers"].path, event_time=True).collect()} == {9}


def test_a_stopped_run_is_finished_by_the_next(spark, monkeypatch):
    whole = Refresh(f"{shared_root(spark)}/refresh-{uuid.uuid4().hex}", buckets=2)
    stopped = Refresh(f"{shared_root(spark)}/refresh-{uuid.uuid4().hex}", buckets=2)
    for chain in (whole, stopped):
        chain.run(messages_df(spark, FIRST))

    def stop(*_):
        raise RuntimeError("stopped")
    for target, step in [(stopped.logs, "commit"), (stopped.tables["orders"], "merge"), (stopped.summary, "commit"), (stopped.done, "commit")]:
        with monkeypatch.context() as patch:
            patch.setattr(target, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                stopped.run(messages_df(spark, FIRST + LATER))
    # More messages have come since: they belong to the run after the one that is finished first.
    more = [orders("c", order(9, 1), 5)]
    stopped.run(messages_df(spark, FIRST + LATER + more))
    whole.run(messages_df(spark, FIRST + LATER))
    assert contents(spark, stopped) == contents(spark, whole)
    assert stopped.run(messages_df(spark, FIRST + LATER + more)) and stopped.summary.read(spark).count() == 2


def test_a_batch_writes_only_the_buckets_it_touches(spark):
    table = KeyedTable(f"{shared_root(spark)}/keyed-{uuid.uuid4().hex}", CUSTOMERS.row_schema, buckets=8)

    def changes(*rows):
        fields = "record_key long, operation string, event_timestamp long, partition int, offset long"
        return spark.createDataFrame([(k, op, t, 0, t, tuple(customer(k).values()) if op != "d" else None) for k, op, t in rows],
                                     f"{fields}, row {CUSTOMERS.row_schema.simpleString()}")
    table.merge(changes(*[(k, "c", 1) for k in range(40)]), "a")
    assert table.read(spark).count() == 40 and len(table.parts(spark)) == 8
    before = table.parts(spark)
    table.merge(changes((3, "u", 2)), "b")
    moved = {b for b, folder in table.parts(spark).items() if before[b] != folder}
    assert len(moved) == 1 and len(glob_paths(spark, f"{table.path}/v=*/bucket_of_*")) == 9
    # All keys of that bucket go.
    (bucket,) = moved
    keys = [r[0] for r in spark.range(40).where(table.bucket("id") == bucket).collect()]
    table.merge(changes(*[(k, "d", 3) for k in keys]), "c")
    assert {r.customer_id for r in table.read(spark).collect()} == set(range(40)) - set(keys)
    assert not table.merge(changes(*[(k, "c", 1) for k in keys]), "c")  # applied before
    assert not table.merge(changes((5, "t", 9)), "d") and len(table.committed_versions(spark)) == 3
    with pytest.raises(ValueError, match="stored as"):
        KeyedTable(table.path, CUSTOMERS.row_schema, buckets=4).read(spark)
    assert read_current(spark, table.path).columns == CUSTOMERS.column_names
    plain = CurrentTable(f"{table.path}-plain", CUSTOMERS.row_schema)
    plain.commit(table.read(spark))
    assert read_current(spark, plain.path).count() == 40 - len(keys)


def test_a_batch_adds_to_a_part_without_writing_its_other_rows_again(spark, monkeypatch):
    monkeypatch.setattr("lakeshift.sources.keyed.MAX_LAYERS", 3)
    table = KeyedTable(f"{shared_root(spark)}/keyed-{uuid.uuid4().hex}", CUSTOMERS.row_schema, buckets=1)

    def merge(batch, *rows, by_event_time=False):
        fields = "record_key long, operation string, event_timestamp long, partition int, offset long"
        changes = spark.createDataFrame([(k, op, t, 0, t, tuple(customer(k).values()) if op != "d" else None) for k, op, t in rows],
                                        f"{fields}, row {CUSTOMERS.row_schema.simpleString()}")
        table.merge(changes, batch, by_event_time=by_event_time)
        return {r.record_key: (r.operation, r.event_timestamp) for r in table.events(spark).collect()}

    merge("a", *[(k, "c", 5) for k in range(20)])
    assert merge("b", (1, "u", 3))[1] == ("u", 3)  # a later batch counts, whatever its event time
    assert table.read_batch(spark, "b").count() == 1
    state = merge("c", (1, "d", 2), (2, "u", 4), (3, "u", 6), by_event_time=True)
    assert (state[1], state[2], state[3]) == (("u", 3), ("c", 5), ("u", 6))
    for i in range(4):
        state = merge(f"d{i}", (4, "u", -i))
    assert state[4] == ("u", -3) and len(state) == 20 and len(table.layers(spark)[0]) <= 3
    table.settle(spark)
    assert len(table.layers(spark)[0]) == 1 and table.read(spark).count() == 20
