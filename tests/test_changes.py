"""Change application: latest event per key, batches, merges (made-up events)."""

from __future__ import annotations

import uuid

import pytest
from builders import customer, event, message, messages_df
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift.operators import changes as ch
from lakeshift.operators.envelope import decode_all_tables
from lakeshift.plans import batches
from lakeshift.plans.state import ShopTables, batch_changes
from lakeshift.sources.storage import shared_root
from lakeshift.spec import CUSTOMERS, SHOP_TABLES


def _events(spark, specs):
    """specs: (batch, op, customer_id, ts, offset[, city]) tuples."""
    rows = []
    for s in specs:
        batch, op, cid, ts, offset = s[:5]
        city = s[5] if len(s) > 5 else f"v{offset}"
        after = None if op == "d" else customer(cid, city=city)
        before = {"customer_id": cid} if op == "d" else None
        rows.append(message(event(op, after, before, ts=ts), offset))
    msgs = messages_df(spark, rows)
    batch_of = F.create_map(*[x for s in specs for x in (F.lit(s[4]), F.lit(s[0]))])
    return batches.keyed_events(msgs).withColumn("batch_day", batch_of[F.col("offset")])


def _run(spark, specs, replay=False, **how):
    tables = ShopTables(f"{shared_root(spark)}/t-{uuid.uuid4().hex}", [CUSTOMERS], buckets=2)
    batches.apply_in_batches(spark, _events(spark, specs), tables, replay=replay, **how)
    return {r.record_key: (r.operation, r.offset, r.row.city if r.row else None)
            for r in tables["customers"].events(spark).collect() if r.row or how}


def test_newer_wins_within_a_batch(spark):
    assert _run(spark, [(1, "u", 1, 20, 1), (1, "u", 1, 10, 2)]) == {1: ("u", 1, "v1")}


def test_later_batch_wins_even_when_older(spark):
    assert _run(spark, [(1, "u", 1, 20, 1), (2, "u", 1, 10, 2)]) == {1: ("u", 2, "v2")}


def test_late_update_revives_deleted_key(spark):
    assert _run(spark, [(1, "c", 1, 5, 1), (1, "d", 1, 20, 2), (2, "u", 1, 10, 3)]) == {1: ("u", 3, "v3")}


def test_unknown_operation_leaves_key_as_it_was(spark):
    assert _run(spark, [(1, "c", 1, 5, 1), (2, "u", 1, 6, 2), (2, "t", 1, 7, 3)]) == {1: ("c", 1, "v1")}


def test_ties_go_to_greater_offset_and_null_time_is_lowest(spark):
    assert _run(spark, [(1, "u", 1, 10, 1), (1, "u", 1, 10, 2)]) == {1: ("u", 2, "v2")}
    assert _run(spark, [(1, "u", 1, 10, 1), (1, "u", 1, None, 2)]) == {1: ("u", 1, "v1")}


def test_delete_then_insert_and_unknown_keys(spark):
    assert _run(spark, [(1, "d", 1, 5, 1), (1, "c", 1, 6, 2)]) == {1: ("c", 2, "v2")}
    assert _run(spark, [(1, "d", 9, 5, 1)]) == {}
    assert _run(spark, [(1, "u", 9, 5, 1)]) == {9: ("u", 1, "v1")}


def test_update_to_null_and_replay(spark):
    got = _run(spark, [(1, "c", 1, 5, 1), (2, "u", 1, 6, 2, None)], replay=True)
    assert got == {1: ("u", 2, None)}


def test_by_event_time_late_events_neither_revive_nor_overwrite(spark):
    events = [(1, "c", 1, 5, 1), (1, "d", 1, 20, 2), (2, "u", 1, 10, 3), (1, "u", 2, 9, 4), (2, "u", 2, 7, 5), (3, "t", 2, 12, 6), (3, "u", 2, 11, 7)]
    want = {1: ("d", 2, None), 2: ("t", 6, None)}
    assert _run(spark, events, replay=True, by_event_time=True) == want
    # The same events in other batches, in the opposite order.
    assert _run(spark, [(9 - offset, *rest, offset) for _, *rest, offset in events], by_event_time=True) == want


def test_events_are_read_once_for_all_batches(spark):
    specs = [(i % 4, "u", i % 3, i, i) for i in range(1, 13)]
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(batch):
        read.add(1)
        return batch

    events = _events(spark, specs).withColumn("batch_day", counted(F.col("batch_day").cast("long")))
    tables = ShopTables(f"{shared_root(spark)}/t-{uuid.uuid4().hex}", [CUSTOMERS], buckets=2)
    batches.apply_in_batches(spark, events, tables, by_event_time=True)
    assert {r.record_key: r.offset for r in tables.events(spark).collect()} == {0: 12, 1: 10, 2: 11}
    assert read.value == len(specs)


def test_keys_come_from_before_images_parsed_for_keys_only(spark):
    rows = [message(event("d", None, customer(4)), 1), message(event("c", customer(5)), 2)]
    decoded = decode_all_tables(messages_df(spark, rows), before_keys_only=True)
    assert set(decoded.schema["before"].dataType.names) == {s.key for s in SHOP_TABLES}
    assert sorted((r.record_key, r.after.city if r.after else None) for r in decoded.collect()) == [(4, None), (5, customer(5)["city"])]


def test_null_key_is_dropped(spark):
    rows = [message(event("c", customer(None)), 1), message(event("c", customer(2)), 2)]
    won = batch_changes(batches.keyed_events(messages_df(spark, rows)).drop("batch_day"))
    assert [r.record_key for r in won.collect()] == [2]


def test_apply_changes_single_pass(spark):
    target = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "b"), (None, "n"), (3, "c"), (6, "f"), (6, "f")], "k long, v string")
    won = spark.createDataFrame([(1, "x", "u"), (2, None, "d"), (3, "z", "t"), (4, "w", "c"), (5, "q", "d"),
                                 (6, "g", "r"), (7, "h", None)], "k long, v string, operation string")
    applied = ch.apply_changes(target, won, "k")
    out = sorted(((r.k, r.v) for r in applied.collect()), key=repr)
    assert out == sorted([(1, "x"), (None, "n"), (3, "c"), (4, "w"), (6, "g"), (6, "g")], key=repr)


def test_merge_upsert_replaces_each_matching_row(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (None, "n"), (2, "b")], "k long, v string")
    rows = spark.createDataFrame([(1, None), (3, "c")], "k long, v string")
    out = sorted(((r.k, r.v) for r in ch.merge_upsert(target, rows, "k").collect()),
                 key=lambda t: (t[0] is None, t[0]))
    assert out == [(1, None), (1, None), (2, "b"), (3, "c"), (None, "n")]


def _in_order(ops, cuts):
    # Events in time order; batch numbers never decrease along the log.
    specs, batch = [], 1
    for i, (op, cid) in enumerate(ops):
        batch += 1 if cuts[i] == 1 else 0
        specs.append((batch, op, cid, 10 + i, i + 1))
    return specs


def _closed(spark, specs):
    return {r.record_key: (r.operation, r.offset, r.after.city if r.after else None)
            for r in batches.final_state_closed_form(_events(spark, specs)).collect()}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["c", "u", "d", "r"]), st.integers(1, 4)), min_size=1, max_size=12),
       st.lists(st.integers(1, 3), min_size=12, max_size=12))
def test_in_order_batching_matches_one_batch(spark, ops, cuts):
    # With known operations only, batch boundaries do not matter for in-order input.
    specs = _in_order(ops, cuts)
    assert _run(spark, [(1,) + s[1:] for s in specs]) == _run(spark, specs) == _closed(spark, specs)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["c", "u", "d", "t", None]), st.integers(1, 3)), min_size=1,
                max_size=12),
       st.lists(st.integers(1, 3), min_size=12, max_size=12), st.permutations(list(range(12))))
def test_closed_form_matches_batches(spark, ops, cuts, times):
    # Any operations, times out of order: the declarative end state equals the sequential one.
    specs = [(b, op, cid, times[i], off) for i, (b, op, cid, _, off) in enumerate(_in_order(ops, cuts))]
    assert _run(spark, specs) == _closed(spark, specs)


@pytest.mark.parametrize("order", [("event_timestamp", "offset", "partition")])
def test_latest_per_key_reduces_hot_key_before_shuffle(spark, order):
    df = spark.range(0, 5000).select(
        (F.col("id") % 2).alias("k"), F.col("id").alias("event_timestamp"), F.col("id").alias("offset"),
        F.lit(0).alias("partition"), F.lit("u").alias("operation"))
    won = ch.latest_per_key(df, ["k"], ["operation", "offset"], order)
    plan = won._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert sorted((r.k, r.offset) for r in won.collect()) == [(0, 4998), (1, 4999)]
