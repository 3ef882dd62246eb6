"""Envelope decoding on small made-up messages."""

from __future__ import annotations

from builders import customer, event, message, messages_df
from pyspark.sql import functions as F

from lakeshift.operators import envelope as env
from lakeshift.spec import CUSTOMERS


def test_wrapped_and_bare_decode_alike(spark):
    after = customer(4, loyalty_tier="gold")
    msgs = messages_df(spark, [
        message(event("c", after, ts=5, wrapped=True), 1),
        message(event("c", after, ts=5, wrapped=False), 2),
    ])
    rows = env.bronze_log(msgs, CUSTOMERS).drop("processed_at", "offset").collect()
    assert rows[0] == rows[1]
    assert rows[0].after.customer_id == 4 and rows[0].operation == "c"
    assert "loyalty_tier" not in rows[0].after.asDict()


def test_broken_values_keep_their_row(spark):
    truncated = event("u", customer(7))[:60]
    msgs = messages_df(spark, [
        message(None, 1), message(b"", 2), message(truncated, 3), message(b"\xff\xfe{}", 4),
        message("ERROR: serializer failed", 5), message(event("t", customer(8)), 6),
    ])
    log = env.bronze_log(msgs, CUSTOMERS).orderBy("offset").collect()
    assert [r.operation for r in log] == [None, None, None, None, None, "t"]
    assert all(r.after is None for r in log[:5])
    broken = env.broken_messages(msgs).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in broken] == [
        (1, "null_value"), (2, "null_value"), (3, "unparseable"), (4, "unparseable"), (5, "unparseable")]


def test_mistyped_field_is_null_rest_kept(spark):
    bad = customer(9)
    bad["customer_id"] = "9"
    msgs = messages_df(spark, [message(event("u", bad), 1)])
    row = env.bronze_log(msgs, CUSTOMERS).first()
    assert row.after.customer_id is None and row.after.first_name == "Ann" and row.operation == "u"


def test_shape_detection(spark):
    msgs = messages_df(spark, [
        message(event("c", customer(1), wrapped=True), 1),
        message(event("c", customer(1), wrapped=False), 2),
        message("not json", 3),
        message(None, 4),
    ])
    out = env.decode_envelope(msgs, CUSTOMERS, "auto", with_shape=True).orderBy("offset").collect()
    assert [r.shape for r in out] == ["wrapped", "bare", None, None]
    wrapped_only = env.decode_envelope(msgs, CUSTOMERS, "wrapped").orderBy("offset").collect()
    assert [r.op for r in wrapped_only] == ["c", None, None, None]


def test_routing_is_exact(spark):
    msgs = messages_df(spark, [
        message("{}", 1, topic="shopdb.public.customers"),
        message("{}", 2, topic="shopdb.public.Customers"),
        message('{"ts_ms":1}', 3, topic="__heartbeat.shopdb"),
        message("{}", 4, topic="shopdb.public.audit_trail"),
    ])
    out = env.route_topics(msgs).select("offset", "table_name").collect()
    assert [(r.offset, r.table_name) for r in out] == [(1, "customers")]


def test_snapshot_messages_decode_back(spark):
    rows = spark.createDataFrame([customer(1), customer(2, city=None)]).select(*CUSTOMERS.column_names)
    msgs = env.snapshot_messages(rows, CUSTOMERS, 1234).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"))
    back = env.decode_envelope(msgs, CUSTOMERS).select("after.*").orderBy("customer_id").collect()
    assert [r.asDict() for r in back] == [r.asDict() for r in rows.orderBy("customer_id").collect()]


def test_text_fields_hold_only_json_strings(spark):
    bad = event("u", customer(9, first=12, city={"name": "Lund"}))
    msgs = messages_df(spark, [message(bad, 1), message(event(5, customer(8)), 2)])
    first, second = env.bronze_log(msgs, CUSTOMERS).orderBy("offset").collect()
    assert (first.after.first_name, first.after.city, first.after.last_name, first.operation) == (None, None, "Berg", "u")
    assert second.operation is None and second.after.customer_id == 8


def test_text_after_the_event_makes_it_broken(spark):
    # Made-up corruption: something follows a valid event.
    whole = event("c", customer(1))
    tails = [" \n", " garbage", whole, "," + whole, "]", "}"]
    msgs = messages_df(spark, [message(whole + tail, i) for i, tail in enumerate([*tails, ",0] junk", '],"x":[0', "]} junk"])])
    assert [r.operation for r in env.bronze_log(msgs, CUSTOMERS).orderBy("offset").collect()] == ["c"] + [None] * 8
    assert {r.offset for r in env.broken_messages(msgs).collect()} == set(range(1, 9))
    msgs = msgs.where(F.col("offset") < len(tails))
    peeked = env.event_peek(msgs, {"op": "$.payload.op"}).orderBy("offset").collect()
    assert [r.op for r in peeked] == ["c"] + [None] * 5
    shapes = env.decode_envelope(msgs, CUSTOMERS, with_shape=True).orderBy("offset").collect()
    assert [r["shape"] for r in shapes] == ["wrapped"] + [None] * 5
