"""Row versions, orphans and guards on made-up events, with a third of them on one key."""

from __future__ import annotations

import random

from builders import customer, event, message, messages_df

from lakeshift.operators.timeline import nearest
from lakeshift.plans.history import orphan_changes, versions
from lakeshift.plans.quality import schema_changes
from lakeshift.operators.envelope import decode_all_tables

HOUR = 3_600_000


def test_nearest_values_equal_a_plain_search(spark):
    pick = random.Random(3)
    rows = [(1 if pick.random() < 0.4 else pick.randint(2, 9), pick.choice([None, *range(0, 60 * HOUR, HOUR // 3)]), i, pick.choice([None, i])) for i in range(900)]
    df = spark.createDataFrame(rows, "k long, t long, i long, v long")
    for later in (False, True):
        got = {r.i: r.found for r in nearest(df, ["k"], ["t", "i"], "v", "found", later).collect()}
        for k, t, i, _ in rows:
            place = (-1 if t is None else t, i)
            others = [((-1 if u is None else u, j), v) for q, u, j, v in rows if q == k and v is not None]
            near = [(p, v) for p, v in others if (p > place if later else p < place)]
            want = (min if later else max)(near)[1] if near else None
            assert got[i] == want


def test_versions_of_a_key_never_overlap(spark):
    times = [(1, "c"), (5, "u"), (5, "u"), (3 * HOUR, "d"), (90 * HOUR, "t"), (91 * HOUR, "u"), (None, "r")]
    rows = [message(event(op, customer(1) if op != "d" else None, {"customer_id": 1} if op == "d" else None, ts=t), i) for i, (t, op) in enumerate(times)]
    found = versions(decode_all_tables(messages_df(spark, rows + rows[:3])), carry=()).collect()
    assert sorted((r.offset, r.valid_from, r.valid_to) for r in found) == [(0, 1, 5), (2, 5, 3 * HOUR), (5, 91 * HOUR, None), (6, None, 1)]


def test_orphans_are_judged_at_the_time_of_the_change(spark):
    def order(i, cid, ts):
        return message(event("c", {"order_id": i, "customer_id": cid}, ts=ts), i, topic="shopdb.public.orders")
    rows = [message(event("c", customer(1), ts=10), 1), message(event("d", None, {"customer_id": 1}, ts=50 * HOUR), 2),
            order(1, 1, 9), order(2, 1, 10), order(3, 1, 49 * HOUR), order(4, 1, 50 * HOUR), order(5, 2, 70), order(6, None, 70), order(7, 1, None)]
    copy = list(order(3, 1, 49 * HOUR))
    copy[4] = 99  # the same message again at a later offset
    found = orphan_changes(messages_df(spark, [*rows, tuple(copy)])).collect()
    assert sorted((r.event_timestamp, r.orphan) for r in found) == [(9, True), (10, False), (70, True), (49 * HOUR, False), (50 * HOUR, True)]


def test_changed_source_columns_are_found(spark):
    good = customer(1)
    dropped = {k: v for k, v in good.items() if k != "city"}
    rows = [good, good | {"loyalty": None}, dropped, good | {"city": 5, "created_at": 1.5}, good | {"city": None, "updated_at": "x"}]
    messages = [message(event("u", row, ts=1, wrapped=i % 2 == 0), i) for i, row in enumerate(rows)]
    messages += [message(event(None, dropped), 20), message("not json", 21), message(event("c", {"product_id": 1, "stock": 2**31}), 22, topic="shopdb.public.products")]
    got = {(r.table_name, r.field_name, r.problem): r.events for r in schema_changes(messages_df(spark, messages)).collect()}
    missing = {("products", c, "missing"): 1 for c in ("product_name", "category", "price", "created_at", "updated_at")}
    assert got == missing | {("products", "stock", "mistyped"): 1, ("customers", "loyalty", "undeclared"): 1, ("customers", "city", "missing"): 1,
                             ("customers", "city", "mistyped"): 1, ("customers", "created_at", "mistyped"): 1, ("customers", "updated_at", "mistyped"): 1}


def test_events_are_decoded_once_before_versions_are_searched(spark, capsys):
    rows = [message(event("u", customer(1), ts=t), t) for t in (1, 2)]
    found = versions(decode_all_tables(messages_df(spark, rows)))
    found.explain()
    assert "from_json" not in capsys.readouterr().out
    assert sorted((r.valid_from, r.valid_to, r.after.city) for r in found.collect()) == [(1, 2, "Lund"), (2, None, "Lund")]


def test_a_history_stays_dealt_over_all_partitions(spark):
    rows = spark.range(200).selectExpr("id % 20 AS k", "id AS t")
    found = nearest(rows, ["k"], ["t"], "t", "before")
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_orphans_are_found_among_events_decoded_once(spark, capsys):
    orphan_changes(messages_df(spark, [message(event("c", customer(1), ts=1), 1)])).explain()
    assert "from_json" not in capsys.readouterr().out
