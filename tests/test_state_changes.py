"""Changes between two states, of the tables and of the order summary.  All rows are made up."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from builders import customer, event, message, messages_df

from lakeshift.operators.envelope import bronze_log
from lakeshift.plans.erasure import erase_deleted
from lakeshift.plans.reconcile import reconcile
from lakeshift.plans.refresh import Refresh
from lakeshift.plans.summary_changes import TrackedRefresh
from lakeshift.sources.storage import shared_root
from lakeshift.spec import CUSTOMERS


def root(spark):
    return f"{shared_root(spark)}/changes-{uuid.uuid4().hex}"


def row(table, op, after, offset, before=None):
    return message(event(op, after, before, ts=offset), offset, topic=f"shopdb.public.{table}")


def order(oid, cid, status="new"):
    return {"order_id": oid, "customer_id": cid, "order_date": 1, "status": status, "total_amount": "AA==", "updated_at": 1}


def payment(pid, oid):
    return {"payment_id": pid, "order_id": oid, "payment_method": "card", "payment_status": "ok", "amount": "AA==", "paid_at": 1}


FIRST = [message(event("c", customer(i), ts=1), i) for i in (1, 2, 3)] + [
    row("orders", "c", order(i, 1 + i % 2), i) for i in range(1, 9)] + [row("payments", "c", payment(1, 1), 1), row("payments", "c", payment(2, 1), 2)]
LATER = [message(event("u", customer(2, city=' "Oslo" \n'), ts=9), 4), message(event("d", None, {"customer_id": 3}, ts=9), 5),
         message(event("c", customer(4, city=None), ts=9), 6), row("payments", "u", payment(1, 2), 3), row("orders", "d", None, 9, {"order_id": 8}),
         row("products", "c", {"product_id": 1}, 1)]


def test_differences_bring_the_old_tables_to_the_new_state(spark):
    old, new = Refresh(root(spark), buckets=2, summary=False), Refresh(root(spark), buckets=2, summary=False)
    old.run(messages_df(spark, FIRST))
    new.run(messages_df(spark, FIRST + LATER))
    found = reconcile(old.tables, new.tables, f"{root(spark)}/differences", spark, 99).collect()
    assert {(r.table_name, r.record_key, r.operation, tuple(r.changed_columns or ())) for r in found} == {
        ("customers", 2, "u", ("city",)), ("customers", 3, "d", ()), ("customers", 4, "c", ()), ("payments", 1, "u", ("order_id",)),
        ("orders", 8, "d", ()), ("products", 1, "c", ())}
    for name in old.tables.specs:
        assert sorted(map(repr, old.tables[name].read(spark).collect())) == sorted(map(repr, new.tables[name].read(spark).collect()))
    assert reconcile(old.tables, new.tables, f"{root(spark)}/differences", spark, 100).count() == 0


def test_the_summary_changes_only_where_messages_affect_it(spark, monkeypatch):
    chain, whole = TrackedRefresh(root(spark), buckets=8), Refresh(root(spark), buckets=2)
    chain.run(messages_df(spark, FIRST))
    before, parts = chain.summary.read(spark).collect(), chain.summary.parts(spark)

    def stop(*_):
        raise RuntimeError("stopped")
    # A run that stops at any step is finished by the next one.
    for target, step in [(chain.tables, "apply"), (chain.changes, "commit"), (chain.summary, "commit"), (chain.done, "commit")]:
        with monkeypatch.context() as patch:
            patch.setattr(target, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                chain.run(messages_df(spark, FIRST + LATER))
    chain.run(messages_df(spark, FIRST + LATER))
    whole.run(messages_df(spark, FIRST))
    whole.run(messages_df(spark, FIRST + LATER))
    after = chain.summary.read(spark).collect()
    assert sorted(map(repr, after)) == sorted(map(repr, whole.summary.read(spark).collect()))

    changes = chain.changes.read(spark).collect()
    deleted, inserted = [Counter(tuple(r[1:]) for r in changes if r.change == kind) for kind in ("delete", "insert")]
    assert Counter(map(tuple, before)) - deleted + inserted == Counter(map(tuple, after)) and not deleted & inserted
    # Customer 2 moved (orders 1, 3, 5, 7), a payment went from order 1 to order 2, and order 8 is gone.
    assert {r.order_id for r in changes} == {1, 2, 3, 5, 7, 8}
    moved = {b for b, folder in chain.summary.parts(spark).items() if parts.get(b) != folder}
    touched = {r[0] for r in spark.createDataFrame([(i,) for i in (1, 2, 3, 5, 7, 8)], "order_id long").select(chain.summary.bucket("order_id")).collect()}
    assert moved == touched

    # All orders go: the parts become empty.
    gone = [row("orders", "d", None, 20 + i, {"order_id": i}) for i in range(1, 8)]
    chain.run(messages_df(spark, FIRST + LATER + gone))
    assert chain.summary.read(spark).count() == 0


def test_erasing_deleted_customers_keeps_the_state(spark):
    gone, back, stays = 1, 2, 3
    rows = [message(event("c", customer(i), ts=1), i, key=f'{{"customer_id":{i}}}') for i in (gone, back, stays)] + [
        message(event("d", None, customer(i), ts=5), 10 + i) for i in (gone, back)] + [
        message(event("c", customer(back), ts=6), 20), message(None, 21, key='{"payload":{"customer_id":1}}'), message(None, 22, key='{"customer_id":"1"}')]
    log = bronze_log(messages_df(spark, rows), CUSTOMERS)
    erased = erase_deleted(log)
    got = {r.offset: r for r in erased.collect()}
    assert {i for i, r in got.items() if r.erased} == {1, 11, 21} and len(got) == len(rows)
    assert got[1].after.email is None and got[1].after.customer_id == 1 and got[11].before.city is None and got[11].after is None
    assert got[2].after.city == "Lund" and got[12].before.email == "c2@example.com"
    again = erase_deleted(erased.drop("erased"))
    columns = [c for c in erased.columns if c != "processed_at"]
    assert sorted(map(repr, again.select(columns).collect())) == sorted(map(repr, erased.select(columns).collect()))
