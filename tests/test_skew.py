"""A hot key holding a third of the rows: results stay whole and the hot partition is split.

All rows are made up for the test.
"""

from __future__ import annotations

import base64

import pandas as pd

from lakeshift.operators import marts


def _money(cents: int) -> str:
    return base64.b64encode(cents.to_bytes(8, "big", signed=True)).decode()


def test_order_summary_with_hot_customer(spark):
    n = 3000
    orders = [(i, 3 if i % 3 == 0 else i % 97, 1_000_000 + i, "paid", _money(i * 10), 2_000_000 + i)
              for i in range(n)]
    customers = [(c, f"f{c}", f"l{c}", f"c{c}@example.com", "city", "country", 0, 0, 0) for c in range(1, 97)]
    payments = [(i, i // 2, "card", "paid", _money(i), 3_000_000 + i) for i in range(0, 2 * n, 3)]
    items = [(i, i % n, i % 17, 1, _money(5), _money(5)) for i in range(4 * n)]
    o = spark.createDataFrame(orders, "order_id long, customer_id long, order_date long, status string, "
                                      "total_amount string, updated_at long")
    c = spark.createDataFrame(customers, "customer_id long, first_name string, last_name string, email string, "
                                         "city string, country string, created_at long, updated_at long, "
                                         "event_timestamp long")
    p = spark.createDataFrame(payments, "payment_id long, order_id long, payment_method string, "
                                        "payment_status string, amount string, paid_at long")
    it = spark.createDataFrame(items, "order_item_id long, order_id long, product_id long, quantity int, "
                                      "unit_price string, subtotal string")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        summary = marts.order_summary(o, c, p, it).select("order_id", "customer_first_name", "payment_amount",
                                                          "item_count")
        got = pd.DataFrame([r.asDict() for r in summary.collect()])
        # After the run, the adaptive plan shows the join strategy it settled on.
        plan = summary._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

    po, pc, pp, pi = (pd.DataFrame(rows) for rows in (orders, customers, payments, items))
    want = po[[0, 1]].rename(columns={0: "order_id", 1: "customer_id"})
    want = want.merge(pc[[0, 1]].rename(columns={0: "customer_id", 1: "customer_first_name"}), how="left")
    want = want.merge(pp[[0, 1]].rename(columns={0: "payment_id", 1: "order_id"}), how="left")
    counts = pi.groupby(1).size().rename("item_count").reset_index().rename(columns={1: "order_id"})
    want = want.merge(counts, how="left")
    assert len(got) == len(want)
    assert (got.groupby("customer_first_name", dropna=False).size().sort_index().tolist()
            == want.groupby("customer_first_name", dropna=False).size().sort_index().tolist())
    assert got["item_count"].fillna(-1).sum() == want["item_count"].fillna(-1).sum()
    assert "SortMergeJoin(skew=true)" in plan and "skewed" in plan


def test_orphans_with_hot_missing_parent(spark):
    from lakeshift.operators import audits
    from lakeshift.spec import ORDERS

    n = 3000
    orders = spark.createDataFrame([(i, 5 if i % 3 == 0 else i % 50 + 100) for i in range(n)],
                                   "order_id long, customer_id long")
    customers = spark.createDataFrame([(c,) for c in range(100, 140)], "customer_id long")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = audits.orphans(orders, ORDERS, customers, ORDERS.foreign_keys[0])
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want = [i for i in range(n) if (5 if i % 3 == 0 else i % 50 + 100) not in range(100, 140)]
    assert sorted(r.child_key for r in rows) == want
    # Adaptive execution splits the hot value over several tasks.
    assert "SortMergeJoin(skew=true)" in plan and "LeftAnti" in plan
