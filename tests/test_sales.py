"""Sales tables and stays on made-up rows, where the right answer can be seen."""

from __future__ import annotations

from decimal import Decimal

from builders import event, message, messages_df
from pyspark.sql import functions as F

from lakeshift.functions.codec import encode_money
from lakeshift.operators.envelope import decode_all_tables
from lakeshift.operators.sales import orders_as_sold, sales_cube
from lakeshift.plans.history import stays, versions
from lakeshift.spec import ORDERS

HOUR = 3_600_000
DAY = 86_400_000_000
ORDER = "order_id long, customer_id long, order_date long, status string, total_amount string, updated_at long"


def test_an_order_of_two_categories_counts_once_in_the_total(spark):
    orders = spark.createDataFrame([(1, 1, 0, "new", None, 0), (2, 9, DAY - 1, "new", None, 0), (3, 1, None, "new", None, 0)], ORDER)
    lines = [(1, 1, 2, Decimal("5.00")), (1, 2, 1, Decimal("1.00")), (1, 1, None, None), (2, 1, 4, Decimal("2.50")), (3, 7, None, None), (8, 1, 1, Decimal("9.00"))]
    items = spark.createDataFrame(lines, "order_id long, product_id long, quantity int, price decimal(15,2)").withColumn("subtotal", encode_money("price"))
    customers = spark.createDataFrame([(1, "Sweden")], "customer_id long, country string")
    products = spark.createDataFrame([(1, "toys"), (2, "books")], "product_id long, category string")
    rows = {(str(r[0]), *r[1:5]): tuple(r[5:]) for r in sales_cube(orders, items, customers, products).collect()}
    day = "1970-01-01"
    assert rows[day, False, "Sweden", False, "toys"] == (1, 2, Decimal("5.00"))
    assert rows[day, False, "Sweden", True, None] == (1, 3, Decimal("6.00"))
    assert rows[day, True, None, False, "toys"] == (2, 6, Decimal("7.50"))
    assert rows[day, True, None, True, None] == (2, 7, Decimal("8.50"))
    assert rows[day, False, None, False, "toys"] == (1, 4, Decimal("2.50"))  # an unknown customer
    assert rows["None", True, None, True, None] == (1, None, None)  # no date, no known amount
    assert len(rows) == 3 + 2 + 2 + 1 + 4


def test_an_order_keeps_the_address_of_its_time(spark):
    held = spark.createDataFrame(
        [(1, 10, 20, "Lund", "Sweden"), (1, 20, 300 * HOUR, "Oslo", "Norway"), (1, 400 * HOUR, None, "Bonn", "Germany"), (2, None, 5, "Rome", "Italy")],
        "customer_id long, valid_from long, valid_to long, city string, country string")
    times = {1: (1, 9_999), 2: (1, 19_999), 3: (1, 20_000), 4: (1, 299 * HOUR * 1000), 5: (1, 300 * HOUR * 1000), 6: (1, 999 * HOUR * 1000),
             7: (1, None), 8: (None, 5), 9: (2, -1), 10: (2, 5_000), 11: (3, 1)}
    orders = spark.createDataFrame([(i, c, at, "new", "AA==", 0) for i, (c, at) in times.items()], ORDER)
    got = {r.order_id: r.customer_city for r in orders_as_sold(orders, held).collect()}
    assert got == {1: "Lund", 2: "Lund", 3: "Oslo", 4: "Oslo", 5: None, 6: "Bonn", 7: None, 8: None, 9: "Rome", 10: None, 11: None}


def test_a_delete_ends_a_stay(spark):
    steps = [(None, "r", "new"), (5, "u", "new"), (9, "u", "paid"), (50 * HOUR, "u", "paid"), (60 * HOUR, "d", None), (70 * HOUR, "c", "paid"), (71 * HOUR, "u", None),
             (72 * HOUR, "u", None)]
    rows = [message(event(op, None if op == "d" else {"order_id": 1, "status": status}, {"order_id": 1}, ts=t), i, topic="shopdb.public.orders")
            for i, (t, op, status) in enumerate(steps)]
    events = decode_all_tables(messages_df(spark, rows), [ORDERS]).withColumn("status", F.col("after.status"))
    found = stays(versions(events, carry=("status",)), "status").collect()
    assert {tuple(r) for r in found} == {
        (1, "new", None, 9, 2), (1, "paid", 9, 60 * HOUR, 2), (1, "paid", 70 * HOUR, 71 * HOUR, 1), (1, None, 71 * HOUR, None, 2)}
