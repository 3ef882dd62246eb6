"""Small hand-built change messages and logs for the unit tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from lakeshift.sources.messages import MESSAGE_SCHEMA

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def customer(cid, first="Ann", city="Lund", **extra):
    row = {"customer_id": cid, "first_name": first, "last_name": "Berg", "email": f"c{cid}@example.com",
           "city": city, "country": "Sweden", "created_at": 1_000_000, "updated_at": 2_000_000}
    row.update(extra)
    return row


def event(op, after=None, before=None, ts=1, wrapped=True):
    ev = {"before": before, "after": after, "source": {"table": "customers"}, "op": op, "ts_ms": ts,
          "transaction": None}
    return json.dumps({"schema": None, "payload": ev} if wrapped else ev)


def message(value, offset, partition=0, topic="shopdb.public.customers", key=None, when=T0):
    data = value.encode() if isinstance(value, str) else value
    k = key.encode() if isinstance(key, str) else key
    return (k, data, topic, partition, offset, when)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
