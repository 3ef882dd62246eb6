"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, order-free form of a value from either engine."""
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def _key(row):
    return repr(row)


def _drop_nulls(v):
    if isinstance(v, dict):
        return {k: _drop_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_drop_nulls(x) for x in v]
    return v


def json_norm(v):
    """JSON text or bytes as a parsed value, with null fields dropped."""
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        v = bytes(v).decode("utf-8")
    return norm(_drop_nulls(json.loads(v)))


def _cell(value, column, json_columns):
    return json_norm(value) if column in json_columns else norm(value)


def spark_rows(df: DataFrame, columns: list[str] | None = None, json_columns=()) -> list[tuple]:
    columns = columns or df.columns
    rows = df.select(*columns).collect()
    return sorted((tuple(_cell(r[c], c, json_columns) for c in columns) for r in rows), key=_key)


def duck_rows(con, sql: str, columns: list[str] | None = None, json_columns=()) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    columns = columns or names
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_cell(r[i], c, json_columns) for i, c in zip(idx, columns)) for r in rows), key=_key)


def assert_same_rows(df: DataFrame, con, sql: str, columns: list[str] | None = None, json_columns=()) -> int:
    """The Spark result equals the SQL result as a multiset of rows."""
    columns = columns or df.columns
    got = spark_rows(df, columns, json_columns)
    want = duck_rows(con, sql, columns, json_columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n extra: {extra}\n missing: {missing}"
        )
    return len(got)
