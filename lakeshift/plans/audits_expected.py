"""DuckDB SQL stating what the audit jobs return."""

from __future__ import annotations

from lakeshift.plans.audits import AUDIT_TABLES, PREVIEW_ROWS
from lakeshift.plans.expected_sql import money_sql
from lakeshift.plans.gold_expected import ORDER_SUMMARY_SQL
from lakeshift.spec import FOREIGN_KEYS, SHOP_TABLES, SPECS

# Values held by two or more rows, per key column and customer email.
REPEATED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM cur_{s.name} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) >= 2"
    for s in SHOP_TABLES for col in (s.key, *s.unique)
)


def _rules():
    for s in SHOP_TABLES:
        for c in s.columns:
            if c.not_null:
                yield s.name, c.name, "not_null", f"{c.name} IS NULL"
        for c in s.columns:
            if c.max_length is not None:
                yield s.name, c.name, "max_length", f"length({c.name}) > {c.max_length}"
        for c in s.money_columns:
            yield s.name, c.name, "numeric", f"{c.name} IS NOT NULL AND ({money_sql(c.name)}) IS NULL"


# Violations per column rule.
RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, count(*) FILTER (WHERE {p}) AS violations FROM cur_{t}"
    for t, c, r, p in _rules()
)


def _child(fk):
    return next(s for s in SHOP_TABLES if fk in s.foreign_keys)


# Child rows whose reference has no parent.
ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.name}' AS constraint_name, c.{_child(fk).key} AS child_key, c.{fk.column} AS missing_value "
    f"FROM cur_{_child(fk).name} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM cur_{fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
    for fk in FOREIGN_KEYS
)

_SUMMARY_COLUMNS = ("order_id customer_id customer_first_name customer_last_name customer_email customer_city "
                    "customer_country order_date order_status total_amount payment_method payment_status "
                    "payment_amount paid_at item_count unique_product_count updated_at").split()


def _stored_columns(name: str) -> list[str]:
    cols = SPECS[name].column_names
    return cols + ["event_timestamp"] if name == "customers" else cols


# Columns and row counts of the six tables and the order summary.
TABLE_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, {_stored_columns(n)!r} AS columns, (SELECT count(*) FROM cur_{n}) AS row_count, "
     f"NULL::VARCHAR AS error" for n in AUDIT_TABLES]
    + [f"SELECT 'gold_order_summary' AS table_name, {_SUMMARY_COLUMNS!r} AS columns, "
       f"(SELECT count(*) FROM ({ORDER_SUMMARY_SQL})) AS row_count, NULL::VARCHAR AS error"]
)

# First rows of each table by key.
TABLE_PREVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(row_number() OVER (ORDER BY {s.key}) AS INTEGER) AS position, "
    f"{s.key} AS row_key, to_json(t) AS row_json FROM "
    f"(SELECT * FROM cur_{s.name} WHERE {s.key} IS NOT NULL ORDER BY {s.key} LIMIT {PREVIEW_ROWS}) t"
    for s in SHOP_TABLES
)
