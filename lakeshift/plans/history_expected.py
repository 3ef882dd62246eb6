"""DuckDB SQL stating what the jobs on the change history return."""

from __future__ import annotations

from lakeshift.plans.expected_sql import all_events_cte
from lakeshift.spec import FOREIGN_KEYS, SHOP_TABLES, SPECS

_EVENTS = all_events_cte()
# One event per key and time: the last by position.
_COUNTED = f"""WITH {_EVENTS}, counted AS (
  SELECT table_name, record_key, op, ts_ms, "partition", "offset" FROM allev WHERE record_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, record_key, ts_ms ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

# Every row version and the time span in which it held.
ROW_VERSIONS_SQL = f"""{_COUNTED}, spans AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY table_name, record_key ORDER BY ts_ms NULLS FIRST) AS valid_to FROM counted
)
SELECT table_name, record_key, ts_ms AS valid_from, valid_to, op AS operation, "partition", "offset"
FROM spans WHERE op IN ('c', 'u', 'r')"""


def _children() -> str:
    parts = []
    for fk in FOREIGN_KEYS:
        child = next(s for s in SHOP_TABLES if fk in s.foreign_keys)
        parts.append(f"""SELECT DISTINCT ON (topic, "partition", key, value) '{fk.name}' AS constraint_name, '{fk.parent}' AS parent,
      after.{fk.column} AS ref, ts_ms FROM ev_{child.name} WHERE op IN ('c', 'u') AND ts_ms IS NOT NULL AND after.{fk.column} IS NOT NULL""")
    return "\n    UNION ALL ".join(f"({p})" for p in parts)


# Child changes per foreign key and day, and those whose parent was absent.
ORPHAN_TREND_SQL = f"""{_COUNTED}, child AS (
    {_children()}
), seen AS (
  SELECT c.constraint_name, c.ts_ms, p.op FROM child c
  ASOF LEFT JOIN (SELECT * REPLACE (coalesce(ts_ms, -1) AS ts_ms) FROM counted) p
    ON c.parent = p.table_name AND c.ref = p.record_key AND c.ts_ms >= p.ts_ms
)
SELECT constraint_name, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE op IS NULL OR op NOT IN ('c', 'u', 'r')) AS orphans
FROM seen GROUP BY ALL"""

_WON = f"""WITH {_EVENTS}, won AS (
  SELECT * FROM (SELECT table_name, record_key, op, ts_ms, "partition", "offset" FROM allev WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, record_key ORDER BY ts_ms DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1)
  WHERE op IN ('c', 'u', 'r')
)"""


def _current(name: str, columns: str) -> str:
    """Current events of a table with fields of their images; copies of a position are one event."""
    return f"""{name} AS (
  SELECT DISTINCT w.*, {columns} FROM won w JOIN ev_{name} e ON w."partition" = e."partition" AND w."offset" = e."offset"
  WHERE w.table_name = '{name}' AND w.record_key = coalesce(e.after.{SPECS[name].key}, e.before.{SPECS[name].key}))"""


# The events behind every row of the order summary.
SUMMARY_LINEAGE_SQL = f"""{_WON}, {_current('orders', 'e.after.order_id AS ref, e.after.customer_id AS buyer')},
{_current('customers', 'e.after.customer_id AS ref')}, {_current('payments', 'e.after.order_id AS ref')},
{_current('order_items', 'e.after.order_id AS ref')},
summary AS (SELECT o.record_key AS order_id, p.record_key AS payment_id, o.ref, o.buyer FROM orders o LEFT JOIN payments p ON o.ref = p.ref),
sources AS (
  SELECT s.order_id, s.payment_id, w.* FROM summary s JOIN won w ON w.table_name = 'orders' AND w.record_key = s.order_id
  UNION ALL SELECT s.order_id, s.payment_id, w.* FROM summary s JOIN won w ON w.table_name = 'payments' AND w.record_key = s.payment_id
  UNION ALL SELECT s.order_id, s.payment_id, c.* EXCLUDE (ref) FROM summary s JOIN customers c ON c.ref = s.buyer
  UNION ALL SELECT s.order_id, s.payment_id, i.* EXCLUDE (ref) FROM summary s JOIN order_items i ON i.ref = s.ref
)
SELECT order_id, payment_id, table_name, record_key, op AS operation, ts_ms AS event_timestamp, "partition", "offset" FROM sources"""
