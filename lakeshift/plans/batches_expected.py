"""DuckDB SQL stating what the all-table and batch-by-batch jobs return."""

from __future__ import annotations

from lakeshift.plans.expected_sql import all_events_cte
from lakeshift.spec import SHOP_TABLES

_EVENTS = all_events_cte()
_WIN = """QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY ts_ms DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1"""

_EVENT_TIME = f"""et AS (
  SELECT * FROM allev WHERE record_key IS NOT NULL
  {_WIN.format(part="table_name, record_key")}
)"""

_DAILY = f"""ke AS (
  SELECT *, floor(epoch_us("timestamp") / 86400000000) AS batch_day FROM allev WHERE record_key IS NOT NULL
), dw AS (
  SELECT * FROM ke {_WIN.format(part="table_name, record_key, batch_day")}
), bt AS (
  SELECT * FROM dw WHERE op IN ('c', 'u', 'r', 'd')
  QUALIFY row_number() OVER (PARTITION BY table_name, record_key ORDER BY batch_day DESC) = 1
)"""

_REPORT = 'table_name, record_key, op AS operation, ts_ms AS event_timestamp, "partition", "offset"'

# Live keys of all six tables after all messages as one batch.
ALL_TABLES_CURRENT_SQL = f"""WITH {_EVENTS}, {_EVENT_TIME}
SELECT {_REPORT} FROM et WHERE op IN ('c', 'u', 'r')"""

# The latest event of every key seen, and whether the key has a row.
LAST_EVENT_PER_KEY_SQL = f"""WITH {_EVENTS}, {_EVENT_TIME}
SELECT {_REPORT}, coalesce(op IN ('c', 'u', 'r'), false) AS live FROM et"""

# Live keys after applying each UTC broker day as one batch, in day order.
DAILY_BATCHES_CURRENT_SQL = f"""WITH {_EVENTS}, {_DAILY}
SELECT {_REPORT} FROM bt WHERE op IN ('c', 'u', 'r')"""

_TABLES = " UNION ALL ".join(f"SELECT '{s.name}' AS table_name" for s in SHOP_TABLES)

# Deletes, upserts and other winners per table.
CHANGE_COUNTS_SQL = f"""WITH {_EVENTS}, {_EVENT_TIME}, c AS (
  SELECT table_name, count(*) FILTER (WHERE op = 'd') AS deletes,
         count(*) FILTER (WHERE op IN ('c', 'u', 'r')) AS upserts,
         count(*) FILTER (WHERE op IS NULL OR op NOT IN ('c', 'u', 'r', 'd')) AS ignored
  FROM et GROUP BY table_name
)
SELECT t.table_name, coalesce(deletes, 0) AS deletes, coalesce(upserts, 0) AS upserts, coalesce(ignored, 0) AS ignored
FROM ({_TABLES}) t LEFT JOIN c ON t.table_name = c.table_name"""

# Keys where the daily batches and the event-time answer disagree.
LATE_EVENT_KEYS_SQL = f"""WITH {_EVENTS}, {_EVENT_TIME}, {_DAILY},
b AS (SELECT table_name, record_key, op, "offset", "partition" FROM bt WHERE op IN ('c', 'u', 'r')),
e AS (SELECT table_name, record_key, op, "offset", "partition" FROM et WHERE op IN ('c', 'u', 'r'))
SELECT coalesce(b.table_name, e.table_name) AS table_name, coalesce(b.record_key, e.record_key) AS record_key,
       b.op AS batch_operation, b."offset" AS batch_offset, e.op AS event_operation, e."offset" AS event_offset
FROM b FULL OUTER JOIN e ON b.table_name = e.table_name AND b.record_key = e.record_key
WHERE b.record_key IS NULL OR e.record_key IS NULL OR b."offset" <> e."offset" OR b."partition" <> e."partition\""""
