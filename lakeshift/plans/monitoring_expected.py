"""DuckDB SQL stating what the monitoring jobs return."""

from __future__ import annotations

from lakeshift.plans.expected_sql import all_events_cte
from lakeshift.plans.monitoring import CHURN_TOP, LATE_AFTER_MS

_EVENTS = all_events_cte()
_DAY = "CAST(to_timestamp(floor(epoch_us(\"timestamp\") / 1000000)) AT TIME ZONE 'UTC' AS DATE)"

# Change events per table, UTC day and operation.
DAILY_CHANGE_VOLUME_SQL = f"""WITH {_EVENTS}
SELECT table_name, {_DAY} AS day, op AS operation, count(*) AS events FROM allev GROUP BY ALL"""

# Delay between event time and broker time per table and UTC day.
REPLICATION_LAG_SQL = f"""WITH {_EVENTS}, lagged AS (
  SELECT table_name, {_DAY} AS day, epoch_ms("timestamp") - ts_ms AS lag_ms FROM allev WHERE ts_ms IS NOT NULL
)
SELECT table_name, day, count(*) AS events, count(*) FILTER (WHERE lag_ms > {LATE_AFTER_MS}) AS late_events,
       max(lag_ms) AS max_lag_ms, round(avg(lag_ms), 3) AS mean_lag_ms
FROM lagged GROUP BY ALL"""

# The most-changed keys per table and their share of the table's events.
KEY_CHURN_SQL = f"""WITH {_EVENTS}, c AS (
  SELECT table_name, record_key, count(*) AS events FROM allev WHERE record_key IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY events DESC, record_key ASC) AS rn,
         sum(events) OVER (PARTITION BY table_name) AS total FROM c
)
SELECT table_name, record_key, events, round(events / total, 6) AS share FROM r WHERE rn <= {CHURN_TOP}"""

# Repeated rows and missing offsets of the customers change log.
LOG_INTEGRITY_SQL = """SELECT topic, "partition", count(*) AS log_rows, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS repeated_rows, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM customer_log GROUP BY topic, "partition" """
