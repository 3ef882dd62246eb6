"""DuckDB SQL stating how the current tables differ from their state at an earlier time."""

from __future__ import annotations

from lakeshift.plans.expected_sql import events_cte
from lakeshift.spec import SHOP_TABLES, TableSpec


def _state(spec: TableSpec, before: str) -> str:
    """Live keys and their rows after the messages for which ``before`` holds."""
    return f"""(SELECT k, after FROM (SELECT *, coalesce(after.{spec.key}, before.{spec.key}) AS k FROM ev) WHERE k IS NOT NULL AND {before}
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1 AND op IN ('c', 'u', 'r'))"""


def _differences(spec: TableSpec, cut: str) -> str:
    changed = ", ".join(f"CASE WHEN o.after.{c} IS DISTINCT FROM n.after.{c} THEN '{c}' END" for c in sorted(spec.column_names))
    old = _state(spec, f"epoch_us(\"timestamp\") < epoch_us(TIMESTAMP '{cut}')")
    return f"""(WITH {events_cte(spec)}, d AS (
  SELECT coalesce(o.k, n.k) AS record_key, CASE WHEN o.k IS NULL THEN 'c' WHEN n.k IS NULL THEN 'd' ELSE 'u' END AS operation,
         list_filter([{changed}], lambda x: x IS NOT NULL) AS changed
  FROM {old} o FULL JOIN {_state(spec, 'true')} n ON o.k = n.k)
SELECT '{spec.name}' AS table_name, record_key, operation, CASE WHEN operation = 'u' THEN changed END AS changed_columns
FROM d WHERE operation <> 'u' OR len(changed) > 0)"""


# What changed in each current table since midnight UTC of 15 March 2026.
STATE_DIFFERENCES_SQL = "\nUNION ALL\n".join(_differences(spec, "2026-03-15") for spec in SHOP_TABLES)
