"""DuckDB SQL stating what the guards around the tables return."""

from __future__ import annotations

from lakeshift.plans.expected_sql import events_cte, money_sql
from lakeshift.spec import SHOP_TABLES, TableSpec


def _drift(spec: TableSpec) -> str:
    declared = ", ".join(f"'{c}'" for c in spec.column_names)
    misfits = []
    for c in spec.columns:
        kind = f"json_type(img, '$.{c.name}')"
        fits = f"{kind} = 'VARCHAR'" if c.wire == "string" else f"{kind} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(img, '$.{c.name}') AS {'BIGINT' if c.wire == 'long' else 'INTEGER'}) IS NOT NULL"
        misfits.append(f"CASE WHEN {kind} IS NOT NULL AND {kind} <> 'NULL' AND NOT ({fits}) THEN '{c.name}' END")
    return f"""SELECT '{spec.name}' AS table_name, field_name, problem, count(*) AS events, min("timestamp") AS first_seen FROM (
  WITH {events_cte(spec)}, images AS (
    SELECT json_extract(e, '$.after') AS img, "timestamp" FROM evj
    WHERE json_type(e, '$.after') = 'OBJECT' AND json_type(e, '$.op') = 'VARCHAR')
  SELECT unnest([k FOR k IN json_keys(img) IF k NOT IN ({declared})]) AS field_name, 'undeclared' AS problem, "timestamp" FROM images
  UNION ALL SELECT unnest([k FOR k IN [{declared}] IF NOT list_contains(json_keys(img), k)]), 'missing', "timestamp" FROM images
  UNION ALL SELECT unnest([k FOR k IN [{', '.join(misfits)}] IF k IS NOT NULL]), 'mistyped', "timestamp" FROM images
) GROUP BY ALL"""


# Fields of row images that were added, dropped or retyped.
SCHEMA_DRIFT_SQL = "\nUNION ALL\n".join(_drift(spec) for spec in SHOP_TABLES)


def _broken(spec: TableSpec) -> str:
    rules = []
    for c in spec.columns:
        if c.not_null:
            rules.append((f"{c.name}.not_null", f"{c.name} IS NULL"))
        if c.max_length is not None:
            rules.append((f"{c.name}.max_length", f"length({c.name}) > {c.max_length}"))
        if c.kind == "money":
            rules.append((f"{c.name}.numeric", f"{c.name} IS NOT NULL AND ({money_sql(c.name)}) IS NULL"))
    for name in (spec.key, *spec.unique):
        rules.append((f"{name}.unique", f"{name} IS NOT NULL AND count(*) OVER (PARTITION BY {name}) > 1"))
    for fk in spec.foreign_keys:
        rules.append((f"{fk.column}.foreign_key", f"{fk.column} IS NOT NULL AND {fk.column} NOT IN "
                      f"(SELECT {fk.parent_column} FROM cur_{fk.parent} WHERE {fk.parent_column} IS NOT NULL)"))
    cases = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in rules)
    return f"""SELECT * FROM (SELECT '{spec.name}' AS table_name, {spec.key} AS row_key,
  list_sort([r FOR r IN [{cases}] IF r IS NOT NULL]) AS broken_rules FROM cur_{spec.name}) WHERE len(broken_rules) > 0"""


# Rows that break a source rule, and which.
QUARANTINED_ROWS_SQL = "\nUNION ALL\n".join(_broken(spec) for spec in SHOP_TABLES)
