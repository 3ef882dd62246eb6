"""Building blocks for the DuckDB SQL that states what the jobs return.

The tests run this SQL in DuckDB over the same Parquet tables, registered
as views under their table names, and compare it with the Spark jobs.  It
works from the JSON text directly (``json_type``, ``json_extract``), so it
shares none of the Spark decoding code.
"""

from __future__ import annotations

from lakeshift.spec import SHOP_TABLES, TableSpec

TOPIC_PREFIX = "shopdb.public."


def json_field(js: str, path: str, wire: str) -> str:
    """A typed field: integers only from JSON integers, text from any JSON value."""
    if wire == "long":
        return f"CASE WHEN json_type({js}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({js}, '{path}') AS BIGINT) END"
    if wire == "int":
        return f"CASE WHEN json_type({js}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({js}, '{path}') AS INTEGER) END"
    return f"json_extract_string({js}, '{path}')"


def json_image(js: str, path: str, spec: TableSpec) -> str:
    """A row image: a struct of the declared fields when the JSON value is an object."""
    fields = ", ".join(f"{c.name} := {json_field(js, path + '.' + c.name, c.wire)}" for c in spec.columns)
    return f"CASE WHEN json_type({js}, '{path}') = 'OBJECT' THEN struct_pack({fields}) END"


def events_cte(spec: TableSpec, envelope: str = "auto", source: str = "cdc_messages", suffix: str = "") -> str:
    """CTEs ``src``, ``js``, ``ev`` decoding one table's messages.

    ``ev`` holds the message columns plus ``before, after, op, ts_ms``.
    """
    topic = TOPIC_PREFIX + spec.name
    if envelope == "auto":
        event = ("CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') "
                 "WHEN json_type(j) = 'OBJECT' THEN j END")
    elif envelope == "wrapped":
        event = "CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload') END"
    else:
        event = "CASE WHEN json_type(j) = 'OBJECT' THEN j END"
    x = suffix
    return f"""src{x} AS (
  SELECT *, try(decode(value)) AS txt FROM {source} WHERE topic = '{topic}'
), js{x} AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM src{x}
), evj{x} AS (
  SELECT *, {event} AS e FROM js{x}
), ev{x} AS (
  SELECT key, value, topic, "partition", "offset", "timestamp",
         {json_image('e', '$.before', spec)} AS before,
         {json_image('e', '$.after', spec)} AS after,
         json_extract_string(e, '$.op') AS op,
         {json_field('e', '$.ts_ms', 'long')} AS ts_ms
  FROM evj{x}
)"""


def winners_cte(spec: TableSpec, name: str = "won", source: str = "ev") -> str:
    """CTE ``won``: the winning event per key (after's key, else before's)."""
    return f"""{name} AS (
  SELECT *, coalesce(after.{spec.key}, before.{spec.key}) AS record_key FROM {source}
  WHERE coalesce(after.{spec.key}, before.{spec.key}) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(after.{spec.key}, before.{spec.key})
                             ORDER BY ts_ms DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
)"""


def image_columns(spec: TableSpec, image: str = "after") -> str:
    return ", ".join(f"{image}.{c} AS {c}" for c in spec.column_names)


def current_table_sql(spec: TableSpec) -> str:
    """Current state of one table from its messages, wire-encoded."""
    return f"""WITH {events_cte(spec)}, {winners_cte(spec)}
SELECT {image_columns(spec)} FROM won WHERE op IN ('c', 'u', 'r')"""


def money_sql(expr: str) -> str:
    """Decode wire NUMERIC(15,2) text: strict base64, two's complement, over 100."""
    b = f"try(from_base64({expr}))"
    h = f"hex({b})"
    unsigned = f"TRY_CAST(('0x' || {h}) AS UHUGEINT)"
    signed = (f"CASE WHEN octet_length({b}) = 0 THEN 0::HUGEINT "
              f"WHEN substr({h}, 1, 1) >= '8' THEN TRY_CAST({unsigned} AS HUGEINT) - (1::HUGEINT << (8 * octet_length({b}))) "
              f"ELSE TRY_CAST({unsigned} AS HUGEINT) END")
    ok = f"regexp_full_match({expr}, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')"
    return (f"CASE WHEN {ok} AND octet_length({b}) <= 15 THEN "
            f"TRY_CAST(TRY_CAST({signed} AS DECIMAL(38,0)) / 100 AS DECIMAL(15,2)) END")


def micros_sql(expr: str) -> str:
    """Epoch microseconds to an exact UTC instant."""
    return f"make_timestamp({expr})"


def all_events_cte(specs=SHOP_TABLES) -> str:
    """CTE ``allev``: every table's decoded events with ``table_name`` and ``record_key``.

    Images are JSON-typed structs of each table's own fields, so ``before``
    and ``after`` are only used per table; the other columns are shared.
    """
    parts = []
    for spec in specs:
        parts.append(f"""SELECT '{spec.name}' AS table_name, coalesce(after.{spec.key}, before.{spec.key}) AS record_key,
         before, after, op, ts_ms, topic, "partition", "offset", "timestamp", key, value FROM ev_{spec.name}""")
    ctes = [events_cte(spec, suffix=f"_{spec.name}") for spec in specs]
    return ",\n".join(ctes) + ",\nallev AS (\n  " + "\n  UNION ALL\n  ".join(parts) + "\n)"
