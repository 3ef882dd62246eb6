"""DuckDB SQL stating what the Bronze jobs return, over the message table."""

from __future__ import annotations

from lakeshift.plans.expected_sql import TOPIC_PREFIX, events_cte
from lakeshift.spec import SHOP_TABLES, SPECS


def _table_events(columns: str) -> str:
    parts = []
    ctes = []
    for spec in SHOP_TABLES:
        ctes.append(events_cte(spec, suffix=f"_{spec.name}"))
        parts.append(
            f"SELECT '{spec.name}' AS table_name, coalesce(after.{spec.key}, before.{spec.key}) AS record_key, "
            f"op, ts_ms, topic, \"partition\", \"offset\", \"timestamp\", key, value FROM ev_{spec.name}"
        )
    return "WITH " + ",\n".join(ctes) + ",\nallev AS (\n" + "\nUNION ALL\n".join(parts) + f"\n)\nSELECT {columns} FROM allev"


# One row per table-topic message: the shared columns of the six change logs.
CHANGE_LOG_ROWS_SQL = _table_events(
    "table_name, try(decode(key)) AS kafka_key, record_key, op AS operation, ts_ms AS event_timestamp, "
    "topic, \"partition\", \"offset\", \"timestamp\" AS kafka_timestamp"
)

# The customers change log, without the write time.
CUSTOMERS_LOG_SQL = f"""WITH {events_cte(SPECS['customers'])}
SELECT try(decode(key)) AS kafka_key, before, after, op AS operation, ts_ms AS event_timestamp,
       topic, "partition", "offset", "timestamp" AS kafka_timestamp FROM ev"""

# The customers topic read as bare events.
CUSTOMERS_BARE_LOG_SQL = f"""WITH {events_cte(SPECS['customers'], 'bare')}
SELECT before, after, op, ts_ms FROM ev"""

# Orders messages decoded from the wrapped event only.
ORDERS_WRAPPED_EVENTS_SQL = f"""WITH {events_cte(SPECS['orders'], 'wrapped')}
SELECT "partition", "offset", before, after, op, ts_ms FROM ev"""

# Payments messages in either shape, with the shape found.
PAYMENTS_EVENTS_WITH_SHAPE_SQL = f"""WITH {events_cte(SPECS['payments'], 'auto')}
SELECT ev."partition", ev."offset",
       CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN 'wrapped' WHEN json_type(j) = 'OBJECT' THEN 'bare' END AS shape,
       before, after, op, ts_ms
FROM ev JOIN js ON ev.topic = js.topic AND ev."partition" = js."partition" AND ev."offset" = js."offset"
"""

# Every message as text (invalid UTF-8 left null here; its text is not specified).
MESSAGE_TEXT_SQL = """SELECT try(decode(key)) AS key, try(decode(value)) AS value, topic, "partition", "offset", "timestamp"
FROM cdc_messages"""

_TOPIC_CASE = "CASE topic " + " ".join(f"WHEN '{TOPIC_PREFIX}{s.name}' THEN '{s.name}'" for s in SHOP_TABLES) + " END"

# Table-topic messages tagged with their table.
ROUTED_MESSAGES_SQL = f"""SELECT {_TOPIC_CASE} AS table_name, topic, "partition", "offset" FROM cdc_messages
WHERE {_TOPIC_CASE} IS NOT NULL"""

# JSON-path peek into customers messages.
CUSTOMER_MESSAGE_PEEK_SQL = f"""WITH t AS (
  SELECT "partition", "offset", try(decode(value)) AS txt FROM cdc_messages WHERE topic = '{TOPIC_PREFIX}customers'
)
SELECT "partition", "offset",
  CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.payload.op') END AS operation,
  CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.payload.after.customer_id') END AS customer_id,
  CASE WHEN json_valid(txt) THEN json_extract_string(txt, '$.payload.after.city') END AS city
FROM t"""

# Messages per topic.
TOPIC_COUNTS_SQL = "SELECT topic, count(*) AS messages FROM cdc_messages GROUP BY topic"

# Table-topic messages whose decoded operation is null.
BROKEN_MESSAGES_SQL = _table_events(
    "topic, \"partition\", \"offset\", key, value, "
    "CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value' ELSE 'unparseable' END AS reason"
).replace("SELECT topic, \"partition\"", "SELECT topic, \"partition\"", 1) + " WHERE op IS NULL"

# Groups of byte-identical messages within a topic partition.
REDELIVERED_MESSAGES_SQL = """SELECT topic, "partition", key, value, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM cdc_messages GROUP BY topic, "partition", key, value HAVING count(*) >= 2"""

_MUX_PARTS = []
for _s in SHOP_TABLES:
    _MUX_PARTS.append(
        f"SELECT '{_s.name}' AS table_name, to_json(before) AS before_json, to_json(after) AS after_json, "
        f"op AS operation, ts_ms AS event_timestamp, \"offset\" FROM ev_{_s.name}"
    )

# The multiplexed log: every table's changes with JSON images (compare as parsed JSON).
MULTIPLEXED_LOG_SQL = ("WITH " + ",\n".join(events_cte(s, suffix=f"_{s.name}") for s in SHOP_TABLES)
                       + "\n" + "\nUNION ALL\n".join(_MUX_PARTS))

# The orders rows of the multiplexed log, typed again.
ORDERS_LOG_SQL = f"""WITH {events_cte(SPECS['orders'])}
SELECT before, after, op AS operation, ts_ms AS event_timestamp, "offset" FROM ev"""

# Snapshot-read messages of the products table (compare key and value as parsed JSON).
PRODUCT_SNAPSHOT_MESSAGES_SQL = """SELECT 'shopdb.public.products' AS topic, product_id AS record_key, 'r' AS op,
       1772323200000 AS ts_ms, encode(to_json(struct_pack(product_id := product_id))::VARCHAR) AS key,
       encode(to_json(struct_pack(before := NULL, after := struct_pack(product_id := product_id,
           product_name := product_name, category := category, price := price, stock := stock,
           created_at := created_at, updated_at := updated_at), op := 'r', ts_ms := 1772323200000))::VARCHAR) AS value
FROM cur_products"""
