"""DuckDB SQL stating the customers log after erasing deleted customers."""

from __future__ import annotations

from lakeshift.plans.apply_expected import DELETED_CUSTOMER_KEYS_SQL
from lakeshift.plans.expected_sql import json_field
from lakeshift.spec import CUSTOMERS

_PERSONAL = ("first_name", "last_name", "email", "city", "country")


def _image(name: str) -> str:
    fields = ", ".join(f"{c} := " + (f"CASE WHEN NOT erased THEN {name}.{c} END" if c in _PERSONAL else f"{name}.{c}") for c in CUSTOMERS.column_names)
    return f"CASE WHEN {name} IS NOT NULL THEN struct_pack({fields}) END AS {name}"


# Every log row; names and addresses of deleted customers are null.
ERASED_LOG_SQL = f"""WITH gone AS ({DELETED_CUSTOMER_KEYS_SQL}), keyed AS (
  SELECT *, CASE WHEN json_valid(kafka_key) THEN kafka_key::JSON END AS j FROM customer_log
), marked AS (
  SELECT *, coalesce(coalesce(after.customer_id, before.customer_id, {json_field('j', '$.customer_id', 'long')},
                              {json_field('j', '$.payload.customer_id', 'long')}) IN (SELECT customer_id FROM gone), false) AS erased FROM keyed
)
SELECT kafka_key, {_image('before')}, {_image('after')}, operation, event_timestamp, topic, "partition", "offset",
       kafka_timestamp, processed_at, erased FROM marked"""
