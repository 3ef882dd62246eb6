"""DuckDB SQL stating what the customers-log jobs return."""

from __future__ import annotations

from lakeshift.spec import CUSTOMERS

_ROW = CUSTOMERS.column_names
_AFTER = ", ".join(f"after.{c} AS {c}" for c in _ROW)
_STATE = ", ".join(_ROW + ["event_timestamp"])


def _winners(key_expr: str, name: str = "w") -> str:
    return f"""{name} AS (
  SELECT *, {key_expr} AS k FROM customer_log WHERE {key_expr} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key_expr}
                             ORDER BY event_timestamp DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
)"""


_BY_IMAGE = "coalesce(after.customer_id, before.customer_id)"
_BY_OPERATION = "CASE WHEN operation = 'd' THEN before.customer_id ELSE after.customer_id END"

# Record keys of each change, both ways.
RECORD_KEYS_SQL = f"""SELECT "partition", "offset", operation, {_BY_IMAGE} AS key_by_image,
       {_BY_OPERATION} AS key_by_operation FROM customer_log"""

# Change rows flattened to top-level columns.
FLATTENED_CHANGES_SQL = f"""SELECT {_AFTER}, before.customer_id AS before_customer_id, operation, event_timestamp,
       "partition", "offset" FROM customer_log"""

# The winning change per customer key.
LATEST_CHANGE_PER_CUSTOMER_SQL = f"""WITH {_winners(_BY_IMAGE)}
SELECT k AS customer_id, operation, event_timestamp, "partition", "offset" FROM w"""

# Keys whose winner deletes.
DELETED_CUSTOMER_KEYS_SQL = f"""WITH {_winners(_BY_IMAGE)}
SELECT k AS customer_id FROM w WHERE operation = 'd'"""

# Rows of keys whose winner upserts.
UPSERTED_CUSTOMER_ROWS_SQL = f"""WITH {_winners(_BY_IMAGE)}
SELECT {_AFTER}, event_timestamp FROM w WHERE operation IN ('c', 'u', 'r')"""

# The customers table after upserting the winning rows.
CUSTOMERS_AFTER_UPSERT_SQL = f"""WITH {_winners(_BY_IMAGE)},
r AS (SELECT {_AFTER}, event_timestamp FROM w WHERE operation IN ('c', 'u', 'r'))
SELECT r.* FROM cur_customers t JOIN r ON t.customer_id = r.customer_id
UNION ALL
SELECT {_STATE} FROM cur_customers t WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.customer_id = t.customer_id)
UNION ALL
SELECT r.* FROM r WHERE NOT EXISTS (SELECT 1 FROM cur_customers t WHERE t.customer_id = r.customer_id)"""

# The customers table after removing deleted keys.
CUSTOMERS_AFTER_DELETE_SQL = f"""WITH {_winners(_BY_IMAGE)},
d AS (SELECT k FROM w WHERE operation = 'd')
SELECT {_STATE} FROM cur_customers t WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.k = t.customer_id)"""

# The customers table after applying the whole log as one batch, keyed by operation.
CUSTOMERS_AFTER_APPLY_SQL = f"""WITH {_winners(_BY_OPERATION)},
u AS (SELECT k AS customer_id, {", ".join(f"after.{c} AS {c}" for c in _ROW[1:])}, event_timestamp
      FROM w WHERE operation IN ('c', 'u', 'r'))
SELECT {_STATE} FROM cur_customers t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.k = t.customer_id AND w.operation IN ('c', 'u', 'r', 'd'))
UNION ALL
SELECT u.* FROM u JOIN cur_customers t ON t.customer_id = u.customer_id
UNION ALL
SELECT u.* FROM u WHERE NOT EXISTS (SELECT 1 FROM cur_customers t WHERE t.customer_id = u.customer_id)"""

# A target created by a deletes-only first batch: empty, with the row schema.
BOOTSTRAPPED_CUSTOMERS_SQL = f"SELECT {_STATE} FROM cur_customers LIMIT 0"

# Change history of customer 3.
CUSTOMER_HISTORY_SQL = f"""SELECT operation, event_timestamp, "partition", "offset", kafka_timestamp,
       after.city AS city, after.email AS email FROM customer_log WHERE {_BY_IMAGE} = 3"""

# Current row of customer 9.
CUSTOMER_LOOKUP_SQL = "SELECT customer_id, first_name, city, event_timestamp FROM cur_customers WHERE customer_id = 9"
