"""DuckDB SQL stating what the sales tables and the stays of orders hold."""

from __future__ import annotations

from lakeshift.plans.expected_sql import current_table_sql, events_cte, micros_sql, money_sql
from lakeshift.spec import CUSTOMERS, ORDERS, SPECS


def _counted(name: str) -> str:
    """CTE ``counted``: one event per key and time with the times and kinds of its neighbours."""
    spec = SPECS[name]
    return f"""{events_cte(spec)}, one AS (
  SELECT coalesce(after.{spec.key}, before.{spec.key}) AS k, op IN ('c', 'u', 'r') IS TRUE AS live, ts_ms, after FROM ev
  WHERE coalesce(after.{spec.key}, before.{spec.key}) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k, ts_ms ORDER BY "offset" DESC, "partition" DESC) = 1
), counted AS (
  SELECT *, lead(ts_ms) OVER w AS valid_to, lag(live) OVER w AS was_live, lag(after) OVER w AS earlier
  FROM one WINDOW w AS (PARTITION BY k ORDER BY ts_ms NULLS FIRST)
)"""


# How long each order stayed in each status.
STATUS_STAYS_SQL = f"""WITH {_counted('orders')}, dealt AS (
  SELECT *, sum(CASE WHEN live AND was_live AND after.status IS NOT DISTINCT FROM earlier.status THEN 0 ELSE 1 END)
            OVER (PARTITION BY k ORDER BY ts_ms NULLS FIRST) AS stay FROM counted
)
SELECT k AS order_id, any_value(after.status) AS status, first(ts_ms ORDER BY ts_ms NULLS FIRST) AS entered_at,
       CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS left_at, count(*) AS versions
FROM dealt WHERE live GROUP BY k, stay"""

# Every order with its customer's address at the time of the order.
ORDERS_AS_SOLD_SQL = f"""WITH o AS ({current_table_sql(ORDERS)}), v AS (
  WITH {_counted('customers')}
  SELECT k, ts_ms, valid_to, after.city AS city, after.country AS country,
         row_number() OVER (PARTITION BY k ORDER BY ts_ms NULLS FIRST) = 1 AS first FROM counted WHERE live
)
SELECT order_id, customer_id, {micros_sql('order_date')} AS order_date, status AS order_status,
       {money_sql('total_amount')} AS total_amount, city AS customer_city, country AS customer_country, ts_ms AS customer_valid_from
FROM o LEFT JOIN v ON customer_id = k AND order_date IS NOT NULL AND (first OR ts_ms * 1000 <= order_date)
  AND (valid_to IS NULL OR valid_to * 1000 > order_date)"""

# Orders, units and amount per day, country and category, and their totals.
SALES_CUBE_SQL = f"""WITH o AS ({current_table_sql(ORDERS)}), i AS ({current_table_sql(SPECS['order_items'])}),
c AS ({current_table_sql(CUSTOMERS)}), p AS ({current_table_sql(SPECS['products'])}), sold AS (
  SELECT CAST({micros_sql('o.order_date')} AS DATE) AS order_day, c.country, p.category, o.order_id, i.quantity, {money_sql('i.subtotal')} AS amount
  FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON i.product_id = p.product_id
)
SELECT order_day, grouping(country) = 1 AS all_countries, country, grouping(category) = 1 AS all_categories, category,
       count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(25,2)) AS amount
FROM sold GROUP BY GROUPING SETS ((order_day, country, category), (order_day, country), (order_day, category), (order_day))"""
