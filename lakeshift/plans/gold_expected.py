"""DuckDB SQL stating what the Gold jobs and the column decoders return."""

from __future__ import annotations

from lakeshift.plans.apply_expected import CUSTOMERS_AFTER_APPLY_SQL
from lakeshift.plans.expected_sql import events_cte, image_columns, micros_sql, money_sql
from lakeshift.spec import SHOP_TABLES, SPECS

# Every money value of the current tables, decoded.
MONEY_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c.name}' AS column_name, {s.key} AS row_key, {c.name} AS wire_value, "
    f"{money_sql(c.name)} AS amount FROM cur_{s.name}"
    for s in SHOP_TABLES for c in s.money_columns
)

# Every timestamp of the current tables, converted.
TIMESTAMP_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c.name}' AS column_name, {s.key} AS row_key, {c.name} AS micros, "
    f"{micros_sql(c.name)} AS ts FROM cur_{s.name}"
    for s in SHOP_TABLES for c in s.timestamp_columns
)

_ORDERS = (f"SELECT order_id, customer_id, {micros_sql('order_date')} AS order_date, status, "
           f"{money_sql('total_amount')} AS total_amount, {micros_sql('updated_at')} AS updated_at FROM __SRC__")
_PAYMENTS = (f"SELECT order_id, payment_method, payment_status, {money_sql('amount')} AS amount, "
             f"{micros_sql('paid_at')} AS paid_at FROM __SRC__")

# Current orders and payments in logical types.
DECODED_ORDERS_SQL = _ORDERS.replace("__SRC__", "cur_orders")
DECODED_PAYMENTS_SQL = _PAYMENTS.replace("__SRC__", "cur_payments")

# Item lines and distinct products per order.
ORDER_ITEM_COUNTS_SQL = """SELECT order_id, count(order_item_id) AS item_count, count(DISTINCT product_id) AS unique_product_count
FROM cur_order_items GROUP BY order_id"""

# Orders with customer details.
ORDERS_WITH_CUSTOMER_SQL = """SELECT o.order_id, o.customer_id, o.status, c.first_name, c.last_name, c.email, c.city, c.country
FROM cur_orders o LEFT JOIN cur_customers c ON o.customer_id = c.customer_id"""

# Orders with each payment.
ORDERS_WITH_PAYMENTS_SQL = """SELECT o.order_id, o.total_amount, p.payment_id, p.payment_method, p.payment_status, p.amount, p.paid_at
FROM cur_orders o LEFT JOIN cur_payments p ON o.order_id = p.order_id"""


def summary_sql(orders: str, customers: str, payments: str, items: str) -> str:
    """The order summary over four relations holding wire-encoded current rows."""
    return f"""WITH so AS ({_ORDERS.replace("__SRC__", orders)}),
sp AS ({_PAYMENTS.replace("__SRC__", payments)}),
si AS (SELECT order_id, count(order_item_id) AS item_count, count(DISTINCT product_id) AS unique_product_count
       FROM {items} GROUP BY order_id)
SELECT so.order_id, so.customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       c.email AS customer_email, c.city AS customer_city, c.country AS customer_country, so.order_date,
       so.status AS order_status, so.total_amount, sp.payment_method, sp.payment_status, sp.amount AS payment_amount,
       sp.paid_at, si.item_count, si.unique_product_count, so.updated_at
FROM so LEFT JOIN {customers} c ON so.customer_id = c.customer_id
LEFT JOIN sp ON so.order_id = sp.order_id
LEFT JOIN si ON so.order_id = si.order_id"""


# The order summary over the current tables.
ORDER_SUMMARY_SQL = summary_sql("cur_orders", "cur_customers", "cur_payments", "cur_order_items")


# Number, value and dates of each customer's orders.
CUSTOMER_VALUE_SQL = f"""WITH bought AS (
  SELECT customer_id, count(*) AS order_count, CAST(sum({money_sql('total_amount')}) AS DECIMAL(25,2)) AS ordered_amount,
         {micros_sql('min(order_date)')} AS first_order_date, {micros_sql('max(order_date)')} AS last_order_date
  FROM cur_orders GROUP BY customer_id)
SELECT c.customer_id, first_name, last_name, email, city, country, order_count, ordered_amount, first_order_date, last_order_date
FROM cur_customers c LEFT JOIN bought b ON c.customer_id = b.customer_id"""

# Stock and orders of each product.
PRODUCT_DEMAND_SQL = f"""SELECT p.product_id, product_name, category, {money_sql('price')} AS price, stock,
       inventory_quantity, order_count, units_ordered, ordered_amount
FROM cur_products p
LEFT JOIN (SELECT product_id, sum(quantity) AS inventory_quantity FROM cur_inventory GROUP BY product_id) i
  ON p.product_id = i.product_id
LEFT JOIN (SELECT product_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS units_ordered,
                  CAST(sum({money_sql('subtotal')}) AS DECIMAL(25,2)) AS ordered_amount
           FROM cur_order_items GROUP BY product_id) o ON p.product_id = o.product_id"""


def _current_from_messages(name: str, source: str = "cdc_messages") -> str:
    spec = SPECS[name]
    return f"""(WITH {events_cte(spec, source=source)}, w AS (
  SELECT * FROM ev WHERE coalesce(after.{spec.key}, before.{spec.key}) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(after.{spec.key}, before.{spec.key})
                             ORDER BY ts_ms DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1)
SELECT {image_columns(spec)} FROM w WHERE op IN ('c', 'u', 'r'))"""


# The order summary from the raw messages.
ORDER_SUMMARY_FROM_MESSAGES_SQL = summary_sql(
    _current_from_messages("orders"), _current_from_messages("customers"), _current_from_messages("payments"),
    _current_from_messages("order_items"),
)


def _current_after_two_runs(name: str, cut: str) -> str:
    """Current rows when the messages up to ``cut`` are applied first, the later ones after them."""
    spec = SPECS[name]
    key = f"coalesce(after.{spec.key}, before.{spec.key})"
    return f"""(WITH {events_cte(spec)}, k AS (
  SELECT *, {key} AS k, epoch_us("timestamp") >= epoch_us(TIMESTAMP '{cut}') AS later FROM ev WHERE {key} IS NOT NULL
), w AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY k, later ORDER BY ts_ms DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
), l AS (
  SELECT * FROM w WHERE op IN ('c', 'u', 'r', 'd') QUALIFY row_number() OVER (PARTITION BY k ORDER BY later DESC) = 1
)
SELECT {image_columns(spec)} FROM l WHERE op <> 'd')"""


# The order summary after two runs over the messages, split at midnight UTC of 15 March 2026.
ORDER_SUMMARY_AFTER_TWO_RUNS_SQL = summary_sql(
    *[_current_after_two_runs(n, "2026-03-15") for n in ("orders", "customers", "payments", "order_items")])

_UNTIL_CUT = "(SELECT * FROM cdc_messages WHERE epoch_us(\"timestamp\") < epoch_us(TIMESTAMP '2026-03-15'))"
_AFTER_ONE_RUN = summary_sql(*[_current_from_messages(n, _UNTIL_CUT) for n in ("orders", "customers", "payments", "order_items")])

# The summary rows that the second of these runs removes and adds.
ORDER_SUMMARY_CHANGES_SQL = f"""WITH old AS ({_AFTER_ONE_RUN}), new AS ({ORDER_SUMMARY_AFTER_TWO_RUNS_SQL})
SELECT 'insert' AS change, * FROM (FROM new EXCEPT ALL FROM old)
UNION ALL SELECT 'delete' AS change, * FROM (FROM old EXCEPT ALL FROM new)"""

# The order summary after applying the customers log to the customers table.
ORDER_SUMMARY_AFTER_CUSTOMER_CHANGES_SQL = summary_sql(
    "cur_orders", f"({CUSTOMERS_AFTER_APPLY_SQL})", "cur_payments", "cur_order_items"
)


def decoded_current_sql(name: str) -> str:
    """Current rows of one table from its messages, in logical types."""
    from lakeshift.plans.expected_sql import winners_cte

    spec = SPECS[name]
    cols = []
    for c in spec.columns:
        ref = f"after.{c.name}"
        if c.kind == "money":
            cols.append(f"{money_sql(ref)} AS {c.name}")
        elif c.kind == "timestamp":
            cols.append(f"{micros_sql(ref)} AS {c.name}")
        else:
            cols.append(f"{ref} AS {c.name}")
    return f"WITH {events_cte(spec)}, {winners_cte(spec)}\nSELECT {', '.join(cols)} FROM won WHERE op IN ('c', 'u', 'r')"


# Current customers, products and orders from their messages, decoded.
CUSTOMERS_CURRENT_DECODED_SQL = decoded_current_sql("customers")
PRODUCTS_CURRENT_DECODED_SQL = decoded_current_sql("products")
ORDERS_CURRENT_DECODED_SQL = decoded_current_sql("orders")
