"""Table specifications for the replicated shop database.

Each replicated table is declared once, in logical terms (key, wire type,
money and timestamp columns, source constraints).  Every schema the jobs
need -- the wire row image, the change-event envelope, the change-log row,
the current-state row -- is derived from that one declaration.

Wire encoding, as produced by the change-data-capture connector:

* ids are 64-bit integers, small counts are 32-bit integers;
* VARCHAR is text (the length limit is only a source-side rule);
* NUMERIC(p, s) is the base64 text of the big-endian two's-complement
  unscaled integer;
* TIMESTAMP is a long of epoch microseconds;
* event times (``ts_ms``) are epoch milliseconds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

WIRE_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class Column:
    """One source column.

    kind: ``plain``, ``money`` (NUMERIC on the wire as base64 text) or
    ``timestamp`` (TIMESTAMP on the wire as epoch microseconds).
    """

    name: str
    wire: str
    kind: str = "plain"
    not_null: bool = False
    max_length: int | None = None
    precision: int = 15
    scale: int = 2

    @property
    def wire_type(self) -> T.DataType:
        return WIRE_TYPES[self.wire]


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())
    unique: tuple[str, ...] = field(default=())

    # -- derived names ---------------------------------------------------
    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def money_columns(self) -> list[Column]:
        return [c for c in self.columns if c.kind == "money"]

    @property
    def timestamp_columns(self) -> list[Column]:
        return [c for c in self.columns if c.kind == "timestamp"]

    def topic(self, prefix: str = "shopdb", schema: str = "public") -> str:
        return f"{prefix}.{schema}.{self.name}"

    # -- derived schemas -------------------------------------------------
    @property
    def row_schema(self) -> T.StructType:
        """The wire row image: every field nullable, as the connector sends it."""
        return T.StructType([T.StructField(c.name, c.wire_type, True) for c in self.columns])

    @property
    def event_schema(self) -> T.StructType:
        """A bare change event: before and after images, operation, event time."""
        row = self.row_schema
        return T.StructType(
            [
                T.StructField("before", row, True),
                T.StructField("after", row, True),
                T.StructField("op", T.StringType(), True),
                T.StructField("ts_ms", T.LongType(), True),
            ]
        )

    @property
    def log_schema(self) -> T.StructType:
        """The ten-column append-only change log written per table."""
        row = self.row_schema
        return T.StructType(
            [
                T.StructField("kafka_key", T.StringType(), True),
                T.StructField("before", row, True),
                T.StructField("after", row, True),
                T.StructField("operation", T.StringType(), True),
                T.StructField("event_timestamp", T.LongType(), True),
                T.StructField("topic", T.StringType(), True),
                T.StructField("partition", T.IntegerType(), True),
                T.StructField("offset", T.LongType(), True),
                T.StructField("kafka_timestamp", T.TimestampType(), True),
                T.StructField("processed_at", T.TimestampType(), True),
            ]
        )

    def state_schema(self, keep_event_time: bool = False) -> T.StructType:
        """Current-state row: the wire row, optionally with the applied event time."""
        fields = list(self.row_schema.fields)
        if keep_event_time:
            fields.append(T.StructField("event_timestamp", T.LongType(), True))
        return T.StructType(fields)


def _c(name, wire, kind="plain", not_null=False, max_length=None):
    return Column(name, wire, kind, not_null, max_length)


# The six replicated tables of the shop database, with their source rules
# (NOT NULL columns, VARCHAR lengths, NUMERIC(15,2) money, foreign keys).
CUSTOMERS = TableSpec(
    "customers",
    "customer_id",
    (
        _c("customer_id", "long", not_null=True),
        _c("first_name", "string", not_null=True, max_length=100),
        _c("last_name", "string", not_null=True, max_length=100),
        _c("email", "string", not_null=True, max_length=255),
        _c("city", "string", max_length=100),
        _c("country", "string", max_length=100),
        _c("created_at", "long", "timestamp"),
        _c("updated_at", "long", "timestamp"),
    ),
    unique=("email",),
)

PRODUCTS = TableSpec(
    "products",
    "product_id",
    (
        _c("product_id", "long", not_null=True),
        _c("product_name", "string", not_null=True, max_length=255),
        _c("category", "string", max_length=100),
        _c("price", "string", "money", not_null=True),
        _c("stock", "int"),
        _c("created_at", "long", "timestamp"),
        _c("updated_at", "long", "timestamp"),
    ),
)

INVENTORY = TableSpec(
    "inventory",
    "inventory_id",
    (
        _c("inventory_id", "long", not_null=True),
        _c("product_id", "long", not_null=True),
        _c("quantity", "int", not_null=True),
        _c("updated_at", "long", "timestamp"),
    ),
    foreign_keys=(ForeignKey("fk_inventory_product", "product_id", "products", "product_id"),),
)

ORDERS = TableSpec(
    "orders",
    "order_id",
    (
        _c("order_id", "long", not_null=True),
        _c("customer_id", "long", not_null=True),
        _c("order_date", "long", "timestamp"),
        _c("status", "string", not_null=True, max_length=30),
        _c("total_amount", "string", "money", not_null=True),
        _c("updated_at", "long", "timestamp"),
    ),
    foreign_keys=(ForeignKey("fk_orders_customer", "customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    "order_item_id",
    (
        _c("order_item_id", "long", not_null=True),
        _c("order_id", "long", not_null=True),
        _c("product_id", "long", not_null=True),
        _c("quantity", "int", not_null=True),
        _c("unit_price", "string", "money", not_null=True),
        _c("subtotal", "string", "money", not_null=True),
    ),
    foreign_keys=(
        ForeignKey("fk_order_items_order", "order_id", "orders", "order_id"),
        ForeignKey("fk_order_items_product", "product_id", "products", "product_id"),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    "payment_id",
    (
        _c("payment_id", "long", not_null=True),
        _c("order_id", "long", not_null=True),
        _c("payment_method", "string", max_length=50),
        _c("payment_status", "string", max_length=30),
        _c("amount", "string", "money", not_null=True),
        _c("paid_at", "long", "timestamp"),
    ),
    foreign_keys=(ForeignKey("fk_payments_order", "order_id", "orders", "order_id"),),
)

# Replication order used for reports: the order the tables are listed in the
# source schema.
SHOP_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, INVENTORY, ORDERS, ORDER_ITEMS, PAYMENTS)
SPECS: dict[str, TableSpec] = {s.name: s for s in SHOP_TABLES}

# Foreign keys in the order they are declared in the source schema.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ORDERS.foreign_keys[0],
    ORDER_ITEMS.foreign_keys[0],
    ORDER_ITEMS.foreign_keys[1],
    PAYMENTS.foreign_keys[0],
    INVENTORY.foreign_keys[0],
)


def union_row_schema(specs=SHOP_TABLES) -> T.StructType:
    """One row struct holding every field of every table.

    Field names shared by several tables carry the same wire type, so a single
    ``from_json`` with this schema decodes the images of all tables at once;
    each table then projects its own fields.
    """
    seen: dict[str, T.DataType] = {}
    for spec in specs:
        for c in spec.columns:
            prev = seen.get(c.name)
            if prev is not None and prev != c.wire_type:
                raise ValueError(f"field {c.name} has conflicting wire types")
            seen[c.name] = c.wire_type
    return T.StructType([T.StructField(n, t, True) for n, t in seen.items()])
