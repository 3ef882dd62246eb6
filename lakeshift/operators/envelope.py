"""Change-message decoding: raw topic messages to typed change events.

A message carries a JSON change event ``{before, after, op, ts_ms, ...}``
either *wrapped* under ``payload`` (``{"schema": ..., "payload": EVENT}``) or
*bare* at the top level.  Everything here is a projection or a filter over
the message DataFrame: one ``from_json`` per message, no shuffle, so the
operators run unchanged on a batch DataFrame or a streaming one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.codec import bytes_to_text, single_json, utf8_text
from lakeshift.spec import SHOP_TABLES, TableSpec, union_row_schema

ENVELOPES = ("wrapped", "bare", "auto")


# -- message projection and routing ------------------------------------------
def project_messages(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, keeping the message position and broker time."""
    return messages.select(
        bytes_to_text("key").alias("key"),
        bytes_to_text("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def topic_table_map(specs: Iterable[TableSpec] = SHOP_TABLES, prefix: str = "shopdb", schema: str = "public") -> Column:
    """A map literal from topic name to table name for the listed tables."""
    pairs = []
    for spec in specs:
        pairs += [F.lit(spec.topic(prefix, schema)), F.lit(spec.name)]
    return F.create_map(*pairs)


def route_topics(
    messages: DataFrame, specs: Iterable[TableSpec] = SHOP_TABLES, prefix: str = "shopdb", schema: str = "public"
) -> DataFrame:
    """Tag each message with the replicated table its topic names.

    Heartbeat topics and topics of unlisted tables are left out.  Matching is
    exact and case-sensitive.
    """
    specs = list(specs)
    topics = [s.topic(prefix, schema) for s in specs]
    return messages.filter(F.col("topic").isin(topics)).withColumn(
        "table_name", topic_table_map(specs, prefix, schema)[F.col("topic")]
    )


# -- envelope parsing ---------------------------------------------------------
_FRAME = f"frame_{uuid.uuid4().hex}"


def _parsed_row(row: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType, True)
        for f in row.fields
    ])


def _event_fields(row: T.StructType, before: T.StructType | None = None) -> list[T.StructField]:
    """The event's fields as they are parsed: text as variants, which keep the JSON type.

    Parsed as text, a number or an object would arrive as its JSON source.
    """
    return [
        T.StructField("before", _parsed_row(before or row), True),
        T.StructField("after", _parsed_row(row), True),
        T.StructField("op", T.VariantType(), True),
        T.StructField("ts_ms", T.LongType(), True),
    ]


def _text(value: Column) -> Column:
    """A parsed variant's text, null when the JSON value is not a string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _typed_image(image: Column, row: T.StructType) -> Column:
    """A parsed image with the row's own types (null stays null)."""
    fields = [
        (_text(image.getField(f.name)) if isinstance(f.dataType, T.StringType) else image.getField(f.name)).alias(f.name)
        for f in row.fields
    ]
    return F.when(image.isNotNull(), F.struct(*fields))


def envelope_schema(row: T.StructType, envelope: str = "auto", before: T.StructType | None = None) -> T.StructType:
    """The JSON schema to parse a message with, for one envelope shape.

    ``auto`` declares both the ``payload`` object and the top-level event
    fields, so one parse serves both shapes.  ``before`` are the fields wanted of the
    before image (default: those of ``row``).
    """
    event = T.StructType(_event_fields(row, before))
    if envelope == "wrapped":
        return T.StructType([T.StructField("payload", event, True)])
    if envelope == "bare":
        return event
    if envelope == "auto":
        return T.StructType([T.StructField("payload", event, True)] + _event_fields(row, before))
    raise ValueError(f"envelope must be one of {ENVELOPES}, not {envelope!r}")


def event_fields(parsed: Column, envelope: str = "auto") -> dict[str, Column]:
    """The event fields ``before, after, op, ts_ms`` of a parsed message, text still as variants.

    ``parsed`` must reference a column holding the ``from_json`` result with
    :func:`envelope_schema` (parse in one projection, pick fields in the
    next).  For ``auto`` the payload object wins when there is one.
    """
    names = ("before", "after", "op", "ts_ms")
    if envelope == "wrapped":
        return {f: parsed.getField("payload").getField(f) for f in names}
    if envelope == "bare":
        return {f: parsed.getField(f) for f in names}
    payload = parsed.getField("payload")
    return {f: F.when(payload.isNotNull(), payload.getField(f)).otherwise(parsed.getField(f)) for f in names}


def typed_events(parsed: DataFrame, row: T.StructType, envelope: str, before: T.StructType | None = None) -> DataFrame:
    """Replace the column ``_parsed`` by the typed event fields ``before, after, op, ts_ms``."""
    others = [c for c in parsed.columns if c != "_parsed"]
    picked = parsed.select(*others, *[v.alias(k) for k, v in event_fields(F.col("_parsed"), envelope).items()])
    return picked.select(
        *others,
        _typed_image(F.col("before"), before or row).alias("before"),
        _typed_image(F.col("after"), row).alias("after"),
        _text(F.col("op")).alias("op"),
        "ts_ms",
    )


def parse_framed(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as the first of two array elements; :func:`sole_value` picks it in the next projection.

    Spark's JSON functions stop reading after the first value.  In a frame whose name no message can
    know, text behind the value breaks the array or moves the second element, so one parse also finds that.
    """
    element = T.StructType([*schema.fields, T.StructField(_FRAME, T.IntegerType())])
    framed = F.concat(F.lit(f'{{"{_FRAME}":['), text, F.lit(f',{{"{_FRAME}":1}}]}}'))
    return F.from_json(framed, T.StructType([T.StructField(_FRAME, T.ArrayType(element))]))


def sole_value(framed: Column) -> Column:
    """The value parsed by :func:`parse_framed`, null unless it was all of the text."""
    values = framed.getField(_FRAME)
    return F.when((F.size(values) == 2) & (F.get(values, F.lit(1)).getField(_FRAME) == 1), F.get(values, F.lit(0)))


def parse_messages(messages: DataFrame, row: T.StructType, envelope: str = "auto", keep=("*",),
                   before: T.StructType | None = None) -> DataFrame:
    """Messages with their value parsed into ``before, after, op, ts_ms``.

    Undeclared JSON fields (connector ``source`` metadata, extra image fields)
    are dropped; an absent or mistyped field is null; a value that is not
    exactly one JSON text in UTF-8 gives nulls.  In a session that turns
    ``spark.sql.json.enablePartialResults`` off, one mistyped field gives nulls
    for the whole event.  ``keep`` lists the message columns carried along, ``before`` the
    fields wanted of the before image (default: those of ``row``).
    """
    framed = messages.select(*keep, parse_framed(utf8_text("value"), envelope_schema(row, envelope, before)).alias("_framed"))
    others = [c for c in framed.columns if c != "_framed"]
    return typed_events(framed.select(*others, sole_value(F.col("_framed")).alias("_parsed")), row, envelope, before)


def envelope_shape(text: Column, row: T.StructType) -> Column:
    """'wrapped' when a top-level ``payload`` holds an object, 'bare' for any
    other JSON object, null for null, empty or unparseable text."""
    payload = F.from_json(text, envelope_schema(row, "wrapped")).getField("payload")
    is_object = F.ltrim(text).startswith("{") & F.try_parse_json(text).isNotNull()
    return F.when(payload.isNotNull(), F.lit("wrapped")).when(is_object, F.lit("bare"))


def decode_envelope(messages: DataFrame, spec: TableSpec, envelope: str = "auto", with_shape: bool = False) -> DataFrame:
    """Messages of one table to ``partition, offset, [shape,] before, after, op, ts_ms``."""
    if not with_shape:
        return parse_messages(messages, spec.row_schema, envelope, keep=("partition", "offset"))
    row = spec.row_schema
    texts = messages.select("partition", "offset", single_json(utf8_text("value")).alias("_text"))
    parsed = texts.select(
        "partition", "offset", envelope_shape(F.col("_text"), row).alias("shape"),
        F.from_json(F.col("_text"), envelope_schema(row, envelope)).alias("_parsed"),
    )
    known = parsed.withColumn("_parsed", F.when(F.col("shape").isNotNull(), F.col("_parsed")))
    return typed_events(known, row, envelope)


def record_key(spec: TableSpec, before: str = "before", after: str = "after") -> Column:
    """The changed row's key: the after image's key field, else the before image's."""
    return F.coalesce(F.col(after).getField(spec.key), F.col(before).getField(spec.key))


def bronze_log(messages: DataFrame, spec: TableSpec, envelope: str = "auto") -> DataFrame:
    """Messages of one table's topic to its ten-column append-only change log.

    Every message gives one row: an unparseable, empty or null value keeps
    its position and key with null images, operation and event time.
    ``processed_at`` is the write time.
    """
    events = parse_messages(messages, spec.row_schema, envelope)
    return events.select(
        bytes_to_text("key").alias("kafka_key"),
        "before",
        "after",
        F.col("op").alias("operation"),
        F.col("ts_ms").alias("event_timestamp"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        F.current_timestamp().alias("processed_at"),
    )


def bare_log(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """The four-column log: top-level ``before, after, op, ts_ms`` only, no lineage."""
    return parse_messages(messages, spec.row_schema, "bare", keep=())


def log_summary(log: DataFrame, spec: TableSpec) -> DataFrame:
    """A table's change log reduced to the shared lineage columns plus its record key."""
    return log.select(
        F.lit(spec.name).alias("table_name"),
        "kafka_key",
        record_key(spec).alias("record_key"),
        "operation",
        "event_timestamp",
        "topic",
        "partition",
        "offset",
        "kafka_timestamp",
    )


# -- all tables in one pass ---------------------------------------------------
def project_images(image: Column, spec: TableSpec) -> Column:
    """Narrow a union-schema image to one table's row struct (null stays null)."""
    return F.when(image.isNotNull(), F.struct(*[image.getField(c).alias(c) for c in spec.column_names]))


def decode_all_tables(
    messages: DataFrame, specs: Iterable[TableSpec] = SHOP_TABLES, prefix: str = "shopdb", schema: str = "public",
    keep: tuple[str, ...] = (), before_keys_only: bool = False,
) -> DataFrame:
    """Decode the messages of every listed table with a single JSON parse.

    Images are parsed with the union of all row schemas (shared field names
    have equal wire types), so the scan, the parse and the later shuffle are
    done once for all tables instead of once per table.  Returns
    ``table_name, kafka_key, record_key, operation, event_timestamp, topic,
    partition, offset, kafka_timestamp, before, after`` where the images
    hold the union struct; use :func:`project_images` for a table's own row.
    ``keep`` names further message columns to carry along.  With ``before_keys_only`` the
    before images hold the tables' key fields only, which takes about half the time.
    """
    specs = list(specs)
    routed = route_topics(messages, specs, prefix, schema)
    row = union_row_schema(specs)
    keys = T.StructType([f for f in row.fields if f.name in {s.key for s in specs}]) if before_keys_only else None
    events = parse_messages(routed, row, "auto", before=keys)
    decoded = events.select(
        "table_name",
        bytes_to_text("key").alias("kafka_key"),
        "before",
        "after",
        F.col("op").alias("operation"),
        F.col("ts_ms").alias("event_timestamp"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        *keep,
    )
    key = F.lit(None).cast("long")
    for spec in reversed(specs):
        key = F.when(F.col("table_name") == spec.name, record_key(spec)).otherwise(key)
    return decoded.withColumn("record_key", key)


# -- quarantine ---------------------------------------------------------------
def broken_messages(messages: DataFrame, specs: Iterable[TableSpec] = SHOP_TABLES, prefix: str = "shopdb",
                    schema: str = "public") -> DataFrame:
    """Table-topic messages that do not decode to a change event.

    A message is broken when decoding gives a null operation.  ``reason`` is
    ``null_value`` for a null or empty value and ``unparseable`` otherwise.
    Events with unknown operation codes decode fine and are not broken.
    """
    specs = list(specs)
    routed = route_topics(messages, specs, prefix, schema)
    events = parse_messages(routed, T.StructType([]), "auto")
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return events.filter(F.col("op").isNull()).select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        F.when(empty, F.lit("null_value")).otherwise(F.lit("unparseable")).alias("reason"),
    )


# -- schema-free peek ------------------------------------------------------------
def event_peek(messages: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Pull JSON paths out of raw message text, without any schema.

    ``paths`` maps an output column to a JSON path such as ``$.payload.op``;
    values come back as text (numbers as their digits), null when absent.
    """
    text = single_json(bytes_to_text("value"))
    return messages.select("partition", "offset", *[F.get_json_object(text, p).alias(n) for n, p in paths.items()])


# -- snapshot to change messages ---------------------------------------------
def snapshot_messages(rows: DataFrame, spec: TableSpec, ts_ms: int, prefix: str = "shopdb",
                      schema: str = "public") -> DataFrame:
    """Emit every row of a current-state table as a snapshot-read (``r``) message.

    The value is the bare event ``{before: null, after: ROW, op: "r",
    ts_ms: T}`` with the row's wire values; the key is ``{<key>: id}``.
    """
    after = F.struct(*[F.col(c) for c in spec.column_names])
    value = F.to_json(
        F.struct(
            F.lit(None).cast(spec.row_schema).alias("before"),
            after.alias("after"),
            F.lit("r").alias("op"),
            F.lit(ts_ms).cast("long").alias("ts_ms"),
        ),
        {"ignoreNullFields": "false"},
    )
    key = F.to_json(F.struct(F.col(spec.key).alias(spec.key)), {"ignoreNullFields": "false"})
    return rows.select(
        F.lit(spec.topic(prefix, schema)).alias("topic"),
        F.col(spec.key).alias("record_key"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("long").alias("ts_ms"),
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
