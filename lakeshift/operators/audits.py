"""Checks of current-state tables against the source schema's rules.

The source database enforces keys, uniqueness, NOT NULL, VARCHAR lengths,
NUMERIC ranges and foreign keys; the replicated copies do not, so these
audits find what slipped through.  Each is an aggregation or an anti join
per table: no table is collected, and a hot value is combined map-side
(uniqueness) or split by adaptive skew handling (foreign keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.codec import decode_money
from lakeshift.sources.storage import fresh_path
from lakeshift.spec import ForeignKey, TableSpec


def repeated_values(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Non-null values of ``column`` held by two or more rows, compared exactly."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def column_rules(spec: TableSpec) -> list[tuple[str, str, F.Column]]:
    """(column, rule, violation predicate) for every rule the source declares."""
    rules = []
    for c in spec.columns:
        if c.not_null:
            rules.append((c.name, "not_null", F.col(c.name).isNull()))
    for c in spec.columns:
        if c.max_length is not None:
            rules.append((c.name, "max_length", F.char_length(c.name) > F.lit(c.max_length)))
    for c in spec.money_columns:
        rules.append((c.name, "numeric", F.col(c.name).isNotNull() & decode_money(c.name, c.precision, c.scale).isNull()))
    return rules


def rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per rule with its violation count, from a single pass over the table."""
    rules = column_rules(spec)
    counts = df.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)
    ])).alias("_r")
    return counts.select(stacked).select(
        F.lit(spec.name).alias("table_name"), "_r.column_name", "_r.rule", F.col("_r.violations").cast("long").alias("violations")
    )


def orphans(child: DataFrame, child_spec: TableSpec, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    A plain anti join: adaptive execution broadcasts a small parent and splits a
    reference that very many child rows hold.
    """
    parents = parent.select(F.col(fk.parent_column).alias("_ref")).filter(F.col("_ref").isNotNull())
    refs = child.select(F.col(child_spec.key).alias("child_key"), F.col(fk.column).alias("_ref")).filter(
        F.col("_ref").isNotNull()
    )
    return refs.join(parents, "_ref", "left_anti").select(
        F.lit(fk.name).alias("constraint_name"), "child_key", F.col("_ref").alias("missing_value")
    )


def first_rows(df: DataFrame, spec: TableSpec, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest non-null keys, with their position and JSON.

    A top-``n`` sort: each task keeps its ``n`` smallest rows and only those
    are merged, so the table is never sorted as a whole.
    """
    top = df.filter(F.col(spec.key).isNotNull()).orderBy(spec.key).limit(n)
    ranked = top.select(
        F.row_number().over(_position_window(spec.key)).cast("int").alias("position"),
        F.col(spec.key).alias("row_key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )
    return ranked.select(F.lit(spec.name).alias("table_name"), "position", "row_key", "row_json")


def _position_window(key: str):
    from pyspark.sql import Window

    return Window.orderBy(key)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def redeliveries(messages: DataFrame, staging: str) -> DataFrame:
    """Groups of byte-identical messages (topic, partition, key, value) seen twice or more.

    Grouping on the raw bytes would shuffle every message value.  Instead the
    first pass shuffles only SHA-256 digests of key and value and keeps the
    digest groups with two or more rows (written to a new folder under ``staging``); the second
    pass fetches the messages of those groups and regroups them by their exact bytes,
    so a digest collision could never merge different messages.  Null keys
    or values group with other nulls.
    """
    spark = messages.sparkSession
    digests = messages.select(
        "topic", "partition", "offset", "key", "value",
        F.sha2("key", 256).alias("_kd"), F.sha2("value", 256).alias("_vd"),
    )
    groups = ["topic", "partition", "_kd", "_vd"]
    repeated = digests.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).drop("_n")
    staged = fresh_path(staging, "groups")
    repeated.write.mode("errorifexists").parquet(staged)
    repeated = spark.read.parquet(staged)
    d, r = digests.alias("d"), repeated.alias("r")
    on = None
    for g in groups:
        c = F.col(f"d.{g}").eqNullSafe(F.col(f"r.{g}"))
        on = c if on is None else on & c
    copies = d.join(r, on, "left_semi")
    return (
        copies.groupBy("topic", "partition", "key", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
             F.max("offset").alias("last_offset"))
        .filter(F.col("copies") >= 2)
    )
