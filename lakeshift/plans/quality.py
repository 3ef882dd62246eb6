"""Guards around the tables: columns that changed at the source, and rows that aren't fit for the summaries."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.functions.codec import single_json, utf8_text
from lakeshift.operators.audits import column_rules
from lakeshift.operators.envelope import route_topics
from lakeshift.sources.concurrency import run_all
from lakeshift.sources.messages import read_messages, read_state, table_path
from lakeshift.sources.storage import run_dir
from lakeshift.spec import SHOP_TABLES, TableSpec

INT_MAX = 2**31 - 1


def _problems(fields: Column, spec: TableSpec) -> Column:
    """(field_name, problem) for each way in which a row image (a map from field to JSON value) departs from ``spec``."""
    def problem(name: Column, kind: str) -> Column:
        return F.struct(name.alias("field_name"), F.lit(kind).alias("problem"))

    found = []
    for column in spec.columns:
        value = fields.getItem(column.name)
        kind = F.schema_of_variant(value)
        if isinstance(column.wire_type, T.StringType):
            fits = kind == "STRING"
        else:
            fits = kind == "BIGINT"
            if isinstance(column.wire_type, T.IntegerType):
                fits &= F.try_variant_get(value, "$", "long").between(-INT_MAX - 1, INT_MAX)
        found.append(F.when(~F.map_contains_key(fields, column.name), problem(F.lit(column.name), "missing"))
                     .when(value.isNotNull() & (kind != "VOID") & ~fits, problem(F.lit(column.name), "mistyped")))
    declared = F.array(*[F.lit(c) for c in spec.column_names])
    undeclared = F.transform(F.array_except(F.map_keys(fields), declared), lambda name: problem(name, "undeclared"))
    return F.concat(F.filter(F.array(*found), lambda p: p.isNotNull()), undeclared)


def schema_changes(messages: DataFrame) -> DataFrame:
    """Fields of row images that were added, dropped or retyped: how many events show it, and since when.

    Reads the field names and JSON types that are really in each message, which decoding with declared columns hides.
    """
    routed = route_topics(messages)
    parsed = routed.select("table_name", "timestamp", F.try_parse_json(single_json(utf8_text("value"))).alias("message"))
    payload = F.try_variant_get("message", "$.payload", "variant")
    event = F.when(F.schema_of_variant(payload).startswith("OBJECT"), payload).otherwise(F.col("message"))
    images = parsed.select("table_name", "timestamp", event.alias("event")).select(
        "table_name", "timestamp", F.try_variant_get("event", "$.op", "variant").alias("op"), F.try_variant_get("event", "$.after", "variant").alias("after"))
    images = images.where((F.schema_of_variant("op") == "STRING") & F.schema_of_variant("after").startswith("OBJECT")).select(
        "table_name", "timestamp", F.try_variant_get("after", "$", "map<string,variant>").alias("fields"))
    problems = F.lit(None)
    for spec in SHOP_TABLES:
        problems = F.when(F.col("table_name") == spec.name, _problems(F.col("fields"), spec)).otherwise(problems)
    return images.select("table_name", "timestamp", F.explode(problems).alias("p")).groupBy("table_name", "p.field_name", "p.problem").agg(
        F.count("*").alias("events"), F.min("timestamp").alias("first_seen"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source columns that were added, dropped or retyped since the tables were declared."""
    return schema_changes(read_messages(spark, table_path(data_dir, "cdc_messages")))


def with_broken_rules(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``broken_rules``: the source rules that each row breaks, as ``column.rule`` in ascending order.

    ``parents`` holds the current tables by name.  Repeated values and parents are looked up by joins on the
    value, which adaptive execution broadcasts when small and splits when one value has many rows.
    """
    broken = [F.when(predicate, F.lit(f"{column}.{rule}")) for column, rule, predicate in column_rules(spec)]
    checked = rows
    for column in dict.fromkeys((spec.key, *spec.unique)):
        repeated = rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column, F.lit(True).alias(f"_{column}_repeated"))
        checked = checked.join(repeated, column, "left")
        broken.append(F.when(F.col(f"_{column}_repeated"), F.lit(f"{column}.unique")))
    for fk in spec.foreign_keys:
        known = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct().withColumn(f"_{fk.column}_known", F.lit(True))
        checked = checked.join(known, fk.column, "left")
        broken.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_{fk.column}_known").isNull(), F.lit(f"{fk.column}.foreign_key")))
    return checked.select(*rows.columns, F.array_sort(F.array_compact(F.array(*broken))).alias("broken_rules"))


def quality_gate_job(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table's clean rows to ``root/clean`` and its other rows, with the rules they break, to ``root/quarantine``.

    Returns (table_name, row_key, broken_rules) of the quarantined rows.
    """
    spark = next(iter(tables.values())).sparkSession

    def split(spec: TableSpec) -> DataFrame:
        # A lost cached block is computed again from the table.
        checked = with_broken_rules(tables[spec.name], spec, tables).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fit = F.size("broken_rules") == 0
            checked.where(fit).drop("broken_rules").write.mode("errorifexists").parquet(f"{root}/clean/{spec.name}")
            checked.where(~fit).write.mode("errorifexists").parquet(f"{root}/quarantine/{spec.name}")
        finally:
            checked.unpersist()
        held = spark.read.schema(checked.schema).parquet(f"{root}/quarantine/{spec.name}")
        return held.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"), "broken_rules")

    return reduce(DataFrame.unionByName, run_all([lambda s=spec: split(s) for spec in SHOP_TABLES]))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current tables that break the source schema's rules, and which ones."""
    tables = {s.name: read_state(spark, table_path(data_dir, f"cur_{s.name}"), s.name) for s in SHOP_TABLES}
    return quality_gate_job(tables, run_dir(spark, "quality_gate"))
