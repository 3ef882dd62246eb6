"""Audit jobs over the current-state tables: keys, column rules, references,
a per-table report, and a preview of the first rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshift.operators import audits as au
from lakeshift.plans.gold import SUMMARY_TABLES, gold_order_summary_job
from lakeshift.sources.messages import read_state, table_path
from lakeshift.sources.concurrency import run_all
from lakeshift.sources.keyed import read_current
from lakeshift.sources.storage import run_dir
from lakeshift.spec import FOREIGN_KEYS, SHOP_TABLES

PREVIEW_ROWS = 5
# Table order of the audit report: the six current-state tables as the
# validation step lists them, then the order summary.
AUDIT_TABLES = ("customers", "products", "inventory", "order_items", "orders", "payments")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _state(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_state(spark, table_path(data_dir, f"cur_{name}"), name)


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values, and customer emails, held by more than one row."""
    parts = []
    for spec in SHOP_TABLES:
        df = _state(spark, data_dir, spec.name)
        for column in (spec.key, *spec.unique):
            parts.append(au.repeated_values(df, spec, column))
    return au.union_all(parts)


def column_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of NOT NULL, VARCHAR length and NUMERIC(15,2) rules, one row per rule."""
    return au.union_all([au.rule_violations(_state(spark, data_dir, s.name), s) for s in SHOP_TABLES])


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows referring to a missing parent, across the five foreign keys."""
    parts = []
    for fk in FOREIGN_KEYS:
        child_spec = next(s for s in SHOP_TABLES if fk in s.foreign_keys)
        parts.append(au.orphans(_state(spark, data_dir, child_spec.name), child_spec, _state(spark, data_dir, fk.parent), fk))
    return au.union_all(parts)


def table_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of each current-state table in key order, as JSON."""
    return au.union_all([au.first_rows(_state(spark, data_dir, s.name), s, n) for s in SHOP_TABLES])


def audit_tables(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """Columns and row count of each (name, location); an error message instead
    when a table cannot be read.  The other tables are still reported."""
    def audit(name, location):
        try:
            df = read_current(spark, location, event_time=name == "customers")
            count = df.agg(F.count(F.lit(1))).first()[0]
            return (name, list(df.columns), int(count), None)
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else ""
            return (name, None, None, message or type(exc).__name__)

    rows = run_all([lambda n=name, loc=location: audit(n, loc) for name, location in tables])
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the six current-state tables and the order summary built from them."""
    summary_location = f"{run_dir(spark, 'gold')}/order_summary"
    gold_order_summary_job(spark, *[table_path(data_dir, f"cur_{n}") for n in SUMMARY_TABLES], summary_location)
    tables = [(n, table_path(data_dir, f"cur_{n}")) for n in AUDIT_TABLES]
    tables.append(("gold_order_summary", summary_location))
    return audit_tables(spark, tables)
