"""Applying change events to current-state tables.

The flow for one batch of changes is:

1. give each change its record key (:func:`key_by_image` or
   :func:`key_by_operation`);
2. keep the winning change per key (:func:`latest_per_key`): greatest event
   time (null lowest), then greatest offset, then greatest partition;
3. split winners into deletes (``d``) and upserts (``c``, ``u``, ``r``);
   any other operation leaves the key untouched;
4. merge into the target in one pass (:func:`apply_changes`).

The winner is a ``max`` over a struct led by the ordering columns, so Spark
plans it as a partial aggregate before the shuffle: a hot key (one row with
a tenth of all events) is reduced to one row per map task before it is
shuffled, instead of landing whole in one task as a window sort would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"
WINNER_ORDER = ("event_timestamp", "offset", "partition")


def key_by_image(key: str, before: str = "before", after: str = "after") -> Column:
    """Key from the after image, else from the before image."""
    return F.coalesce(F.col(after).getField(key), F.col(before).getField(key))


def key_by_operation(key: str, operation: str = "operation", before: str = "before", after: str = "after") -> Column:
    """Key from the before image for deletes, else from the after image."""
    return F.when(F.col(operation) == DELETE_OP, F.col(before).getField(key)).otherwise(F.col(after).getField(key))


def flatten_changes(changes: DataFrame, row_columns: Sequence[str], key: str) -> DataFrame:
    """Lift the after image's fields and the before image's key to top-level columns."""
    return changes.select(
        *[F.col("after").getField(c).alias(c) for c in row_columns],
        F.col("before").getField(key).alias(f"before_{key}"),
        "operation",
        "event_timestamp",
        "partition",
        "offset",
    )


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    order: Sequence[str] = WINNER_ORDER,
    skip_null_keys: bool = True,
) -> DataFrame:
    """The winning change per key: greatest ``order`` tuple, nulls lowest.

    ``keys`` group the changes; ``carry`` are the columns kept from the
    winner, which may include the ordering columns.  Exact copies of a change
    tie completely and are interchangeable.  With ``skip_null_keys`` groups
    with a null key are dropped *after* the aggregation: a filter on a key
    computed by a JSON parse would otherwise be pushed below the parse and
    evaluate it again for every row.
    """
    keyed = None
    for k in keys:
        c = F.col(k).isNotNull()
        keyed = c if keyed is None else keyed & c
    ranked = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in carry], keyed.alias("_keyed")).alias("_v"),
    )
    won = changes.groupBy(*keys).agg(F.max(ranked).alias("_w"))
    if skip_null_keys:
        won = won.filter(F.col("_w._v._keyed"))
    return won.select(*keys, *[F.col(f"_w._v.{c}").alias(c) for c in carry])


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _on(keys: list[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = c if cond is None else cond & c
    return cond


def merge_upsert(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace every column of target rows whose key matches a row; insert the rest.

    ``rows`` has one row per non-null key and the target's columns.  Each
    matching target row is replaced (a repeated target key stays repeated);
    target rows with null or unmatched keys are kept unchanged.
    """
    keys = _keys(key)
    columns = target.columns
    t = target.alias("t")
    r = rows.select(*columns).withColumn("_hit", F.lit(True)).alias("r")
    # Full outer join on the key: matched target rows take the row's values,
    # unmatched rows on either side pass through.
    joined = t.join(r, _on(keys, "t", "r"), "full_outer")
    hit = F.col("r._hit").isNotNull()
    return joined.select(*[F.when(hit, F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns])


def merge_delete(target: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Remove target rows whose key is among ``keys``; unknown keys change nothing."""
    names = _keys(key)
    return target.join(keys.select(*names).distinct(), names, "left_anti")


def apply_changes(target: DataFrame, winners: DataFrame, key: str | Sequence[str],
                  operation: str = "operation") -> DataFrame:
    """Apply one batch's winners to the target in a single pass.

    ``winners`` holds one row per non-null key with the target's columns plus
    ``operation``.  A ``d`` winner removes the key's rows; ``c``/``u``/``r``
    replaces them in every column, or inserts; any other operation leaves the
    key as it was.  Target rows without a winner stay unchanged.
    """
    keys = _keys(key)
    columns = target.columns
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    w = winners.select(*columns, F.col(operation).alias("_op"), F.lit(True).alias("_in_w"))
    in_target = F.col("t._in_t").isNotNull()
    in_batch = F.col("w._in_w").isNotNull()
    is_delete = in_batch & F.coalesce(F.col("w._op") == DELETE_OP, F.lit(False))
    is_upsert = in_batch & F.coalesce(F.col("w._op").isin(*UPSERT_OPS), F.lit(False))
    values = [F.when(is_upsert, F.col(f"w.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    joined = t.join(w.alias("w"), _on(keys, "t", "w"), "full_outer")
    keep = (in_target & ~is_delete) | (~in_target & is_upsert)
    return joined.filter(keep).select(*values)


def change_counts(winners: DataFrame, group: str | Sequence[str] = "table_name", operation: str = "operation") -> DataFrame:
    """Deletes, upserts and ignored winners per group, counting deduplicated keys."""
    op = F.col(operation)
    return winners.groupBy(*_keys(group)).agg(
        F.count_if(op == DELETE_OP).alias("deletes"),
        F.count_if(op.isin(*UPSERT_OPS)).alias("upserts"),
        F.count_if(op.isNull() | ~op.isin(DELETE_OP, *UPSERT_OPS)).alias("ignored"),
    )
