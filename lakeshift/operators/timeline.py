"""Looking back or ahead in a key's history without gathering the history in one task.

A key's rows are cut into slices of time.  Inside a slice a window finds the neighbour; what
lies beyond the cut comes from one value a slice, carried over from slice to slice.  A key with a
large share of all rows is thus spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def nearest(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, later: bool = False,
            span: int = HOUR_MS) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the row just before each (or with ``later`` just after it).

    Rows are taken per ``keys``, which must not be null, by ``order``, nulls lowest; its first column is a number
    that ``span`` cuts into slices.  Rows without a ``value`` are passed over; null where no row is left.
    """
    sliced = rows.withColumn("_slice", F.coalesce(F.floor(F.col(order[0]) / F.lit(span)), F.lit(-(1 << 62))))
    directed = [F.col(c).desc_nulls_last() if later else F.col(c).asc_nulls_first() for c in order]
    inside = Window.partitionBy(*keys, "_slice").orderBy(*directed).rowsBetween(Window.unboundedPreceding, -1)

    # With a set number the partitions stay apart; merged by their compressed size, such rows make sorts of gigabytes.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sliced.repartition(partitions, *keys, "_slice")

    # The value nearest to the end of each slice that the search leaves it by.
    last = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(value).alias("_value")))
    edges = sliced.groupBy(*keys, "_slice").agg((F.min if later else F.max)(last).getField("_value").alias("_edge"))
    beyond = Window.partitionBy(*keys).orderBy(F.desc("_slice") if later else F.asc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(*keys, "_slice", F.last("_edge", ignorenulls=True).over(beyond).alias("_carried"))

    found = dealt.withColumn("_near", F.last(value, ignorenulls=True).over(inside)).join(carried, [*keys, "_slice"])
    return found.select(*rows.columns, F.coalesce("_near", "_carried").alias(name))
