"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.common import stored


def _rewire(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    Only larger neighbours move when ``both_ways``, only smaller ones otherwise.  The
    smallest neighbour is a partial aggregate, so a node with very many links is no hot spot.
    """
    near = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else edges
    near = near.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    if both_ways:
        # For a link (node, other) with other > node, other moves to the least of node.
        moved = edges.join(least, edges["low"] == least["node"]).select("high", F.col("least").alias("low"))
    else:
        moved = edges.join(least, edges["high"] == least["node"]).select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high <> low").distinct()


def connected_components(links: DataFrame, rounds: int = 50) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't the smallest of its component.

    ``root`` is the smallest node that links lead to.  Nodes may be of any type with an order.
    Links of a node to itself, repeated links and null ends are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = stored(edges, "links")
    mark = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("h"))
    before = edges.agg(mark.alias("m")).first()["m"]
    for _ in range(rounds):
        edges = stored(_rewire(stored(_rewire(edges, True), "links"), False), "links")
        after = edges.agg(mark.alias("m")).first()["m"]
        if after == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = after
    raise RuntimeError(f"components did not settle in {rounds} rounds")
