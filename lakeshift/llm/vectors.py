"""Near-duplicate vectors by lattice hashing.

Each table projects a vector to eight dimensions and finds the nearest point of the E8
lattice, which names a cell.  A vector stands in its own cell and in the closest
neighbouring one, and all vectors of one label in a cell are compared by their cosine, in blocks.  Links are
then counted among the vectors of each connected group, in blocks too, so that no list of pairs is ever made.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table, stored
from lakeshift.llm.components import connected_components

# With these, 99 % of the pairs of cosine 0.93 share a cell, and nearly all closer ones.
TABLES = 4
PROBES = 1
CELL_WIDTH = 2.0
BLOCK = 512


def nearest_even_sum(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum (the D8 lattice)."""
    point = np.rint(x)
    error = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = np.abs(error[odd]).argmax(1)
    point[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice points: D8, or D8 moved by one half in every coordinate."""
    whole, half = nearest_even_sum(x), nearest_even_sum(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


@lru_cache(maxsize=1)
def e8_neighbours() -> np.ndarray:
    """The 240 shortest steps between lattice points."""
    steps = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    steps += [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(steps)


def cells(unit: np.ndarray) -> np.ndarray:
    """For unit vectors, the cell keys of every table: the own cell first, then the probed ones."""
    weights = np.random.default_rng(88).integers(1, 1 << 62, 8, dtype=np.int64) | 1
    out = []
    for table in range(TABLES):
        rng = np.random.default_rng([table, unit.shape[1]])
        x = unit @ rng.normal(size=(unit.shape[1], 8)) / CELL_WIDTH
        point = nearest_e8(x)
        own = table + (2 * point).astype(np.int64) @ weights
        closest = np.argpartition(-(x - point) @ e8_neighbours().T, PROBES, axis=1)[:, :PROBES]
        out += [own, *(own + ((2 * e8_neighbours()[closest]).astype(np.int64) @ weights).T)]
    return np.stack(out, 1)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision."""
    x = np.stack(vectors.to_list()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def first_connected(similar: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that links lead to."""
    first = np.where(similar.any(1), -1, np.arange(len(similar)))
    for start in range(len(similar)):
        reached = np.array([start] if first[start] < 0 else [], int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(similar[reached].any(0) & (first < 0))
    return first


def _connecting_links(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) that connect all similar vectors in the same set; ``members`` are (node, set).

    Every two members of a set meet in a task, which returns at most one link a row.
    """
    sizes = members.groupBy("set").agg(F.count("*").alias("size")).where("size > 1")
    placed = stored(members.join(sizes, "set"), "compared-sets")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spread = F.pmod(F.xxhash64("set"), F.lit(placed.count() // BLOCK + 1))  # small sets share a task's group
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("pool", F.when(blocks == 1, spread))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).join(vectors.select("node", "embedding"), "node")

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        unit, sets, nodes = unit_rows(group["embedding"]), group["set"].to_numpy(), group["node"].to_numpy()
        similar = (unit @ unit.T >= cosine) & (sets[:, None] == sets[None, :])
        np.fill_diagonal(similar, False)
        first = first_connected(similar)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[first[linked]]})

    keys = [F.size("embedding").alias("dimensions"), "pool", F.when(F.col("pool").isNull(), F.col("set")).alias("large_set")]
    keys += [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return placed.groupBy(*keys).applyInPandas(connect, "a binary, b binary")


def _count_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(node, links) for vectors (node, root, embedding, copies): copies of others in the group that are similar."""
    sizes = vectors.groupBy("root").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    total = vectors.count()
    spread = F.pmod(F.xxhash64("root"), F.lit(total // BLOCK + 1))  # small groups share a task's group
    placed = vectors.join(stored(sizes, "group-sizes"), "root").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.withColumn("pool", F.when(blocks > 1, F.lit(-1).cast("long")).otherwise(spread))
    placed = placed.withColumn("block_root", F.when(blocks > 1, F.col("root")))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, same in group.groupby("root", sort=False) if group["pool"].iloc[0] >= 0 else [(None, group)]:
            unit, copies, own = unit_rows(same["embedding"]), same["copies"].to_numpy(), same["own"].to_numpy()
            similar = unit @ unit.T >= cosine
            np.fill_diagonal(similar, False)
            if (own != own[0]).any():  # two different blocks: each is counted against the other
                similar &= own[:, None] != own[None, :]
            parts.append(pd.DataFrame({"node": same["node"], "links": similar @ copies}))
        return pd.concat(parts)

    keys = ["pool", "block_root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return placed.groupBy(*keys).applyInPandas(count, "node binary, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id, embedding, label).

    Vectors with the same label are linked when their cosine is at least ``cosine``.  ``n_links`` counts
    the other rows linked to a row, and ``component_id`` is the smallest vec_id that links lead to.
    Rows without a label, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing.  Vectors of different lengths never link.  Other columns are ignored; no rows give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))

    @F.pandas_udf("binary")
    def name(label: pd.Series, embedding: pd.Series) -> pd.Series:
        return pd.Series([
            xxhash.xxh3_128_digest(repr(key).encode() + (np.asarray(x) + 0.0).tobytes()) for key, x in zip(label.tolist(), embedding)
        ], dtype=object)

    named = stored(rows.where(usable).select("vec_id", "label", "embedding", name(F.col("label").cast("string"), "embedding").alias("node")), "vectors")
    distinct = stored(
        named.groupBy("node").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )

    @F.pandas_udf("array<long>")
    def keys(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), dtype=object)
        for _, at in embedding.groupby(embedding.map(len)).groups.items():
            out[at] = list(cells(unit_rows(embedding[at])))
        return out

    # Only vectors of one label and length can link.
    members = distinct.select("node", F.explode(keys("embedding")).alias("cell"), F.xxhash64("label", F.size("embedding")).alias("label"))
    links = stored(_connecting_links(members.select("node", F.xxhash64("label", "cell").alias("set")), distinct, cosine), "similar-vectors")
    roots = connected_components(links)
    # The smallest node of a component is its own root.
    roots = stored(roots.union(roots.select("root", "root").distinct()), "vector-roots")
    grouped = stored(distinct.join(roots, "node"), "vector-groups")
    counted = _count_links(grouped.select("node", "root", "embedding", "copies"), cosine)
    smallest = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    result = grouped.select("node", "root").join(smallest, "root").join(counted, "node", "left").select("node", "component_id", "links")
    result = distinct.select("node", "vec_id", "copies").join(result, "node", "left").select(
        "node", F.coalesce("component_id", "vec_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = named.select("vec_id", "node").join(stored(result, "vector-links"), "node").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
