"""Near-duplicate documents by HyperMinHash signatures, banding and exact verification.

A document's word shingles are hashed once.  The hashes fall into registers,
and each register keeps its smallest hash in compressed form: the number of leading zeros
and a few of the bits after them.  Documents that agree in a band of registers are
candidates.  The share of equal registers, corrected for registers that agree
by chance, discards most wrong ones, and the rest are compared on their whole shingle sets.

Equal shingle sets are merged before anything else, so exact copies cost one row.
No step lists all pairs of a group: documents of a band are first compared with one
leader, and only those that are still apart are compared with the others.  Large bands do so
in blocks on whole shingle sets, inside the tasks, which return only links that connect something new.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table, stored
from lakeshift.llm.components import connected_components

REGISTERS = 128
MANTISSA_BITS = 10
BAND_REGISTERS = 5
BANDS = REGISTERS // BAND_REGISTERS
# Bands with up to so many documents list the pairs that are still apart; larger ones compare them in blocks.
SMALL_BAND = 64
# What a block holds on average, at most: documents, and shingles of all of them.
BLOCK = 256
BLOCK_SHINGLES = 1 << 20
_ORDERS = np.array([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)])


def shingle_hashes(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased, and words end at ASCII white space.  A text with fewer words is
    one shingle; one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    out = np.full(len(parts) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return np.unique(out)


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted hashes: leading zeros times 2**MANTISSA_BITS plus the mantissa.

    A register without a hash borrows from the others in a fixed order of its own, so
    short texts have full signatures too.
    """
    bits = 64 - REGISTERS.bit_length() + 1
    owner = (hashes >> np.uint64(bits)).astype(np.int64)
    own, first = np.unique(owner, return_index=True)
    rest = hashes[first] & np.uint64((1 << bits) - 1)
    zeros = bits - np.frexp(rest.astype(float))[1]
    zeros = np.clip(zeros, 0, bits - MANTISSA_BITS - 1)
    mantissa = (rest >> (bits - zeros - 1 - MANTISSA_BITS).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    out, filled = np.zeros(REGISTERS, "<u2"), np.zeros(REGISTERS, bool)
    out[own], filled[own] = zeros * (1 << MANTISSA_BITS) + mantissa.astype(np.int64), True
    return out if filled.all() else out[np.where(filled, np.arange(REGISTERS), _ORDERS[np.arange(REGISTERS), filled[_ORDERS].argmax(1)])]


def estimated_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers (rows of two arrays), corrected for chance.

    Different minima agree when both their leading zeros (a third of the time)
    and their mantissas do.
    """
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return ((left == right).mean(1) - chance) / (1 - chance)


def signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, text_key, node, n_shingles, registers): ``node`` names the shingle set; null where there is none."""

    @F.pandas_udf("node binary, n_shingles long, registers binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            hashes = shingle_hashes(text, words)
            signed = (xxhash.xxh3_128_digest(hashes.tobytes()), len(hashes), registers(hashes).tobytes()) if len(hashes) else (None, 0, None)
            out.append(signed)
        return pd.DataFrame(out, columns=["node", "n_shingles", "registers"])

    signed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), sign(F.coalesce("text", F.lit(""))).alias("s"))
    return signed.select("doc_id", "text_key", "s.*")


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sizes and registers allow a similarity of ``threshold``."""

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series, size: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS) for x in (left, right))
        # Four standard errors below the threshold; short texts fill few registers of their own and always pass.
        least = threshold - 4 * np.sqrt(threshold * (1 - threshold) / REGISTERS)
        return pd.Series((estimated_jaccard(a, b) >= least) | (size.to_numpy() < 2 * REGISTERS))

    a = classes.select(F.col("node").alias("a"), F.col("registers").alias("ra"), F.col("n_shingles").alias("na"))
    b = classes.select(F.col("node").alias("b"), F.col("registers").alias("rb"), F.col("n_shingles").alias("nb"))
    fits = F.least("na", "nb") >= threshold * F.greatest("na", "nb") - 1e-9
    return pairs.join(a, "a").join(b, "b").where(fits).where(close("ra", "rb", F.least("na", "nb"))).select("a", "b")


def _whole_sets(nodes: DataFrame, docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """(node, hashes): the whole shingle sets of distinct ``nodes``."""

    @F.pandas_udf("node binary, hashes binary")
    def whole_sets(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(text, words).tobytes() for text in texts]
        return pd.DataFrame({"node": [xxhash.xxh3_128_digest(s) for s in sets], "hashes": sets})

    wanted = stored(nodes.join(classes.select("node", "doc_id"), "node").select("doc_id").distinct(), "verified-ids")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select(whole_sets("text").alias("s")).select("s.*")
    return stored(texts.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "verified-sets")


def _linked(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose whole shingle sets have ``percent`` of their union in common."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = _whole_sets(nodes, docs, classes, words)
    a, b = (sets.select(F.col("node").alias(x), F.col("hashes").alias(f"h{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(similar("ha", "hb")).select("a", "b")


def connecting_links(hashes: list[np.ndarray], parts: np.ndarray, apart: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all parts which such links with a set of ``apart`` can join."""
    sizes = np.array([len(x) for x in hashes])
    starts = np.concatenate([[0], sizes.cumsum()[:-1]])
    ids = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    present = np.zeros(len(ids), bool)
    parts, links = parts.copy(), []
    for i in np.flatnonzero(apart):
        if (parts == parts[i]).all():
            break
        own = ids[starts[i]:starts[i] + sizes[i]]
        present[own] = True
        common = np.add.reduceat(present[ids], starts, dtype=np.int64)
        present[own] = False
        similar = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (parts != parts[i]))
        joined, first = np.unique(parts[similar], return_index=True)
        links += [(i, j) for j in similar[first]]
        parts[np.isin(parts, joined)] = parts[i]
    return links


def _linked_in_bands(rows: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each band; ``rows`` are (band, node, root).

    Documents with the same root are connected already.  So those outside a band's
    most frequent root are compared with all of the band, block by block.
    """
    rows = stored(rows.join(classes.select("node", "n_shingles"), "node"), "large-bands")
    sums = [F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")]
    totals = rows.groupBy("band", "root").agg(*sums).groupBy("band").agg(
        F.max(F.struct("n", "root", "shingles")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles")
    )
    blocks = lambda n, shingles: F.ceil(F.greatest(n / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")
    totals = totals.select(
        "band", F.col("main.root").alias("main"), blocks(F.col("n"), F.col("shingles")).alias("all_blocks"),
        blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("apart_blocks"),
    )
    rows = rows.join(stored(totals, "band-blocks"), "band")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    apart = rows.where("root <> main").select("band", "node", "root", F.lit(True).alias("apart"), own("apart_blocks").alias("x"), each("all_blocks").alias("y"))
    others = rows.select("band", "node", "root", F.lit(False).alias("apart"), each("apart_blocks").alias("x"), own("all_blocks").alias("y"))

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.frombuffer(x, np.uint64) for x in group["hashes"]]
        links = connecting_links(hashes, pd.factorize(group["root"])[0], group["apart"].to_numpy(), percent)
        nodes = group["node"].to_numpy()
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"])

    sets = _whole_sets(rows.select("node").distinct(), docs, classes, words)
    return apart.union(others).join(sets, "node").groupBy("band", "x", "y").applyInPandas(connect, "a binary, b binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their distinct shingles of ``words`` words have at least
    ``percent`` of their union in common.  ``component_id`` is the smallest id that links
    lead to; ``kept`` marks the row that has it.  Texts without words link with
    nothing and are kept.  Rows with an id in common are judged by their own texts; a null id counts
    as larger than any other.  Other columns are ignored; no rows give no rows.
    """
    return _judged_rows(docs, words, percent).drop("text_key")


def _judged_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` with ``text_key``, which tells texts with the same id apart."""
    signed = stored(signatures(docs, words), "signatures")
    classes = stored(
        signed.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
        ),
        "shingle-sets",
    )
    width = 2 * BAND_REGISTERS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))))
    rows = classes.select("node", F.explode(keys).alias("band"))
    leaders = stored(rows.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("size")).where("size > 1"), "bands")
    banded = stored(rows.join(leaders, "band"), "band-rows")

    stars = banded.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(_linked(stored(_likely(stars, classes, percent / 100), "likely"), docs, classes, words, percent), "near-links")

    # Bands whose documents aren't all connected yet: compare across the parts.
    roots = connected_components(links)
    parted = banded.join(roots, "node", "left").select("band", "size", "node", F.coalesce("root", "node").alias("root"))
    apart = parted.groupBy("band").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r <> s").select("band")
    parted = stored(parted.join(apart, "band"), "parted-bands")
    small = parted.where(F.col("size") <= SMALL_BAND).select("band", F.struct("node", "root").alias("m"))
    small = small.groupBy("band").agg(F.collect_list("m").alias("all"))  # at most SMALL_BAND
    small = small.select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y"))
    small = small.where("x.node < y.node and x.root <> y.root").select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    more = stored(_likely(small.distinct(), classes, percent / 100), "likely")
    large = parted.where(F.col("size") > SMALL_BAND).select("band", "node", "root")
    links = links.union(_linked(more, docs, classes, words, percent)).union(_linked_in_bands(large, docs, classes, words, percent))

    roots = stored(connected_components(links), "near-roots")
    grouped = classes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(smallest, "root").select("node", "component_id"), "near-components")
    out = signed.select("doc_id", "text_key", "node", "n_shingles").join(named, "node", "left")
    out = out.select("doc_id", "text_key", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate group, with all their columns.

    The smallest id of a group stays.  Rows that share that id and are in the same
    group all stay, since nothing tells them apart.  An id that stands on several texts is judged for each of them.
    """
    dropped = _judged_rows(docs, words, percent).where("not kept").select("doc_id", F.col("text_key").alias("dropped_text")).distinct()
    dropped = stored(dropped, "near-duplicate-texts").withColumnRenamed("doc_id", "dropped_id")
    same = (docs["doc_id"] == dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their distinct two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
