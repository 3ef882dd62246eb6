"""Importance resampling towards a target text distribution, on hashed n-grams.

Raw and target texts are both described by how often each of 10,000 buckets of
word runs (one to three words) occurs.  A document weighs the sum over its runs of
how much likelier their buckets are in the target; adding Gumbel noise to the weights and
keeping the highest scores draws without replacement in proportion to them.

Words are cut in UTF-8: a 256-byte table lower-cases A-Z and blanks every ASCII
separator, ``bytes.split`` gives the words, and the checksum of a run is the seed for
the run that is one word longer.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table, stored, with_rank

# Digits, letters and all bytes beyond ASCII stay, A-Z as a-z; the rest become blanks.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def run_buckets(text: str | None, buckets: int) -> tuple[int, list[int]]:
    """The number of words of ``text``, and the bucket of every run of one to three of them."""
    words = text.encode().translate(WORD_BYTES).split() if text else []
    crc = zlib.crc32
    ones = list(map(crc, words))
    spaced = [b" " + w for w in words[1:]]
    twos = list(map(crc, spaced, ones))
    threes = list(map(crc, spaced[1:], twos))
    return len(words), [h % buckets for part in (ones, twos, threes) for h in part]


def bucket_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """(bucket, n): how many word runs of all ``texts`` (column ``text``) fall into each bucket.

    Each task counts its own rows first, so at most ``buckets`` rows a task are shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(run_buckets(text, buckets)[1])
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    return texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(raw: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier it is in the target, rounded down.

    Takes two tables of :func:`bucket_counts`; every bucket counts one more than was seen.
    """
    every = raw.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    both = every.join(raw.withColumnRenamed("n", "s"), "bucket", "left").join(target.withColumnRenamed("n", "t"), "bucket", "left")
    rows = both.fillna(0, ["s", "t"]).toPandas().sort_values("bucket")  # one row a bucket
    s, t = rows["s"].to_numpy("float64"), rows["t"].to_numpy("float64")
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype("int64")


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of ``docs`` (doc_id, text) towards the texts of ``target``.

    ``n_features`` counts the runs of one to three words, ``weight`` sums their gains.  A
    text that is null or has no words has weight 0.  Repeated rows are weighed and counted
    as often as they occur, null ids stay null, other columns are ignored, and no rows give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets), buckets)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                n, runs = run_buckets(text, buckets)
                out.append((n, len(runs), gains[runs].sum() if runs else 0))
            found = pd.DataFrame(out, columns=["n_words", "n_features", "weight"], dtype="int64")
            yield pd.concat([batch[["doc_id"]].astype({"doc_id": "Int64"}), found], axis=1)

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(weigh, schema)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value, rounded down, fixed by ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
             seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents so that their word runs are distributed as in ``target``.

    Only documents of at least ``least_words`` words take part.  Returns the columns of
    :func:`importance_weights` for every document, ``score`` (weight plus noise) and
    ``rank``, the drawn documents' order by score, null for the others.  Equal
    scores are ordered by id.  The noise depends on the id alone, so repeated ids share it; null ids have no score and are never drawn.
    """
    scored = stored(
        importance_weights(docs, target, buckets).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)),
        "importance-weights",
    )
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    ranked = with_rank(scored.where(eligible), F.desc("score"), F.asc("doc_id"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark texts and, for the 5 % drawn, its rank."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
