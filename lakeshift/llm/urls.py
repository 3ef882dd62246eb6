"""URL filter: host and path rules, and gradient-boosted trees for the urls that no rule covers.

The trees see only how a url is written: its length and depth, its digits and
entropy, its parameters, and how often labelled urls with the same suffix are blocked.  Where no
labelled urls are given, the rules label them, and urls that no rule covers count as allowed:
the trees then block only what is written like blocked urls far more than like those passed over.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import hash_sample, read_table, stored
from lakeshift.llm.extraction import host_of

ALLOW, BLOCK = "allow", "block"
# Host and path prefix -> verdict.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def path_of(url: Column) -> Column:
    """The part of a url from the end of its host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers a host and path, else null.

    A rule covers its host and all subdomains, and paths that start with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest is tested first
        rule_host, slash, rule_path = rule.partition("/")
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def url_features(url: str, blocked: dict[str, float], overall: float) -> list[float]:
    """Lexical features of a url; ``blocked`` has the share of blocked urls by the last part of the host."""
    address, _, query = url.partition("?")
    host, _, path = address.partition("://")[2].partition("/")
    counts, n = Counter(url), len(url) or 1
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    return [
        float(len(url)), float(len(host)), float(len(path)), float(path.strip("/").count("/") + 1 if path else 0),
        float(host.count(".")), float(host.count("-")), sum(counts[d] for d in "0123456789") / n, entropy,
        float(query.count("&") + 1 if query else 0), float(url.startswith("https")), blocked.get(host.rpartition(".")[2].lower(), overall),
    ]


class UrlModel:
    """Boosted trees with the suffix statistics they were trained on; without trees every url is allowed."""

    def __init__(self, trees: GBTClassificationModel | None = None, blocked: dict[str, float] | None = None, overall: float = 0.0):
        self.trees, self.blocked, self.overall = trees, blocked or {}, overall

    def features(self, url: Column) -> Column:
        blocked, overall = self.blocked, self.overall

        @F.pandas_udf("array<double>")
        def describe(urls: pd.Series) -> pd.Series:
            return urls.map(lambda url: url_features(url, blocked, overall))

        return array_to_vector(describe(F.coalesce(url, F.lit(""))))

    def judged(self, rows: DataFrame) -> DataFrame:
        """``rows`` (row, url) with ``tree_verdict``."""
        if self.trees is None:
            return rows.withColumn("tree_verdict", F.lit(ALLOW))
        scored = self.trees.transform(rows.withColumn("url_features", self.features(F.col("url"))))
        return scored.withColumn("tree_verdict", F.when(F.col("url_prediction") == 1, BLOCK).otherwise(ALLOW))


def fit_urls(labelled: DataFrame, rows: int = 20_000) -> UrlModel:
    """Learn from about ``rows`` labelled urls (url, verdict), chosen by a hash of the url."""
    sample = stored(
        hash_sample(labelled.where("url is not null"), "url", rows).select("url", (F.col("verdict") == BLOCK).cast("double").alias("label")),
        "labelled-urls",
    )
    suffix = F.element_at(F.split(host_of(F.col("url")), r"\."), -1)
    shares = sample.groupBy(suffix.alias("suffix")).agg(F.sum("label").alias("blocked"), F.count("*").alias("n")).collect()  # of the sample
    total, bad = sum(r["n"] for r in shares), sum(r["blocked"] for r in shares)
    if not 0 < bad < total:
        return UrlModel()
    overall = bad / total
    model = UrlModel(blocked={r["suffix"]: (r["blocked"] + 20 * overall) / (r["n"] + 20) for r in shares}, overall=overall)
    trees = GBTClassifier(
        featuresCol="url_features", predictionCol="url_prediction", maxIter=15, maxDepth=4, maxBins=64, stepSize=0.2, seed=11
    )
    fitted = trees.fit(sample.select("label", model.features(F.col("url")).alias("url_features")))
    fitted.setRawPredictionCol("").setProbabilityCol("")
    model.trees = fitted
    return model


def filter_urls(rows: DataFrame, rules: dict[str, str], train_rows: int = 20_000, labelled: DataFrame | None = None) -> DataFrame:
    """``rows`` (url, ...) with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule decides, and the trees decide where none matches.  They learn from
    ``labelled`` (url, verdict), or without it from ``rows``, blocked where a rule blocks them.
    A null url, or one without ``://``, has an empty host and path and is left to the
    trees.  Columns of those names are replaced, others kept; repeated rows get equal verdicts; no rows give no rows.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    split = rows.select(F.struct(*kept).alias("row"), "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    known = ruled.select("url", F.coalesce(by_rule, F.lit(ALLOW)).alias("verdict")) if labelled is None else labelled.select("url", "verdict")
    judged = fit_urls(known, train_rows).judged(ruled)
    return judged.select("row.*", "host", "path", "rule", F.coalesce(by_rule, "tree_verdict").alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
