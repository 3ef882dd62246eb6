"""A quality classifier learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning needs no bad examples: the unlabelled text is a
mixture with a known share of good documents, so its risk minus the positives'
part is the risk on bad text.  That difference is kept from going
below zero, which would mean overfitting (the non-negative risk estimator).  The share of good
documents is estimated first, from how densely the highest scores are filled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import WORD, hash_sample, held_out, read_table, stored, training_rows
from lakeshift.llm.textstats import CLASSES, DIGIT, LOWER, SPACE, STOP, SYMBOL, UPPER, classes

WORDS = re.compile(WORD)
FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share",
    "distinct_words", "repeated_neighbours", "distinct_pairs", "repeated_lines", "shouted",
)


def quality_features(text: str | None) -> np.ndarray:
    """How a text looks and repeats itself, as ``FEATURES``; an empty text has no words and only zeros."""
    out = np.zeros(len(FEATURES))
    words = WORDS.findall(text or "")
    if not words:
        return out
    n = len(words)
    kinds = np.bincount(classes(text), minlength=CLASSES)
    visible = max(1, kinds.sum() - kinds[SPACE])
    letters = max(1, kinds[UPPER] + kinds[LOWER])
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    lines = [line for line in text.split("\n") if line.strip()]
    out[:] = (
        np.log1p(n), visible / n, kinds[UPPER] / letters, kinds[DIGIT] / visible, kinds[SYMBOL] / visible,
        kinds[STOP] / visible, distinct / n ** 0.8, sum(map(str.__eq__, words, words[1:])) / n,
        pairs / max(1, n - 1), 1 - len(set(lines)) / max(1, len(lines)), float(kinds[UPPER] > kinds[LOWER]),
    )
    return out


@dataclass
class QualityModel:
    """A small neural network over standardised features; its output is the chance that a text is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, bias, outer, last = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.tanh(x @ inner + bias) @ outer + last[0]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -30, 30)))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int, seed: int, hidden: int = 12) -> QualityModel:
    """Minimise the non-negative risk for ``prior``; without it, tell positives from unlabelled text."""
    both = np.vstack([positive, unlabelled])
    rng = np.random.default_rng(seed)
    model = QualityModel(both.mean(0), both.std(0) + 1e-3, [
        rng.normal(0, 0.4, (both.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.4, hidden), np.zeros(1)
    ], prior or 0.5)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    px, ux = (np.clip((x - model.mean) / model.scale, -8, 8) for x in (positive, unlabelled))
    for step in range(1, steps + 1):
        p = px[rng.integers(0, len(px), 2048)]
        u = ux[rng.integers(0, len(ux), 2048)]
        x = np.vstack([p, u])
        inner, bias, outer, last = model.weights
        h = np.tanh(x @ inner + bias)
        s = 1 / (1 + np.exp(-np.clip(h @ outer + last[0], -30, 30)))
        sp, su = s[:len(p)], s[len(p):]
        # Logistic loss: -log s for good, -log(1 - s) for bad; their slopes are s - 1 and s.
        if prior is None:
            slope = np.concatenate([(sp - 1) / len(p), su / len(u)])
        else:
            bad_risk = -np.log1p(-su + 1e-9).mean() + prior * np.log1p(-sp + 1e-9).mean()
            if bad_risk >= 0:
                slope = np.concatenate([prior * (sp - 1 - sp) / len(p), su / len(u)])
            else:  # overfitted: step back along the negative part only
                slope = -np.concatenate([-prior * sp / len(p), su / len(u)])
        back = np.outer(slope, outer) * (1 - h ** 2)
        gradients = [x.T @ back + 1e-4 * inner, back.sum(0), h.T @ slope + 1e-4 * outer, np.array([slope.sum()])]
        rate = 0.02 * (1 - step / (steps + 1))
        for i, (g, (m, v)) in enumerate(zip(gradients, moments)):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            model.weights[i] = model.weights[i] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents in unlabelled text.

    For any cut, the share of unlabelled scores above it is at least the prior times
    the share of positive scores above it; the smallest ratio of the two, with
    a margin for small counts, is the estimate.  Two halves take turns in training and in counting.
    """
    if len(positive) < 4 or len(unlabelled) < 4:
        return 0.5
    ratios = []
    for half in (0, 1):
        ranker = _fit(positive[half::2], unlabelled[half::2], None, 300, seed=half)
        p, u = np.sort(ranker.logits(positive[1 - half::2])), np.sort(ranker.logits(unlabelled[1 - half::2]))
        cuts = np.quantile(p, np.linspace(0, 0.9, 91))
        above_p = 1 - np.searchsorted(p, cuts) / len(p)
        above_u = 1 - np.searchsorted(u, cuts) / len(u)
        margin = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u)))
        best = np.argmin((above_u + margin) / above_p)
        ratios.append(above_u[best] / above_p[best])
    return float(np.clip(np.mean(ratios), 0.05, 0.98))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Learn from about ``rows`` trusted good documents and twice as many of all documents, taken as unlabelled.

    Held-out labels are never read, and neither are labels of bad documents.
    Without any positive document every text scores one half.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(quality_features)

    good = stored(
        training_rows(docs, labels.where("quality = 1"), "quality", rows).select(features("text").alias("x")), "good-text"
    )
    texts = hash_sample(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id", 2 * rows)
    web = stored(texts.select(features("text").alias("x")), "web-text")
    positive, unlabelled = (np.array(d.toPandas()["x"].tolist(), float).reshape(-1, len(FEATURES)) for d in (good, web))
    if not len(positive) or not len(unlabelled):
        width = len(FEATURES)
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return _fit(positive, unlabelled, estimate_prior(positive, unlabelled), 1500, seed=5)


def quality(text: Column | str, model: QualityModel) -> Column:
    """The quality score of a text, 0 to 1; null and empty texts are scored by their all-zero features."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model(np.array([quality_features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's quality score, learned from good documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
