"""Content and boilerplate lines, labelled by a linear-chain conditional random field.

Each line is described by how it looks; the chain adds how likely content and
boilerplate follow each other, and Viterbi decoding finds the best labelling
of a whole text.  A document stays if enough of its words are in content lines and it passes
two fixed rules: it is not tiny, and it doesn't mostly repeat itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import WORD, read_table, stored, training_rows
from lakeshift.llm.textstats import CLASSES, DIGIT, LOWER, SPACE, STOP, SYMBOL, UPPER, classes

find_words = re.compile(WORD).findall
find_symbols = re.compile(r"[#*$%&|<>]").findall
WINDOW = 8
BOILERPLATE, CONTENT = 0, 1
LEAST_WORDS = 20
MOST_REPEATED = 0.30
LEAST_CONTENT = 0.5
# Training cuts long documents into stretches of so many lines.
STRETCH = 16
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MULTIPLIERS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[str]) -> int:
    """Number of words inside eight-word windows that occur twice or more."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = sum(hashes[k:k + windows] * _MULTIPLIERS[k] for k in range(WINDOW))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes are only candidates: the words themselves decide.
    first: dict[tuple, int] = {}
    inside = np.zeros(len(words) + 1, np.int64)
    for i in np.flatnonzero(np.isin(keys, twice)).tolist():
        window = tuple(words[i:i + WINDOW])
        start = first.get(window)
        if start is None:
            first[window] = i
            continue
        for at in {start, i} if start >= 0 else {i}:
            inside[at] += 1
            inside[at + WINDOW] -= 1
        first[window] = -1
    return int((np.cumsum(inside) > 0).sum())


@dataclass
class Lines:
    """A text's lines that hold words: their features, word counts and numbers, and counts for the whole text."""

    features: np.ndarray
    words: np.ndarray
    numbers: list[int]
    counts: tuple[int, int, int, int, int]


FEATURES = 12


def read_lines(text: str | None) -> Lines:
    """Describe ``text`` line by line; lines without a word are skipped."""
    rows, sizes, numbers, all_words, seen, repeats = [], [], [], [], set(), 0
    for number, line in enumerate((text or "").split("\n")):
        words = find_words(line)
        if not words:
            continue
        n = len(words)
        again = line in seen
        repeats += again
        seen.add(line)
        kinds = np.bincount(classes(line), minlength=CLASSES).tolist()
        visible = sum(kinds) - kinds[SPACE] or 1
        rows.append((
            1.0, kinds[UPPER] / (kinds[UPPER] + kinds[LOWER] or 1), kinds[DIGIT] / visible, min(1.0, 4 * kinds[SYMBOL] / visible),
            kinds[STOP] / visible, min(1.0, n / 30), min(1.0, len(set(words)) / n ** 0.8), float(again),
            sum(map(str.__eq__, words, words[1:])) / n, float(line.rstrip()[-1:] in ".!?…。"), min(2.0, visible / n / 10), float(n < 4),
        ))
        sizes.append(n)
        numbers.append(number)
        all_words += words
    counts = (len(all_words), sum(map(len, all_words)), len(find_symbols(text or "")), repeats, repeated_words(all_words))
    return Lines(np.array(rows, float).reshape(-1, FEATURES), np.array(sizes, np.int64), numbers, counts)


@dataclass
class LineModel:
    """Weights of a two-label chain: features by label, and label by next label."""

    emit: np.ndarray
    chain: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines (Viterbi)."""
        if not len(features):
            return np.zeros(0, np.int8)
        scores = (features @ self.emit).tolist()
        (stay0, to1), (to0, stay1) = self.chain.tolist()
        best0, best1 = scores[0]
        back = []
        for s0, s1 in scores[1:]:
            from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1
            best0, best1 = (
                s0 + (best1 + to0 if from0 else best0 + stay0), s1 + (best1 + stay1 if from1 else best0 + to1)
            )
            back.append((from0, from1))
        label = int(best1 >= best0)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1], np.int8)


def fit_chain(texts: list[np.ndarray], labels: list[np.ndarray], steps: int = 120) -> LineModel:
    """Maximise the conditional likelihood of line labels (forward-backward, gradient steps)."""
    parts = [(x[i:i + STRETCH], y[i:i + STRETCH]) for x, y in zip(texts, labels) for i in range(0, len(x), STRETCH)]
    count, longest = len(parts), max(len(x) for x, _ in parts)
    x, y, real = np.zeros((count, longest, FEATURES)), np.zeros((count, longest), int), np.zeros((count, longest), bool)
    for i, (features, own) in enumerate(parts):
        x[i, :len(own)], y[i, :len(own)], real[i, :len(own)] = features, own, True
    target = np.eye(2)[y] * real[..., None]
    pairs = real[:, 1:]
    flat = x.reshape(-1, FEATURES)
    target_emit = flat.T @ target.reshape(-1, 2)
    target_chain = target[:, :-1].reshape(-1, 2).T @ target[:, 1:].reshape(-1, 2)
    model = LineModel(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    moments = [np.zeros((FEATURES, 2)), np.zeros((2, 2)), np.zeros((FEATURES, 2)), np.zeros((2, 2))]
    total = real.sum()
    for step in range(1, steps + 1):
        unary = np.exp(np.clip(flat @ model.emit, -30, 30)).reshape(count, longest, 2)
        chain = np.exp(model.chain)
        forward, backward = np.ones_like(unary), np.ones_like(unary)
        forward[:, 0] = unary[:, 0] / unary[:, 0].sum(1, keepdims=True)
        for t in range(1, longest):
            a = forward[:, t - 1] @ chain * unary[:, t]
            forward[:, t] = np.where(real[:, t, None], a / a.sum(1, keepdims=True), forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            b = (backward[:, t + 1] * unary[:, t + 1]) @ chain.T
            backward[:, t] = np.where(real[:, t + 1, None], b / b.sum(1, keepdims=True), 1)
        single = forward * backward
        single *= real[..., None] / single.sum(2, keepdims=True)
        joint = forward[:, :-1, :, None] * chain * (unary * backward)[:, 1:, None, :]
        joint *= pairs[..., None, None] / joint.sum((2, 3), keepdims=True)
        gradients = (
            (target_emit - flat.T @ single.reshape(-1, 2)) / total - 1e-3 * model.emit,
            (target_chain - joint.sum((0, 1))) / total - 1e-3 * model.chain,
        )
        for i, (name, g) in enumerate(zip(("emit", "chain"), gradients)):
            moments[i] += 0.1 * (g - moments[i])
            moments[i + 2] += 0.01 * (g * g - moments[i + 2])
            change = (moments[i] / (1 - 0.9 ** step)) / (np.sqrt(moments[i + 2] / (1 - 0.99 ** step)) + 1e-8)
            setattr(model, name, getattr(model, name) + 0.1 * change)
    return model


def fit_lines(docs: DataFrame, labels: DataFrame, rows: int = 3_000) -> LineModel:
    """Learn line labels from about ``rows`` documents labelled good or bad as a whole.

    Lines of good documents are content.  Lines of bad ones start as
    boilerplate; those that the model then takes for content change sides, twice.  Without
    both kinds of documents every line is content.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: read_lines(text).features.ravel())

    sample = stored(training_rows(docs, labels, "quality", rows).select("label", features("text").alias("x")), "line-sample").toPandas()
    texts = [np.asarray(x, float).reshape(-1, FEATURES) for x in sample["x"]]
    good = [bool(label) for label, x in zip(sample["label"], texts) if len(x)]
    texts = [x for x in texts if len(x)]
    if all(good) or not any(good):
        return LineModel(np.tile([0.0, 1.0], (FEATURES, 1)), np.zeros((2, 2)))
    targets = [np.full(len(x), CONTENT if g else BOILERPLATE) for x, g in zip(texts, good)]
    model = fit_chain(texts, targets)
    for _ in range(2):
        for i, (x, g) in enumerate(zip(texts, good)):
            if not g:
                found = model.decode(x)
                targets[i] = found if not found.all() else np.full(len(x), BOILERPLATE)
        model = fit_chain(texts, targets)
    return model


def line_quality(text: Column | str, model: LineModel) -> Column:
    """Counts, share of content and verdict of a text.

    A struct of the whole-text counts in ``COUNTS``, ``content_share`` (words in content
    lines), ``boilerplate`` (numbers of the other lines that hold words), ``base_failed`` and ``kept``.
    A null or empty text has no words: it fails the base rules.
    """

    @F.pandas_udf(
        ", ".join(f"{c} long" for c in COUNTS) + ", content_share double, boilerplate array<int>, base_failed boolean, kept boolean"
    )
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            lines = read_lines(text)
            labels = model.decode(lines.features)
            n, repeated = lines.counts[0], lines.counts[-1]
            share = float(lines.words[labels == CONTENT].sum() / n) if n else 0.0
            failed = n < LEAST_WORDS or 100 * repeated > round(100 * MOST_REPEATED) * n
            boilerplate = [number for number, label in zip(lines.numbers, labels) if label == BOILERPLATE]
            out.append((*lines.counts, share, boilerplate, failed, not failed and share >= LEAST_CONTENT))
        return pd.DataFrame(out, columns=[*COUNTS, "content_share", "boilerplate", "base_failed", "kept"])

    return judge(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_lines(docs, read_table(spark, data_dir, "labels"))
    judged = docs.select("doc_id", line_quality("text", model).alias("judged"))
    return judged.select("doc_id", *[f"judged.{c}" for c in (*COUNTS, "base_failed", "kept")])


def with_content(docs: DataFrame, labels: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; the model learns from ``training`` (default: ``docs``)."""
    model = fit_lines(docs if training is None else training, labels)
    return docs.where(line_quality("text", model)["kept"])
