"""Finding and collapsing periodic runs of words ("buy now buy now buy now buy now").

A run is a longest stretch of words that repeats with some smallest period, at
least ``FACTOR`` times in a row.  Short periods are found by comparing the words with themselves at
every lag.  Longer ones are found through minimizers: at each scale, the smallest
fingerprint of every window of word groups is picked.  Inside a run the same
picks recur one period later, so two equal picks give a period to try, and the stretch
around them is extended word by word.

All texts of a batch are searched at once, with a word between them that occurs nowhere else: no run can cross it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = 4
LEAST_WORDS = 6
# Periods up to this are found by lag, longer ones by minimizers.
SHORT = 16
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end (exclusive) of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The place of the leftmost smallest key of every window of ``width`` keys (a power of two), each once."""
    place = np.arange(len(keys))
    step = 1
    while step < width:
        left, right = place[:-step], place[step:]
        place = np.where(keys[right] < keys[left], right, left)
        step *= 2
    return place[np.concatenate(([True], place[1:] != place[:-1]))]


def _seeds(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal minimizers (first, lag) with a lag over 4 and up to 8 times ``width``.

    Equal minimizers within half a width of each other belong to a shorter period;
    only the first of such a chain is a seed.  That leaves at most 16 partners in reach.
    """
    picked = _window_minima(keys, width)
    order = np.lexsort((picked, keys[picked]))
    place, key = picked[order], keys[picked[order]]
    chained = (key[1:] == key[:-1]) & (place[1:] - place[:-1] <= width // 2)
    heads = np.concatenate(([True], ~chained))
    place, key = place[heads], key[heads]
    firsts, lags = [], []
    for nth in range(1, len(place)):
        lag = place[nth:] - place[:-nth]
        near = (key[nth:] == key[:-nth]) & (lag <= 8 * width)
        if not near.any():
            break
        wanted = near & (lag > 4 * width)
        firsts.append(place[:-nth][wanted])
        lags.append(lag[wanted])
    if not firsts:
        return place[:0], place[:0]
    return np.concatenate(firsts), np.concatenate(lags)


def _extent(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The stretch around ``place`` in which every word equals the one ``lag`` words later."""
    low, step = place, 64
    while low > 0:
        start = max(0, low - step)
        differ = np.flatnonzero(words[start:low] != words[start + lag:low + lag])
        if len(differ):
            low = start + int(differ[-1]) + 1
            break
        low, step = start, step * 2
    high, last, step = place, len(words) - lag, 64
    while high < last:
        end = min(last, high + step)
        differ = np.flatnonzero(words[high:end] != words[high + lag:end + lag])
        if len(differ):
            high += int(differ[0])
            break
        high, step = end, step * 2
    return low, high


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in ``words`` (integers), as rows (start, length, period) by start, then period.

    ``longest`` bounds the length of the text (or of the longest text, if several are joined).
    """
    n = len(words)
    longest = n if longest is None else longest
    runs: dict[tuple[int, int], int] = {}  # (start, end) -> smallest period

    def keep(start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST_WORDS, FACTOR * period):
            runs[start, end] = min(period, runs.get((start, end), period))

    for lag in range(1, min(SHORT, longest // FACTOR) + 1):
        first, end = _stretches(words[:-lag] == words[lag:])
        long = end - first >= max(LEAST_WORDS - lag, (FACTOR - 1) * lag)
        for a, b in zip(first[long].tolist(), end[long].tolist()):
            keep(a, b + lag, lag)

    # Fingerprints of groups of ``width`` words, doubled from scale to scale.
    keys = (words.astype(np.uint64) + np.uint64(1)) * MIX[0]
    keys ^= keys >> np.uint64(31)
    width = 1
    while 4 * width * FACTOR < longest:
        if width >= SHORT // 4:
            last: dict[int, int] = {}  # lag -> end of the latest stretch extended at it
            first, lags = _seeds(keys, width)
            by_place = np.argsort(first, kind="stable")
            for place, lag in zip(first[by_place].tolist(), lags[by_place].tolist()):
                if place < last.get(lag, -1):
                    continue
                a, b = _extent(words, place, lag)
                last[lag] = b
                keep(a, b + lag, lag)
        if len(keys) <= width:
            break
        keys = (keys[:-width] * MIX[1] + keys[width:]) * MIX[0]
        keys ^= keys >> np.uint64(29)
        width *= 2
    found = [(a, b - a, p) for (a, b), p in runs.items()]
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _search(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, str]]:
    """Number of words, runs and collapsed text of each of ``texts``."""
    split = [text.encode().split() if text else [] for text in texts]
    sizes = np.array([len(words) for words in split])
    ends = np.cumsum(sizes + 1)
    # Between texts stands a code of its own: no word, and no other gap, has it.
    codes = np.empty(int(ends[-1]), np.int64)
    gaps = np.zeros(len(codes), bool)
    gaps[ends - 1] = True
    codes[~gaps], words = pd.factorize(np.array([w for words in split for w in words] + [None], object)[:-1])
    codes[gaps] = len(words) + np.arange(len(texts))
    runs = periodic_runs(codes, int(sizes.max()))
    starts = ends - sizes - 1
    of = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= starts[of]
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]]
        kept = words
        if len(own):
            dropped = np.zeros(len(words), bool)
            for start, length, period in own.tolist():
                dropped[start + period:start + length] = True
            kept = [word for word, drop in zip(words, dropped.tolist()) if not drop]
        yield len(words), own, b" ".join(kept).decode()


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and keep each run's first period only.

    Returns the columns of ``docs`` (any, with a ``text``) with ``n_words``, ``runs`` (start, length and
    period in words, by start, then period) and ``collapsed``, the words that no
    run repeats, joined by single spaces; columns of ``docs`` with these names are replaced.
    Words are what blanks, tabs and line breaks separate.  A text that is null or has no
    words has no runs and collapses to an empty text.  Repeated rows are searched like any other; no rows give no rows.
    """

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = list(_search(batch.tolist())) if len(batch) else []
            yield pd.DataFrame({
                "n_words": pd.Series([n for n, _, _ in found], dtype="int64"),
                "runs": [[{"start": a, "length": n, "period": p} for a, n, p in runs.tolist()] for _, runs, _ in found],
                "collapsed": [text for _, _, text in found],
            })

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "runs", "collapsed")]
    found = docs.select(F.struct(*kept).alias("row"), search(F.col("text")).alias("found"))
    return found.select("row.*", "found.*")
