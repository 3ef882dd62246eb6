"""Periodic runs of words, against a search over every period."""

from __future__ import annotations

import numpy as np

from lakeshift.llm.repeats import collapse_repeats, periodic_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((*place, period) for place, period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_full_search():
    rng = np.random.default_rng(5)
    for _ in range(1500):
        parts = []
        for _ in range(rng.integers(1, 6)):
            block = rng.integers(0, rng.integers(1, 9), rng.integers(1, 90))
            if rng.random() < 0.4:
                block = np.concatenate([np.tile(block[:5], rng.integers(1, 12)), block[:9]])
            parts.append(np.resize(block, int(len(block) * rng.uniform(0.5, 9))))
        words = np.concatenate(parts).astype(np.int64)
        assert [tuple(r) for r in periodic_runs(words).tolist()] == every_run(words.tolist())


def test_documents_keep_the_first_period(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "so buy now buy now buy now\tbuy now ok"), (4, "so buy now buy now buy now\tbuy now ok"),
            (None, "a a a a a"), (5, "\x1cé " * 6), (6, " ".join(f"w{i % 700}" for i in range(4000)))]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_repeats(docs).collect()}
    assert [(got[i].n_words, got[i].runs, got[i].collapsed) for i in (1, 2, 3)] == [(0, [], "")] * 3
    assert [tuple(r) for r in got[4].runs] == [(1, 8, 2)] and got[4].collapsed == "so buy now ok"
    assert got[None].runs == [] and got[None].collapsed == "a a a a a"
    assert [tuple(r) for r in got[5].runs] == [(0, 6, 1)] and got[5].collapsed == "\x1cé"
    assert [tuple(r) for r in got[6].runs] == [(0, 4000, 700)] and len(got[6].collapsed.split()) == 700
    assert collapse_repeats(docs).count() == len(rows) and collapse_repeats(docs.limit(0)).count() == 0
