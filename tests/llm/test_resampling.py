"""Importance resampling on made-up rows, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from lakeshift.llm.resampling import resample


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_draw_equals_plain_python(spark):
    rows = [(i, f"River {i % 7} stone-{i % 3} \x1cÉcole {'so ' * (i % 40)} 漢 {i % 11}") for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "--- !"), (1003, "x" * 50_000), (1004, "stone " * 9000)]
    target = ["The stone river so so so", None, "École 漢 river"]
    got = resample(spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, rank string"),
                   spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    raw, aim = Counter(), Counter()
    for _, text in rows:
        raw.update(features(text)[1])
    for text in target:
        aim.update(features(text)[1])
    s, t = sum(raw.values()), sum(aim.values())
    want, scores = {}, []
    for doc_id, text in rows:
        n, runs = features(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (s + 10_000) / ((raw[b] + 1) * (t + 10_000)))) for b in runs)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[doc_id] = [len(runs), weight, score, None]
        if n >= 20:
            scores.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(scores)[:len(scores) * 20 // 100], 1):
        want[doc_id][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want and len(got) == len(rows)


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (7, "a " * 30), (7, "a " * 30)], "doc_id long, text string")
    empty = docs.limit(0)
    got = resample(docs, empty, percent=100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got) == [(0, 0), (7, 1), (7, 2)]
    assert resample(empty, docs).count() == 0
