"""The corpus pipeline: its decisions take effect and its output can be trained on."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline
from lakeshift.llm.packing import byte_bpe


def test_every_stage_takes_effect(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    packed = corpus_pipeline.run(spark, sf_small).collect()
    encoder = byte_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, lengths = defaultdict(list), defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and len(r.ids) == r.length
        ids[r.doc_id] += r.ids
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 2048
    assert all(encoder.decode(tokens[:-1]) == texts[doc_id] and tokens[-1] == 1 for doc_id, tokens in ids.items())
    kept = [texts[doc_id] for doc_id in ids]
    assert len(set(kept)) == len(kept) and all(len(text.split()) >= 20 for text in kept)
    # Few documents carry labels here, so some toxic ones are missed.
    assert sum(toxic.get(d, 0) for d in ids) < 0.5 * sum(toxic.values())
    clean = [d for d, label in toxic.items() if not label and len(texts[d].split()) > 50]
    assert len(ids.keys() & set(clean)) > 0.6 * len(clean)
