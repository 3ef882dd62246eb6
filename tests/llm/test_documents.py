"""Training-data operators on small made-up rows, with odd ones among them."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from lakeshift.llm import lines, neardup, packing, pieces, quality, sharding, toxicity

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards box quietly near old gates by moonlight again"
ODD = [(1, PROSE), (2, PROSE), (2, PROSE), (None, "one"), (3, None), (4, ""), (5, " \n\t "), (6, "é漢😀 " * 3000), (7, "x" * 50_000)]


def documents(spark, rows=ODD):
    # A column named like a result must do no harm.
    return spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, kept string")


def test_near_duplicates_group_copies_and_near_copies(spark):
    near = PROSE.replace("lazy", "LAZY") + " today"
    docs = documents(spark, [*ODD, (8, near), (9, "completely different words stand in this one")])
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, 2).collect()), key=str)
    n = len(set(zip(PROSE.split(), PROSE.split()[1:])))
    want = [(1, n, 1, True), (2, n, 1, False), (2, n, 1, False), (None, 1, None, True), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True),
            (6, 1, 6, True), (7, 1, 7, True), (8, n + 1, 1, False), (9, 6, 9, True)]
    assert got == sorted(want, key=str)
    kept = neardup.without_near_duplicates(docs, 2)
    assert kept.columns == docs.columns and kept.count() == 8
    # An id on a copy and on a text of its own: only the copy goes.
    both = neardup.without_near_duplicates(documents(spark, [(1, PROSE), (2, PROSE), (2, "a text of its own that nothing else resembles")]), 2)
    assert sorted((r.doc_id, r.text[:6]) for r in both.collect()) == [(1, PROSE[:6]), (2, "a text")]
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_link_only_through_their_original(spark):
    # Made-up words: each copy has 18 of 400 replaced by its own.
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(words))]
    for i in range(1, 1001):
        own = dict.fromkeys(rng.choice(400, 18, replace=False).tolist(), f"x{i}")
        rows.append((i, " ".join(own.get(k, w) + f"y{k}" * (k in own) for k, w in enumerate(words))))
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(spark), path, size=64).toPandas()
    for doc_id, text in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id.isna() if doc_id is None else rows.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
        assert np.concatenate(own.ids.to_list()).tolist() == ids.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (rows.offset == before).all() and rows.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(documents(spark).limit(0), path).count() == 0


@pytest.mark.parametrize("counts", [{1: 1}, {64: 3}, {33: 10, 31: 10}, {n: n * 7 + 1 for n in range(1, 65)}])
def test_histogram_slots_cover_every_rank(counts):
    slots = packing.pack_histogram(counts, 64)
    assert set(slots.length) == set(counts)
    assert (slots[slots["first"] == 0].length.value_counts() == 1).all()


def test_a_frequent_length_fills_its_sequences():
    counts = {n: 20 for n in range(20, 2049)}
    counts[100] += sum(counts.values()) // 2  # a third of all pieces
    for case in ({100: 1000}, counts):
        slots = packing.pack_histogram(case, 2048)
        following = slots.groupby("length")["first"].shift(-1).fillna(slots.length.map(case)).astype(int)
        sequences = (slots.sequence + (following - slots["first"]) // slots.repeat).max()
        assert sequences <= 1.01 * sum(n * k for n, k in case.items()) / 2048 + 1


def test_pieces_match_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, codec = SentencePieceProcessor(model_file=path), pieces.PieceCodec(path)
    for text in ["", " ", "a  b ", "\x00\t½", "<s><0x0A>", "▁▁ a", "   " * 9, *[t for _, t in ODD if t]]:
        ids = model.encode(text, add_bos=True, add_eos=True)
        assert codec.encode(text).tolist() == ids and codec.decode(np.array(ids)) == model.decode(ids)


def test_shards_are_gapless_and_balanced(spark):
    rows = spark.range(0, 4000, numPartitions=7).selectExpr("id as doc_id", "'x' as slot", "if(id % 3 = 0, 50, id % 17 + 1) as bytes")
    got = sharding.assign_shards(rows, rows["bytes"], 16).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 4000 and len(sizes) == 16 and sizes.max() - sizes.min() <= 100
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert got.sort_values(["shard", "slot"]).doc_id.is_monotonic_increasing
    assert sharding.assign_shards(rows.limit(0), rows["bytes"], 16).count() == 0


def test_misspelled_terms_count_and_quotes_weigh_less():
    # Made-up insults for the test.
    scorer = toxicity.ToxicityScorer(toxicity.Lexicon(["grumblor"], ["zarfi"], frozenset({"grumbler"})))
    near = [scorer.match(w) for w in ("grumblor", "grmblor", "grummblor", "grumblar", "grumbler", "grmblar", "zarfiness", "tree")]
    assert near == [1.0, 0.7, 0.7, 0.7, 0.0, 0.0, 1.0, 0.0]
    used, quoted = scorer.score("you are a grumblor"), scorer.score('he said "grumblor" and left')
    assert used > quoted > scorer.score("a tree") == scorer.score(None) == scorer.score("")


def test_line_counts_and_repeats():
    text = "a b c d e f g h i\na b c d e f g h i\n\n\nend # *"
    assert lines.read_lines(text).counts == (21, 23, 2, 1, 18)
    assert lines.read_lines(None).counts == lines.read_lines("\n ").counts == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("label, score", [("toxic", toxicity.document_toxicity), ("quality", quality.document_quality)])
def test_held_out_accuracy(spark, sf_small, label, score):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    found = score(spark, sf_small).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found[label]).mean() > 0.93


def test_line_model_keeps_good_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    found = lines.document_line_quality(spark, sf_small).where("not base_failed").join(labels, "doc_id").toPandas()
    assert found[found.quality == 1].kept.mean() > 0.98 and found[found.quality == 0].kept.mean() < 0.3


def test_quality_is_learned_when_every_document_has_a_label(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").join(labels.select("doc_id"), "doc_id", "left_semi")
    model = quality.fit_quality(docs, labels)
    found = docs.join(labels, "doc_id").select("quality", (quality.quality("text", model) >= 0.7).cast("int").alias("predicted")).toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.93
