"""Sequence packing by the shortest-pack-first length histogram.

Documents are cut into pieces of at most one sequence.  Packing looks only at
how many pieces have each length: lengths are placed longest first, each into
the open packing patterns whose content is shortest, and a pattern stands for
any number of equal sequences.  The pieces then find their sequences by their
rank among the pieces of their length.  The histogram has at most as many rows as a
sequence has tokens, however large the corpus is.  Ranks and places are found from lengths alone;
the token ids are fetched once, at the end.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table, stored, with_rank

# Splits text as the byte-level tokenizer's own pre-tokenizer does.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]


@lru_cache(maxsize=2)
def byte_bpe(path: str):
    """A byte-level BPE tokenizer file as an encoder (``tokenizers`` JSON, ids in merge order)."""
    import json

    import tiktoken

    # The file writes each byte as a printable character: printable bytes as
    # themselves, the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``length``, the last one with ``end_id``.

    Columns: doc_id, start, length, ids, ids_crc32 (of the ids as 32-bit little-endian integers), doc_tokens.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            rows, parts = [], []
            for place, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode_to_numpy(text, allowed_special="all", disallowed_special=()) if text else ()
                ids = np.append(np.asarray(ids, "<i4"), np.int32(end_id))
                parts.append(ids)
                rows += [(place, start, min(length, len(ids) - start), zlib.crc32(ids[start:start + length]), len(ids))
                         for start in range(0, len(ids), length)]
            if not rows:
                continue
            place, start, n, crc, tokens = np.array(rows, np.int64).T
            ids = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n))).astype("int32"), np.concatenate(parts))
            columns = [batch.column("doc_id").take(pa.array(place)), start, n, ids, crc, tokens]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], PIECE_COLUMNS)

    schema = "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_histogram(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Pack ``counts[length]`` pieces into sequences of ``size``, longest lengths first.

    Each length goes to the open pattern with the shortest content that it
    still fits; patterns are counted, not listed, so the work depends on the number of
    different lengths.  Returns rows (length, first, repeat, sequence, offset): the
    pieces of ``length`` with ranks from ``first`` up to the next row's fill
    the sequences from ``sequence`` on at ``offset``, ``repeat`` in each.
    """
    # free space -> [(content as ((length, times), ...), number of equal sequences)]
    open_patterns: dict[int, list[tuple[tuple, int]]] = {}
    spaces: list[int] = []  # max-heap over free spaces: the shortest pack comes first

    def put(space: int, content: tuple, number: int) -> None:
        if space not in open_patterns:
            open_patterns[space] = []
            heapq.heappush(spaces, -space)
        open_patterns[space].append((content, number))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if spaces and -spaces[0] >= length and -spaces[0] < size:
                space = -spaces[0]
                content, number = open_patterns[space].pop()
                if not open_patterns[space]:
                    del open_patterns[space]
                    heapq.heappop(spaces)
            else:
                # No more new sequences than the pieces need when each is filled.
                space, content, number = size, (), -(-left // (size // length))
            # As many as fit in each, while every one of the equal sequences gets the same.
            times = max(1, min(space // length, left // number))
            filled = min(number, left // times)
            if filled < number and content:
                put(space, content, number - filled)
            put(space - times * length, (*content, (length, times)), filled)
            left -= filled * times
    rows, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for space in sorted(open_patterns):
        for content, number in open_patterns[space]:
            offset = 0
            for length, times in content:
                rows.append((length, taken[length], times, sequence, offset))
                taken[length] += number * times
                offset += length * times
            sequence += number
    slots = pd.DataFrame(rows, columns=["length", "first", "repeat", "sequence", "offset"], dtype="int64")
    return slots.sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """(piece, sequence_id, offset) for ``pieces`` (piece, length), ``piece`` being any unique number.

    Every piece gets exactly one place; offsets in a sequence are gapless from 0.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # <= size rows
    slots = pack_histogram(histogram, size)
    lengths = sorted(histogram)
    shorter = dict(zip(lengths, np.cumsum([0] + [histogram[n] for n in lengths]).tolist()))
    # Pieces are ranked by length, so a slot's first rank is also its place among all pieces.
    firsts = slots["first"].to_numpy() + slots["length"].map(shorter).to_numpy("int64")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repeat, sequence, offset = (slots[c].to_numpy() for c in ("repeat", "sequence", "offset"))
        for batch in batches:
            rank = batch["rank"].to_numpy() - 1
            slot = np.searchsorted(firsts, rank, "right") - 1
            row = rank - firsts[slot]
            yield pd.DataFrame({
                "piece": batch["piece"],
                "sequence_id": sequence[slot] + row // repeat[slot],
                "offset": offset[slot] + row % repeat[slot] * batch["length"].to_numpy(),
            })

    ranked = with_rank(pieces.select("piece", "length"), F.asc("length"), F.asc("piece"))
    return ranked.mapInPandas(place, "piece long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize documents (doc_id, text) and pack them into sequences of ``size`` tokens.

    Each row is a piece of a document with its token ``ids``, their checksum and its place in a sequence.
    A null or empty text is one piece holding only ``end_id``; repeated ids and
    texts are packed as often as they occur; a null id stays null; other
    columns are ignored; no rows give no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, tokenizer, size, end_id).withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    # The places are the small side at every size: each task hashes its share and streams the ids past it.
    return pieces.join(pack(pieces, size).hint("shuffle_hash"), "piece").drop("piece")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")
