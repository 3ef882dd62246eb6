"""Merge-type SentencePiece encoding through a table of last tokens, and decoding.

In byte-pair encoding every prefix of a text has one encoding, so it has one
last token, and a token can follow another exactly when encoding the two
together gives back the two.  One pass over the matches of an automaton
therefore fills a table of last tokens, and the ids are read off backwards.
The time is linear in the text, however long a run without spaces is.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table

SPACE = "▁"
# Parts of texts kept with their ids in each worker (about 250 bytes each).
REMEMBERED_PARTS = 700_000


class PieceCodec(dict):
    """Encoder and decoder for one BPE model file; as a mapping, from a part of a text to its ids.

    Supports models that keep the text as it is, mark spaces, add a leading space
    and fall back to bytes; others are refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" a  ½ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}½ﬁ{SPACE}":
            raise ValueError("the model changes texts before encoding, which is not supported")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.surface: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.surface.append(b"")
            elif model.is_unused(i):
                raise ValueError("models with unused pieces are not supported")
            else:
                self.ids[piece] = i
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        # Whether a piece can follow another; after "" it only has to be reachable itself.
        self.follows: dict[str, dict[str, bool]] = defaultdict(dict)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        # Where no piece continues past a word into a space, words are encoded on their own.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.parts = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL).findall

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition, for the few characters of two pieces."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def can_follow(self, left: str, right: str) -> bool:
        known = self.merged(left + right) == ([left, right] if left else [right])
        self.follows[left][right] = known
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text``; a character without a piece stands for itself."""
        follows, can_follow = self.follows, self.can_follow
        last: list[str | None] = [None] * (len(text) + 1)  # by prefix length; None where no piece ends
        last[0] = ""
        for end, (size, piece) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is None:
                    # A character without a piece separates what stands around it.
                    if text[end - size - 1] in self.ids:
                        continue
                    before = ""
                known = follows[before].get(piece)
                if known or known is None and can_follow(before, piece):
                    last[end] = piece
        out, at = [], len(text)
        while at:
            piece = last[at] or text[at - 1]
            out.append(piece)
            at -= len(piece)
        out.reverse()
        return out

    def __missing__(self, part: str) -> bytes:
        packed = b"".join([self.packed.get(piece) or self.fallback(piece) for piece in self.pieces(part)])
        if len(part) < 64:
            if len(self) >= REMEMBERED_PARTS:
                self.clear()
            self[part] = packed
        return packed

    def fallback(self, character: str) -> bytes:
        return np.array([self.byte_ids[b] for b in character.encode()], "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids with the begin and end ids."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        body = b"".join([self[part] for part in self.parts(marked)])
        return np.concatenate([[self.begin], np.frombuffer(body, "<u4"), [self.end]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the leading space that encoding adds."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``pieces``: the token ids of ``text`` with begin and end ids, and their decoded text.

    ``pieces`` is a struct (ids array<int>, decoded string) and replaces a column of that name.
    A null text is encoded as an empty one.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        codec = piece_codec(model)
        ids = [codec.encode(text or "") for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return docs.withColumn("pieces", encode("text"))


def token_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document the number of token ids, and SHA-256 digests of the ids and of the decoded text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        codec, out = piece_codec(path), []
        for text in texts:
            ids = codec.encode(text or "")
            decoded = codec.decode(ids)
            out.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest")).select("doc_id", "digest.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of the text decoded from it."""
    return token_digests(read_table(spark, data_dir, "documents"))
