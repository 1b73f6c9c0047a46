"""Byte-level BPE through sentencepiece.

A rank file (one base64 token and its rank per line) becomes a sentencepiece
BPE model: byte ``b`` is written as the character ``256 + b``, a piece scores
its negative rank, and normalisation is the identity, so merging the best
scoring pair is merging the lowest rank. The split pattern cuts a text into
pre-tokens, which are encoded one by one. Decoding maps each id back to its
bytes and joins them.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerowx.llm.corpus import documents, slices

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern published with the rank file, words first: only contractions must precede punctuation.
SPLIT = r""" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

#: A worker remembers encoded pre-tokens up to this many characters in all.
REMEMBERED_CHARS = 1_500_000

_AS_CHARS = {b: 256 + b for b in range(256)}


def read_ranks(path: str | None = None) -> list[bytes]:
    """Tokens in the order of their ranks, which must run from 0 without gaps."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _as_chars(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_AS_CHARS)


def _field(number: int, content: bytes) -> bytes:
    """A length-prefixed protobuf field."""
    size, prefix = len(content), bytearray([number << 3 | 2])
    while size > 127:
        prefix.append(size & 127 | 128)
        size >>= 7
    return bytes(prefix) + bytes([size]) + content


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))

    normal, unknown = 1, 2
    pieces = [piece(_as_chars(t), -rank, normal) for rank, t in enumerate(tokens)]
    pieces.append(piece("<unk>", 0, unknown))
    trainer = _field(2, b"\x18\x02")  # model_type: BPE
    # No dummy prefix, no removal of extra white space, no escaping of spaces.
    normalizer = _field(3, _field(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")
    return b"".join(pieces) + trainer + normalizer


class Encoder:
    """Encodes whole texts; remembers the ids of recent pre-tokens."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._unknown = self._model.get_piece_size() - 1
        self._split = regex.compile(SPLIT)
        self._known: dict[str, bytes] = {}  # pre-token to its ids as int32 bytes
        self._chars = 0

    def _learn(self, parts: list[str]) -> None:
        mapped = [_as_chars(p.encode("utf-8", "replace")) for p in parts]
        whole = self._model.piece_to_id(mapped)
        merged = self._model.encode(mapped, out_type=int, num_threads=1)
        for part, one, ids in zip(parts, whole, merged):
            self._known[part] = array("i", ids if one == self._unknown else [one]).tobytes()
        self._chars += sum(map(len, parts))

    def encode(self, text: str | None) -> np.ndarray:
        if self._chars > REMEMBERED_CHARS:
            self._known.clear()
            self._chars = 0
        parts = self._split.findall(text or "")
        found = list(map(self._known.get, parts))
        if None in found:
            self._learn(list({p for p, ids in zip(parts, found) if ids is None}))
            found = map(self._known.__getitem__, parts)
        return np.frombuffer(b"".join(found), np.int32)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encoder(tokens: list[bytes]) -> Callable[[str], Column]:
    """A column function: text to token ids (array of int). Null counts as empty."""
    model = sentencepiece_model(tokens)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _encoder(model)
        for batch in slices(texts):
            yield pd.Series([bpe.encode(t) for t in batch], dtype=object)

    return encode


def decoder(tokens: list[bytes]) -> Callable[[str], Column]:
    """A column function: token ids to the bytes they stand for. Null counts as empty."""

    @F.pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in slices(ids):
            yield pd.Series(
                [b"" if row is None else b"".join(map(tokens.__getitem__, row.tolist())) for row in batch], dtype=object
            )

    return decode


def with_token_ids(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``docs`` with the column ``token_ids`` of its ``text``."""
    return docs.withColumn("token_ids", encoder(tokens)("text"))


def round_trip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every whole document and decode it again; digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by spaces) and ``decoded_sha256`` (of the decoded
    bytes). A null text counts as empty: no tokens, digests of nothing.
    """
    tokens = read_ranks()
    ids = with_token_ids(documents(spark, folder).select("doc_id", "text"), tokens).select("doc_id", "token_ids")
    return ids.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoder(tokens)("token_ids"), 256).alias("decoded_sha256"),
    )
