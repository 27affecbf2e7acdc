"""Byte-level BPE encoding and decoding.

A text is split by a pattern, and each piece is encoded by itself: starting from
single bytes, the neighbouring pair with the smallest rank is merged, the leftmost
first, until no pair has a rank. A segment tree over the byte positions holds
the rank of the pair that starts at each position, so the next pair is at the root
and a merge updates three positions. A piece of n bytes takes O(n log n) steps,
also when it is a megabyte without a space.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.vocabularies import share_file
from wordloom.sources.tables import read_table

# Splits a text into pieces: contractions, words, numbers and signs with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces that a Python worker remembers: bounds its memory, results don't depend on it.
REMEMBERED_PIECES = 1 << 17
_REMEMBERED_LENGTH = 64
_NO_PAIR = 1 << 62
# Children of a node of the segment tree: so few levels that short pieces have only the root.
_CHILDREN = 16


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece; a token's id is its rank."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    bits = n.bit_length()
    position = (1 << bits) - 1
    rank_of = ranks.get
    end = [*range(1, n + 1), n]  # of the token that starts here
    before = [*range(-1, n)]  # start of the token before it
    # A leaf is rank << bits | position: the smallest is the leftmost pair of the smallest rank.
    found = [rank_of(piece[i : i + 2]) for i in range(n - 1)]
    leaves = [_NO_PAIR if rank is None else rank << bits | i for i, rank in enumerate(found)] + [_NO_PAIR]
    levels = [leaves]
    while len(levels[-1]) > _CHILDREN:
        below = levels[-1]
        levels.append([min(below[i : i + _CHILDREN]) for i in range(0, len(below), _CHILDREN)])
    top = levels[-1]
    while (first := min(top)) != _NO_PAIR:
        at = first & position
        gone = end[at]
        stop = end[at] = end[gone]
        before[stop] = at
        # The pair at the swallowed token is gone; this token and the one before it have new pairs.
        leaves[gone] = _NO_PAIR
        rank = rank_of(piece[at : end[stop]]) if stop < n else None
        leaves[at] = _NO_PAIR if rank is None else rank << bits | at
        if (left := before[at]) >= 0:
            rank = rank_of(piece[left:stop])
            leaves[left] = _NO_PAIR if rank is None else rank << bits | left
        if n > _CHILDREN:
            for i in (gone, at, max(left, 0)):
                for below, above in zip(levels, levels[1:]):
                    i //= _CHILDREN
                    above[i] = min(below[i * _CHILDREN : (i + 1) * _CHILDREN])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class ByteBpe:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern).findall
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token

        def encode_piece(piece: str) -> bytes:
            ids = merge_bytes(piece.encode("utf-8", "surrogatepass"), ranks)
            return struct.pack(f"<{len(ids)}I", *ids)

        remembered = lru_cache(maxsize=REMEMBERED_PIECES)(encode_piece)
        self._piece = remembered
        self._any_piece = lambda x: remembered(x) if len(x) <= _REMEMBERED_LENGTH else encode_piece(x)

    def encode(self, text: str) -> bytes:
        pieces = self._split(text)
        known = self._piece if len(max(pieces, key=len, default="")) <= _REMEMBERED_LENGTH else self._any_piece
        return b"".join(map(known, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_ranks(content: bytes) -> ByteBpe:
    """The encoder of a rank file: lines of a token in base64 and its rank."""
    lines = (line.split() for line in content.splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(docs: DataFrame, file: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """``doc_id, ids`` of every text: ``ids`` is binary, four little-endian bytes for each token.

    NULL counts as the empty text, which has no tokens. Rows are neither merged nor dropped.
    """
    ranks = share_file(docs.sparkSession, file, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks.value)
        for batch in batches:
            ids = pa.array([bpe.encode(text.as_py() or "") for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, file: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the bytes of each text, as ``decoded``."""
    ranks = share_file(encoded.sparkSession, file, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks.value)
        for batch in batches:
            texts = pa.array([bpe.decode(ids.as_py()) for ids in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes table ``documents``: token count and digests of ids and decoded bytes."""
    return decode_ids(encode_texts(read_table(spark, root, "documents"))).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
