"""Packing documents into training sequences of a fixed number of tokens.

Best-two-fit: a sequence is filled greedily, each time with the longest piece that
still fits. Then its smallest piece is exchanged for two unpacked pieces, if two
fill the gap that it leaves more tightly. Only lengths matter for this, so a set of
waiting lengths is one integer with a bit for each length.

Pieces are dealt at random into lots that are packed independently, each in one
task. A lot of ``LOT_PIECES`` wastes a few sequences at most.
"""

from __future__ import annotations

import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.vocabularies import load_tokenizer, share_file
from wordloom.session import StepTables
from wordloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
LOT_PIECES = 50_000
# Words whose ids a Python worker remembers, and their greatest length in bytes: both bound its
# memory, and results don't depend on them.
REMEMBERED_WORDS, REMEMBERED_BYTES = 1 << 18, 48
# Below the first combining mark, text has one Unicode form and its letters are lower-cased one by one.
_FIRST_MARK = "\u0300"


def byte_symbols() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: b for b in visible} | {b: 0x100 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids (little-endian, four bytes each) of chunks between white space.

    For byte-level tokenizers that drop white space, ignore case and keep signs
    apart from letters: such a chunk is encoded alike in every text. Words that
    aren't met for a while are forgotten.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        self._symbols = byte_symbols()
        self._earlier = {}

    def _ids(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "surrogatepass")
        if "<|" not in text:
            if chunk.isascii() and (lower := chunk.lower()) != chunk:
                return self[lower]
            word = text.rstrip(string.punctuation)
            lower = word.lower()
            if lower[-1:].isalpha() and lower[-1] < _FIRST_MARK:
                if word != text:
                    size = len(chunk) - len(text) + len(word)
                    return self[chunk[:size]] + self[chunk[size:]]
                if lower.isalpha() and max(lower) < _FIRST_MARK:
                    # Letters alone are one piece, which needs only merging.
                    symbols = lower.encode().decode("latin-1").translate(self._symbols)
                    found = [token.id for token in self._merge(symbols)]
                    return struct.pack(f"<{len(found)}I", *found)
        found = self._encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self._earlier.get(chunk)
        if ids is None:
            ids = self._ids(chunk)
            if len(chunk) > REMEMBERED_BYTES:
                return ids
        if len(self) >= REMEMBERED_WORDS // 2:
            self._earlier = dict(self)
            self.clear()
        self[chunk] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(content: bytes) -> WordIds:
    """The words known for a tokenizer file; kept by a Python worker from task to task."""
    return WordIds(load_tokenizer(content))


def token_pieces(docs: DataFrame, file: str = "word_bpe_49k.json", folder: str | None = None,
                 size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """The tokens of every text and ``end_id``, cut into pieces of at most ``size`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``. NULL counts as the empty
    text, which is one piece of ``end_id`` alone.
    """
    shared = share_file(docs.sparkSession, file, folder)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                chunks = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                ids = b"".join(map(known.__getitem__, chunks)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_two_fit(counts: np.ndarray, size: int) -> Iterator[list[int]]:
    """Sequences, as lists of piece lengths, for ``counts[n]`` pieces of each length n up to ``size``."""
    left = counts.tolist()
    waiting = sum(1 << n for n, count in enumerate(left) if count)

    def longest(room: int) -> int:
        return (waiting & ((2 << room) - 1)).bit_length() - 1

    def take(n: int) -> None:
        nonlocal waiting
        left[n] -= 1
        if not left[n]:
            waiting ^= 1 << n

    while waiting:
        lengths, gap = [], size
        while gap and (n := longest(gap)) > 0:
            take(n)
            lengths.append(n)
            gap -= n
        if gap and waiting:
            smallest = lengths.pop()
            room, best = gap + smallest, (smallest, 0, 0)
            first = longest(room - 1)
            while first > 0 and 2 * first > best[0] and best[0] < room:
                # A second piece of the same length has to exist.
                second = longest(min(first, room - first))
                if second == first and left[first] < 2:
                    second = longest(first - 1)
                if second > 0:
                    best = max(best, (first + second, first, second))
                first = longest(first - 1)
            if best[1]:
                left[smallest] += 1
                waiting |= 1 << smallest
                take(best[1])
                take(best[2])
                lengths += best[1:]
            else:
                lengths.append(smallest)
        yield lengths


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``size`` tokens.

    ``length`` must be from 1 to ``size``. ``pieces`` is read twice, so pass a
    written table. Its other columns are kept.
    """
    lots = max(1, -(-pieces.count() // LOT_PIECES))
    names = pieces.columns

    def place(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        by_length = np.argsort(lengths, kind="stable")
        counts = np.bincount(lengths, minlength=size + 1)
        following = np.cumsum(counts) - counts
        sequence = np.zeros(len(lengths), np.int64)
        offset = np.zeros(len(lengths), np.int64)
        for number, packed in enumerate(best_two_fit(counts, size)):
            at = 0
            for n in packed:
                row = by_length[following[n]]
                following[n] += 1
                sequence[row], offset[row] = number, at
                at += n
        lot = table["_lot"].to_numpy()
        return pa.table([*(table[c] for c in names), pa.array(lot << 32 | sequence), pa.array(offset)],
                        names=[*names, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    lot = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(lots))
    return pieces.withColumn("_lot", lot).groupBy("_lot").applyInArrow(place, schema)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Every text of ``docs`` cut into pieces and packed; see :func:`token_pieces` and :func:`pack`."""
    return pack(StepTables(docs.sparkSession, "pieces").save(token_pieces(docs)))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Table ``documents`` packed into sequences of 2,048 tokens."""
    return pack_texts(read_table(spark, root, "documents"))
