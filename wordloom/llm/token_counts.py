"""Token counts of whole texts, without keeping the tokens.

A byte-level tokenizer starts a new piece at every single space between two other
characters, so a text may be cut there and the counts of its parts added up. The
parts of many texts are encoded as one batch, each different part once; batches
hold about the same number of characters, however long single texts are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.vocabularies import load_tokenizer, share_file
from wordloom.sources.tables import read_table

# Characters of the texts that go to the tokenizer at once.
BATCH_CHARS = 1 << 20
# Parts whose counts a Python worker remembers: bounds its memory, results don't depend on it.
REMEMBERED_PARTS = 1 << 19
_SAFE = re.compile(r"(?<=\S)(?= \S)")
_BESIDE_A_SPACE = re.compile(r" \s|\s ")


def safe_parts(text: str) -> list[str]:
    """``text`` cut before every space that stands alone between other characters."""
    if _BESIDE_A_SPACE.search(text) or text.startswith(" ") or text.endswith(" "):
        return _SAFE.split(text)
    # Every space stands alone.
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _SAFE.split(text)


class PartCounts(dict):
    """Token counts by part; parts not seen before are encoded as one batch."""

    def __init__(self, tokenizer):
        super().__init__()
        self._encode = tokenizer.encode_batch_fast

    def of(self, texts: list[list[str]]) -> list[int]:
        if len(self) > REMEMBERED_PARTS:
            self.clear()
        new = list(set().union(*texts).difference(self))
        self.update(zip(new, map(len, self._encode(new, add_special_tokens=False))))
        return [sum(map(self.__getitem__, parts)) for parts in texts]


@lru_cache(maxsize=1)
def part_counts(content: bytes) -> PartCounts:
    """The parts known for a tokenizer file; kept by a Python worker from task to task."""
    return PartCounts(load_tokenizer(content))


def count_tokens(docs: DataFrame, file: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text, by a byte-level tokenizer file.

    NULL counts as the empty text, which has no tokens. No tokens are added around
    a text; names of special tokens inside a text count as these tokens.
    """
    shared = share_file(docs.sparkSession, file, folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = part_counts(shared.value)
        for batch in batches:
            counts, waiting, chars = [], [], 0
            for text in batch["text"]:
                text = text.as_py()
                waiting.append(safe_parts(text))
                chars += len(text)
                if chars >= BATCH_CHARS:
                    counts += known.of(waiting)
                    waiting, chars = [], 0
            counts += known.of(waiting)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    ).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Token counts of table ``documents``, and whether they are over ``limit``."""
    return count_tokens(read_table(spark, root, "documents")).withColumn("over_limit", F.col("n_tokens") > limit)
