"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document's signature has ``CHUNKS * WIDTH`` positions of 16 bits each, and two
signatures differ at a position with the probability that the sets differ. The
signature is split into chunks. If two signatures differ at no more than
``CHUNKS * (ERRORS + 1) - 1`` positions, then by the pigeonhole principle some
chunk differs at ``ERRORS`` positions at most. All ways to leave out that many
positions of each chunk are enumerated as search keys, so every such pair shares a
key, and nearly every pair at a similarity of 0.8 does (all but one in 10,000; at
0.85 all but one in 300,000). The pairs that meet are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.matching import similarity_groups
from wordloom.llm.shingles import minhash, mix, seeds, word_shingles
from wordloom.session import StepTables
from wordloom.sources.tables import read_table

CHUNKS, WIDTH, ERRORS = 7, 5, 1
_KEPT = [list(x) for x in combinations(range(WIDTH), WIDTH - ERRORS)]
_SALTS = seeds(CHUNKS * len(_KEPT), 5000).reshape(CHUNKS, len(_KEPT))


def signature_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each chunk and each way to leave out ``ERRORS`` of its positions."""
    chunks = signature.reshape(CHUNKS, WIDTH).astype(np.uint64)
    total = np.zeros((CHUNKS, len(_KEPT)), np.uint64)
    for i in range(WIDTH - ERRORS):
        total = total << np.uint64(16) | chunks[:, [k[i] for k in _KEPT]]
    return mix(total ^ _SALTS).ravel().view(np.int64)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``
    (``doc_id``, ``text``; other columns are ignored). ``component_id`` is the
    smallest ``doc_id`` that similar documents lead to, and that document is
    ``kept``. A text without words, or NULL, has no shingles and is similar to
    nothing. A row without ``doc_id`` is kept and has no ``component_id``. Rows
    that repeat a ``doc_id`` count as one document.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # What earlier work left unused in this Python worker counts against the executor.
            pa.default_memory_pool().release_unused()
            sets, keys, sizes = [], [], []
            for text in batch["text"]:
                found = word_shingles(text.as_py(), shingle_words)
                sizes.append(len(found))
                sets.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(signature_keys(minhash(found, CHUNKS * WIDTH)) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["item", "set_id", "size", "keys"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = StepTables(docs.sparkSession, "shingles").save(
        texts.mapInArrow(describe, "item long, set_id binary, size long, keys array<long>")
    )
    groups = similarity_groups(
        sets.where("item is not null and size > 0"),
        texts.select(F.col("doc_id").alias("item"), F.col("text").alias("content")),
        lambda text: word_shingles(text, shingle_words), percent,
    )
    component = F.coalesce("component_id", "item")
    return sets.select("item", "size").join(groups, "item", "left").select(
        F.col("item").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("item"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of table ``documents``: three-word shingles, similarity 0.85."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=3, percent=85)
