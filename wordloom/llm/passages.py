"""Passages that repeat across documents, wherever they stand in a text.

A passage is found by its words alone, not by sentences or lines, so the text around
it doesn't matter:

1. Of any ``MARKS`` neighbouring shingles of ``MARK_WORDS`` words, the one with the
   lowest hash is a *mark*. Texts that have ``RUN_WORDS`` words in common therefore
   have a mark in common.
2. Only around marks that repeat, every run of ``RUN_WORDS`` words is looked up among
   all others. This is exact: all repeated runs are found, to the word.
3. Repeated runs that overlap or touch are one passage, and so are runs with a few
   changed words between them if they stand the same way in another copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.shingles import shingles_in_order, word_hashes
from wordloom.session import StepTables
from wordloom.sources.tables import read_table

MARK_WORDS, MARKS = 8, 13
RUN_WORDS = MARK_WORDS + MARKS - 1
# So many changed words in a row don't end a passage.
CHANGED_WORDS = 4
# A repeated passage is reported from this many words on; less is a common phrase or a notice.
PASSAGE_WORDS = 25
# Runs are joined with their copies in so many parts, one after another: bounds the disk for shuffling them.
PARTS = 3


def word_bounds(text: str) -> np.ndarray:
    """Where each word begins, in characters, and the end of the text; white space belongs to the word before it."""
    letters = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    blank = (letters == 32) | (letters >= 9) & (letters <= 13)
    begins = np.flatnonzero(np.append(True, blank[:-1]) & ~blank) if len(letters) else np.empty(0, np.int64)
    bounds = np.append(begins, len(letters))
    if not text.isascii():
        bounds = np.append(0, np.cumsum((letters & 0xC0) != 0x80))[bounds]
    bounds[0] = 0 if len(begins) else bounds[0]
    return bounds


def marks(hashed: np.ndarray) -> np.ndarray:
    """Numbers of the words at which the marks of a text of ``RUN_WORDS`` words or more begin."""
    windows = np.lib.stride_tricks.sliding_window_view(shingles_in_order(hashed, MARK_WORDS), MARKS)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, places, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            hashed = word_hashes(text.as_py())
            if len(hashed) >= RUN_WORDS:
                places.append(marks(hashed))
                keys.append(shingles_in_order(hashed, MARK_WORDS)[places[-1]])
                docs.append(np.full(len(places[-1]), doc))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(docs)), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(keys).view(np.int64))],
            ["doc_id", "place", "mark"],
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of ``RUN_WORDS`` words that hold one of the marks at ``places``."""
    for batch in batches:
        for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"]):
            text = text.as_py()
            hashed = word_hashes(text)
            if len(hashed) < RUN_WORDS:
                continue
            near = np.unique(places.values.to_numpy()[:, None] - np.arange(MARKS))
            near = near[(near >= 0) & (near <= len(hashed) - RUN_WORDS)]
            bounds = word_bounds(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(near), doc)), *(pa.array(x.astype(np.int32)) for x in (near, bounds[near], bounds[near + RUN_WORDS])),
                 pa.array(shingles_in_order(hashed, RUN_WORDS)[near].view(np.int64))],
                ["doc_id", "word", "start", "end", "run"],
            )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` words or more that occur more than once in ``docs``.

    One row for each occurrence: ``doc_id``, ``start`` and ``length`` in characters,
    ``n_words``, ``first_doc_id`` (the smallest document that has a part of it) and
    ``kept``, true for the first occurrence. A-Z count as a-z, and any white space
    between words is alike. Rows without text or ``doc_id`` have no passages.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    steps = StepTables(docs.sparkSession, "passages")
    marked = steps.save(texts.mapInArrow(_mark, "doc_id long, place int, mark long"))
    # Written, so that the joins below can split the rows of a very common passage.
    shared = steps.save(marked.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark"))
    places = steps.save(marked.join(shared, "mark").groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    steps.drop_older()
    runs = steps.save(texts.join(places, "doc_id").mapInArrow(_runs, "doc_id long, word int, start int, end int, run long"))
    steps.drop_older()
    place = F.struct("doc_id", "word")
    repeated = steps.save(runs.groupBy("run").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").drop("n"))
    kept = place == F.col("first")
    copy = F.when(kept, F.col("last")).otherwise(F.col("first"))
    parts = [
        steps.save(runs.join(repeated, "run").where(F.pmod("run", F.lit(PARTS)) == part).select(
            "doc_id", "word", "start", "end", kept.alias("kept"), copy["doc_id"].alias("copy_id"), copy["word"].alias("copy_word")
        )) for part in range(PARTS)
    ]
    steps.drop_older(PARTS)
    found = reduce(DataFrame.unionByName, parts)
    order = Window.partitionBy("doc_id", "kept").orderBy("word")
    step, copy_step = (F.col(c) - F.lag(c).over(order) for c in ("word", "copy_word"))
    longest = RUN_WORDS + CHANGED_WORDS
    changed = (step <= longest) & (F.col("copy_id") == F.lag("copy_id").over(order)) & copy_step.between(RUN_WORDS, longest)
    begins = F.when((step <= RUN_WORDS) | changed, 0).otherwise(1)
    passages = found.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(order))
    return passages.groupBy("doc_id", "kept", "passage").agg(
        F.min("start").cast("long").alias("start"), (F.max("end") - F.min("start")).cast("long").alias("length"),
        (F.max("word") - F.min("word") + RUN_WORDS).cast("long").alias("n_words"), F.min(F.when(F.col("kept"), F.col("doc_id")).otherwise(F.col("copy_id"))).alias("first_doc_id"),
    ).where(F.col("n_words") >= PASSAGE_WORDS).select("doc_id", "start", "length", "n_words", "first_doc_id", "kept")


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with every later occurrence of the ``passages`` cut out of ``text``.

    Documents of which nothing is left but white space go; all others keep
    their columns and order of text.
    """
    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list | None) -> str | None:
        if text is None or not spans:
            return text
        at, left = 0, []
        for start, length in sorted(spans):
            left.append(text[at:start])
            at = start + length
        return "".join([*left, text[at:]])

    spans = passages.where("not kept").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "length")).alias("_spans")
    )
    joined = docs.join(spans, docs["doc_id"] == spans["_doc"], "left")
    return joined.withColumn("text", cut("text", "_spans")).where("_spans is null or text rlike '\\\\S'").select(docs.columns)


def repeated_passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that table ``documents`` holds more than once."""
    return repeated_passages(read_table(spark, root, "documents"))
