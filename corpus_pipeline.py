"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import exact_duplicates, languages, near_duplicates, packing, passages
from wordloom.session import StepTables
from wordloom.sources.tables import read_table

# Mean probability that a document's words must have, each in its likeliest language.
MIN_LANGUAGE_SCORE = 0.4


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``gone``; rows without ``doc_id`` stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one or more of the languages that the labelled documents teach.

    Texts without letters go, and texts that are hardly in any of the languages.
    """
    language = "language"
    while language in docs.columns:
        language += "_"
    found = languages.add_languages(docs, languages.fit_on(docs), language)
    kept = (F.col(language)["lang_pred"] != languages.UNKNOWN) & (F.col(language)["known"] >= MIN_LANGUAGE_SCORE)
    return found.where(kept).drop(language)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text; a row that repeats both text and ``doc_id`` stays once."""
    return _without(docs, exact_duplicates.exact_duplicates(docs).where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    cut = passages.without_repeats(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all tokens in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to table ``documents`` of the dataset folder ``root``.

    Every stage's result is written to the shared checkpoint folder, so a lost
    executor costs no more than the running stage; the result of the stage before it is
    removed once it isn't needed.
    """
    steps = StepTables(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = steps.save(stage(spark, docs, root))
        steps.drop_older()
    return docs
