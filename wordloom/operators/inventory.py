"""Tag inventories: which tags occur where, and how often.

Every inventory first reduces each entry row to its distinct tags (array
functions, no shuffle), then aggregates. Spark's partial aggregation collapses
repeats inside each task before the shuffle, so a language or tag holding a
third of the rows still sends at most one partial row per task and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.arrays import non_null_tags, sorted_distinct

TAGGED_COLUMNS = ("forms", "senses", "synonyms", "antonyms", "derived", "related")


def entry_tag_set(entries_col: str = "forms") -> Column:
    """Distinct non-NULL tags over all elements of a nested column of one entry."""
    inner = F.filter(F.col(entries_col)["tags"], lambda t: t.isNotNull())
    return non_null_tags(F.flatten(inner))


def tag_inventory(entries: DataFrame, group: Sequence[str] = ("lang", "pos"), column: str = "forms",
                  name: str = "form_tag") -> DataFrame:
    """Distinct ``(group..., tag)`` over the tags of the elements of ``column``.

    Entries with NULL or empty arrays, elements with NULL or empty tags and
    NULL tags contribute nothing. Tags compare exactly.
    """
    return (
        entries.select(*group, F.explode(entry_tag_set(column)).alias(name))
        .distinct()
    )


def tags_by_column(entries: DataFrame, columns: Sequence[str] = TAGGED_COLUMNS) -> DataFrame:
    """Distinct ``(lang, pos, source_column, tag)`` over every tagged nested column.

    All columns are unpivoted in one pass over the entries.
    """
    per_column = F.array(*[
        F.struct(F.lit(c).alias("source_column"), entry_tag_set(c).alias("tags")) for c in columns
    ])
    return (
        entries.select("lang", "pos", F.explode(per_column).alias("_c"))
        .select("lang", "pos", F.col("_c.source_column").alias("source_column"),
                F.explode("_c.tags").alias("tag"))
        .distinct()
    )


def form_tag_counts(entries: DataFrame, group: Sequence[str] = ("lang", "pos")) -> DataFrame:
    """``(group..., tag, n_forms)``: forms carrying each tag, a form counted once per tag."""
    per_form = entries.select(*group, F.explode(F.col("forms")["tags"]).alias("_tags"))
    return (
        per_form.select(*group, F.explode(non_null_tags(F.col("_tags"))).alias("tag"))
        .groupBy(*group, "tag")
        .agg(F.count(F.lit(1)).alias("n_forms"))
    )


def tags_by_pos(inventory: DataFrame, tag: str = "form_tag") -> DataFrame:
    """One row per language: ``pos_tags`` maps each part of speech to its sorted tags.

    NULL parts of speech are left out of the map.
    """
    per_pos = inventory.groupBy("lang", "pos").agg(F.array_sort(F.collect_set(tag)).alias("tags"))
    return per_pos.groupBy("lang").agg(
        F.map_from_entries(F.filter(
            F.collect_list(F.struct("pos", "tags")), lambda e: e["pos"].isNotNull()
        )).alias("pos_tags")
    )


def pos_by_tag(inventory: DataFrame, tag: str = "form_tag") -> DataFrame:
    """One row per tag: ``pos_by_lang`` maps each language to the sorted parts of speech using it."""
    per_lang = inventory.groupBy(tag, "lang").agg(sorted_distinct(F.collect_list("pos")).alias("poss"))
    return per_lang.groupBy(tag).agg(
        F.map_from_entries(F.filter(
            F.collect_list(F.struct("lang", "poss")), lambda e: e["lang"].isNotNull()
        )).alias("pos_by_lang")
    )


def unknown_tag_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose tag appears in no category of the taxonomy pairs."""
    known = pairs.where(F.col("tag").isNotNull()).select("tag").distinct()
    return counts.join(known, "tag", "left_anti")


def category_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach every category listing each counted tag (a tag in two categories counts under both)."""
    cats = pairs.where(F.col("tag").isNotNull()).select("category", "tag").distinct()
    return counts.join(cats, "tag")


def top_n_per_group(counts: DataFrame, group: str, n: int, value: str, tie: str) -> DataFrame:
    """The ``n`` rows with the largest ``value`` per ``group``, ranked 1..n, ties by ``tie``."""
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def tags_by_pos_pivot(inventory: DataFrame, pos_values: Sequence[str], tag: str = "form_tag") -> DataFrame:
    """One row per language and one column per listed part of speech, holding its sorted tags.

    The pivot values are given, so the schema is fixed and no discovery job runs.
    """
    return inventory.groupBy("lang").pivot("pos", list(pos_values)).agg(F.array_sort(F.collect_set(tag)))
