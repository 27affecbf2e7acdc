"""Senses: unnesting, dropping form-of senses and building definitions.

Definitions are computed inside each entry row with array functions, so the
result needs no self-join and no shuffle: an entry's senses all live in its
own row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.arrays import has_tag, string_array

FORM_OF = "form-of"


def sense_rows(entries: DataFrame, keep=("entry_id",)) -> DataFrame:
    """One row per sense (``sense_idx`` 0-based) with ``glosses_text`` and ``tags``.

    Glosses are joined with ``###`` (NULL elements skipped; NULL glosses give
    NULL, ``[]`` gives ``""``). An entry with NULL or empty senses gives one
    row with ``sense_idx`` NULL.
    """
    zipped = F.arrays_zip(F.col("senses")["glosses"].alias("glosses"), F.col("senses")["tags"].alias("tags"))
    exploded = entries.select(*keep, F.posexplode_outer(zipped).alias("sense_idx", "_s"))
    return exploded.select(
        *keep, "sense_idx",
        F.array_join(F.col("_s.glosses"), "###").alias("glosses_text"),
        F.col("_s.tags").alias("tags"),
    )


def dictionary_senses(senses: DataFrame) -> DataFrame:
    """Drop sense rows tagged ``form-of``; untagged rows and sense-less rows stay."""
    return senses.where(~has_tag("tags", FORM_OF))


def kept_senses(senses: Column, keep_tags: Sequence[str] = ()) -> Column:
    """The senses of one entry that are not tagged ``form-of``, in order.

    A form-of sense that also carries one of ``keep_tags`` (for example
    ``diminutive``) is kept.
    """
    def keep(s):
        dropped = has_tag(s["tags"], FORM_OF)
        if keep_tags:
            dropped = dropped & ~F.coalesce(F.arrays_overlap(s["tags"], string_array(keep_tags)), F.lit(False))
        return ~dropped
    return F.filter(senses, keep)


def definition_text(senses: Column, separator: str = "\n\n", gloss_separator: str = "###",
                    keep_tags: Sequence[str] = ()) -> Column:
    """Kept senses' glosses joined with ``gloss_separator``, senses joined with ``separator``.

    A sense with NULL glosses adds nothing; one with ``[]`` adds ``""``.
    NULL or empty senses give ``""``.
    """
    texts = F.transform(kept_senses(senses, keep_tags), lambda s: F.array_join(s["glosses"], gloss_separator))
    return F.coalesce(F.array_join(texts, separator), F.lit(""))


def has_definition(senses: Column, keep_tags: Sequence[str] = ()) -> Column:
    """False only for entries whose senses are all dropped as ``form-of``."""
    return (F.coalesce(F.size(senses), F.lit(0)) <= 0) | (F.size(kept_senses(senses, keep_tags)) > 0)


def definitions(entries: DataFrame, separator: str = "\n\n", keep_tags: Sequence[str] = ()) -> DataFrame:
    """One row per entry that defines a word: ``entry_id, word, lang, pos, filtered_glosses``.

    Entries whose senses are all ``form-of`` are dropped; entries with NULL or
    empty senses stay with ``""``. Sense order is kept.
    """
    senses = F.arrays_zip(F.col("senses")["glosses"].alias("glosses"), F.col("senses")["tags"].alias("tags"))
    return entries.where(has_definition(senses, keep_tags)).select(
        "entry_id", "word", "lang", "pos",
        definition_text(senses, separator, keep_tags=keep_tags).alias("filtered_glosses"),
    )


def aggregate_glosses(senses: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Per entry, the glosses texts of its sense rows joined with ``separator`` in sense order.

    For sense rows that no longer sit inside their entry (for example after a
    filter on the unnested senses). Groups hold one entry's senses, so they
    stay small; the sort is by ``sense_idx`` inside each group.
    """
    texts = senses.where(F.col("sense_idx").isNotNull()).groupBy("entry_id").agg(
        F.array_sort(F.collect_list(F.struct("sense_idx", "glosses_text"))).alias("_s")
    )
    return texts.select(
        "entry_id",
        F.array_join(F.transform("_s", lambda s: s["glosses_text"]), separator).alias("filtered_glosses"),
    )


def definitions_from_sense_rows(entries: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Definitions built the unnested way: sense rows, form-of dropped, glosses aggregated, joined back.

    Gives the same rows as :func:`definitions`, which stays inside each entry
    row and needs no shuffle; this route is for sense rows produced elsewhere.
    """
    rows = sense_rows(entries)
    kept = dictionary_senses(rows)
    glossed = aggregate_glosses(kept, separator)
    no_senses = rows.where(F.col("sense_idx").isNull()).select("entry_id", F.lit("").alias("filtered_glosses"))
    texts = glossed.unionByName(no_senses)
    return entries.select("entry_id", "word", "lang", "pos").join(texts, "entry_id")
