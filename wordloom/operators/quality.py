"""Data-quality reports: key violations, duplicate content, homographs and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.arrays import array_len, repeated_values

DB_FORM_KEY = ("entry_id", "word", "pos", "form")


def _bad_key(form: Column, repeated: Column) -> Column:
    """Why the key of a form is rejected, or NULL."""
    null_part = form.isNull()
    for c in DB_FORM_KEY[:-1]:
        null_part = null_part | F.col(c).isNull()
    return F.when(null_part, "null_key").when(F.array_contains(repeated, form), "duplicate_key")


def checked_word_forms(entries: DataFrame) -> DataFrame:
    """Every form as a row of the relational table ``word_forms``, with the ``reason`` to reject it, or NULL.

    A key (``entry_id, word, pos, form``) must have all parts and belong to no other form. Ids of entries are
    unique, so keys can only repeat inside an entry's own row, and nothing is shuffled to find them.
    """
    fields = ("form", "head_nr", "ipa", "roman", "source", "tags")
    names = F.col("forms")["form"]
    rows = entries.where(F.size("forms") > 0).select(
        *DB_FORM_KEY[:-1], repeated_values(names).alias("repeated"),
        F.explode(F.arrays_zip(*[F.col("forms")[f].alias(f) for f in fields])).alias("f"),
    )
    return rows.select(
        *DB_FORM_KEY[:-1], "f.form", F.col("f.head_nr").cast("string").alias("head_nr"), "f.ipa", "f.roman", "f.source", "f.tags",
        _bad_key(F.col("f.form"), F.col("repeated")).alias("reason"),
    )


def rejected_keys(entries: DataFrame) -> DataFrame:
    """One row per key that :func:`checked_word_forms` rejects, with ``reason`` and ``n_rows``.

    An entry without forms counts as one form that is NULL. Keys are counted inside the entry's own row.
    """
    names = F.when(F.size("forms") > 0, F.col("forms")["form"]).otherwise(F.array(F.lit(None).cast("string")))
    keyed = entries.select(*DB_FORM_KEY[:-1], names.alias("names")).select("*", repeated_values(F.col("names")).alias("repeated"))
    keys = keyed.select("*", F.explode(F.array_distinct("names")).alias("form"))
    n_rows = F.size(F.filter("names", lambda x: x.eqNullSafe(F.col("form")))).cast("long")
    return keys.select(*DB_FORM_KEY, _bad_key(F.col("form"), F.col("repeated")).alias("reason"), n_rows.alias("n_rows")).where("reason is not null")


def key_violations(forms: DataFrame, key=DB_FORM_KEY) -> DataFrame:
    """One row per offending key: ``null_key`` if a part is NULL, else ``duplicate_key``."""
    counts = forms.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    reason = F.when(any_null, "null_key").when(F.col("n_rows") > 1, "duplicate_key")
    return counts.select(*key, reason.alias("reason"), "n_rows").where(F.col("reason").isNotNull())


def duplicate_groups(entries: DataFrame, id_col: str = "entry_id") -> DataFrame:
    """Groups of entries equal in every column but the id: ``keep_id, dup_ids, n_entries``.

    Rows are compared by the SHA-256 of their content as JSON, so only ids and
    digests are shuffled, never the nested columns.
    """
    content = F.to_json(F.struct(*[c for c in entries.columns if c != id_col]), {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    })
    groups = entries.select(id_col, F.sha2(content, 256).alias("_digest")).groupBy("_digest").agg(
        F.count(F.lit(1)).alias("n_entries"), F.array_sort(F.collect_list(id_col)).alias("_ids")
    ).where(F.col("n_entries") > 1)
    return groups.select(
        F.element_at("_ids", 1).alias("keep_id"),
        F.slice("_ids", 2, F.size("_ids") - 1).alias("dup_ids"),
        "n_entries",
    )


def homograph_groups(entries: DataFrame) -> DataFrame:
    """Spellings shared by several entries of one language, with their sorted parts of speech."""
    return (
        entries.where(F.col("word").isNotNull())
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.array_sort(F.collect_set("pos")).alias("pos_list"))
        .where(F.col("n_entries") > 1)
    )


def cross_language_homographs(entries: DataFrame) -> DataFrame:
    """Spellings that are headwords in two or more languages."""
    per_word = (
        entries.where(F.col("word").isNotNull() & F.col("lang").isNotNull())
        .select("word", "lang").distinct()
        .groupBy("word").agg(F.array_sort(F.collect_list("lang")).alias("langs"))
    )
    return per_word.select("word", F.size("langs").cast("bigint").alias("n_langs"), "langs").where(
        F.col("n_langs") >= 2
    )


def language_profile(entries: DataFrame) -> DataFrame:
    """Per language: entries, distinct words, forms, senses and inflection-only entries."""
    form_of = F.exists(F.col("senses")["tags"], lambda tags: F.coalesce(F.array_contains(tags, "form-of"), F.lit(False)))
    return entries.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("word").alias("n_distinct_words"),
        F.sum(array_len(F.col("forms")["head_nr"]).cast("bigint")).alias("n_forms"),
        F.sum(array_len(F.col("senses")["tags"]).cast("bigint")).alias("n_senses"),
        F.sum(F.coalesce(form_of, F.lit(False)).cast("bigint")).alias("n_form_of_entries"),
    )


def ipa_coverage(entries: DataFrame) -> DataFrame:
    """Per language: forms, forms with a non-empty pronunciation, and their share."""
    n_ipa = F.size(F.filter(F.col("forms")["ipa"], lambda i: i.isNotNull() & (i != "")))
    per = entries.groupBy("lang").agg(
        F.sum(array_len(F.col("forms")["ipa"]).cast("bigint")).alias("n_forms"),
        F.sum(F.coalesce(n_ipa, F.lit(0)).cast("bigint")).alias("n_ipa"),
    )
    return per.withColumn(
        "share", F.when(F.col("n_forms") > 0, F.col("n_ipa") / F.col("n_forms")).cast("double")
    )


def relation_count(entries: DataFrame, columns=("synonyms", "antonyms", "derived", "related")) -> DataFrame:
    """Per entry, the number of relation items over the relation columns (NULL counts 0)."""
    total = F.lit(0)
    for c in columns:
        total = total + array_len(F.col(c)["word"])
    return entries.select("entry_id", total.cast("int").alias("n_relations"))

