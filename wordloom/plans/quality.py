"""Quality, profiling and publishing jobs over the stored entries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.arrays import array_len
from wordloom.functions.text import normalized
from wordloom.operators import quality as ops
from wordloom.operators.columns import basic_info
from wordloom.session import fresh_dir
from wordloom.sources.exports import write_jdbc
from wordloom.sources.tables import read_entries

JDBC_URL_CONF = "spark.wordloom.jdbc.url"


def _jdbc_target(spark: SparkSession, url: str | None):
    return url or spark.conf.get(JDBC_URL_CONF, None)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Word-form keys the ``word_forms`` table would reject: NULL parts and repeats."""
    return ops.rejected_keys(read_entries(spark, root))


CONSTRAINT_VIOLATIONS_SQL = """
WITH f AS (
  SELECT e.entry_id, e.word, e.pos, CASE WHEN len(e.forms) > 0 THEN e.forms[i].form END AS form
  FROM lex_entries e,
       LATERAL (SELECT unnest(range(1, greatest(coalesce(len(e.forms), 0), 1) + 1)) AS i) r),
g AS (SELECT entry_id, word, pos, form, count(*) AS n_rows FROM f GROUP BY ALL)
SELECT entry_id, word, pos, form,
       CASE WHEN entry_id IS NULL OR word IS NULL OR pos IS NULL OR form IS NULL THEN 'null_key'
            ELSE 'duplicate_key' END AS reason, n_rows
FROM g WHERE entry_id IS NULL OR word IS NULL OR pos IS NULL OR form IS NULL OR n_rows > 1
"""

# Audit time written when the caller gives none; pass the time the load stands for.
DEFAULT_AS_OF = datetime.datetime(2027, 1, 1)


def load_word_forms_db(spark: SparkSession, root: str, as_of: datetime.datetime = DEFAULT_AS_OF,
                       url: str | None = None, properties: dict | None = None,
                       out: str | None = None) -> DataFrame:
    """Load every word form with a valid key into the relational table ``word_forms``.

    Forms whose key (entry_id, word, pos, form) has a NULL part or is shared
    by another form are rejected and written apart with their reason. The
    accepted rows are appended through JDBC in batches when a URL is given
    (argument or ``spark.wordloom.jdbc.url``). Returns the accepted rows.
    """
    target = out or fresh_dir(spark, "word_forms_db")
    checked = ops.checked_word_forms(read_entries(spark, root))
    checked.write.mode("overwrite").partitionBy("reason").parquet(f"{target}/checked")
    stamp = F.lit(as_of).cast("timestamp_ntz")
    accepted = spark.read.schema(checked.schema).parquet(f"{target}/checked").where("reason is null").drop("reason").withColumns(
        {"date_added": stamp, "date_edited": stamp}
    )
    jdbc = _jdbc_target(spark, url)
    if jdbc:
        write_jdbc(accepted, jdbc, "word_forms", properties or {}, mode="append")
    return accepted


LOAD_WORD_FORMS_DB_SQL = """
WITH f AS (
  SELECT e.entry_id, e.word, e.pos, e.forms[i] AS fm
  FROM lex_entries e, LATERAL (SELECT unnest(range(1, coalesce(len(e.forms), 0) + 1)) AS i) r),
k AS (
  SELECT entry_id, word, pos, fm.form AS form, fm,
         count(*) OVER (PARTITION BY entry_id, word, pos, fm.form) AS n
  FROM f)
SELECT entry_id, word, pos, form, fm.head_nr::VARCHAR AS head_nr, fm.ipa AS ipa, fm.roman AS roman,
       fm.source AS source, fm.tags AS tags,
       TIMESTAMP '2027-01-01 00:00:00' AS date_added, TIMESTAMP '2027-01-01 00:00:00' AS date_edited
FROM k
WHERE entry_id IS NOT NULL AND word IS NOT NULL AND pos IS NOT NULL AND form IS NOT NULL AND n = 1
"""


def publish_basic_info(spark: SparkSession, root: str, url: str | None = None,
                       properties: dict | None = None) -> DataFrame:
    """The non-nested facts of every entry, shaped for table ``word_entries``.

    Written through JDBC, replacing the table, when a URL is given (argument
    or ``spark.wordloom.jdbc.url``).
    """
    info = basic_info(read_entries(spark, root)).withColumn(
        "etymology_number", F.col("etymology_number").cast("string")
    )
    jdbc = _jdbc_target(spark, url)
    if jdbc:
        write_jdbc(info, jdbc, "word_entries", properties or {}, mode="overwrite")
    return info


PUBLISH_BASIC_INFO_SQL = """
SELECT entry_id, word, lang, lang_code, pos, original_title, source,
       etymology_number::VARCHAR AS etymology_number, etymology_text, date_added, date_edited
FROM lex_entries
"""


def duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Stored entries repeating another entry's whole content under a different id."""
    return ops.duplicate_groups(read_entries(spark, root))


DUPLICATE_ENTRIES_SQL = """
WITH g AS (
  SELECT list_sort(list(entry_id)) AS ids, count(*) AS n
  FROM lex_entries
  GROUP BY word, lang, lang_code, pos, original_title, source, etymology_number, etymology_text,
           forms, senses, synonyms, antonyms, derived, related, categories, date_added, date_edited)
SELECT ids[1] AS keep_id, ids[2:] AS dup_ids, n AS n_entries FROM g WHERE n > 1
"""


def homograph_groups(spark: SparkSession, root: str) -> DataFrame:
    """Spellings shared by several entries of one language, with their parts of speech."""
    return ops.homograph_groups(read_entries(spark, root))


HOMOGRAPH_GROUPS_SQL = """
SELECT lang, word, count(*) AS n_entries,
       coalesce(list_sort(list_distinct(list(pos) FILTER (WHERE pos IS NOT NULL))), []) AS pos_list
FROM lex_entries WHERE word IS NOT NULL GROUP BY lang, word HAVING count(*) > 1
"""


def cross_language_homographs(spark: SparkSession, root: str) -> DataFrame:
    """Spellings that are headwords in two or more languages."""
    return ops.cross_language_homographs(read_entries(spark, root))


CROSS_LANGUAGE_HOMOGRAPHS_SQL = """
SELECT word, count(DISTINCT lang) AS n_langs, list_sort(list(DISTINCT lang)) AS langs
FROM lex_entries WHERE word IS NOT NULL AND lang IS NOT NULL
GROUP BY word HAVING count(DISTINCT lang) >= 2
"""


def language_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each language's size: entries, distinct words, forms, senses and inflection-only entries."""
    return ops.language_profile(read_entries(spark, root))


LANGUAGE_PROFILE_SUMMARY_SQL = """
SELECT lang, count(*) AS n_entries, count(DISTINCT word) AS n_distinct_words,
       sum(coalesce(len(forms), 0)) AS n_forms, sum(coalesce(len(senses), 0)) AS n_senses,
       sum(CASE WHEN len(list_filter(senses, lambda s: coalesce(list_contains(s.tags, 'form-of'), false))) > 0
           THEN 1 ELSE 0 END) AS n_form_of_entries
FROM lex_entries GROUP BY lang
"""


def ipa_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per language, how many word forms carry a pronunciation."""
    return ops.ipa_coverage(read_entries(spark, root))


IPA_COVERAGE_SQL = """
WITH x AS (
  SELECT lang, coalesce(len(forms), 0) AS n,
         coalesce(len(list_filter(forms, lambda f: f.ipa IS NOT NULL AND f.ipa <> '')), 0) AS k
  FROM lex_entries)
SELECT lang, sum(n) AS n_forms, sum(k) AS n_ipa,
       CASE WHEN sum(n) > 0 THEN sum(k) / sum(n) END AS share
FROM x GROUP BY lang
"""


def approx_distinct_forms(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct form spellings per language (HyperLogLog++, relative error ``rsd``).

    Sketches merge map-side, so a language holding a third of the rows still
    shuffles one small sketch per task.
    """
    entries = read_entries(spark, root)
    forms = entries.select("lang", F.explode(F.col("forms")["form"]).alias("form")).where(
        F.col("form").isNotNull()
    )
    return forms.groupBy("lang").agg(F.approx_count_distinct("form", rsd).alias("distinct_forms"))


def form_count_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of forms per entry, per language and part of speech.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    ``1 / accuracy``), merged map-side.
    """
    entries = read_entries(spark, root)
    c = array_len("forms")
    agg = entries.groupBy("lang", "pos").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.percentile_approx(c, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("lang", "pos", "n_entries",
                      F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def relation_count_per_entry(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's relation items across synonyms, antonyms, derived and related."""
    return ops.relation_count(read_entries(spark, root))


RELATION_COUNT_PER_ENTRY_SQL = """
SELECT entry_id, (coalesce(len(synonyms), 0) + coalesce(len(antonyms), 0) + coalesce(len(derived), 0)
                  + coalesce(len(related), 0))::INTEGER AS n_relations
FROM lex_entries
"""


def normalize_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Headword, language and part of speech in Unicode NFC, outer white space removed."""
    entries = read_entries(spark, root)
    return entries.select(
        "entry_id", normalized("word").alias("word"), normalized("lang").alias("lang"),
        normalized("pos").alias("pos"),
    )


# White space as Python's str.strip sees it: ASCII controls 9-13 and 28-31, NEL
# and the Unicode separators.
_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"

NORMALIZE_TEXT_COLUMNS_SQL = f"""
SELECT entry_id,
       regexp_replace(nfc_normalize(word), '^{_WS}+|{_WS}+$', '', 'g') AS word,
       regexp_replace(nfc_normalize(lang), '^{_WS}+|{_WS}+$', '', 'g') AS lang,
       regexp_replace(nfc_normalize(pos), '^{_WS}+|{_WS}+$', '', 'g') AS pos
FROM lex_entries
"""
