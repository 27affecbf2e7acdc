"""Sampling jobs: stratum sizes and a reproducible stratified sample for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.arrays import join_text
from wordloom.operators import sampling as ops
from wordloom.operators.forms import word_forms
from wordloom.session import fresh_dir, materialize
from wordloom.sources.exports import write_single_file
from wordloom.sources.tables import read_entries


def stratum_fractions(spark: SparkSession, root: str, expected: int = 30) -> DataFrame:
    """Word-form rows per sampling stratum and the fraction ``min(1, expected / n)``."""
    return ops.stratum_fractions(ops.entry_strata(read_entries(spark, root)), expected)


STRATUM_FRACTIONS_SQL = """
WITH s AS (
  SELECT concat_ws('/', e.lang, e.pos, t) AS stratum
  FROM lex_entries e,
       LATERAL (SELECT unnest(CASE WHEN len(e.forms) > 0 THEN e.forms ELSE [NULL] END) AS f) a,
       LATERAL (SELECT unnest(CASE WHEN len(f.tags) > 0 THEN f.tags ELSE [NULL] END) AS t) b
)
SELECT stratum, count(*) AS n_rows, least(1.0, 30.0 / count(*)) AS fraction FROM s GROUP BY stratum
"""

SAMPLE_COLUMNS = (
    "entry_id", "word", "lang", "pos", "form_idx", "form", "tags", "raw_tags",
    "ipa", "roman", "source", "head_nr", "form_tag", "stratum",
)


def sample_rows(entries: DataFrame, sep: str = "_") -> DataFrame:
    """Word forms without ``ruby``, arrays as text, one row per form and tag, with its stratum."""
    fields = ("form", "tags", "raw_tags", "ipa", "roman", "source", "head_nr")
    forms = word_forms(entries, fields=fields)
    exploded = forms.select(
        "*", F.explode_outer(F.when(F.size("tags") > 0, F.col("tags"))).alias("form_tag")
    )
    return exploded.select(
        "entry_id", "word", "lang", "pos", "form_idx", "form",
        join_text("tags", sep).alias("tags"), join_text("raw_tags", sep).alias("raw_tags"),
        "ipa", "roman", "source", "head_nr", "form_tag",
        ops.stratum_of(F.col("lang"), F.col("pos"), F.col("form_tag")).alias("stratum"),
    )


def sample_word_forms(spark: SparkSession, root: str, expected: int = 30, seed: int = 1,
                      out: str | None = None, exact: bool = False) -> DataFrame:
    """A reproducible stratified sample of word forms for expert review.

    Every ``lang/pos/tag`` stratum contributes about ``expected`` rows
    (strata no larger are kept whole); with ``exact`` every stratum gives
    exactly ``min(expected, size)`` rows. The sample is written once as Parquet,
    sorted by stratum, and exported from that saved stage as one CSV file.
    """
    target = out or fresh_dir(spark, "sample_word_forms")
    entries = read_entries(spark, root)
    # Written first: Spark then knows their size and need not shuffle the rows to join them.
    fractions = materialize(ops.stratum_fractions(ops.entry_strata(entries), expected), "fractions")
    pick = ops.sample_strata_exact if exact else ops.sample_strata
    args = (sample_rows(entries), fractions, expected, seed) if exact else (sample_rows(entries), fractions, seed)
    sample = pick(*args, ["entry_id", "form_idx", "form_tag"] if exact else ["entry_id", "form_idx"])
    # The sample is bounded by the number of strata times ``expected``, not by
    # the data, so one task can sort and write it.
    order = ("stratum", "entry_id", "form_idx", "form_tag")
    ordered = sample.select(*SAMPLE_COLUMNS).repartition(1).sortWithinPartitions(*order)
    ordered.write.mode("overwrite").parquet(f"{target}/parquet")
    saved = spark.read.parquet(f"{target}/parquet")
    write_single_file(saved, f"{target}/sample_word_forms.csv", "csv", order_by=order)
    return saved


SAMPLE_WORD_FORMS_SQL = """
WITH f AS (
  SELECT e.entry_id, e.word, e.lang, e.pos,
         CASE WHEN len(e.forms) > 0 THEN i - 1 END::INTEGER AS form_idx,
         CASE WHEN len(e.forms) > 0 THEN e.forms[i] END AS fm
  FROM lex_entries e,
       LATERAL (SELECT unnest(range(1, greatest(coalesce(len(e.forms), 0), 1) + 1)) AS i) r),
rows AS (
  SELECT entry_id, word, lang, pos, form_idx, fm.form AS form,
         coalesce(array_to_string(fm.tags, '_'), '') AS tags,
         coalesce(array_to_string(fm.raw_tags, '_'), '') AS raw_tags,
         fm.ipa AS ipa, fm.roman AS roman, fm.source AS source, fm.head_nr AS head_nr, t AS form_tag,
         concat_ws('/', lang, pos, t) AS stratum
  FROM f, LATERAL (SELECT unnest(CASE WHEN len(fm.tags) > 0 THEN fm.tags ELSE [NULL] END) AS t) s),
fr AS (SELECT stratum, least(1.0, 30.0 / count(*)) AS fraction FROM rows GROUP BY stratum)
SELECT rows.* FROM rows JOIN fr USING (stratum)
WHERE ('0x' || substr(md5(concat_ws('|', '1', stratum, entry_id::VARCHAR, form_idx::VARCHAR)), 1, 8))::UBIGINT
      < fr.fraction * 4294967296
"""
