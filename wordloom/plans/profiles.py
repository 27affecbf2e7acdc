"""Jobs that classify forms by the categories relevant to their language and part of speech."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.forms import word_forms
from wordloom.operators.taxonomy import combo_key, profile_features, relevant_profiles, with_profiles
from wordloom.sources.tables import read_entries, read_tag_categories, read_tag_sets


def _profiled_entries(spark: SparkSession, root: str, columns=("entry_id", "word", "lang", "pos", "forms")):
    profiles = relevant_profiles(read_tag_sets(spark, root), read_tag_categories(spark, root))
    return with_profiles(read_entries(spark, root).select(*columns), profiles)


def pos_features(spark: SparkSession, root: str) -> DataFrame:
    """Each word form's tags classified only into the categories that matter for its
    language and part of speech (an empty map when none does)."""
    entries = _profiled_entries(spark, root)
    forms = word_forms(entries, fields=("form", "tags"), keep=("entry_id", "lang", "pos", "categories"))
    return forms.select(
        "entry_id", "form_idx", "lang", "pos", "form",
        profile_features(F.col("tags"), F.col("categories")).alias("features"),
    )


def combined_tags(spark: SparkSession, root: str, sep: str = "_") -> DataFrame:
    """Each word form's canonical key of relevant tags in profile order, such as ``plural_genitive``."""
    entries = _profiled_entries(spark, root)
    forms = word_forms(entries, fields=("form", "tags"),
                       keep=("entry_id", "lang", "pos", "categories", "tag_order"))
    return forms.select(
        "entry_id", "form_idx", "lang", "pos", "form",
        combo_key(F.col("tags"), F.col("tag_order"), F.col("categories"), sep).alias("combo"),
    )


def paradigm_table(spark: SparkSession, root: str, sep: str = "_") -> DataFrame:
    """One inflection-table row per entry: ``slots`` maps each tag combination to its forms.

    Computed inside each entry row (an entry's forms all live in its row), so
    building the table needs no grouping shuffle.
    """
    entries = _profiled_entries(spark, root)
    order, cats = F.col("tag_order"), F.col("categories")
    pairs = F.filter(
        F.transform("forms", lambda f: F.struct(
            combo_key(f["tags"], order, cats, sep).alias("combo"), f["form"].alias("form")
        )),
        lambda p: p["form"].isNotNull() & p["combo"].isNotNull() & (p["combo"] != ""),
    )
    keys = F.array_sort(F.array_distinct(F.transform("_pairs", lambda p: p["combo"])))
    slots = F.map_from_arrays(keys, F.transform(keys, lambda k: F.array_sort(F.array_distinct(
        F.transform(F.filter("_pairs", lambda p: p["combo"] == k), lambda p: p["form"])
    ))))
    return (
        entries.withColumn("_pairs", pairs)
        .where(F.size("_pairs") > 0)
        .select("entry_id", "word", "lang", "pos", slots.alias("slots"))
    )


# DuckDB SQL: relevant categories per language and part of speech, with their
# relevant tags (the category list cut to the union of tags_to_capture, NULL
# meaning the whole category) and their smallest position.
PROFILE_CTE = """
WITH wf AS (
  SELECT e.entry_id, e.word, e.lang, e.pos,
         CASE WHEN len(e.forms) > 0 THEN i - 1 END::INTEGER AS form_idx,
         CASE WHEN len(e.forms) > 0 THEN e.forms[i] END AS f
  FROM lex_entries e,
       LATERAL (SELECT unnest(range(1, greatest(coalesce(len(e.forms), 0), 1) + 1)) AS i) r
),
ts AS (
  SELECT s.language, s.part_of_speech, s.tag_category AS category, min(s.position) AS position,
         bool_or(s.tags_to_capture IS NULL) AS whole, flatten(list(coalesce(s.tags_to_capture, []))) AS cap,
         any_value(c.tags) AS ctags
  FROM tag_sets s JOIN tag_categories c ON c.category = s.tag_category
  GROUP BY 1, 2, 3
),
rel AS (
  SELECT language, part_of_speech, category, position,
         list_filter(coalesce(ctags, []), lambda t: whole OR list_contains(cap, t)) AS rtags
  FROM ts
)
"""

POS_FEATURES_SQL = PROFILE_CTE + """
, x AS (
  SELECT wf.entry_id, wf.form_idx, wf.lang, wf.pos, wf.f.form AS form, r.category,
         CASE WHEN wf.f.tags IS NULL THEN NULL
              ELSE list_filter(wf.f.tags, lambda t, i: list_contains(r.rtags, t)
                               AND list_position(wf.f.tags, t) = i) END AS hits
  FROM wf LEFT JOIN rel r ON r.language = wf.lang AND r.part_of_speech = wf.pos
)
SELECT entry_id, form_idx, any_value(lang) AS lang, any_value(pos) AS pos, any_value(form) AS form,
       map_from_entries(coalesce(list({'k': category, 'v': hits}) FILTER (WHERE category IS NOT NULL), []))
       AS features
FROM x GROUP BY entry_id, form_idx
"""

COMBO_CTE = PROFILE_CTE + """
, y AS (
  SELECT wf.entry_id, wf.form_idx, wf.word, wf.lang, wf.pos, wf.f.form AS form, wf.f.tags AS tags,
         (SELECT count(*) FROM rel r WHERE r.language = wf.lang AND r.part_of_speech = wf.pos) AS n_rel
  FROM wf
),
t AS (
  SELECT y.entry_id, y.form_idx, y.tags[i] AS tag, i,
         (SELECT min(r.position) FROM rel r
          WHERE r.language = y.lang AND r.part_of_speech = y.pos AND list_contains(r.rtags, y.tags[i])) AS k
  FROM y, LATERAL (SELECT unnest(range(1, coalesce(len(y.tags), 0) + 1)) AS i) q
  WHERE y.tags[i] IS NOT NULL AND list_position(y.tags, y.tags[i]) = i
),
agg AS (
  SELECT entry_id, form_idx, string_agg(tag, '_' ORDER BY k, i) FILTER (WHERE k IS NOT NULL) AS combo
  FROM t GROUP BY 1, 2
),
c AS (
  SELECT y.entry_id, y.form_idx, y.lang, y.pos, y.form,
         CASE WHEN y.tags IS NULL OR y.n_rel = 0 THEN NULL ELSE coalesce(agg.combo, '') END AS combo
  FROM y LEFT JOIN agg ON agg.entry_id = y.entry_id AND agg.form_idx = y.form_idx
)
"""

COMBINED_TAGS_SQL = COMBO_CTE + "SELECT entry_id, form_idx, lang, pos, form, combo FROM c"

PARADIGM_TABLE_SQL = COMBO_CTE + """
, s AS (
  SELECT entry_id, combo, list_sort(list_distinct(list(form))) AS forms
  FROM c WHERE form IS NOT NULL AND combo IS NOT NULL AND combo <> ''
  GROUP BY 1, 2
)
SELECT e.entry_id, e.word, e.lang, e.pos, map_from_entries(list({'k': s.combo, 'v': s.forms})) AS slots
FROM s JOIN lex_entries e ON e.entry_id = s.entry_id
GROUP BY e.entry_id, e.word, e.lang, e.pos
"""
