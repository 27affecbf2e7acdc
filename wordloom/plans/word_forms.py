"""Jobs over word forms: unnesting, filters, classification, previews and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.arrays import bracket_list, cut_text, has_tag, tags_in
from wordloom.operators.forms import form_tag_rows as explode_tags
from wordloom.operators.columns import stringify_arrays
from wordloom.operators.forms import word_forms
from wordloom.operators.taxonomy import category_tags, features_map, load_taxonomy
from wordloom.schemas import WORD_FORM_COLUMNS
from wordloom.session import fresh_dir
from wordloom.sources.exports import write_csv
from wordloom.sources.stages import read_stage, write_stage
from wordloom.sources.tables import read_entries, read_tag_categories

# DuckDB SQL: word forms of lex_entries, one row per forms element, or one
# all-NULL row for an entry whose forms is NULL or empty.
WORD_FORMS_CTE = """
WITH wf AS (
  SELECT e.entry_id, e.word, e.lang, e.pos,
         CASE WHEN len(e.forms) > 0 THEN i - 1 END::INTEGER AS form_idx,
         CASE WHEN len(e.forms) > 0 THEN e.forms[i] END AS f
  FROM lex_entries e,
       LATERAL (SELECT unnest(range(1, greatest(coalesce(len(e.forms), 0), 1) + 1)) AS i) r
)
"""

FORM_OUTPUT = ("entry_id", "form_idx", "word", "lang", "pos", "form", "tags")


def _category_forms(spark: SparkSession, root: str, category: str, out: str, min_tags: int) -> DataFrame:
    values = category_tags(load_taxonomy(read_tag_categories(spark, root)), category) or []
    entries = read_entries(spark, root).where(
        F.exists(F.col("forms")["tags"], lambda t: F.size(tags_in(t, values)) >= min_tags)
    )
    forms = word_forms(entries, fields=("form", "tags"))
    found = forms.withColumn(out, tags_in("tags", values))
    return found.where(F.size(out) >= min_tags).select(*FORM_OUTPUT, out)


def case_forms(spark: SparkSession, root: str) -> DataFrame:
    """Word forms that carry a grammatical case, with their case tags.

    ``case_tags`` holds the form's tags listed under the taxonomy's ``case``
    category, in tag order without repeats. Entries with no such form are
    dropped before unnesting, and only ``forms.form`` and ``forms.tags`` are
    read from storage.
    """
    return _category_forms(spark, root, "case", "case_tags", 1)


CASE_FORMS_SQL = WORD_FORMS_CTE + """
, cases AS (SELECT tags AS ct FROM tag_categories WHERE category = 'case')
SELECT entry_id, form_idx, word, lang, pos, f.form AS form, f.tags AS tags,
       list_filter(f.tags, lambda t, i: list_contains(ct, t)
                   AND list_position(f.tags, t) = i) AS case_tags
FROM wf, cases
WHERE len(list_filter(f.tags, lambda t: list_contains(ct, t))) > 0
"""


def multi_gender_forms(spark: SparkSession, root: str) -> DataFrame:
    """Word forms tagged with at least two distinct grammatical genders."""
    return _category_forms(spark, root, "gender", "gender_tags", 2)


MULTI_GENDER_FORMS_SQL = WORD_FORMS_CTE + """
, g AS (SELECT tags AS gt FROM tag_categories WHERE category = 'gender'),
x AS (
  SELECT entry_id, form_idx, word, lang, pos, f.form AS form, f.tags AS tags,
         list_filter(f.tags, lambda t, i: list_contains(gt, t)
                     AND list_position(f.tags, t) = i) AS gender_tags
  FROM wf, g)
SELECT * FROM x WHERE len(gender_tags) >= 2
"""


def usage_noted_forms(spark: SparkSession, root: str) -> DataFrame:
    """Word forms carrying a usage note (the ``usage_notes`` category), such as archaic."""
    return _category_forms(spark, root, "usage_notes", "usage_tags", 1)


USAGE_NOTED_FORMS_SQL = WORD_FORMS_CTE + """
, u AS (SELECT tags AS ut FROM tag_categories WHERE category = 'usage_notes'),
x AS (
  SELECT entry_id, form_idx, word, lang, pos, f.form AS form, f.tags AS tags,
         list_filter(f.tags, lambda t, i: list_contains(ut, t)
                     AND list_position(f.tags, t) = i) AS usage_tags
  FROM wf, u)
SELECT * FROM x WHERE len(usage_tags) >= 1
"""


def verb_forms(spark: SparkSession, root: str, pos: str = "verb") -> DataFrame:
    """Word forms of verb entries, including the all-NULL row of a verb without forms.

    The part-of-speech filter is applied to entries before unnesting and is
    pushed into the Parquet scan.
    """
    entries = read_entries(spark, root).where(F.col("pos") == pos)
    return word_forms(entries, fields=("form", "tags")).select(*FORM_OUTPUT)


VERB_FORMS_SQL = WORD_FORMS_CTE + """
SELECT entry_id, form_idx, word, lang, pos, f.form AS form, f.tags AS tags
FROM wf WHERE pos = 'verb'
"""

# Parts of speech that are not ordinary lexical entries.
NON_LEXICAL_POS = ("romanization", "character", "name", "symbol")


def lexical_tagged_forms(spark: SparkSession, root: str) -> DataFrame:
    """Tagged word forms of ordinary lexical entries.

    Leaves out entries whose part of speech is a romanization, character, name
    or symbol (or NULL), and forms with NULL or empty tags.
    """
    entries = read_entries(spark, root).where(
        F.col("pos").isNotNull() & ~F.col("pos").isin(*NON_LEXICAL_POS)
    )
    forms = word_forms(entries, fields=("form", "tags"))
    return forms.where(F.size("tags") > 0).select(*FORM_OUTPUT)


LEXICAL_TAGGED_FORMS_SQL = WORD_FORMS_CTE + """
SELECT entry_id, form_idx, word, lang, pos, f.form AS form, f.tags AS tags
FROM wf
WHERE len(f.tags) > 0 AND pos IS NOT NULL
  AND pos NOT IN ('romanization', 'character', 'name', 'symbol')
"""


def colloquial_forms(spark: SparkSession, root: str, tag: str = "colloquial") -> DataFrame:
    """Word forms whose tags hold exactly ``tag`` (default ``colloquial``)."""
    entries = read_entries(spark, root).where(
        F.exists(F.col("forms")["tags"], lambda t: has_tag(t, tag))
    )
    forms = word_forms(entries, fields=("form", "tags"))
    return forms.where(has_tag("tags", tag)).select(*FORM_OUTPUT)


COLLOQUIAL_FORMS_SQL = WORD_FORMS_CTE + """
SELECT entry_id, form_idx, word, lang, pos, f.form AS form, f.tags AS tags
FROM wf WHERE list_contains(f.tags, 'colloquial')
"""


def grammatical_features(spark: SparkSession, root: str) -> DataFrame:
    """Every word form with ``features``: each category of the taxonomy mapped to the
    form's tags in it (``[]`` if none, NULL if the form's tags are NULL)."""
    taxonomy = load_taxonomy(read_tag_categories(spark, root))
    forms = word_forms(read_entries(spark, root), fields=("form", "tags"))
    return forms.select(*FORM_OUTPUT, features_map("tags", taxonomy).alias("features"))


GRAMMATICAL_FEATURES_SQL = WORD_FORMS_CTE + """
, x AS (
  SELECT wf.entry_id, wf.form_idx, wf.word, wf.lang, wf.pos, wf.f.form AS form, wf.f.tags AS tags,
         c.position, c.category,
         CASE WHEN wf.f.tags IS NULL THEN NULL
              ELSE list_filter(wf.f.tags, lambda t, i: list_contains(coalesce(c.tags, []), t)
                               AND list_position(wf.f.tags, t) = i) END AS hits
  FROM wf, tag_categories c)
SELECT entry_id, form_idx, any_value(word) AS word, any_value(lang) AS lang, any_value(pos) AS pos,
       any_value(form) AS form, any_value(tags) AS tags,
       map_from_entries(list({'k': category, 'v': hits} ORDER BY position)) AS features
FROM x GROUP BY entry_id, form_idx
"""


def form_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per word form and tag (``tag_idx``, ``form_tag``); untagged forms give one NULL row."""
    forms = word_forms(read_entries(spark, root), fields=("form", "tags"), keep=("entry_id",))
    return explode_tags(forms).select("entry_id", "form_idx", "form", "tag_idx", "form_tag")


FORM_TAG_ROWS_SQL = WORD_FORMS_CTE + """
SELECT entry_id, form_idx, f.form AS form,
       CASE WHEN len(f.tags) > 0 THEN j - 1 END::INTEGER AS tag_idx,
       CASE WHEN len(f.tags) > 0 THEN f.tags[j] END AS form_tag
FROM wf, LATERAL (SELECT unnest(range(1, greatest(coalesce(len(f.tags), 0), 1) + 1)) AS j) r
"""


def preview_case_forms(spark: SparkSession, root: str, n: int = 500, width: int = 100) -> DataFrame:
    """The first ``n`` case-bearing word forms by (lang, entry_id, form_idx), for reading.

    Arrays become ``[a, b]`` text and text cells longer than ``width`` code
    points are cut to ``width - 3`` plus ``...``. The ordered limit runs as a
    per-partition top-n followed by one small merge, not a global sort.
    """
    top = case_forms(spark, root).orderBy("lang", "entry_id", "form_idx").limit(n)
    text = {
        "word": cut_text("word", width), "lang": cut_text("lang", width),
        "pos": cut_text("pos", width), "form": cut_text("form", width),
        "tags": cut_text(bracket_list("tags"), width),
        "case_tags": cut_text(bracket_list("case_tags"), width),
    }
    return top.withColumns(text).select(*FORM_OUTPUT, "case_tags")


def word_forms_text(entries: DataFrame, sep: str = "_") -> DataFrame:
    """Word forms with array columns as text: tags joined by ``sep``, ruby as compact JSON."""
    return stringify_arrays(word_forms(entries).select(*WORD_FORM_COLUMNS), sep)


def word_forms_as_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export word forms with every array flattened to text, as a CSV folder.

    The folder (default: a new one under the output root) is replaced on each
    run; the returned DataFrame reads the written CSV back.
    """
    target = out or fresh_dir(spark, "word_forms_csv")
    text = word_forms_text(read_entries(spark, root))
    write_csv(text, target)
    from wordloom.sources.exports import read_csv

    return read_csv(spark, target, text.schema)


def build_word_forms(spark: SparkSession, root: str, out: str | None = None, langs=None) -> DataFrame:
    """Unnest every entry's inflection table and write the word-forms stage by language.

    ``langs`` restricts the rebuild to some languages; the stage's other
    languages are left untouched. Returns the stage as written.
    """
    target = out or fresh_dir(spark, "word_forms")
    entries = read_entries(spark, root)
    if langs is not None:
        entries = entries.where(F.col("lang").isin(list(langs)))
    forms = word_forms(entries).select(*WORD_FORM_COLUMNS)
    write_stage(forms, target, langs=langs)
    return read_stage(spark, target, schema=forms.schema, langs=langs, columns=WORD_FORM_COLUMNS)


BUILD_WORD_FORMS_SQL = WORD_FORMS_CTE + """
SELECT entry_id, word, lang, pos, form_idx, f.form AS form, f.tags AS tags,
       f.raw_tags AS raw_tags, f.ipa AS ipa, f.roman AS roman, f.source AS source,
       f.head_nr AS head_nr, f.ruby AS ruby
FROM wf
"""


WORD_FORMS_AS_TEXT_SQL = WORD_FORMS_CTE + """
SELECT entry_id, word, lang, pos, form_idx, f.form AS form,
       coalesce(array_to_string(f.tags, '_'), '') AS tags,
       coalesce(array_to_string(f.raw_tags, '_'), '') AS raw_tags,
       f.ipa AS ipa, f.roman AS roman, f.source AS source, f.head_nr AS head_nr,
       CASE WHEN f.ruby IS NULL THEN NULL ELSE to_json(f.ruby)::VARCHAR END AS ruby
FROM wf
"""

PREVIEW_CASE_FORMS_SQL = """
WITH c AS (""" + CASE_FORMS_SQL.replace("\n", "\n  ") + """),
top AS (SELECT * FROM c ORDER BY lang, entry_id, form_idx LIMIT 500),
txt AS (
  SELECT entry_id, form_idx, word, lang, pos, form,
         CASE WHEN tags IS NULL THEN NULL
              ELSE '[' || array_to_string(list_transform(tags, lambda t: coalesce(t, 'NULL')), ', ') || ']' END AS tags,
         '[' || array_to_string(list_transform(case_tags, lambda t: coalesce(t, 'NULL')), ', ') || ']' AS case_tags
  FROM top)
SELECT entry_id, form_idx,
       CASE WHEN length(word) > 100 THEN left(word, 97) || '...' ELSE word END AS word,
       CASE WHEN length(lang) > 100 THEN left(lang, 97) || '...' ELSE lang END AS lang,
       CASE WHEN length(pos) > 100 THEN left(pos, 97) || '...' ELSE pos END AS pos,
       CASE WHEN length(form) > 100 THEN left(form, 97) || '...' ELSE form END AS form,
       CASE WHEN length(tags) > 100 THEN left(tags, 97) || '...' ELSE tags END AS tags,
       CASE WHEN length(case_tags) > 100 THEN left(case_tags, 97) || '...' ELSE case_tags END AS case_tags
FROM txt
"""
