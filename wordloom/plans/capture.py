"""Jobs that apply user capture rules: picked forms and flashcards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.capture import Rule, load_rules, matching_rules, rule_slots
from wordloom.operators.forms import word_forms
from wordloom.operators.senses import definition_text, has_definition
from wordloom.session import fresh_dir
from wordloom.sources.exports import write_csv
from wordloom.sources.tables import read_capture_rules, read_entries


def capture_forms(spark: SparkSession, root: str) -> DataFrame:
    """One row per (rule, word form) where the form carries all of the rule's required tags
    and the entry is in the rule's language and part-of-speech scope."""
    rules = load_rules(read_capture_rules(spark, root))
    forms = word_forms(read_entries(spark, root), fields=("form", "tags"), keep=("entry_id", "lang", "pos"))
    hits = forms.select(
        "entry_id", "form_idx", "lang", "pos", "form",
        F.explode(matching_rules(rules, F.col("lang"), F.col("pos"), F.col("form"), F.col("tags"))).alias("r"),
    )
    return hits.select(
        F.col("r.rule_id").alias("rule_id"), F.col("r.rule_name").alias("rule_name"),
        "entry_id", "form_idx", "lang", "pos", "form",
    )


CAPTURE_FORMS_SQL = """
WITH f AS (
  SELECT e.entry_id, (i - 1)::INTEGER AS form_idx, e.lang, e.pos, e.forms[i].form AS form, e.forms[i].tags AS tags
  FROM lex_entries e, LATERAL (SELECT unnest(range(1, coalesce(len(e.forms), 0) + 1)) AS i) r)
SELECT c.rule_id, c.rule_name, f.entry_id, f.form_idx, f.lang, f.pos, f.form
FROM f JOIN capture_rules c
  ON (c.language IS NULL OR c.language = f.lang)
 AND (c.part_of_speech IS NULL OR c.part_of_speech = f.pos)
 AND f.form IS NOT NULL
 AND (len(c.required_tags) = 0
      OR (f.tags IS NOT NULL AND len(list_filter(c.required_tags, lambda t: NOT list_contains(f.tags, t))) = 0))
"""


def flashcards(entries: DataFrame, rules: list[Rule]) -> DataFrame:
    """``entry_id, lang, pos, front, back, slots`` of every entry with a definition, each made inside its row."""
    senses = F.arrays_zip(F.col("senses")["glosses"].alias("glosses"), F.col("senses")["tags"].alias("tags"))
    forms = F.arrays_zip(F.col("forms")["form"].alias("form"), F.col("forms")["tags"].alias("tags"))
    return entries.where(has_definition(senses)).select(
        "entry_id", "lang", "pos", F.col("word").alias("front"), definition_text(senses).alias("back"),
        rule_slots(rules, F.col("lang"), F.col("pos"), forms).alias("slots"),
    ).where(F.col("back") != "")


def write_cards(cards: DataFrame, target: str) -> DataFrame:
    """Write ``cards`` as a table and as one CSV file with one header per language, slots as JSON text.

    One file per language needs one writer per language. Returns the table.
    """
    cards.write.mode("overwrite").parquet(f"{target}/parquet")
    saved = cards.sparkSession.read.schema(cards.schema).parquet(f"{target}/parquet")
    by_language = saved.withColumn("slots", F.to_json("slots")).repartition("lang").sortWithinPartitions("lang", "entry_id")
    write_csv(by_language, f"{target}/csv", partition_by="lang")
    return saved


def publish_flashcards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flashcards: word on the front, definition on the back, and the forms the capture rules pick.

    Also written as one CSV file per language, for import into a flashcard app.
    """
    rules = load_rules(read_capture_rules(spark, root))
    return write_cards(flashcards(read_entries(spark, root), rules), out or fresh_dir(spark, "flashcards"))


PUBLISH_FLASHCARDS_SQL = """
WITH k AS (
  SELECT entry_id, word, lang, pos, senses,
         list_filter(senses, lambda s: NOT coalesce(list_contains(s.tags, 'form-of'), false)) AS kept
  FROM lex_entries),
d AS (
  SELECT entry_id, word, lang, pos,
         coalesce(array_to_string(list_filter(list_transform(kept, lambda s: array_to_string(s.glosses, '###')),
                                              lambda x: x IS NOT NULL), chr(10) || chr(10)), '') AS back
  FROM k WHERE coalesce(len(senses), 0) = 0 OR len(kept) > 0),
f AS (
  SELECT e.entry_id, e.lang, e.pos, e.forms[i].form AS form, e.forms[i].tags AS tags
  FROM lex_entries e, LATERAL (SELECT unnest(range(1, coalesce(len(e.forms), 0) + 1)) AS i) r),
m AS (
  SELECT f.entry_id, c.rule_name, list_sort(list_distinct(list(f.form))) AS forms
  FROM f JOIN capture_rules c
    ON (c.language IS NULL OR c.language = f.lang)
   AND (c.part_of_speech IS NULL OR c.part_of_speech = f.pos)
   AND f.form IS NOT NULL
   AND (len(c.required_tags) = 0
        OR (f.tags IS NOT NULL AND len(list_filter(c.required_tags, lambda t: NOT list_contains(f.tags, t))) = 0))
  GROUP BY 1, 2),
s AS (SELECT entry_id, map_from_entries(list({'k': rule_name, 'v': forms})) AS slots FROM m GROUP BY 1)
SELECT d.entry_id, d.lang, d.pos, d.word AS front, d.back, coalesce(s.slots, MAP {}) AS slots
FROM d LEFT JOIN s ON s.entry_id = d.entry_id
WHERE d.back <> ''
"""
