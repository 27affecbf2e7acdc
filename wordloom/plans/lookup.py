"""Finding entries from what a reader meets: a spelling in a text, or a meaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.arrays import has_tag
from wordloom.operators.senses import FORM_OF
from wordloom.sources.tables import read_entries

# Tags of forms that name an inflection template instead of a spelling.
TEMPLATE_TAGS = ("table-tags", "inflection-template")


def spelling_index(spark: SparkSession, root: str) -> DataFrame:
    """Every entry that a spelling can stand for: ``lang, spelling, entry_id, ways``.

    ``ways`` says how the spelling leads to the entry: as its ``headword``, as one of
    its inflected forms (``form``), or as the word of a ``form-of`` entry of the
    same language that points to it.
    """
    entries = read_entries(spark, root)
    forms = F.arrays_zip(F.col("forms")["form"].alias("form"), F.col("forms")["tags"].alias("tags"))
    spelt = F.filter(forms, lambda f: ~(has_tag(f["tags"], TEMPLATE_TAGS[0]) | has_tag(f["tags"], TEMPLATE_TAGS[1])))
    own = F.array_union(
        F.array(F.struct(F.col("word").alias("spelling"), F.lit("headword").alias("way"))),
        F.coalesce(F.transform(spelt, lambda f: F.struct(f["form"].alias("spelling"), F.lit("form").alias("way"))),
                   F.array()),
    )
    direct = entries.select("lang", "entry_id", F.inline(own))
    senses = F.arrays_zip(F.col("senses")["tags"].alias("tags"), F.col("senses")["form_of"].alias("lemmas"))
    lemmas = F.flatten(F.transform(
        F.filter(senses, lambda s: has_tag(s["tags"], FORM_OF)), lambda s: F.coalesce(s["lemmas"]["word"], F.array())
    ))
    pointers = entries.select("lang", F.col("word").alias("spelling"), F.explode(F.array_distinct(lemmas)).alias("word"))
    pointed = entries.select("lang", "word", "entry_id").join(pointers, ["lang", "word"]).select(
        "lang", "entry_id", "spelling", F.lit("form-of").alias("way")
    )
    return direct.unionByName(pointed).where("spelling is not null").groupBy("lang", "spelling", "entry_id").agg(
        F.array_sort(F.collect_set("way")).alias("ways")
    )


def reverse_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The words of each language that a gloss defines: ``gloss, lang, words, n_entries``.

    Senses that only point to another form are left out, and white space around a
    gloss doesn't count.
    """
    senses = F.arrays_zip(F.col("senses")["tags"].alias("tags"), F.col("senses")["glosses"].alias("glosses"))
    glosses = F.flatten(F.transform(
        F.filter(senses, lambda s: ~has_tag(s["tags"], FORM_OF)), lambda s: F.coalesce(s["glosses"], F.array())
    ))
    trimmed = F.array_distinct(F.transform(glosses, lambda g: F.btrim(g, F.lit(" \t\r\n"))))
    rows = read_entries(spark, root).where("word is not null").select("lang", "word", F.explode(trimmed).alias("gloss"))
    return rows.where("gloss != ''").groupBy("gloss", "lang").agg(
        F.array_sort(F.collect_set("word")).alias("words"), F.count(F.lit(1)).alias("n_entries")
    )


SPELLING_INDEX_SQL = """
WITH forms AS (SELECT lang, entry_id, unnest(forms) AS f FROM lex_entries),
senses AS (SELECT lang, word, unnest(senses) AS s FROM lex_entries WHERE word IS NOT NULL),
pointers AS (SELECT lang, word, unnest(s.form_of) AS lemma FROM senses WHERE list_contains(s.tags, 'form-of')),
ways AS (
  SELECT lang, word AS spelling, entry_id, 'headword' AS way FROM lex_entries
  UNION
  SELECT lang, f.form, entry_id, 'form' FROM forms
  WHERE NOT coalesce(list_has_any(f.tags, ['table-tags', 'inflection-template']), false)
  UNION
  SELECT e.lang, p.word, e.entry_id, 'form-of'
  FROM lex_entries e JOIN pointers p ON e.lang = p.lang AND e.word = p.lemma.word)
SELECT lang, spelling, entry_id, list_sort(list(way)) AS ways
FROM ways WHERE spelling IS NOT NULL GROUP BY lang, spelling, entry_id
"""

REVERSE_DICTIONARY_SQL = """
WITH senses AS (SELECT entry_id, lang, word, unnest(senses) AS s FROM lex_entries WHERE word IS NOT NULL),
glosses AS (
  SELECT entry_id, lang, word, unnest(s.glosses) AS g FROM senses
  WHERE NOT coalesce(list_contains(s.tags, 'form-of'), false))
SELECT trim(g, e' \\t\\r\\n') AS gloss, lang, list_sort(list(DISTINCT word)) AS words,
       count(DISTINCT entry_id) AS n_entries
FROM glosses WHERE trim(g, e' \\t\\r\\n') != '' GROUP BY ALL
"""
