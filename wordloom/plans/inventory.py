"""Jobs over tag inventories and the taxonomy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import inventory as inv
from wordloom.operators.combine import natural_outer_merge as merge_tables
from wordloom.operators.combine import outer_join
from wordloom.operators.taxonomy import pairs_of_taxonomies, taxonomies_from_json
from wordloom.operators.taxonomy import taxonomy_pairs as pairs_of
from wordloom.session import fresh_dir
from wordloom.sources.stages import read_stage, write_stage
from wordloom.sources.tables import read_entries, read_tag_categories, read_taxonomy_files

# DuckDB SQL: one row per form and distinct non-NULL tag, with the entry's lang and pos.
FORM_TAGS_CTE = """
WITH ft AS (
  SELECT DISTINCT e.entry_id, i, e.lang, e.pos, t AS tag
  FROM lex_entries e,
       LATERAL (SELECT unnest(range(1, coalesce(len(e.forms), 0) + 1)) AS i) r,
       LATERAL (SELECT unnest(e.forms[i].tags) AS t) s
  WHERE t IS NOT NULL
)
"""


def build_tag_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which inflection tags occur for each language and part of speech.

    Writes the inventory stage partitioned by language, then the union over
    all languages once, as its own table outside the per-language tree (so a
    scan of the stage never counts rows twice). Returns the union table.
    """
    target = out or fresh_dir(spark, "tag_inventory")
    inventory = inv.tag_inventory(read_entries(spark, root))
    write_stage(inventory, f"{target}/by_lang")
    stage = read_stage(spark, f"{target}/by_lang", schema=inventory.schema,
                       columns=("lang", "pos", "form_tag"))
    stage.write.mode("overwrite").parquet(f"{target}/all_languages")
    return spark.read.parquet(f"{target}/all_languages")


BUILD_TAG_INVENTORY_SQL = FORM_TAGS_CTE + """
SELECT DISTINCT lang, pos, tag AS form_tag FROM ft
"""


def tags_by_pos(spark: SparkSession, root: str) -> DataFrame:
    """For each language, the sorted tag set of every part of speech, as a map."""
    return inv.tags_by_pos(inv.tag_inventory(read_entries(spark, root)))


def pos_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """For each form tag, the sorted parts of speech where it occurs, per language."""
    return inv.pos_by_tag(inv.tag_inventory(read_entries(spark, root)))


def tags_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Tags of every tagged nested column by language, part of speech and source column."""
    return inv.tags_by_column(read_entries(spark, root))


TAGS_BY_COLUMN_SQL = "\nUNION\n".join(
    f"""SELECT DISTINCT e.lang, e.pos, '{c}' AS source_column, t AS tag
FROM lex_entries e, LATERAL (SELECT unnest(flatten(list_transform(e.{c}, lambda x: x.tags))) AS t) s
WHERE t IS NOT NULL"""
    for c in inv.TAGGED_COLUMNS
)


def unknown_tags(spark: SparkSession, root: str) -> DataFrame:
    """Form tags no category of the taxonomy covers yet, with how many forms carry them.

    Counting happens first (partial aggregation per task), and only the
    counted ``(lang, pos, tag)`` rows meet the broadcast taxonomy.
    """
    counts = inv.form_tag_counts(read_entries(spark, root))
    pairs = pairs_of(read_tag_categories(spark, root))
    return inv.unknown_tag_counts(counts, pairs).select("lang", "pos", "tag", "n_forms")


UNKNOWN_TAGS_SQL = FORM_TAGS_CTE + """
SELECT lang, pos, tag, count(*) AS n_forms FROM ft
WHERE tag NOT IN (SELECT unnest(tags) FROM tag_categories WHERE tags IS NOT NULL)
GROUP BY lang, pos, tag
"""


def category_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per language and part of speech, the forms carrying each tag of each category."""
    counts = inv.form_tag_counts(read_entries(spark, root))
    pairs = pairs_of(read_tag_categories(spark, root))
    return inv.category_counts(counts, pairs).select("lang", "pos", "category", "tag", "n_forms")


CATEGORY_TAG_COUNTS_SQL = FORM_TAGS_CTE + """
, pairs AS (SELECT DISTINCT category, unnest(tags) AS tag FROM tag_categories)
SELECT ft.lang, ft.pos, p.category, ft.tag, count(*) AS n_forms
FROM ft JOIN pairs p ON p.tag = ft.tag
GROUP BY ft.lang, ft.pos, p.category, ft.tag
"""


def top_tags_per_language(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most used form tags of each language (ties by tag, by code point)."""
    counts = inv.form_tag_counts(read_entries(spark, root), group=("lang",))
    top = inv.top_n_per_group(counts, "lang", n, "n_forms", "tag")
    return top.select("lang", F.col("rank").cast("int").alias("rank"), "tag", "n_forms")


TOP_TAGS_PER_LANGUAGE_SQL = FORM_TAGS_CTE + """
, c AS (SELECT lang, tag, count(*) AS n_forms FROM ft GROUP BY lang, tag),
r AS (SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY n_forms DESC, tag ASC))::INTEGER AS rank,
             tag, n_forms FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def approx_top_tags(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Per language, the form tags carried by more than ``share`` of its tagged forms.

    Counts are exact: after partial aggregation the counted ``(lang, tag)``
    pairs are few, so exact counts cost no more than a sketch here and meet
    any error bound.
    """
    entries = read_entries(spark, root)
    counts = inv.form_tag_counts(entries, group=("lang",))
    tagged = F.filter("forms", lambda f: F.size(f["tags"]) > 0)
    totals = entries.groupBy("lang").agg(F.sum(F.size(F.coalesce(tagged, F.array()))).alias("total"))
    joined = counts.join(totals, counts["lang"].eqNullSafe(totals["lang"]))
    return joined.where(F.col("n_forms") > F.col("total") * share).select(
        counts["lang"], "tag", F.col("n_forms").alias("n_forms_est")
    )


def natural_outer_merge(spark: SparkSession, root: str,
                        langs: Sequence[str] = ("Russian", "Finnish", "German")) -> DataFrame:
    """Per-language tag tables merged side by side by full outer joins on shared columns.

    Each language's table (``form_tags``, ``<language>``: sorted parts of
    speech using the tag) reads only that language's rows.
    """
    entries = read_entries(spark, root)
    tables = []
    for lang in langs:
        one = inv.tag_inventory(entries.where(F.col("lang") == lang), group=("pos",), name="form_tags")
        tables.append(one.groupBy("form_tags").agg(F.array_sort(F.collect_set("pos")).alias(lang)))
    return merge_tables(tables)


NATURAL_OUTER_MERGE_SQL = FORM_TAGS_CTE + """
, t AS (SELECT tag, lang, list_sort(list_distinct(list(pos) FILTER (WHERE pos IS NOT NULL))) AS p
        FROM ft WHERE lang IN ('Russian', 'Finnish', 'German') GROUP BY tag, lang)
SELECT tag AS form_tags,
       max(p) FILTER (WHERE lang = 'Russian') AS "Russian",
       max(p) FILTER (WHERE lang = 'Finnish') AS "Finnish",
       max(p) FILTER (WHERE lang = 'German') AS "German"
FROM t GROUP BY tag
"""


def outer_join_inventories(spark: SparkSession, root: str) -> DataFrame:
    """Tags used on forms against tags used on senses, per language and part of speech.

    A full outer join of the two distinct triple sets; NULL language or part
    of speech never matches the other side.
    """
    entries = read_entries(spark, root)
    forms = inv.tag_inventory(entries, column="forms", name="tag").withColumn("_f", F.lit(True))
    senses = inv.tag_inventory(entries, column="senses", name="tag").withColumn("_s", F.lit(True))
    f, s = forms.alias("f"), senses.alias("s")
    cond = (F.col("f.lang") == F.col("s.lang")) & (F.col("f.pos") == F.col("s.pos")) & (F.col("f.tag") == F.col("s.tag"))
    joined = outer_join(f, s, cond)
    return joined.select(
        F.coalesce("f.lang", "s.lang").alias("lang"),
        F.coalesce("f.pos", "s.pos").alias("pos"),
        F.coalesce("f.tag", "s.tag").alias("tag"),
        F.col("_f").isNotNull().alias("in_forms"),
        F.col("_s").isNotNull().alias("in_senses"),
    )


def taxonomy_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The category -> tags taxonomy as a joinable table of (category_idx, category, tag)."""
    return pairs_of(read_tag_categories(spark, root))


TAXONOMY_PAIRS_SQL = """
SELECT position::INTEGER AS category_idx, category, t AS tag
FROM tag_categories, LATERAL (SELECT unnest(CASE WHEN len(list_distinct(tags)) > 0
                                   THEN list_distinct(tags) ELSE [NULL] END) AS t) s
"""


def read_taxonomy_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The taxonomies that users keep as JSON files, as (file_name, category_idx, category, tag).

    A file with an error is rejected whole and stops no other. The names of such files are written as text to
    ``rejected`` in the output folder.
    """
    target = out or fresh_dir(spark, "taxonomies")
    taxonomies = taxonomies_from_json(read_taxonomy_files(spark, root))
    taxonomies.where("categories is null").select("file_name").write.mode("overwrite").text(f"{target}/rejected")
    return pairs_of_taxonomies(taxonomies)


# DuckDB SQL of the same result; a name that occurs twice in a file is found at its first place.
READ_TAXONOMY_JSON_SQL = """
WITH doc AS (
  SELECT file_name, content::JSON AS doc FROM taxonomy_files WHERE json_valid(content) AND json_type(content) = 'OBJECT'),
each AS (SELECT file_name, key AS category, value, id FROM doc, json_each(doc)),
placed AS (
  SELECT file_name, category, arg_max(value, id) AS value, min(id) AS first FROM each GROUP BY ALL),
bad AS (
  SELECT DISTINCT file_name FROM placed
  WHERE json_type(value) NOT IN ('ARRAY', 'NULL')
     OR (json_type(value) = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(
           json_extract(value, '$[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true))),
numbered AS (
  SELECT file_name, category, row_number() OVER (PARTITION BY file_name ORDER BY first)::INTEGER AS category_idx,
         list_distinct(list_filter(CASE json_type(value) WHEN 'ARRAY' THEN value::VARCHAR[] END, lambda t: t IS NOT NULL)) AS tags
  FROM placed ANTI JOIN bad USING (file_name))
SELECT file_name, category_idx, category, t AS tag
FROM numbered, LATERAL (SELECT unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS t) s
"""


def word_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per entry, the sorted set of all tags used by any of its forms (``[]`` if none)."""
    entries = read_entries(spark, root)
    return entries.select(
        "entry_id", "word", "lang", "pos",
        F.coalesce(F.array_sort(inv.entry_tag_set("forms")), F.array().cast("array<string>")).alias("word_tags"),
    )


WORD_TAGS_SQL = """
SELECT entry_id, word, lang, pos,
       coalesce(list_sort(list_distinct(list_filter(flatten(list_transform(forms, lambda f: coalesce(f.tags, []))),
                                                    lambda t: t IS NOT NULL))), []) AS word_tags
FROM lex_entries
"""

TAGS_BY_POS_SQL = FORM_TAGS_CTE + """
, pt AS (SELECT lang, pos, list_sort(list_distinct(list(tag))) AS tags FROM ft GROUP BY lang, pos)
SELECT lang, map_from_entries(coalesce(list({'k': pos, 'v': tags}) FILTER (WHERE pos IS NOT NULL), []))
       AS pos_tags
FROM pt GROUP BY lang
"""

POS_BY_TAG_SQL = FORM_TAGS_CTE + """
, tl AS (SELECT tag, lang, coalesce(list_sort(list_distinct(list(pos) FILTER (WHERE pos IS NOT NULL))), []) AS poss
         FROM ft GROUP BY tag, lang)
SELECT tag AS form_tag,
       map_from_entries(coalesce(list({'k': lang, 'v': poss}) FILTER (WHERE lang IS NOT NULL), []))
       AS pos_by_lang
FROM tl GROUP BY tag
"""

APPROX_TOP_TAGS_SQL = FORM_TAGS_CTE + """
, c AS (SELECT lang, tag, count(*) AS n FROM ft GROUP BY lang, tag),
tot AS (SELECT lang, sum(len(list_filter(forms, lambda f: len(f.tags) > 0))) AS total
        FROM lex_entries GROUP BY lang)
SELECT c.lang, c.tag, c.n AS n_forms_est
FROM c JOIN tot ON c.lang IS NOT DISTINCT FROM tot.lang
WHERE c.n > 0.01 * tot.total
"""

OUTER_JOIN_INVENTORIES_SQL = """
WITH f AS (
  SELECT DISTINCT e.lang, e.pos, t AS tag
  FROM lex_entries e, LATERAL (SELECT unnest(flatten(list_transform(e.forms, lambda x: x.tags))) AS t) s
  WHERE t IS NOT NULL),
s AS (
  SELECT DISTINCT e.lang, e.pos, t AS tag
  FROM lex_entries e, LATERAL (SELECT unnest(flatten(list_transform(e.senses, lambda x: x.tags))) AS t) s
  WHERE t IS NOT NULL)
SELECT coalesce(f.lang, s.lang) AS lang, coalesce(f.pos, s.pos) AS pos, coalesce(f.tag, s.tag) AS tag,
       f.tag IS NOT NULL AS in_forms, s.tag IS NOT NULL AS in_senses
FROM f FULL OUTER JOIN s ON f.lang = s.lang AND f.pos = s.pos AND f.tag = s.tag
"""


def suggest_tag_categories(spark: SparkSession, root: str) -> DataFrame:
    """Suggest a category for each form tag the taxonomy lacks, from the tags it co-occurs with.

    For every form carrying an unknown tag, each category covered by the
    form's known tags gets one vote. A tag's suggestion is the category with
    the most votes (ties: taxonomy order); ``confidence`` is its votes over
    the forms carrying the tag. Tags that never meet a known tag get no
    suggestion. Votes are counted per form inside the entry rows and then
    aggregated, so no form list is ever gathered in one place.
    """
    from pyspark.sql import Window

    from wordloom.functions.arrays import string_array
    from wordloom.operators.taxonomy import all_tags, load_taxonomy

    taxonomy = load_taxonomy(read_tag_categories(spark, root))
    known = string_array(all_tags(taxonomy))
    cats = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(n).alias("name"), string_array(t).alias("tags"))
                     for i, (n, t) in enumerate(taxonomy)]) if taxonomy else None
    per_form = read_entries(spark, root).select(F.explode(F.col("forms")["tags"]).alias("tags"))
    tags = inv.non_null_tags(F.col("tags"))
    unknown = F.filter(tags, lambda t: ~F.array_contains(known, t))
    forms = per_form.select(unknown.alias("unknown"), (
        F.transform(F.filter(cats, lambda c: F.arrays_overlap(tags, c["tags"])), lambda c: F.struct(c["idx"], c["name"]))
        if cats is not None else F.array().cast("array<struct<idx:int,name:string>>")
    ).alias("cats")).where(F.size("unknown") > 0)
    carriers = forms.select(F.explode("unknown").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_forms"))
    votes = (
        forms.select(F.explode("unknown").alias("tag"), "cats")
        .select("tag", F.explode("cats").alias("c"))
        .groupBy("tag", F.col("c.idx").alias("idx"), F.col("c.name").alias("category"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    w = Window.partitionBy("tag").orderBy(F.col("votes").desc(), F.col("idx").asc())
    best = votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    out = carriers.join(best, "tag", "left")
    return out.select(
        "tag", F.col("category").alias("suggested_category"),
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"), "n_forms",
        (F.coalesce("votes", F.lit(0)) / F.col("n_forms")).alias("confidence"),
    )
