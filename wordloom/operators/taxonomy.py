"""Classifying tags into grammatical categories.

The taxonomy (category -> tags) and the per-language profiles (which
categories matter for a language and part of speech) are small, fixed-size
vocabularies. Classification is a projection over each row: the taxonomy
becomes literal arrays in the plan, so it runs inside whole-stage code
generation with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.arrays import string_array, tags_in
from wordloom.functions.json_values import parse, storable
from wordloom.sources.vocab import read_vocabulary

Taxonomy = list[tuple[str, list[str]]]


def load_taxonomy(tag_categories: DataFrame) -> Taxonomy:
    """The taxonomy as ``[(category, tags), ...]`` in ``position`` order.

    A NULL tag list is read as empty. The table keeps its size
    however many entries there are, and becomes a constant of the plan.
    """
    rows = read_vocabulary(tag_categories.select("position", "category", "tags"))
    rows = sorted(rows, key=lambda r: (r["position"] is None, r["position"], r["category"]))
    return [(r["category"], [t for t in (r["tags"] or []) if t is not None]) for r in rows]


def category_tags(taxonomy: Taxonomy, category: str) -> list[str] | None:
    """The tags of one category, or None if the taxonomy lacks it."""
    for name, tags in taxonomy:
        if name == category:
            return tags
    return None


def all_tags(taxonomy: Taxonomy) -> list[str]:
    """Every tag of any category, each once, in taxonomy order."""
    seen: dict[str, None] = {}
    for _, tags in taxonomy:
        for t in tags:
            seen.setdefault(t, None)
    return list(seen)


def categorize(df: DataFrame, taxonomy: Taxonomy, tags: str = "tags") -> DataFrame:
    """Add one ``array<string>`` column per category with the row's tags in it.

    Matching is exact; results keep the row's tag order without repeats; NULL
    tags give NULL and no match gives ``[]``. All rows and the tag column stay.
    A category named like an existing column is an error.
    """
    clash = [name for name, _ in taxonomy if name in df.columns]
    if clash:
        raise ValueError(f"categories clash with existing columns: {clash}")
    return df.withColumns({name: tags_in(tags, values) for name, values in taxonomy})


def features_map(tags: Column | str, taxonomy: Taxonomy) -> Column:
    """``map<category, array<tag>>`` of the tags in each category, for every category."""
    col = F.col(tags) if isinstance(tags, str) else tags
    if not taxonomy:
        return F.create_map().cast(T.MapType(T.StringType(), T.ArrayType(T.StringType())))
    return F.map_from_arrays(
        string_array([name for name, _ in taxonomy]),
        F.array(*[tags_in(col, values) for _, values in taxonomy]),
    )


def taxonomy_pairs(tag_categories: DataFrame) -> DataFrame:
    """One row per category and distinct tag: ``category_idx, category, tag``.

    A category with a NULL or empty list gives one row with ``tag`` NULL.
    """
    return tag_categories.select(
        F.col("position").cast("int").alias("category_idx"),
        "category",
        F.explode_outer(F.array_distinct("tags")).alias("tag"),
    )


def _categories(content: str | None) -> list[dict] | None:
    """The categories of a taxonomy file in their order, or None if it isn't one."""
    try:
        value = parse(content)
    except ValueError:
        return None
    if type(value) is not dict:
        return None
    for tags in value.values():
        if tags is not None and not (type(tags) is list and all(tag is None or type(tag) is str for tag in tags)):
            return None
    return [
        {"category": storable(name), "tags": tags and [tag and storable(tag) for tag in tags]} for name, tags in value.items()
    ]


def taxonomies_from_json(files: DataFrame) -> DataFrame:
    """``file_name, categories`` of taxonomy files (``file_name, content``), one row for each.

    A file is one JSON object that gives each category a list of tags, or null. ``categories`` lists them in
    the order of the file; of a repeated name the last list counts, at the first one's place. It is NULL for
    any other content, as a file with an error is rejected whole.
    """
    categories = F.udf(_categories, "array<struct<category:string,tags:array<string>>>", useArrow=True)
    return files.select("file_name", categories("content").alias("categories"))


def pairs_of_taxonomies(taxonomies: DataFrame) -> DataFrame:
    """``file_name, category_idx, category, tag``: each distinct tag of each category.

    A category without tags has one row, with ``tag`` NULL.
    """
    each = taxonomies.select("file_name", F.posexplode("categories").alias("at", "c"))
    return each.select(
        "file_name", (F.col("at") + 1).alias("category_idx"), F.col("c.category").alias("category"),
        F.explode_outer(F.array_distinct(F.array_compact("c.tags"))).alias("tag"),
    )


def read_taxonomy_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a taxonomy stored as one JSON object ``{category: [tags]}``.

    Gives the shape of ``tag_categories`` (``category, position, tags``) with
    positions in file order. Any other content is an error.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    error = F.raise_error(F.concat(F.lit("not a taxonomy: "), "file_name"))
    return taxonomies_from_json(files).select(
        F.posexplode(F.coalesce("categories", error)).alias("at", "c")
    ).select("c.category", (F.col("at") + 1).alias("position"), "c.tags")


def relevant_profiles(tag_sets: DataFrame, tag_categories: DataFrame) -> DataFrame:
    """Per language and part of speech, the categories that matter and their tags.

    Rows of ``tag_sets`` naming no category of the taxonomy are dropped. A
    category listed twice counts once, at its smallest position, with the union
    of the rows' ``tags_to_capture`` (NULL meaning the whole category). A
    category's relevant tags are its taxonomy list cut to that capture set.

    Columns: ``language, part_of_speech``, ``categories`` (array of
    ``position, category, tags`` in position order) and ``tag_order``
    (``map<tag, int>``: the smallest position of a relevant category holding
    the tag).
    """
    cats = tag_categories.select(
        F.col("category").alias("tag_category"), F.array_distinct("tags").alias("cat_tags")
    )
    per_cat = (
        tag_sets.join(cats, "tag_category")
        .groupBy("language", "part_of_speech", "tag_category")
        .agg(
            F.min("position").cast("int").alias("position"),
            F.max(F.col("tags_to_capture").isNull().cast("int")).alias("whole"),
            F.flatten(F.collect_list(F.coalesce("tags_to_capture", F.array().cast("array<string>")))).alias("capture"),
            F.first("cat_tags").alias("cat_tags"),
        )
        .select(
            "language", "part_of_speech", "position", "tag_category",
            F.when(F.col("whole") == 1, F.col("cat_tags"))
            .otherwise(F.filter("cat_tags", lambda t: F.array_contains(F.col("capture"), t)))
            .alias("tags"),
        )
    )
    profile = per_cat.groupBy("language", "part_of_speech").agg(
        F.array_sort(F.collect_list(F.struct(
            "position", F.col("tag_category").alias("category"), "tags"
        ))).alias("categories")
    )
    order = (
        per_cat.select("language", "part_of_speech", "position", F.explode("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("language", "part_of_speech", "tag").agg(F.min("position").alias("p"))
        .groupBy("language", "part_of_speech")
        .agg(F.map_from_entries(F.collect_list(F.struct("tag", "p"))).alias("tag_order"))
    )
    empty_order = F.create_map().cast(T.MapType(T.StringType(), T.IntegerType()))
    return profile.join(order, ["language", "part_of_speech"], "left").select(
        "language", "part_of_speech", "categories",
        F.coalesce("tag_order", empty_order).alias("tag_order"),
    )


def with_profiles(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join each entry to its language and part-of-speech profile.

    Profiles come from fixed-size vocabularies and are broadcast after a size
    check, so the dictionary side is never shuffled. Entries without a profile
    get NULL ``categories`` and ``tag_order``.
    """
    p = profiles
    cond = (entries["lang"] == p["language"]) & (entries["pos"] == p["part_of_speech"])
    return entries.join(p, cond, "left").drop("language", "part_of_speech")


def profile_features(tags: Column, categories: Column) -> Column:
    """``map<category, array<tag>>`` over the relevant categories only.

    Values are the form's tags among the category's relevant tags, in tag order
    without repeats: ``[]`` if none, NULL if ``tags`` is NULL. No profile gives
    an empty map.
    """
    empty = F.create_map().cast(T.MapType(T.StringType(), T.ArrayType(T.StringType())))
    entries = F.transform(categories, lambda c: F.struct(
        c["category"].alias("key"), F.array_intersect(tags, c["tags"]).alias("value")
    ))
    return F.coalesce(F.map_from_entries(entries), empty)


def combo_key(tags: Column, tag_order: Column, categories: Column, sep: str = "_") -> Column:
    """One canonical key from a form's relevant tags, such as ``plural_genitive``.

    Tags are ordered by the position of the first relevant category holding
    them, then by their order in the form, each once. ``""`` if none is
    relevant; NULL if ``tags`` is NULL or the form has no relevant category.
    """
    distinct = F.array_distinct(F.filter(tags, lambda t: t.isNotNull()))
    keyed = F.transform(distinct, lambda t, i: F.struct(
        F.try_element_at(tag_order, t).alias("p"), i.alias("i"), t.alias("t")
    ))
    kept = F.filter(keyed, lambda s: s["p"].isNotNull())
    joined = F.array_join(F.transform(F.array_sort(kept), lambda s: s["t"]), sep)
    return F.when(tags.isNull() | categories.isNull(), F.lit(None).cast("string")).otherwise(joined)


def classify_forms(forms: DataFrame, taxonomy: Taxonomy, keep: Sequence[str] | None = None) -> DataFrame:
    """Word forms plus ``features``: every category mapped to the form's tags in it."""
    cols = list(keep) if keep else forms.columns
    return forms.select(*cols, features_map("tags", taxonomy).alias("features"))
