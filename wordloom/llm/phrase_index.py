"""Benchmark passages in training documents, found with a positional inverted index.

1. The index has a posting (document, position, term) for every word of the documents that
   the benchmark uses too.
2. A passage is searched in windows of ``WINDOW_WORDS`` words. A window starts from the postings of its
   rarest word. These are intersected with those of its second rarest word: nearby in the
   document for a proximity match, at exactly the distance that they have in the window
   for a phrase.
3. Where both fit, all other words of the passage are looked up in place. Runs of a window's
   length or more are exact phrase matches.

Everything is joins and aggregates over columns. Common words are only looked up in documents that
have both rare ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.session import StepTables
from wordloom.sources.tables import read_table

WINDOW_WORDS = 10
# Two words this far apart, or less, are near each other.
NEAR_WORDS = 16
# Letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Stands after the last word of a text, so its position is the number of words.
END = ""


def words(text: str) -> Column:
    """The words of column ``text``; only A-Z are lower-cased."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    ascii_only = F.octet_length(value) == F.length(value)
    lower = F.when(ascii_only, F.lower(value)).otherwise(
        F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``doc, position, term`` of the ``terms`` (one column ``term``) in ``docs``.

    ``doc`` is the ``doc_id`` with a hash of the text, so that rows with one id and different texts stay
    apart.
    """
    doc = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text"))
    every = docs.select(doc.alias("doc"), F.posexplode(F.concat(words("text"), F.array(F.lit(END)))).alias("position", "term"))
    return every.join(terms, "term")


def rare_pairs(passages: DataFrame, counts: DataFrame, window_words: int) -> DataFrame:
    """The two rarest words of each window, as ``item, at, term, next_at, next_term``; ``at`` counts in the passage.

    ``passages`` has one row for each ``item, at, term``. A window with a word that no document has is left out.
    """
    counted = passages.join(counts, "term", "left").groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("at", "term", F.coalesce("n", F.lit(0)).alias("n")))).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = counted.select("item", F.explode(F.transform(starts, lambda start: F.slice("words", start, window_words))).alias("window"))
    rarest = F.array_sort(F.transform("window", lambda w: F.struct(w["n"].alias("n"), w["at"].alias("at"), w["term"].alias("term"))))
    first, second = F.col("rarest")[0], F.col("rarest")[F.least(F.size("rarest"), F.lit(2)) - 1]
    return windows.select("item", rarest.alias("rarest")).where(first["n"] > 0).select(
        "item", first["at"].alias("at"), first["term"].alias("term"), second["at"].alias("next_at"), second["term"].alias("next_term")
    ).distinct()


def search(index: DataFrame, passages: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Exact phrase matches ``doc, item, start, length`` and proximity matches ``doc, item``.

    A proximity match has the two rarest words of a window within ``NEAR_WORDS`` words, in any
    order. ``index`` and ``passages`` are read several times, so pass written tables.
    """
    steps = StepTables(index.sparkSession, "phrases")
    pairs = steps.save(rare_pairs(passages, index.groupBy("term").agg(F.count(F.lit(1)).alias("n")), window_words))
    part = F.floor(F.col("position") / NEAR_WORDS)
    rare = index.join(pairs, "term").select(
        "doc", "item", "position", "at", (F.col("next_at") - F.col("at")).alias("distance"), F.col("next_term").alias("term"),
        F.explode(F.array(part - 1, part, part + 1)).alias("part"),
    )
    other = index.join(pairs.select(F.col("next_term").alias("term")).distinct(), "term").select(
        "doc", "term", F.col("position").alias("next_position"), part.alias("part")
    )
    away = F.col("next_position") - F.col("position")
    near = steps.save(rare.join(other, ["doc", "term", "part"]).where(F.abs(away) <= NEAR_WORDS).select(
        "doc", "item", F.when(away == F.col("distance"), F.col("position") - F.col("at")).alias("shift")
    ).distinct())
    # A passage that begins at word ``shift`` of a document, if all of it is there.
    placed = near.where("shift is not null")
    suspects = steps.save(placed.select("doc").distinct())
    there = index.join(suspects, "doc").withColumnRenamed("position", "place")
    sizes = passages.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    wanted = placed.join(passages.join(sizes, "item"), "item").withColumn("place", F.col("shift") + F.col("at"))
    way = Window.partitionBy("doc", "item", "shift").orderBy("at")
    runs = wanted.join(there, ["doc", "place", "term"]).withColumn("run", F.col("at") - F.dense_rank().over(way))
    phrases = runs.groupBy("doc", "item", "shift", "size", "run").agg(
        F.min("place").alias("start"), (F.max("place") - F.min("place") + 1).alias("length")
    ).where(F.col("length") >= F.least("size", F.lit(window_words)))
    return steps.save(phrases.select("doc", "item", "start", "length")), near.select("doc", "item").distinct()


def contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """What each of ``docs`` (``doc_id, text``) has of the passages in ``items`` (``item_id, text``).

    A passage occurs if ``window_words`` of its words in a row do, or all of a shorter one. Returns
    for each row ``doc_id``, ``n_words``, ``n_hit`` (words inside such occurrences), ``items`` (the
    ids of the passages as texts, sorted) and ``near_items`` (also those of which only two rare words are near
    each other). NULL and texts without words have and match nothing. Passages without ``item_id``
    count for ``n_hit`` only; texts that share an id are one passage each, listed once.
    """
    steps = StepTables(docs.sparkSession, "index")
    item = F.struct(F.col("item_id").cast("string").alias("item_id"), F.xxhash64(F.col("text").cast("string")).alias("text"))
    passages = steps.save(items.select(item.alias("item"), words("text").alias("words")).distinct().select("item", F.posexplode("words").alias("at", "term")))
    end = docs.sparkSession.range(1).select(F.lit(END).alias("term"))
    index = steps.save(build_index(docs, steps.save(passages.select("term").union(end).distinct())))
    phrases, near = search(index.where(F.col("term") != END), passages, window_words)
    hits = phrases.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
    hits = hits.distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    listed = F.array_sort(F.collect_set("item.item_id"))
    found = near.groupBy("doc").agg(listed.alias("near_items")).join(
        phrases.groupBy("doc").agg(listed.alias("items")), "doc", "left").join(hits, "doc", "left")
    nothing = F.array().cast("array<string>")
    return index.where(F.col("term") == END).join(steps.save(found), "doc", "left").select(
        "doc.doc_id", F.col("position").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        *[F.coalesce(c, nothing).alias(c) for c in ("items", "near_items")],
    )


def benchmark_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of table ``benchmark`` in table ``documents``."""
    found = contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )
