"""Stratified samples of word forms that are the same on every run.

A stratum is ``lang/pos/tag`` (``lang/pos`` for untagged forms). Each stratum
is sampled with fraction ``min(1, expected / size)``. A row is kept when a
hash of the seed, its stratum and its key, read as a number in [0, 2^32),
falls below ``fraction * 2^32``: unlike a random draw, the choice does not
depend on partitioning, task order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def stratum_of(lang: Column, pos: Column, tag: Column, sep: str = "/") -> Column:
    """``lang/pos/tag``, skipping NULL parts."""
    return F.concat_ws(sep, lang, pos, tag)


def entry_strata(entries: DataFrame, keep=()) -> DataFrame:
    """One ``stratum`` per word form and tag, computed per entry row.

    Each form gives one stratum per element of its tags (a repeated tag
    repeats it); NULL or empty tags, and an entry without forms, give
    ``lang/pos``.
    """
    lang, pos = F.col("lang"), F.col("pos")
    base = stratum_of(lang, pos, F.lit(None))
    per_form = F.transform(F.col("forms")["tags"], lambda tags: F.when(
        F.size(tags) > 0, F.transform(tags, lambda t: stratum_of(lang, pos, t))
    ).otherwise(F.array(base)))
    strata = F.when(F.size("forms") > 0, F.flatten(per_form)).otherwise(F.array(base))
    return entries.select(*keep, F.explode(strata).alias("stratum"))


def stratum_fractions(strata: DataFrame, expected: int = 30) -> DataFrame:
    """Rows per stratum and its sampling fraction ``min(1, expected / n)``."""
    counts = strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("fraction", F.least(F.lit(1.0), F.lit(float(expected)) / F.col("n_rows")))


def keep_draw(seed: int, stratum: Column, *key: Column) -> Column:
    """A number in [0, 2^32) from the MD5 of ``seed|stratum|key...``."""
    text = F.concat_ws("|", F.lit(str(seed)), stratum, *[k.cast("string") for k in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def sample_strata(rows: DataFrame, fractions: DataFrame, seed: int, key: list[str]) -> DataFrame:
    """Keep each row of ``rows`` with its stratum's fraction, reproducibly.

    ``fractions`` has one row per stratum. Adaptive execution measures it once
    its aggregation has run and broadcasts it when it is small; beyond the
    broadcast threshold the join stays a shuffled join.
    """
    joined = rows.join(fractions.select("stratum", "fraction"), "stratum")
    draw = keep_draw(seed, F.col("stratum"), *[F.col(k) for k in key])
    return joined.where(draw < F.col("fraction") * F.lit(float(2 ** 32))).drop("fraction")


def sample_strata_exact(rows: DataFrame, fractions: DataFrame, expected: int, seed: int,
                        key: list[str]) -> DataFrame:
    """Keep exactly ``min(expected, n)`` rows of every stratum, reproducibly.

    Rows are ranked by the same hash draw as :func:`sample_strata`. To keep
    the ranking off whole strata (a stratum may hold a third of the rows),
    only candidates below a widened threshold, about ``expected + 6 sqrt(expected)``
    rows per stratum, are ranked. A stratum whose candidates fall short of
    ``expected`` (vanishingly rare) is ranked over all its rows instead, so the
    size is always exact.
    """
    from pyspark.sql import Window

    e = float(expected)
    widened = F.least(F.lit(1.0), (F.lit(e + 6.0 * e ** 0.5 + 16.0)) / F.col("n_rows"))
    sized = fractions.select("stratum", "n_rows", widened.alias("_wide"))
    draw = keep_draw(seed, F.col("stratum"), *[F.col(k) for k in key])
    scored = rows.join(sized, "stratum").withColumn("_draw", draw)
    candidates = scored.where(F.col("_draw") < F.col("_wide") * F.lit(float(2 ** 32)))
    counts = candidates.groupBy("stratum").agg(F.count(F.lit(1)).alias("_c"))
    short = sized.join(counts, "stratum", "left").where(
        F.coalesce("_c", F.lit(0)) < F.least(F.col("n_rows"), F.lit(expected))
    ).select("stratum")
    pool = candidates.join(short, "stratum", "left_anti").unionByName(scored.join(short, "stratum", "left_semi"))
    order = [F.col("_draw")] + [F.col(k) for k in key]
    ranked = pool.withColumn("_rank", F.row_number().over(Window.partitionBy("stratum").orderBy(*order)))
    return ranked.where(F.col("_rank") <= expected).drop("_rank", "_draw", "_wide", "n_rows")
