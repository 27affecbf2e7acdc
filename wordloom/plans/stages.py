"""Stage-to-stage jobs: apply a transformation to one stage and write another."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.combine import publish_union
from wordloom.sources.stages import read_stage, write_stage


def apply_stage(spark: SparkSession, in_path: str, out_path: str, fn: Callable[[DataFrame], DataFrame],
                langs: Sequence[str] | None = None, per_language: bool = False) -> DataFrame:
    """Read a stage, apply ``fn`` and replace the languages it produces in the output stage.

    Row-wise or language-keyed functions run as one job over all requested
    languages. ``per_language`` runs ``fn`` on one language at a time, for
    functions whose result must not mix languages (each run still only
    replaces its own language folder).
    """
    source = read_stage(spark, in_path, langs=langs)
    if not per_language:
        write_stage(fn(source), out_path, langs=langs)
    else:
        if langs is None:
            langs = [r["lang"] for r in source.select("lang").distinct().collect()]
        for lang in langs:
            write_stage(fn(source.where(F.col("lang") == lang)), out_path, langs=[lang])
    return read_stage(spark, out_path, langs=langs)


def publish_stage_union(spark: SparkSession, paths: Sequence[str], out: str,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Combine stage folders by column name and write the union once, outside any language tree."""
    return publish_union(spark, paths, out, columns)


def publish_languages(spark: SparkSession, stage: DataFrame, out: str, union_name: str = "All") -> DataFrame:
    """Publish the rows of all languages of ``stage`` as one table, ``{out}/{union_name}``.

    ``out`` must lie outside the stage's own folder, so that a later scan of the stage
    doesn't count rows twice. Publishing again replaces the table. Fails if the
    published table hasn't as many rows as the stage.
    """
    target = f"{out}/{union_name}"
    stage.write.mode("overwrite").parquet(target)
    published = spark.read.schema(stage.schema).parquet(target)
    expected, found = stage.count(), published.count()
    if expected != found:
        raise RuntimeError(f"{target} has {found} rows, its stage has {expected}")
    return published
