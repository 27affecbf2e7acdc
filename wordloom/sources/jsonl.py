"""Reading dictionary dumps stored as JSON Lines files, without losing anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.json_values import compact, parse_object, storable
from wordloom.operators.dump import BLANK, ENTRY_FIELD_NAMES, VALID, parse_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of all text files below ``path``.

    Folders named ``file_name=...`` give their files that name; other files are named by where they lie.
    """
    if "file_name" in spark.read.text(path).columns:
        return spark.read.schema("line string, file_name string").text(path).select("file_name", "line")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def other_keys(line: Column) -> Column:
    """``map<key, value>`` of a JSON object's keys that no entry column is named after.

    Values are compact JSON text, with their keys in order and their numbers as written. Only
    lines that have such keys leave the JVM.
    """
    @F.udf("map<string,string>", useArrow=True)
    def others(text: str | None) -> dict[str, str] | None:
        if text is None:
            return None
        return {storable(k): compact(v) for k, v in (parse_object(text) or {}).items() if k not in ENTRY_FIELD_NAMES}

    known = F.array(*map(F.lit, ENTRY_FIELD_NAMES))
    has_others = F.size(F.array_except(F.json_object_keys(line), known)) > 0
    return F.coalesce(others(F.when(has_others, line)), F.create_map().cast("map<string,string>"))


def read_entries_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the JSON Lines files below ``path`` that isn't only white space, as a typed entry.

    Columns: ``file_name``, those of an entry, ``extra`` and ``bad_line``. A line must be one JSON object whose known
    keys have the types of the entry columns; absent keys are NULL. Its other keys are in
    ``extra``, see :func:`other_keys`. Any other line is kept as text in ``bad_line``, with NULL in the entry's
    columns and in ``extra``.
    """
    parsed = parse_lines(read_lines(spark, path)).where(F.col("status") != BLANK)
    valid = F.col("status") == VALID
    return parsed.select(
        "file_name", *[F.when(valid, F.col(c)).alias(c) for c in ENTRY_FIELD_NAMES],
        F.when(valid, other_keys(F.when(valid, F.col("line")))).alias("extra"), F.when(~valid, F.col("line")).alias("bad_line"),
    )
