"""Nested columns as JSON text or UTF-8 bytes, and back; the JSON store.

JSON text is what the store keeps for nested columns, so a schema change of
one language never forces a table migration. Each column's Spark type is
recorded per language, which is all that is needed to parse the text back.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.schemas import NESTED_COLUMNS

NESTED_TYPES = (T.ArrayType, T.StructType, T.MapType)


def nested_columns(df: DataFrame) -> list[str]:
    """Names of the array, struct and map columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NESTED_TYPES)]


def columns_to_json(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each nested column with its JSON text; NULL stays NULL, scalars pass through."""
    cols = list(columns) if columns is not None else nested_columns(df)
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.to_json(c)) for c in cols})


def columns_from_json(df: DataFrame, schemas: Mapping[str, T.DataType | str]) -> DataFrame:
    """Parse JSON-text columns back with their recorded types; NULL stays NULL."""
    return df.withColumns({
        c: F.from_json(c, t if isinstance(t, str) else t.simpleString()) for c, t in schemas.items()
    })


def columns_to_binary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each nested column with the UTF-8 bytes of its JSON text."""
    cols = list(columns) if columns is not None else nested_columns(df)
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.encode(F.to_json(c), "UTF-8")) for c in cols})


def column_types(df: DataFrame, columns: Sequence[str] = NESTED_COLUMNS) -> dict[str, T.DataType]:
    """The Spark type of each listed column."""
    return {c: df.schema[c].dataType for c in columns}


def schema_registry(entries: DataFrame, columns: Sequence[str] = NESTED_COLUMNS) -> DataFrame:
    """One row per non-NULL language and nested column: ``language, column_name, json_schema``.

    ``json_schema`` is the column's Spark type in DDL notation, which
    ``from_json`` accepts to parse that column's text back.
    """
    types = column_types(entries, columns)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t.simpleString()).alias("json_schema"))
        for c, t in types.items()
    ])
    langs = entries.where(F.col("lang").isNotNull()).select(F.col("lang").alias("language")).distinct()
    return langs.select("language", F.explode(pairs).alias("_p")).select("language", "_p.*")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def json_store_insert(spark: SparkSession, entries: DataFrame, store: str,
                      columns: Sequence[str] = NESTED_COLUMNS, key: str = "entry_id") -> DataFrame:
    """Insert entries into the JSON store at ``store``; rows already stored are never touched.

    Only keys not yet in the store are appended (a left anti join against the
    stored keys, which reads just the key column), so a repeat run inserts
    nothing. The schema registry beside the rows gains every language and
    nested column it does not hold yet. Returns the rows inserted by this run.
    """
    rows_path, registry_path = f"{store}/rows", f"{store}/schemas"
    as_json = columns_to_json(entries, columns)
    if _exists(spark, rows_path):
        stored_keys = spark.read.parquet(rows_path).select(key)
        new = as_json.join(stored_keys, key, "left_anti")
    else:
        new = as_json
    run = uuid.uuid4().hex
    tagged = new.withColumn("_run", F.lit(run))
    tagged.write.mode("append").partitionBy("_run").parquet(rows_path)
    inserted = spark.read.parquet(rows_path).where(F.col("_run") == run).drop("_run")

    registry = schema_registry(entries, columns)
    if _exists(spark, registry_path):
        registry = registry.join(spark.read.parquet(registry_path), ["language", "column_name"], "left_anti")
    registry.write.mode("append").parquet(registry_path)
    return inserted.select(*as_json.columns)


def columns_from_registry(df: DataFrame, registry: DataFrame, columns: Sequence[str] = NESTED_COLUMNS) -> DataFrame:
    """Parse JSON-text columns with the types recorded in a schema registry.

    The registry (``language, column_name, json_schema``) is small: one row per
    language and column; it is read into the plan.
    All languages present must record the same type for a column, since one
    column has one type; otherwise parse languages separately.
    """
    from wordloom.sources.vocab import read_vocabulary

    rows = read_vocabulary(registry.select("column_name", "json_schema").distinct())
    schemas: dict[str, set[str]] = {}
    for r in rows:
        schemas.setdefault(r["column_name"], set()).add(r["json_schema"])
    chosen = {}
    for c in columns:
        found = schemas.get(c, set())
        if len(found) != 1:
            raise ValueError(f"column {c} has {len(found)} recorded types; parse languages separately")
        chosen[c] = next(iter(found))
    return columns_from_json(df, chosen)


def json_cell_schemas(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each JSON-text column with the schema of each cell's JSON (NULL stays NULL).

    Cells are parsed into Spark's variant type; text that is not JSON gives NULL.
    """
    return df.withColumns({c: F.schema_of_variant(F.try_parse_json(c)) for c in columns})


def json_column_schemas(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """The merged schema of each JSON-text column over all its cells (per ``group``)."""
    aggs = [F.schema_of_variant_agg(F.try_parse_json(c)).alias(c) for c in columns]
    return df.groupBy(*group).agg(*aggs)
