"""Column-level helpers: schema-driven projections, per-column maps and folds, filters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NESTED = (T.ArrayType, T.StructType, T.MapType)


def scalar_columns(df: DataFrame) -> list[str]:
    """Columns that are neither arrays, structs nor maps."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, NESTED)]


def basic_info(df: DataFrame) -> DataFrame:
    """Keep every top-level column that is not nested (the flat facts of an entry)."""
    return df.select(*[F.col(f"`{c}`") for c in scalar_columns(df)])


def map_columns(df: DataFrame, columns: Sequence[str], func: Callable[[str], Column]) -> DataFrame:
    """Replace each named column with ``func(name)``, all in one projection."""
    return df.withColumns({c: func(c) for c in columns})


def fold_columns(df: DataFrame, new_name: str, columns: Sequence[str],
                 func: Callable[[Column, Column], Column]) -> DataFrame:
    """Left-fold a binary function across columns into ``new_name`` (one column is kept as is)."""
    if not columns:
        raise ValueError("fold_columns needs at least one column")
    return df.withColumn(new_name, reduce(func, [F.col(f"`{c}`") for c in columns]))


def array_columns(df: DataFrame) -> list[str]:
    """Top-level array columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]


def stringify_arrays(df: DataFrame, sep: str = "_", columns: Sequence[str] | None = None) -> DataFrame:
    """Turn array columns into text, for sinks such as CSV that reject arrays.

    Arrays of scalars are joined with ``sep`` (NULL gives ``""``, NULL
    elements are skipped); arrays of nested values become compact JSON text,
    NULL staying NULL.
    """
    cols = list(columns) if columns is not None else array_columns(df)
    exprs = {}
    for c in cols:
        element = df.schema[c].dataType.elementType
        if isinstance(element, NESTED):
            exprs[c] = F.when(F.col(f"`{c}`").isNotNull(), F.to_json(F.col(f"`{c}`")))
        else:
            exprs[c] = F.concat_ws(sep, F.col(f"`{c}`").cast("array<string>"))
    return df.withColumns(exprs)


def filter_by_feature(df: DataFrame, column: str, more_than: int = 0) -> DataFrame:
    """Keep rows whose array ``column`` has more than ``more_than`` elements (NULL fails)."""
    return df.where(F.coalesce(F.size(F.col(f"`{column}`")) > more_than, F.lit(False)))


def filter_by_pos(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose part of speech is in ``keep``, or (else) not in ``drop``; NULL fails both."""
    pos = F.col("pos")
    if keep is not None:
        return df.where(pos.isin(list(keep)))
    if drop is not None:
        return df.where(pos.isNotNull() & ~pos.isin(list(drop)))
    return df
