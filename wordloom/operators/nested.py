"""Flattening structs and exploding arrays, driven by the schema.

Both operators are schema-driven ``select``s built on the driver from the
DataFrame's schema; no data passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Leaf = tuple[str, Callable[[Column], Column]]


def _has_struct(t: T.DataType) -> bool:
    if isinstance(t, T.StructType):
        return True
    if isinstance(t, T.ArrayType):
        return _has_struct(t.elementType)
    return False


def _field_of(field: str, inner: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def get(c: Column) -> Column:
        return inner(c[field])
    return get


def _each_of(inner: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def each(c: Column) -> Column:
        return F.transform(c, lambda x: inner(x))
    return each


def _identity(c: Column) -> Column:
    return c


def _leaves(t: T.DataType, name: str, sep: str, depth: int, max_depth: int) -> list[Leaf]:
    if isinstance(t, T.StructType) and (max_depth < 0 or depth < max_depth):
        out: list[Leaf] = []
        for f in t.fields:
            for n, fn in _leaves(f.dataType, f"{name}{sep}{f.name}", sep, depth + 1, max_depth):
                out.append((n, _field_of(f.name, fn)))
        return out
    if isinstance(t, T.ArrayType) and _has_struct(t.elementType) and (max_depth < 0 or depth < max_depth):
        return [(n, _each_of(fn)) for n, fn in _leaves(t.elementType, name, sep, depth, max_depth)]
    return [(name, _identity)]


def flatten_structs(df: DataFrame, sep: str = "_", max_depth: int = -1) -> DataFrame:
    """Every leaf reached through structs and arrays of structs becomes its own column.

    Names join the path with ``sep``. Under one array of structs a leaf
    becomes the array of its values in element order (NULL for a NULL
    element); under two, an array of such arrays. A NULL array gives a NULL
    column. Past ``max_depth`` levels (-1: no limit) a struct is kept whole.
    """
    cols = []
    for f in df.schema.fields:
        for n, fn in _leaves(f.dataType, f.name, sep, 0, max_depth):
            cols.append(fn(F.col(f"`{f.name}`")).alias(n))
    return df.select(*cols)


def explode_columns(df: DataFrame, columns: Sequence[str], sep: str = "_") -> DataFrame:
    """Outer-explode each listed array column, then flatten one struct level to ``parent_child``.

    Sibling arrays multiply: lengths 2 and 3 give 6 rows; NULL and ``[]`` give
    one row with NULL.
    """
    out = df
    for c in columns:
        out = out.withColumn(c, F.explode_outer(F.col(f"`{c}`")))
    cols = []
    for f in out.schema.fields:
        if f.name in columns and isinstance(f.dataType, T.StructType):
            cols += [F.col(f"`{f.name}`")[s.name].alias(f"{f.name}{sep}{s.name}") for s in f.dataType.fields]
        else:
            cols.append(F.col(f"`{f.name}`"))
    return out.select(*cols)


def array_columns(df: DataFrame) -> list[str]:
    """Top-level array columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]


def explode_all(df: DataFrame, sep: str = "_", level: int = -1, last: Sequence[str] = ()) -> DataFrame:
    """Repeat :func:`explode_columns` over all array columns until none remain.

    Structs met on the way are flattened (top-level structs too); ``level``
    caps the rounds (-1: until no arrays remain). Output rows are the product
    of sibling array lengths, so pick columns first when only some matter.
    Columns in ``last`` are exploded after all others. The rows are the same, but
    fewer pass through the other steps if these arrays are the longest.
    """
    def is_last(name: str) -> bool:
        return any(name == c or name.startswith(f"{c}{sep}") for c in last)

    out = df
    for turn in (False, True):
        rounds = 0
        while True:
            structs = [f.name for f in out.schema.fields if isinstance(f.dataType, T.StructType)]
            if structs:
                cols = []
                for f in out.schema.fields:
                    if f.name in structs:
                        cols += [F.col(f"`{f.name}`")[s.name].alias(f"{f.name}{sep}{s.name}") for s in f.dataType.fields]
                    else:
                        cols.append(F.col(f"`{f.name}`"))
                out = out.select(*cols)
                continue
            arrays = [c for c in array_columns(out) if is_last(c) == turn]
            if not arrays or (0 <= level <= rounds):
                break
            out = explode_columns(out, arrays, sep)
            rounds += 1
    return out
