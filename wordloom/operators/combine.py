"""Combining tables: unions by name, outer joins and natural outer merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_all(*dfs: DataFrame, by_name: bool = True, allow_missing: bool = True) -> DataFrame:
    """UNION ALL of any number of tables.

    By default columns are matched by name and columns missing on one side
    (nested fields included) are filled with NULL, so tables whose schemas
    were inferred separately still line up.
    """
    if not dfs:
        raise ValueError("nothing to union")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


def outer_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Full outer join on column names (equi) or on any condition (theta).

    ``on`` is required: a join without a condition would be a cross product.
    """
    if on is None:
        raise ValueError("outer_join needs a join condition")
    return left.join(right, on, "full")


def natural_outer_merge(dfs: Sequence[DataFrame]) -> DataFrame:
    """Left fold of full outer joins, each on every column name the two sides share.

    Shared columns keep the left table's order; SQL NULL rules apply, so NULL
    keys never match. Two tables without a shared column are an error.
    """
    def merge(a: DataFrame, b: DataFrame) -> DataFrame:
        shared = [c for c in a.columns if c in b.columns]
        if not shared:
            raise ValueError("tables share no column to join on")
        return a.join(b, shared, "full")

    if not dfs:
        raise ValueError("nothing to merge")
    return reduce(merge, dfs)


def union_stages(spark, paths: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL of stage folders read one by one, so each keeps its own schema.

    Columns are matched by name, and a column missing from a stage is NULL in
    its rows. ``columns`` fixes the output column order.
    """
    if not paths:
        raise ValueError("no stages to combine")
    combined = union_all(*[spark.read.parquet(p) for p in paths])
    return combined.select(*columns) if columns is not None else combined


def publish_union(spark, paths: Sequence[str], out: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Write the union of stage folders as one table at ``out``, outside any per-language tree.

    Keeping the union outside the ``lang=`` folders means a later scan of the
    stage never sees its rows twice. Returns the written table.
    """
    union_stages(spark, paths, columns).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
