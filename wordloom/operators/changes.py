"""Change sets: what has to be inserted, updated and deleted to bring one table to the state of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _comparable(column: Column, kind: T.DataType) -> Column:
    """Maps can't be compared; their sorted entries can."""
    return F.array_sort(F.map_entries(column)) if isinstance(kind, T.MapType) else column


def change_set(before: DataFrame, after: DataFrame, key: Sequence[str], compare: Sequence[str] | None = None) -> DataFrame:
    """The rows that differ, with ``action``: insert, update or delete.

    Both tables have the same columns, and ``key`` is unique and never NULL in each. A row is updated if one of the
    columns in ``compare`` (all but the key, if not given) differs, NULL being equal to NULL and maps to maps with the same
    entries in any order. Rows have the values of ``after``, those to delete the values of ``before``. Equal
    rows are absent.
    """
    values = [c for c in after.columns if c not in key]
    old, new = (df.select(*key, F.struct(*values).alias(side)) for df, side in ((before, "_old"), (after, "_new")))
    both = old.join(new, list(key), "full")
    same = F.lit(True)
    for c in compare or values:
        kind = after.schema[c].dataType
        same = same & _comparable(F.col("_old")[c], kind).eqNullSafe(_comparable(F.col("_new")[c], kind))
    action = F.when(F.col("_old").isNull(), INSERT).when(F.col("_new").isNull(), DELETE).when(~same, UPDATE)
    row = F.coalesce("_new", "_old")
    return both.withColumn("action", action).where("action is not null").select(*key, *[row[c].alias(c) for c in values], "action")


def apply_changes(before: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """``before`` after the ``changes`` that :func:`change_set` gave."""
    kept = before.join(changes.where(F.col("action") != INSERT).select(*key), list(key), "left_anti")
    return kept.select(before.columns).unionByName(changes.where(F.col("action") != DELETE).select(before.columns))
