"""Array expressions built from Spark's own functions (no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_ARRAY = T.ArrayType(T.StringType())


def string_array(values: Sequence[str]) -> Column:
    """A literal ``array<string>``, typed even when empty."""
    return F.array(*[F.lit(v) for v in values]).cast(STRING_ARRAY)


def tags_in(tags: Column | str, values: Sequence[str]) -> Column:
    """The elements of ``tags`` found in ``values``: distinct, in ``tags`` order.

    A NULL array gives NULL and no match gives ``[]``.
    """
    return F.array_intersect(F.col(tags) if isinstance(tags, str) else tags, string_array(values))


def has_tag(tags: Column | str, tag: str) -> Column:
    """True when ``tags`` holds exactly ``tag``; NULL arrays and NULL elements give False."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.array_contains(col, F.lit(tag)), F.lit(False))


def join_text(arr: Column | str, sep: str = "_") -> Column:
    """Join an array into text; NULL gives ``""`` and NULL elements are skipped."""
    return F.concat_ws(sep, F.col(arr) if isinstance(arr, str) else arr)


def bracket_list(arr: Column | str) -> Column:
    """Render an array as ``[a, b]`` text; NULL stays NULL."""
    col = F.col(arr) if isinstance(arr, str) else arr
    return F.concat(F.lit("["), F.array_join(col, ", ", "NULL"), F.lit("]"))


def cut_text(text: Column | str, width: int = 100) -> Column:
    """Cut text longer than ``width`` code points to ``width - 3`` plus ``...``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(F.length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))).otherwise(col)


def sorted_distinct(arr: Column) -> Column:
    """Distinct non-NULL elements sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def non_null_tags(arr: Column) -> Column:
    """Distinct non-NULL elements, in first-occurrence order."""
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))


def array_len(arr: Column | str) -> Column:
    """Number of elements; NULL arrays count 0 whatever the session's ANSI setting."""
    col = F.col(arr) if isinstance(arr, str) else arr
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col))


def repeated_values(arr: Column) -> Column:
    """The distinct non-NULL elements that occur more than once."""
    return F.array_distinct(F.filter(arr, lambda x, i: F.array_position(arr, x) <= i))
