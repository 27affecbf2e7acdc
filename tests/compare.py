"""Comparing a Spark result with rows computed another way, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def norm(v):
    """A hashable, engine-neutral form of a cell value."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("map", tuple(sorted((k, norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    cols = list(columns)
    rows = con.sql(f"SELECT {', '.join(_q(c) for c in cols)} FROM rel").fetchall()
    return Counter(tuple(norm(x) for x in r) for r in rows)


def _q(c: str) -> str:
    return '"' + c.replace('"', '""') + '"'


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
