"""Text normalisation.

Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched
pandas UDF: one vectorised call per batch of rows, never per row.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _make_nfc_strip():
    # Built inside a function so the UDF is shipped by value and executors
    # need nothing but the standard library to run it.
    import unicodedata

    def one(value):
        return unicodedata.normalize("NFC", value).strip()

    @pandas_udf("string")
    def nfc_strip(values: pd.Series) -> pd.Series:
        """Unicode NFC form with leading and trailing white space removed; NULL stays NULL."""
        return values.map(one, na_action="ignore")

    return nfc_strip


@functools.cache
def nfc_strip_udf():
    """The NFC-and-strip pandas UDF, created once a session exists."""
    return _make_nfc_strip()


def normalized(col: Column | str) -> Column:
    """Unicode NFC form with outer white space removed; NULL stays NULL."""
    return nfc_strip_udf()(F.col(col) if isinstance(col, str) else col)
