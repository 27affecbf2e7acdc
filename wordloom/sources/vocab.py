"""Vocabularies: tables that keep their size however large the dictionary grows.

The taxonomy, the tag sets, the capture rules and the schema registry list what a
language can have, not what the entries hold, so they may become constants of a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def read_vocabulary(df: DataFrame) -> list:
    """All rows of a vocabulary table. Don't pass tables that grow with the entries."""
    return df.collect()
