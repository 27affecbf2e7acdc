"""Small entry tables built by the tests themselves."""

from __future__ import annotations

import datetime

from wordloom.schemas import ENTRY_SCHEMA

STAMP = datetime.datetime(2026, 1, 1, 12, 0, 0)


def entries_df(spark, rows: list[dict]):
    """Entries with the full entry schema; absent fields are NULL, dates default to STAMP."""
    names = [f.name for f in ENTRY_SCHEMA.fields]
    full = []
    for r in rows:
        d = {n: r.get(n) for n in names}
        d["date_added"] = r.get("date_added", STAMP)
        d["date_edited"] = r.get("date_edited", STAMP)
        full.append(tuple(_fill(d[n], f.dataType) for n, f in zip(names, ENTRY_SCHEMA.fields)))
    return spark.createDataFrame(full, ENTRY_SCHEMA)


def _fill(value, dtype):
    from pyspark.sql import types as T

    if value is None:
        return None
    if isinstance(dtype, T.ArrayType):
        return [_fill(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.StructType):
        return tuple(_fill(value.get(f.name), f.dataType) for f in dtype.fields)
    return value


# Five hand-written entries covering missing forms, untagged forms, form-of senses
# and an entry whose only sense is empty (made up for the tests).
GOLDEN = [
    {"entry_id": 1, "word": "стол", "lang": "Russian", "pos": "noun", "forms": [
        {"form": "стол", "tags": ["nominative", "singular"]},
        {"form": "стол", "tags": ["accusative", "singular"]},
        {"form": "столик", "tags": ["diminutive"]},
        {"form": "stol", "tags": ["romanization"]}],
     "senses": [{"glosses": ["table"]}, {"glosses": ["food", "board"], "tags": ["dated"]}]},
    {"entry_id": 2, "word": "стола", "lang": "Russian", "pos": "noun",
     "senses": [{"glosses": ["genitive of стол"], "tags": ["form-of", "genitive"]}]},
    {"entry_id": 3, "word": "talo", "lang": "Finnish", "pos": "noun", "forms": [
        {"form": "talossa", "tags": ["inessive", "singular"]}, {"form": "talot"}, {"form": "talo-", "tags": []}],
     "senses": [{"glosses": ["house"], "tags": []}, {"glosses": ["variant"], "tags": ["form-of"]}]},
    {"entry_id": 4, "word": "schnell", "lang": "German", "pos": "adj",
     "forms": [{"form": "schneller", "tags": ["comparative"]}]},
    {"entry_id": 5, "word": "und", "lang": "German", "pos": "conj", "forms": [], "senses": [{}]},
]

# A small taxonomy for the tests: an empty category, a repeated tag, and a tag
# (diminutive) in three categories, comparative in two.
TAXONOMY = [
    ("case", ["nominative", "accusative", "genitive", "inessive", "comparative"]),
    ("number", ["singular", "plural", "singular"]),
    ("affect", ["diminutive"]),
    ("degree", ["comparative", "superlative"]),
    ("morphological_derivations", ["diminutive"]),
    ("variation", ["diminutive"]),
    ("clusivity", []),
]


def taxonomy_df(spark, taxonomy=TAXONOMY):
    rows = [(name, i + 1, tags) for i, (name, tags) in enumerate(taxonomy)]
    return spark.createDataFrame(rows, "category string, position int, tags array<string>")
