"""Spark types of the dictionary data model."""

from __future__ import annotations

from pyspark.sql import types as T

FORM_TYPE = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("raw_tags", T.ArrayType(T.StringType())),
    T.StructField("ipa", T.StringType()),
    T.StructField("roman", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("head_nr", T.LongType()),
    T.StructField("ruby", T.ArrayType(T.ArrayType(T.StringType()))),
])

SENSE_TYPE = T.StructType([
    T.StructField("glosses", T.ArrayType(T.StringType())),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("form_of", T.ArrayType(T.StructType([T.StructField("word", T.StringType())]))),
    T.StructField("examples", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("english", T.StringType()),
    ]))),
])

RELATION_TYPE = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# Relation columns of an entry, in the order they are reported.
RELATION_COLUMNS = ("synonyms", "antonyms", "derived", "related")

# Nested columns of an entry, in column order.
NESTED_COLUMNS = ("forms", "senses", "synonyms", "antonyms", "derived", "related", "categories")

# Scalar columns of an entry that come from the dictionary itself.
SCALAR_COLUMNS = (
    "word", "lang", "lang_code", "pos", "original_title", "source",
    "etymology_number", "etymology_text",
)

# The fields a dump line may carry: every entry column but the id and the audit dates.
ENTRY_FIELDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("lang_code", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("etymology_number", T.LongType()),
        T.StructField("etymology_text", T.StringType()),
        T.StructField("forms", T.ArrayType(FORM_TYPE)),
        T.StructField("senses", T.ArrayType(SENSE_TYPE)),
    ]
    + [T.StructField(c, T.ArrayType(RELATION_TYPE)) for c in RELATION_COLUMNS]
    + [T.StructField("categories", T.ArrayType(T.StringType()))]
)

# A stored entry: id, dictionary fields and audit dates.
ENTRY_SCHEMA = T.StructType(
    [T.StructField("entry_id", T.LongType())]
    + list(ENTRY_FIELDS.fields)
    + [
        T.StructField("date_added", T.TimestampNTZType()),
        T.StructField("date_edited", T.TimestampNTZType()),
    ]
)

# Columns whose content the natural key (lang, word, pos, etymology_number) does not cover.
CONTENT_COLUMNS = (
    "lang_code", "original_title", "source", "etymology_text",
    "forms", "senses", "synonyms", "antonyms", "derived", "related", "categories",
)

NATURAL_KEY = ("lang", "word", "pos", "etymology_number")

DUMP_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

WORD_FORM_COLUMNS = (
    "entry_id", "word", "lang", "pos", "form_idx",
    "form", "tags", "raw_tags", "ipa", "roman", "source", "head_nr", "ruby",
)
