"""Jobs that serialise nested columns, keep the JSON store and reshape nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import serialization as ops
from wordloom.operators.nested import explode_all, flatten_structs
from wordloom.schemas import NESTED_COLUMNS
from wordloom.session import fresh_dir
from wordloom.sources.exports import JSON_OPTIONS, write_single_file
from wordloom.sources.tables import read_entries


def entries_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Every nested column of the entries as JSON text; scalar columns as they are."""
    return ops.columns_to_json(read_entries(spark, root), NESTED_COLUMNS)


def entries_to_binary(spark: SparkSession, root: str) -> DataFrame:
    """Every nested column of the entries as the UTF-8 bytes of its JSON text."""
    return ops.columns_to_binary(read_entries(spark, root), NESTED_COLUMNS)


def json_schema_registry(spark: SparkSession, root: str) -> DataFrame:
    """Per language and nested column, the schema that parses the column's JSON text back."""
    return ops.schema_registry(read_entries(spark, root), NESTED_COLUMNS)


def json_store_init(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Initialise the JSON store with every entry (insert-only) and record the column schemas.

    Without ``store`` a new, empty store folder is created, so every entry is
    inserted; pointing at an existing store inserts only unseen ids.
    """
    target = store or fresh_dir(spark, "json_store")
    entries = read_entries(spark, root).drop("date_added", "date_edited")
    return ops.json_store_insert(spark, entries, target, NESTED_COLUMNS)


def flatten_entry_structs(spark: SparkSession, root: str) -> DataFrame:
    """Every struct path of the entries as its own column; leaves under arrays as parallel arrays."""
    return flatten_structs(read_entries(spark, root), sep="_")


def explode_all_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Every array column exploded at every depth until none remain, structs flattened on the way."""
    # Inflection tables are the longest arrays by far.
    return explode_all(read_entries(spark, root), last=["forms"])


def export_entries_jsonl(spark: SparkSession, root: str, lang: str = "Russian",
                         out: str | None = None) -> DataFrame:
    """Export one language's entries as one JSON Lines file ``{lang}_entries.json``, in id order.

    Nesting is kept. The scan reads only that language's rows; the sort runs
    in parallel and one task writes the file. Returns the file read back.
    """
    target = out or fresh_dir(spark, "export")
    entries = read_entries(spark, root)
    rows = entries.where(F.col("lang") == lang)
    path = f"{target}/{lang}_entries.json"
    write_single_file(rows, path, "json", order_by=("entry_id",))
    return spark.read.options(**JSON_OPTIONS).schema(entries.schema).json(path)


FLATTEN_ENTRY_STRUCTS_SQL = """
SELECT entry_id, word, lang, lang_code, pos, original_title, source, etymology_number, etymology_text,
  list_transform(forms, lambda f: f.form) AS forms_form,
  list_transform(forms, lambda f: f.tags) AS forms_tags,
  list_transform(forms, lambda f: f.raw_tags) AS forms_raw_tags,
  list_transform(forms, lambda f: f.ipa) AS forms_ipa,
  list_transform(forms, lambda f: f.roman) AS forms_roman,
  list_transform(forms, lambda f: f.source) AS forms_source,
  list_transform(forms, lambda f: f.head_nr) AS forms_head_nr,
  list_transform(forms, lambda f: f.ruby) AS forms_ruby,
  list_transform(senses, lambda s: s.glosses) AS senses_glosses,
  list_transform(senses, lambda s: s.tags) AS senses_tags,
  list_transform(senses, lambda s: list_transform(s.form_of, lambda x: x.word)) AS senses_form_of_word,
  list_transform(senses, lambda s: list_transform(s.examples, lambda x: x.text)) AS senses_examples_text,
  list_transform(senses, lambda s: list_transform(s.examples, lambda x: x.english)) AS senses_examples_english,
  list_transform(synonyms, lambda x: x.word) AS synonyms_word,
  list_transform(synonyms, lambda x: x.tags) AS synonyms_tags,
  list_transform(antonyms, lambda x: x.word) AS antonyms_word,
  list_transform(antonyms, lambda x: x.tags) AS antonyms_tags,
  list_transform(derived, lambda x: x.word) AS derived_word,
  list_transform(derived, lambda x: x.tags) AS derived_tags,
  list_transform(related, lambda x: x.word) AS related_word,
  list_transform(related, lambda x: x.tags) AS related_tags,
  categories, date_added, date_edited
FROM lex_entries
"""

EXPORT_ENTRIES_JSONL_SQL = "SELECT * FROM lex_entries WHERE lang = 'Russian'"
