"""Jobs that look at the structure of a newer dump before its data is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.dump import first_deliveries, lang_code_of
from wordloom.operators.json_structure import unknown_fields, value_schemas
from wordloom.schemas import ENTRY_FIELDS
from wordloom.sources.tables import read_dump_lines


def json_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The own schema of every top-level value of the dump, to compare a column from entry to entry."""
    return value_schemas(first_deliveries(read_dump_lines(spark, root)))


def dump_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per language, fields and JSON types of the dump that entries have no place for.

    An unknown field and everything inside it are reported each, with the number of lines and
    files that have them.
    """
    found = unknown_fields(first_deliveries(read_dump_lines(spark, root)), ENTRY_FIELDS)
    return found.groupBy(lang_code_of(F.col("file_name")).alias("lang_code"), "path", "json_type").agg(
        F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_files")
    )


# DuckDB SQL of the same result. A path of n steps is found by taking n steps into each line.
DUMP_SCHEMA_DRIFT_SQL = """
WITH RECURSIVE first AS (
  SELECT file_name, line_no, arg_min(line, {'a': arrived_at, 'l': line}) AS line FROM dump_lines GROUP BY ALL
),
walk AS (
  SELECT file_name, line_no, '' AS path, line::JSON AS value FROM first WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  UNION ALL
  SELECT file_name, line_no, path || step, inner_value FROM (
    SELECT file_name, line_no, path, unnest(CASE json_type(value)
      WHEN 'OBJECT' THEN list_transform(json_keys(value), lambda k: {
        's': CASE WHEN path = '' THEN k ELSE '.' || k END, 'v': json_extract(value, '$."' || k || '"')})
      WHEN 'ARRAY' THEN list_transform(json_extract(value, '$[*]'), lambda x: {'s': '[]', 'v': x}) END) AS u
    FROM walk WHERE json_type(value) IN ('OBJECT', 'ARRAY')) x, LATERAL (SELECT u.s AS step, u.v AS inner_value) y
),
typed AS (
  SELECT DISTINCT file_name, line_no, path, CASE json_type(value)
    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
    ELSE lower(json_type(value)) END AS json_type
  FROM walk WHERE path <> '' AND json_type(value) <> 'NULL'
),
known AS (
  SELECT unnest(['word', 'lang', 'lang_code', 'pos', 'original_title', 'source', 'etymology_text', 'categories[]',
                 'forms[].form', 'forms[].tags[]', 'forms[].raw_tags[]', 'forms[].ipa', 'forms[].roman', 'forms[].source',
                 'forms[].ruby[][]', 'senses[].glosses[]', 'senses[].tags[]', 'senses[].form_of[].word',
                 'senses[].examples[].text', 'senses[].examples[].english', 'synonyms[].word', 'synonyms[].tags[]',
                 'antonyms[].word', 'antonyms[].tags[]', 'derived[].word', 'derived[].tags[]', 'related[].word',
                 'related[].tags[]']) AS path, 'string' AS json_type
  UNION ALL SELECT unnest(['etymology_number', 'forms[].head_nr']), 'integer'
  UNION ALL SELECT unnest(['forms[]', 'senses[]', 'senses[].form_of[]', 'senses[].examples[]', 'synonyms[]', 'antonyms[]',
                           'derived[]', 'related[]']), 'object'
  UNION ALL SELECT unnest(['forms', 'forms[].tags', 'forms[].raw_tags', 'forms[].ruby', 'forms[].ruby[]', 'senses',
                           'senses[].glosses', 'senses[].tags', 'senses[].form_of', 'senses[].examples', 'synonyms',
                           'synonyms[].tags', 'antonyms', 'antonyms[].tags', 'derived', 'derived[].tags', 'related',
                           'related[].tags', 'categories']), 'array'
)
SELECT split_part(file_name, '/', 1) AS lang_code, path, json_type, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM typed ANTI JOIN known USING (path, json_type) GROUP BY ALL
"""
