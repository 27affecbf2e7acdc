"""Jobs over senses and definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import senses as ops
from wordloom.session import fresh_dir
from wordloom.sources.stages import read_stage, write_stage
from wordloom.sources.tables import read_entries

# DuckDB SQL: one row per sense, or one sense-less row for an entry without senses.
SENSE_ROWS_CTE = """
WITH sr AS (
  SELECT e.entry_id,
         CASE WHEN len(e.senses) > 0 THEN i - 1 END::INTEGER AS sense_idx,
         CASE WHEN len(e.senses) > 0 THEN array_to_string(e.senses[i].glosses, '###') END AS glosses_text,
         CASE WHEN len(e.senses) > 0 THEN e.senses[i].tags END AS tags
  FROM lex_entries e,
       LATERAL (SELECT unnest(range(1, greatest(coalesce(len(e.senses), 0), 1) + 1)) AS i) r
)
"""


def sense_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per sense with its glosses joined into one text."""
    return ops.sense_rows(read_entries(spark, root))


SENSE_ROWS_SQL = SENSE_ROWS_CTE + "SELECT * FROM sr"


def dictionary_senses(spark: SparkSession, root: str) -> DataFrame:
    """The senses that define a word: sense rows without the ``form-of`` tag."""
    return ops.dictionary_senses(ops.sense_rows(read_entries(spark, root)))


DICTIONARY_SENSES_SQL = SENSE_ROWS_CTE + """
SELECT * FROM sr WHERE NOT coalesce(list_contains(tags, 'form-of'), false)
"""


def build_definitions(spark: SparkSession, root: str, out: str | None = None,
                      separator: str = "\n\n") -> DataFrame:
    """One definition text per dictionary entry; writes the definitions stage by language."""
    target = out or fresh_dir(spark, "definitions")
    defs = ops.definitions(read_entries(spark, root), separator)
    write_stage(defs, target)
    return read_stage(spark, target, schema=defs.schema, columns=defs.columns)


BUILD_DEFINITIONS_SQL = """
WITH k AS (
  SELECT entry_id, word, lang, pos, senses,
         list_filter(senses, lambda s: NOT coalesce(list_contains(s.tags, 'form-of'), false)) AS kept
  FROM lex_entries)
SELECT entry_id, word, lang, pos,
       coalesce(array_to_string(list_filter(list_transform(kept, lambda s: array_to_string(s.glosses, '###')),
                                            lambda x: x IS NOT NULL), chr(10) || chr(10)), '') AS filtered_glosses
FROM k
WHERE coalesce(len(senses), 0) = 0 OR len(kept) > 0
"""
