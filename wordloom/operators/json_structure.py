"""The structure of JSON lines: which keys they have, and of which types.

Every line is looked at where it lies. What a line yields is small beside the line, and is
counted for each file before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.json_values import parse_object, storable, types_by_path, types_of_schema


def value_schemas(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, column_name, json_schema``: one row for each top-level key of a line.

    ``json_schema`` lists ``path:type`` for the value, ``$``, and everything inside it, sorted and each
    once. Lines that aren't one JSON object have no rows.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, schemas = [], [], []
            for row, line in enumerate(batch["line"].to_pylist()):
                for key, value in (parse_object(line) or {}).items():
                    found = {f"{path}:{'number' if kind == 'integer' else kind}" for path, kind in types_by_path(value, "$")}
                    rows.append(row)
                    keys.append(storable(key))
                    schemas.append([storable(x) for x in sorted(found)])
            place = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["file_name"].take(place), batch["line_no"].take(place), pa.array(keys, pa.string()), pa.array(schemas, pa.list_(pa.string()))],
                ["file_name", "line_no", "column_name", "json_schema"],
            )

    return lines.select("file_name", "line_no", "line").mapInArrow(
        describe, "file_name string, line_no long, column_name string, json_schema array<string>"
    )


def unknown_fields(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``file_name, path, json_type, n_lines``: what the lines of each file have and ``schema`` lacks.

    NULL values have no type, so they are never unknown. Lines that aren't one JSON object are left out.
    """
    known = types_of_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, line in enumerate(batch["line"].to_pylist()):
                for key, value in (parse_object(line) or {}).items():
                    for pair in types_by_path(value, key) - known:
                        if pair[1] != "null":
                            rows.append(row)
                            found.append(pair)
            yield pa.RecordBatch.from_arrays(
                [batch["file_name"].take(pa.array(rows, pa.int64())), pa.array([storable(p) for p, _ in found], pa.string()),
                 pa.array([kind for _, kind in found], pa.string())],
                ["file_name", "path", "json_type"],
            )

    pairs = lines.select("file_name", "line").mapInArrow(compare, "file_name string, path string, json_type string")
    return pairs.groupBy("file_name", "path", "json_type").agg(F.count(F.lit(1)).alias("n_lines"))
