"""Column helpers, JSON Lines reading, generic ids, pivots and stage-to-stage jobs."""

from __future__ import annotations

import pytest
from builders import GOLDEN, entries_df
from pyspark.sql import functions as F

from wordloom.operators import columns, inventory, serialization
from wordloom.sources.jsonl import read_entries_jsonl


def test_basic_info_keeps_flat_columns(spark):
    info = columns.basic_info(entries_df(spark, GOLDEN))
    assert info.columns == ["entry_id", "word", "lang", "lang_code", "pos", "original_title", "source",
                            "etymology_number", "etymology_text", "date_added", "date_edited"]


def test_map_and_fold(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    mapped = columns.map_columns(df, ["a", "b"], lambda c: F.col(c) * 10)
    assert tuple(mapped.collect()[0]) == (10, 20, 3)
    folded = columns.fold_columns(df, "s", ["a", "b", "c"], lambda x, y: x + y)
    assert folded.collect()[0]["s"] == 6
    single = columns.fold_columns(df, "s", ["c"], lambda x, y: x + y)
    assert single.collect()[0]["s"] == 3
    with pytest.raises(ValueError):
        columns.fold_columns(df, "s", [], lambda x, y: x + y)


def test_stringify_arrays(spark):
    df = spark.createDataFrame(
        [(["a", None, "b"], [["ä", "b"]]), (None, None), ([], [])],
        "tags array<string>, ruby array<array<string>>",
    )
    rows = columns.stringify_arrays(df).collect()
    assert [tuple(r) for r in rows] == [("a_b", '[["ä","b"]]'), ("", None), ("", "[]")]


def test_filters(spark):
    forms = entries_df(spark, GOLDEN).select("entry_id", "pos", F.col("forms").alias("f"))
    assert {r["entry_id"] for r in columns.filter_by_feature(forms, "f", 1).collect()} == {1, 3}
    assert {r["entry_id"] for r in columns.filter_by_pos(forms, keep=["adj"]).collect()} == {4}
    assert {r["entry_id"] for r in columns.filter_by_pos(forms, drop=["noun"]).collect()} == {4, 5}


def test_read_jsonl_with_fixed_schema(spark, tmp_path):
    # Made-up dump lines: one valid, one truncated, one with keys differing only by case.
    path = tmp_path / "dump.jsonl"
    path.write_text('{"word": "a", "lang": "X", "etymology_number": 2}\n'
                    '{"word": "b", "lang"\n'
                    '{"word": "c", "Word": "C", "lang": "X"}\n', encoding="utf-8")
    df = read_entries_jsonl(spark, str(path))
    rows = df.collect()
    assert len(rows) == 3
    assert [r["bad_line"] for r in rows if r["bad_line"] is not None] == ['{"word": "b", "lang"']
    assert {r["word"]: r["extra"] for r in rows if r["bad_line"] is None} == {"a": {}, "c": {"Word": '"C"'}}


def test_pivot_and_cell_schemas(spark):
    inv = inventory.tag_inventory(entries_df(spark, GOLDEN))
    piv = {r["lang"]: r for r in inventory.tags_by_pos_pivot(inv, ["noun", "adj"]).collect()}
    assert piv["German"]["adj"] == ["comparative"] and piv["German"]["noun"] in (None, [])
    text = serialization.columns_to_json(entries_df(spark, GOLDEN).select("entry_id", "forms"), ["forms"])
    cells = serialization.json_cell_schemas(text, ["forms"]).collect()
    assert all(r["forms"] is None or r["forms"].startswith("ARRAY") for r in cells)
    merged = serialization.json_column_schemas(text, ["forms"]).collect()[0]["forms"]
    assert merged.startswith("ARRAY")
