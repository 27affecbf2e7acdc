"""JSON of unknown structure: schemas of values, lossless reading and taxonomy files."""

from __future__ import annotations

import json

import pytest
from datasets import data_dir, duck

from wordloom.functions.json_values import compact, parse, parse_object, types_of_schema
from wordloom.operators.json_structure import unknown_fields, value_schemas
from wordloom.operators.taxonomy import pairs_of_taxonomies, taxonomies_from_json
from wordloom.plans import structure
from wordloom.schemas import ENTRY_FIELDS
from wordloom.sources.jsonl import read_entries_jsonl


def plain_types(value, path="$"):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    found = {f"{path}:{names[type(value)]}"}
    if isinstance(value, dict):
        found = found.union(*(plain_types(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        found = found.union(*(plain_types(v, f"{path}[]") for v in value))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_json_schemas_match_plain_python(spark, scale):
    want = set()
    for file, number, line in duck(data_dir(scale)).sql(
        "SELECT file_name, line_no, arg_min(line, {'a': arrived_at, 'l': line}) FROM dump_lines GROUP BY ALL"
    ).fetchall():
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            want |= {(file, number, k, tuple(sorted(plain_types(v)))) for k, v in value.items()}
    found = structure.json_schemas(spark, data_dir(scale)).collect()
    assert len(found) == len(want) and {(*r[:3], tuple(r[3])) for r in found} == want


def test_value_schemas_of_odd_lines(spark):
    # Deliberately malformed and unusual lines, made up for the test.
    lines = [None, "", "[1]", '{"a": 1} x', "{'a': 1}", '{"a": NaN}', "[" * 100_000, '{"a": [{"b.c": null}, 1e5, {"b": [[]]}], "é\\ud800": true, "": {}}']
    rows = value_schemas(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")).collect()
    assert [tuple(r) for r in rows] == [
        ("f", 7, "a", ["$:array", "$[].b.c:null", "$[].b:array", "$[].b[]:array", "$[]:number", "$[]:object"]),
        ("f", 7, "é?", ["$:boolean"]), ("f", 7, "", ["$:object"]),
    ]


def test_compact_text_keeps_what_was_written():
    text = '{ "b" : [ 1.50, -0, 1E+2, 123456789012345678901234567890 ], "a b" : "\\u00e9 \\"\\n\\ud83d\\ude00 \\/ \\ud800", "c": { } }'
    assert compact(parse(text)) == '{"b":[1.50,-0,1E+2,123456789012345678901234567890],"a b":"é \\"\\n😀 / \\ud800","c":{}}'
    assert parse_object("[]") is None and parse_object(None) is None


def test_unknown_fields(spark):
    assert ("forms[].ruby[][]", "string") in types_of_schema(ENTRY_FIELDS) and ("forms[].head_nr", "integer") in types_of_schema(ENTRY_FIELDS)
    lines = ['{"word": 5, "Word": "x", "pos": null, "forms": [{"head_nr": 1.0}, {"head_nr": 2, "new": [{"x": null}]}]}', '{"word": 7}', '{"word": "x"}', "{"]
    frame = spark.createDataFrame([("f", x) for x in lines], "file_name string, line string")
    assert sorted(map(tuple, unknown_fields(frame, ENTRY_FIELDS).collect())) == [
        ("f", "Word", "string", 1), ("f", "forms[].head_nr", "number", 1), ("f", "forms[].new", "array", 1), ("f", "forms[].new[]", "object", 1),
        ("f", "word", "integer", 2),
    ]


def test_read_entries_loses_nothing(spark, tmp_path):
    # Deliberately malformed and unusual lines, made up for the test.
    lines = ['{"word": "a", "sounds": [ {"ipa" : "\\u00e9", "n": 1.0} ], "etymology_number": 2}', '{"word": 5}', " \t", "x", '{"word": "a"}', '{"word": "a"}']
    (tmp_path / "plain" / "deep").mkdir(parents=True)
    (tmp_path / "plain" / "deep" / "one.jsonl").write_text("\n".join(lines), encoding="utf-8")
    spark.createDataFrame([(x, "1/2") for x in lines], "line string, file_name string").write.partitionBy("file_name").text(str(tmp_path / "named"))
    for folder, name in (("plain", "one.jsonl"), ("named", "1/2")):
        rows = read_entries_jsonl(spark, str(tmp_path / folder)).collect()
        assert all(r.file_name.endswith(name) for r in rows)
        assert sorted(((r.word, r.etymology_number, r.extra, r.bad_line) for r in rows), key=str) == [
            ("a", 2, {"sounds": '[{"ipa":"é","n":1.0}]'}, None), ("a", None, {}, None), ("a", None, {}, None),
            (None, None, None, "x"), (None, None, None, '{"word": 5}'),
        ]


def test_taxonomy_files(spark):
    files = {
        "good": '{"b": ["x", null, "x", "\\u00e9"], "a": null, "c": [null], "b": ["z"]}', "empty": "{}", "list": "[]", "text": '{"a": "x"}',
        "number": '{"a": [1]}', "cut": '{"a": ["x"]', "none": None, "blank": "",
    }
    found = taxonomies_from_json(spark.createDataFrame(list(files.items()), "file_name string, content string"))
    assert {r.file_name for r in found.where("categories is null").collect()} == set(files) - {"good", "empty"}
    assert sorted(map(tuple, pairs_of_taxonomies(found).collect()), key=str) == [("good", 1, "b", "z"), ("good", 2, "a", None), ("good", 3, "c", None)]
