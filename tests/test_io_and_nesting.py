"""Round trips through JSON, bytes, CSV, single files and stages; schema-driven nesting."""

from __future__ import annotations

import json
import os
import re

import pytest
from builders import GOLDEN, entries_df
from compare import spark_rows
from datasets import data_dir
from pyspark.sql import functions as F
from wordloom.operators import combine, nested, serialization
from wordloom.plans import serialization as ser_jobs
from wordloom.plans import word_forms as wf_jobs
from wordloom.schemas import NESTED_COLUMNS
from wordloom.sources import exports, tables
from wordloom.sources.tables import read_entries


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_json_and_binary_round_trip(spark, scale):
    root = data_dir(scale)
    entries = read_entries(spark, root)
    types = serialization.column_types(entries)
    text = ser_jobs.entries_to_json(spark, root)
    assert all(dict(text.dtypes)[c] == "string" for c in NESTED_COLUMNS)
    back = serialization.columns_from_json(text, types)
    assert spark_rows(back) == spark_rows(entries)
    binary = ser_jobs.entries_to_binary(spark, root)
    assert all(dict(binary.dtypes)[c] == "binary" for c in NESTED_COLUMNS)
    decoded = binary.withColumns({c: F.decode(c, "UTF-8") for c in NESTED_COLUMNS})
    assert spark_rows(serialization.columns_from_json(decoded, types)) == spark_rows(entries)
    registry = ser_jobs.json_schema_registry(spark, root)
    langs = {r["lang"] for r in entries.select("lang").distinct().collect() if r["lang"] is not None}
    assert registry.count() == len(langs) * len(NESTED_COLUMNS)
    assert spark_rows(serialization.columns_from_registry(text, registry)) == spark_rows(entries)


def test_json_store_inserts_once(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = ser_jobs.json_store_init(spark, small, store=store)
    n = read_entries(spark, small).count()
    assert first.count() == n
    again = ser_jobs.json_store_init(spark, small, store=store)
    assert again.count() == 0
    assert spark.read.parquet(f"{store}/rows").count() == n
    registry = spark.read.parquet(f"{store}/schemas")
    assert registry.count() == registry.select("language", "column_name").distinct().count()


def test_export_single_jsonl_keeps_order_and_nesting(spark, small, tmp_path):
    out = str(tmp_path / "export")
    back = ser_jobs.export_entries_jsonl(spark, small, lang="Russian", out=out)
    files = os.listdir(out)
    assert files == ["Russian_entries.json"]
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    ids = [int(line.split('"entry_id":')[1].split(",")[0]) for line in lines]
    assert ids == sorted(ids)
    want = read_entries(spark, small).where(F.col("lang") == "Russian")
    assert spark_rows(back) == spark_rows(want)


def test_csv_round_trip_and_single_file(spark, tmp_path):
    # Made-up cells with quotes, commas, newlines, padding and non-Latin text.
    rows = [(1, 'say "hi", then\nleave'), (2, "  padded  "), (3, "стол"), (4, "書く"), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "k int, text string")
    folder = str(tmp_path / "csv")
    exports.write_csv(df, folder)
    back = exports.read_csv(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    single = str(tmp_path / "one.csv")
    exports.write_single_file(df.repartition(3), single, "csv", order_by=("k",))
    with open(single, encoding="utf-8") as fh:
        content = fh.read()
    assert content.count("k,text") == 1
    back1 = exports.read_csv(spark, single, df.schema)
    assert [r["k"] for r in back1.collect()] == [1, 2, 3, 4, 5, 6]
    assert sorted(back1.collect()) == sorted(df.collect())
    with pytest.raises(FileExistsError):
        exports.write_single_file(df, single, "csv")


def test_word_forms_csv_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "wf")
    back = wf_jobs.word_forms_as_text(spark, small, out=out)
    want = wf_jobs.word_forms_text(read_entries(spark, small))
    assert spark_rows(back) == spark_rows(want)


def test_single_file_is_sorted_by_many_tasks(spark, tmp_path, monkeypatch):
    """The task that writes the file sorts nothing, and the rows are in order."""
    plans = []
    write = type(spark.range(1)).write
    monkeypatch.setattr(type(spark.range(1)), "write", property(lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write.fget(df)))
    path = str(tmp_path / "one.json")
    exports.write_single_file(spark.range(20_000).orderBy(F.rand(3)), path, "json", order_by=("id",))
    assert plans and not any("Sort" in p for p in plans)
    with open(path) as f:
        assert [json.loads(line)["id"] for line in f] == list(range(20_000))


def test_explode_and_flatten_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, [1, 2], ["a", "b", "c"]), (2, None, [])], "id int, xs array<int>, ys array<string>"
    )
    out = nested.explode_columns(df, ["xs", "ys"])
    counts = {r["id"]: 0 for r in df.collect()}
    for r in out.collect():
        counts[r["id"]] += 1
    assert counts == {1: 6, 2: 1}

    entries = entries_df(spark, [{"entry_id": 9, "lang": "x", "pos": "y", "senses": [
        {"glosses": ["g"], "examples": [{"text": "t1", "english": "e1"}, {"text": "t2"}]}, None]}])
    flat = nested.flatten_structs(entries)
    row = flat.collect()[0]
    assert row["senses_examples_text"] == [["t1", "t2"], None]
    assert row["senses_glosses"] == [["g"], None]
    assert row["forms_form"] is None
    kept = nested.flatten_structs(entries, max_depth=1)
    assert "senses_examples" in kept.columns
    exploded = nested.explode_all(entries)
    assert not any(t.startswith("array") or t.startswith("struct") for _, t in exploded.dtypes)
    assert exploded.count() == 3


def test_explode_all_row_count(spark, small):
    entries = read_entries(spark, small)
    cols = ["forms", "senses"]
    sub = entries.select("entry_id", *cols)
    got = nested.explode_all(sub).count()
    want = 0
    for r in sub.collect():
        n_forms = 0
        for f in r["forms"] or [None]:
            if f is None:
                n_forms += 1
                continue
            ruby = f["ruby"] or [None]
            n_ruby = sum(max(1, len(x or [])) for x in ruby)
            n_forms += max(1, len(f["tags"] or [])) * max(1, len(f["raw_tags"] or [])) * n_ruby
        n_senses = 0
        for s in r["senses"] or [None]:
            if s is None:
                n_senses += 1
                continue
            n_senses += (max(1, len(s["glosses"] or [])) * max(1, len(s["tags"] or []))
                         * max(1, len(s["form_of"] or [])) * max(1, len(s["examples"] or [])))
        want += n_forms * n_senses
    assert got == want


def test_union_of_stages_with_different_columns(spark, tmp_path):
    a = spark.createDataFrame([(1, "ru", "x")], "entry_id long, lang string, roman string")
    b = spark.createDataFrame([(2, "fi", "/i/")], "entry_id long, lang string, ipa string")
    a.write.parquet(str(tmp_path / "a"))
    b.write.parquet(str(tmp_path / "b"))
    u = combine.union_stages(spark, [str(tmp_path / "a"), str(tmp_path / "b")], ["entry_id", "lang", "roman", "ipa"])
    assert sorted(tuple(r) for r in u.collect()) == [(1, "ru", "x", None), (2, "fi", None, "/i/")]
    published = combine.publish_union(spark, [str(tmp_path / "a"), str(tmp_path / "b")], str(tmp_path / "all"))
    assert published.count() == 2


def test_natural_outer_merge_keeps_null_rules(spark):
    left = spark.createDataFrame([(1, None, "l")], "x int, y int, a string")
    right = spark.createDataFrame([(1, None, "r")], "x int, y int, b string")
    assert combine.natural_outer_merge([left, right]).count() == 2
    with pytest.raises(ValueError):
        combine.natural_outer_merge([left, spark.createDataFrame([(1,)], "z int")])
    with pytest.raises(ValueError):
        combine.outer_join(left, right, None)


def test_taxonomy_from_json_file(spark, tmp_path):
    from wordloom.operators.taxonomy import load_taxonomy, read_taxonomy_json

    path = tmp_path / "taxonomy.json"
    path.write_text('{"case": ["nominative", "genitive"], "empty": [], "number": ["plural", "plural"]}',
                    encoding="utf-8")
    tax = load_taxonomy(read_taxonomy_json(spark, str(path)))
    assert tax == [("case", ["nominative", "genitive"]), ("empty", []), ("number", ["plural", "plural"])]
    bad = tmp_path / "bad.json"
    bad.write_text('{"case": ["nominative"', encoding="utf-8")
    with pytest.raises(Exception):
        read_taxonomy_json(spark, str(bad)).collect()


def test_table_paths(small):
    assert tables.table_path(small, "lex_entries").endswith("lex_entries.parquet")
    assert combine.union_all is not None
    assert entries_df is not None and GOLDEN


def test_csv_keeps_null_marker_text(spark, tmp_path):
    """NULL, the empty text and texts that look like the marker for NULL stay apart."""
    df = spark.createDataFrame([(0, None), (1, ""), (2, "\\N"), (3, "\\\\N"), (4, "N")], "i int, s string")
    exports.write_csv(df, str(tmp_path / "folder"))
    exports.write_single_file(df, str(tmp_path / "one.csv"), order_by=["i"])
    for path in ("folder", "one.csv"):
        back = exports.read_csv(spark, str(tmp_path / path), df.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_longest_arrays_are_exploded_last(spark):
    df = spark.sql("select array(named_struct('x', 1, 'y', array(2, 3)), named_struct('x', 4, 'y', null)) a, array(5, 6) b, 7 c")
    found = nested.explode_all(df, last=["a"])
    steps = re.findall(r"Generate explode\((\w+)#", found._jdf.queryExecution().analyzed().toString())
    assert steps == ["a_y", "a", "b"]
    assert found.columns == ["a_x", "a_y", "b", "c"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, nested.explode_all(df).collect()), key=str)
