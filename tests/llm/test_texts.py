"""Tokens, languages, licences, page text, packing and the pipeline."""

from __future__ import annotations

import base64
import os
import random
import textwrap

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wordloom.llm import byte_bpe, languages, licences, packing, token_counts
from wordloom.llm.html_text import extract_text, visible_text

FOLDER = os.environ["TOKENIZER_DIR"]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(FOLDER, name))


def strings(seed, parts, count=300, length=50):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(length)) for _ in range(count)]


PARTS = ["the", "Word", " ", "  ", "\n", "J̌", "É", "1", "23", ".", ",", "'s", "<|endoftext|>", "<|ENDOFTEXT|>",
         "\t", "漢", "Σ", "İ", "\x1c", "\x85", "\0", "a" * 40]


def test_byte_bpe_equals_library(documents):
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.load_ranks(content)
    for text in strings(1, PARTS) + strings(2, list("abcthe"), length=400):
        assert own.encode(text) == np.array(library.encode_ordinary(text), "<u4").tobytes()
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents)).collect()
    texts = sorted((r.text or "").encode() for r in documents.collect())
    assert sorted(bytes(r.decoded) for r in rows) == texts
    for r in rows:
        assert bytes(r.ids) == np.array(library.encode_ordinary(bytes(r.decoded).decode()), "<u4").tobytes()


def test_token_counts_equal_library(spark, documents):
    library = tokenizer("byte_bpe_50k.json")
    made = spark.createDataFrame(list(enumerate(strings(3, PARTS), 1000)), "doc_id long, text string")
    texts = {r.doc_id: r.text or "" for r in documents.union(spark.createDataFrame(
        [(*r, "", 0, "", 0) for r in made.collect()], documents.schema)).where("doc_id is not null").collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in token_counts.count_tokens(docs).collect():
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_word_ids_equal_library():
    library = tokenizer("word_bpe_49k.json")
    known = packing.WordIds(library)
    letters = [chr(i) + end for i in range(33, 0x300) for end in ("", ".", "a!")]
    for text in [*strings(4, PARTS), *letters]:
        ids = b"".join(map(known.__getitem__, text.encode().split()))
        assert ids == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_is_gapless(documents, monkeypatch):
    monkeypatch.setattr(packing, "LOT_PIECES", 40)
    rows = packing.pack_texts(documents).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert sum(r.piece == 0 for r in rows) == documents.count()
    assert len(sequences) <= sum(r.length for r in rows) / packing.SEQUENCE_TOKENS + 4


def test_best_two_fit_exchanges_the_smallest():
    """6 + 3 leaves a gap of 1; 3 makes way for 2 + 2."""
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert sorted(map(sorted, packing.best_two_fit(counts, 10))) == [[2, 2, 6], [3]]


def made_up_language(letters, seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(count))


def test_languages(spark, documents):
    """Texts of two invented languages; a text that changes language is labelled word by word."""
    kinds = {"aa": "aeioukmp", "bb": "äöüszrtg"}
    train = [(made_up_language(k, i, 80), name) for name, k in kinds.items() for i in range(30)]
    model = languages.fit(*zip(*train))
    tests = [(i, made_up_language(kinds[name], 500 + i, 40), name) for i, name in enumerate(["aa", "bb"] * 20)]
    found = languages.identify(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: name for i, _, name in tests}
    mixed = (made_up_language(kinds["aa"], 1, 20) + " " + made_up_language(kinds["bb"], 2, 20)).split()
    labels = model.marginals(model.potentials(mixed), np.array([40])).argmax(axis=1)
    assert (labels == np.repeat([0, 1], 20)).mean() >= 0.9
    signs = spark.createDataFrame([(1, "½ ² Ⅷ 7 _"), (2, "½ a")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in languages.identify(signs, model).orderBy("doc_id").collect()] == [True, False]
    odd = languages.identify(documents, model)
    assert odd.count() == documents.count() and odd.where("score < 0 or score > 1 or isnan(score)").count() == 0
    assert {r.lang_pred for r in odd.where("doc_id in (0, 1, 2, 3)").collect()} == {"und"}
    assert {r.lang_pred for r in languages.identify(documents, languages.fit_on(documents)).collect()} == {"und"}


def test_licences_are_found_and_inherited(spark, documents):
    files = [
        ("a/LICENSE", "Some title\nReleased under the MIT License.\nmore"), ("a/x.py", "plain"), ("a/b/c/y.py", None),
        ("a/b/z.py", "# Licensed under the Apache License,\n# Version 2.0 (the License); you may not use this file except in\n"
                     "# compliance with the License.\ncode"),
        ("other/x.py", "with the license of the public"), ("top.py", ""), (None, "x"),
    ]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: (r.licence, r.licence_from) for r in found.collect()} == {
        "a/LICENSE": ("MIT", "text"), "a/x.py": ("MIT", "a"), "a/b/c/y.py": ("MIT", "a"), "a/b/z.py": ("Apache-2.0", "text"),
        "other/x.py": (None, None), "top.py": (None, None), None: (None, None)}
    assert licences.scan_licences(documents.withColumn("path", F.col("doc_id").cast("string"))).count() == documents.count()


def test_full_licences_and_headers_are_found():
    """Licence files without a title, and headers in comments; the names are made up."""
    finder = licences.NoticeFinder(1000, {})
    for name, (text,) in licences.FULL_TEXTS.items():
        assert finder.best(f"Copyright (c) 2020 Some Body\n\n{text}")[0] == name
    for name, headers in licences.HEADERS.items():
        for header in headers:
            lines = textwrap.wrap(header, 70)
            for comment in ("# " + "\n# ".join(lines), "/*\n" + "\n".join(lines) + "\n*/"):
                assert finder.best(f"{comment}\n\nimport something\n" + "code = other(code)\n" * 50)[0] == name
    # Like the Affero licence, which is the general one with another name and a few changes.
    affero = licences.FULL_TEXTS["GPL-3.0"][0][200:].replace("GNU General", "GNU Affero General")
    assert finder.best(f"GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\n{affero}")[0] == "AGPL-3.0"


def test_visible_text(spark):
    page = """<!doctype html><title>no</title><style>no</style><h1>Head &amp; more</h1><p>One
      <b>bold</b> word<p>Second<br>line<ul><li>a<li>b<ol><li>x<li>y</ol></ul><div hidden>no<p>no</div>
      <table><tr><th>Name<th>Age<tr><td>Al<td>3<tr><td>Barbara<td>44</table><pre> a
 b</pre><script>"</p>no"</script><span style="display: none">no</span>end"""
    assert visible_text(page) == (
        "Head & more\n\nOne bold word\n\nSecond\nline\n\n- a\n- b\n  1. x\n  2. y\n\n"
        "Name     Age\nAl       3\nBarbara  44\n\n a\n b\n\nend")
    odd = [None, "", "<", "</p></td>x", "<p", "<table><td>x", "<li>x", "<div>" * 5000 + "x", "<script>x", "a<!-- x"]
    pages = spark.createDataFrame([(i, x, "t") for i, x in enumerate(odd)], "page_id long, html string, text string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == ["", "", "<", "x", "<p", "x", "- x", "x", "", "a"]


def test_rows_with_cells_of_several_lines():
    page = "<table><tr><td>Name<td>Place<td>Age<tr><td>Al<td>Old Road 1<br>Town<td>3<tr><td>Bo<td><ul><li>x<li>y</ul><td>44</table>"
    assert visible_text(page).split("\n") == [
        "Name  Place       Age", "Al    Old Road 1  3", "      Town", "Bo    - x         44", "      - y"]


def test_labels_of_drawings_and_formulas():
    page = """<p>Area <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn><mspace/></mrow><annotation>no</annotation></semantics></math>
      of <svg viewBox="0 0 1 1"><title>no</title><desc>no</desc><defs/><style/><path d="M0"/><text>North</text><text>South</text>
      <defs><text>no</text></defs></svg> end"""
    assert visible_text(page) == "Area x=2 of North South end"


def test_empty_tables(spark, no_documents):
    for frame in (byte_bpe.encode_texts(no_documents), token_counts.count_tokens(no_documents), packing.pack_texts(no_documents),
                  licences.scan_licences(no_documents.withColumn("path", F.lit("")))):
        assert frame.count() == 0


def test_pipeline_keeps_texts_in_several_languages(spark):
    """Invented languages; the last text changes evenly between all three."""
    kinds = {"aa": "aeioukmp", "bb": "äöüszrtg", "cc": "бвгджзик"}
    rows = [(10 * i + n, made_up_language(k, i, 80), name) for n, (name, k) in enumerate(kinds.items()) for i in range(30)]
    rows.append((999, " ".join(made_up_language(k, 900, 40) for k in kinds.values()), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(rows)


def test_pipeline_stages(spark, documents):
    """Every stage takes odd rows and an empty table, and keeps the columns."""
    taught = documents.withColumn("lang", F.lit("xx"))
    for docs in (taught, taught.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, corpus_pipeline.StepTables(spark, "test").save(stage(spark, docs, ""))
            assert name == "packing" or docs.columns == before.columns
            assert name == "packing" or docs.count() <= before.count()
