"""Passages in documents against plain Python."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from datasets import data_dir
from made_up import words

from wordloom.llm.phrase_index import benchmark_in_documents, contaminated

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(UPPER))


def plain_search(docs, items, size=10):
    windows = {}
    for item, text in items:
        found = plain_words(text)
        for at in range(max(len(found) - size, 0) + 1) if found else ():
            windows.setdefault(tuple(found[at : at + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    rows = []
    for doc, text in docs:
        found, hit, matched = plain_words(text), set(), set()
        for length in lengths:
            for at in range(len(found) - length + 1):
                if (here := windows.get(tuple(found[at : at + length]))) is not None:
                    hit.update(range(at, at + length))
                    matched |= here
        rows.append((doc, len(found), len(hit), sorted(str(i) for i in matched if i is not None)))
    return sorted(rows, key=str)


def check(found, docs, items):
    rows = found.collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str) == plain_search(docs, items)
    assert all(set(r["items"]) <= set(r.near_items) or r.n_words < 2 for r in rows)


def test_contaminated(spark, documents):
    """Whole, cut, changed and overlapping passages, short ones, common words only, and repeated rows and ids."""
    rng = random.Random(6)
    texts = [words(300 + i, 30) for i in range(8)]
    items = [(i, " ".join(t).title()) for i, t in enumerate(texts)]
    items += [(20, "the the THE the the the the the the the the the"), (21, "one"), (22, "Two, two"), (23, None), (24, "?!"), (None, "three four five"),
              (25, " ".join(texts[0][5:25])), (25, " ".join(words(400, 12))), (3, items[3][1]), (26, "İstanbul É é x")]
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    for i in range(40):
        part = list(texts[i % 8][rng.randrange(12) : rng.randrange(18, 31)])
        if i % 3 == 0:
            part[rng.randrange(len(part))] = "changed"
        docs.append((1000 + i, "\n".join(words(i, 9) + part + ["the"] * (i % 15) + words(i, i % 4) + part[:11])))
    docs += [(2000, "one"), (2001, "two-Two TWO"), (2002, "Three.Four Five"), (2003, "three four"), (2004, items[0][1]), (2004, items[0][1]), (2004, "one"),
             (None, items[1][1]), (2005, "i̇stanbul É é x"), (2006, "İSTANBUL É é X")]
    frame = spark.createDataFrame([(*row, "clashing", 1) for row in docs], "doc_id long, text string, item string, term int").repartition(5)
    passages = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, doc_id int")
    check(contaminated(frame, passages), docs, items)
    check(contaminated(frame, passages.limit(0)), docs, [])
    assert contaminated(frame.limit(0), passages).collect() == []


def test_near(spark):
    """Words in another order are near, not equal."""
    text = words(7, 12)
    docs = spark.createDataFrame([(1, " ".join(reversed(text))), (2, " ".join(words(8, 30)))], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([("a", " ".join(text))], "item_id string, text string")).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items, r.n_hit) for r in found] == [([], ["a"], 0), ([], [], 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    tables = [duckdb.sql(f"FROM read_parquet('{data_dir(scale)}/{t}.parquet') SELECT {c}, text").fetchall() for t, c in (("documents", "doc_id"), ("benchmark", "item_id"))]
    want = [(doc, n, hit, len(items), hit > 0) for doc, n, hit, items in plain_search(*tables)]
    found = benchmark_in_documents(spark, data_dir(scale)).select("doc_id", "n_words", "n_hit", "n_items", "contaminated").collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
