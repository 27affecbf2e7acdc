"""Exact, near and partial duplicates against plain Python."""

from __future__ import annotations

import time
from collections import defaultdict
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from made_up import words
from wordloom.llm import matching, near_vectors
from wordloom.llm import near_duplicates as near_documents
from wordloom.llm.exact_duplicates import exact_duplicates, sha256, update_state
from wordloom.llm.near_duplicates import near_duplicates
from wordloom.llm.near_vectors import similar_vectors
from wordloom.llm.passages import repeated_passages, without_repeats, word_bounds
from wordloom.session import StepTables


def components(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            break
    return found


def shingles(text, size):
    found = (text or "").encode().lower().split()
    size = min(size, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


@pytest.mark.parametrize("digest", [sha256, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2))])
def test_exact_duplicates(documents, digest):
    """The second digest has 256 values only: different texts share it and are told apart."""
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text].append(doc)
    want = []
    for doc, text in rows:
        keep = max((d for d in groups[text] if d is not None), default=None)
        want.append((doc, keep, len(groups[text]), doc == keep))
    found = [tuple(r) for r in exact_duplicates(documents, digest).drop("digest").collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_state_continues_with_new_deliveries(spark, tmp_path):
    arrivals, state = str(tmp_path / "arrivals"), str(tmp_path / "state")
    for ids in ([1, 2], [3]):
        spark.createDataFrame([(b"x", i, "f") for i in ids], "digest binary, doc_id long, file string").write.mode("append").parquet(arrivals)
        entry = update_state(spark, arrivals, state).first()
        assert (entry.keep_id, entry.group_size) == (max(ids), max(ids))


@pytest.mark.parametrize("size, percent, block", [(3, 85, None), (5, 80, None), (3, 85, 3)])
def test_near_duplicates(documents, monkeypatch, size, percent, block):
    """Also with blocks so small that every group is dealt over several tasks."""
    if block:
        monkeypatch.setattr(matching, "BLOCK_SETS", block)
    sets = {r.doc_id: shingles(r.text, size) for r in documents.collect() if r.doc_id is not None}
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    want = components(sets, links)
    assert len(set(want.values())) < len(want) - 10
    found = near_duplicates(documents, size, percent).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), want[row.doc_id], want[row.doc_id] == row.doc_id)


@pytest.mark.parametrize("block", [1000, 7])
def test_similar_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    random = np.random.default_rng(1)
    vectors = [base + random.normal(size=16) * 0.05 * random.random() for base in random.normal(size=(8, 16)) for _ in range(20)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), 0), (901, vectors[0].tolist(), None)]
    rows += [(910, None, 0), (911, [0.0] * 16, 0), (912, [float("nan")] * 16, 0), (913, [None] * 16, 0), (914, [], 0),
             (915, [1.0, 2.0], 0), (916, [2.0, 4.0], 0), (917, [float("inf")] * 16, 0)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 901 or i in (915, 916)}
    links = [(a, b) for a, b in combinations(usable, 2) if usable[a][1] == usable[b][1] and
             len(usable[a][0]) == len(usable[b][0]) and usable[a][0] @ usable[b][0] >= 0.98]
    want, degree = components([r[0] for r in rows], links), defaultdict(int)
    for link in links:
        for end in link:
            degree[end] += 1
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (degree[i], want[i], want[i] == i) for i in want}


@pytest.fixture
def task_rows(monkeypatch):
    """Rows of the largest task of each comparison."""
    found, apply = [], GroupedData.applyInArrow

    def counted(self, *args):
        found.append(max(r["count"] for r in self.count().collect()))
        return apply(self, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    return found


def test_tasks_stay_small_for_large_groups_of_sets(spark, monkeypatch, task_rows):
    monkeypatch.setattr(matching, "BLOCK_SETS", 5)
    monkeypatch.setattr(matching, "TASK_SETS", 20)
    sets = [np.array([*range(20), 100 + i], np.uint32).tobytes() for i in range(60)]
    items = spark.createDataFrame([(i, s, 21, [1], s) for i, s in enumerate(sets)],
                                  "item long, set_id binary, size long, keys array<long>, content binary")
    found = matching.similarity_groups(items, None, lambda content: np.frombuffer(content, np.uint32), 80)
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(60)}
    assert len(task_rows) == 1 and task_rows[0] <= 120


def test_tasks_stay_small_for_large_groups_of_vectors(spark, monkeypatch, task_rows):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 5)
    monkeypatch.setattr(near_vectors, "TASK_ROWS", 100)
    copies = spark.createDataFrame([(i, [1.0, 2.0, 3.0], 0) for i in range(60)], "vec_id long, embedding array<double>, label int")
    assert {(r.n_links, r.component_id) for r in similar_vectors(copies).collect()} == {(59, 0)}
    assert len(task_rows) == 1 and task_rows[0] <= 400


def test_similar_documents_rarely_miss_each_other():
    """At a similarity of 0.8, one pair in 10,000 at most has no chunk with so few differences."""
    width = near_documents.WIDTH
    chunk = sum(comb(width, n) * 0.2**n * 0.8 ** (width - n) for n in range(near_documents.ERRORS + 1))
    assert (1 - chunk) ** near_documents.CHUNKS <= 1 / 10_000


def test_word_bounds_cover_texts(documents):
    for text in filter(None, (r.text for r in documents.collect())):
        found = word_bounds(text).tolist()
        assert found[-1] == len(text) and (found[0] == 0 or not text.encode().split())
        assert [text[a:b].encode().split() for a, b in zip(found, found[1:])] == [[w] for w in text.encode().split()]


def test_repeated_passages(spark, documents):
    """A passage of 60 words, pasted into lines of other texts, is found and stays once."""
    passage = ". ".join(" ".join(words(7000 + i, 15)).capitalize() for i in range(4)) + "."
    texts = {i: f"{' '.join(words(8000 + i, 20))}. {passage} {' '.join(words(9000 + i, 20))}." for i in range(5)}
    texts |= {5: passage, 6: " ".join(words(9100, 80)), 7: None, 8: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string")
    found = repeated_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == set(range(6))
    assert [rows[i].kept for i in range(6)] == [True] + [False] * 5
    assert all(r.first_doc_id == 0 and r.n_words >= 45 for r in rows.values())
    left = {r.doc_id: r.text for r in without_repeats(docs, found).collect()}
    assert {i: left[i] for i in (0, 6, 7, 8)} == {i: texts[i] for i in (0, 6, 7, 8)} and 5 not in left
    for i in range(1, 5):
        start, length = rows[i].start, rows[i].length
        assert left[i] == texts[i][:start] + texts[i][start + length :]
        assert " ".join(words(9000 + i, 20)) in left[i] and passage[100:300] not in left[i]


@pytest.mark.parametrize("sentence", [9, 3, 54])
@pytest.mark.parametrize("stop", [".", "\u3002", ""])
def test_repeated_passages_after_any_opening(spark, sentence, stop):
    """54 words are found to the word, however they are punctuated and whatever stands before them."""
    passage = " ".join(w + stop * (i % sentence == sentence - 1) for i, w in enumerate(words(7100, 54)))
    texts = [f"{' '.join(words(8100 + n, n))}{end} {passage} {' '.join(words(8200 + n, 30))}".lstrip(". ")
             for n, end in [(0, ""), (5, "."), (7, ""), (12, "."), (31, "")]]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start : r.start + r.length].strip(), r.n_words, r.kept) for r in found) == [
        (i, passage, 54, i == 0) for i in range(5)]


def test_passages_with_a_changed_word(spark):
    """Neither half of the passage is long enough alone."""
    passage = words(7200, 45)
    texts = [" ".join([*words(8300 + i, 20), *passage[:22], f"changed{i}", *passage[23:], *words(8400 + i, 20)]) for i in range(3)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.kept) for r in found) == [(0, 45, True), (1, 45, False), (2, 45, False)]


def test_written_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffled()
    counted = StepTables(spark, "counted").save(spark.range(100).groupBy((F.col("id") % 7).alias("rest")).count())
    until = time.monotonic() + 5
    while (left := shuffled() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert counted.count() == 7


def test_written_steps_hand_little_to_python_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [r["size"] for r in StepTables(spark, "sizes").save(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 20_000_000 and max(found) < 10_000_000


def test_empty_tables(spark, no_documents):
    assert exact_duplicates(no_documents).count() == near_duplicates(no_documents).count() == 0
    assert repeated_passages(no_documents).count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
