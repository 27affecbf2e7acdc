"""Change sets: applied to the old rows, they have to give the new ones."""

from __future__ import annotations

import pytest
from compare import norm, spark_rows
from wordloom.operators.changes import apply_changes, change_set
from wordloom.operators.quality import checked_word_forms
from wordloom.plans import updates


def test_change_set_compares_nulls_lists_and_maps(spark):
    """NULL equals NULL, the order in lists counts and in maps doesn't."""
    schema = "id int, a string, tags array<string>, slots map<string,array<string>>"
    before = spark.createDataFrame([
        (1, None, ["x", None], {"p": ["1"], "q": []}), (2, None, None, None), (3, "a", ["x", "y"], None), (4, "a", [], {}), (5, "a", None, {"p": None}),
    ], schema)
    after = spark.createDataFrame([
        (1, None, ["x", None], {"q": [], "p": ["1"]}), (2, "", None, None), (3, "a", ["y", "x"], None), (5, "b", None, {"p": []}), (6, None, None, None),
    ], schema)
    changes = change_set(before, after, ["id"])
    assert {r.id: r.action for r in changes.collect()} == {2: "update", 3: "update", 4: "delete", 5: "update", 6: "insert"}
    assert {r.id for r in change_set(before, after, ["id"], compare=["a"]).collect()} == {2, 4, 5, 6}
    assert spark_rows(apply_changes(before, changes, ["id"])) == spark_rows(after)
    for one, other, action in ((before, before, None), (before.limit(0), after, "insert"), (before, after.limit(0), "delete")):
        assert {r.action for r in change_set(one, other, ["id"]).collect()} == ({action} if action else set())
