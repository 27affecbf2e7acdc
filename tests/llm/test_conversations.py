"""The trie of conversations against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wordloom.llm import conversation_trie
from wordloom.llm.double_array import FREE, ROOT, DoubleArray, dense_ids

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_double_array():
    """Every sequence is found, and nothing else."""
    rng = random.Random(3)
    known = sorted({tuple(rng.choice([0, 1, 2, 900, rng.randrange(1000)]) for _ in range(rng.randrange(6))) for _ in range(2000)})
    trie = DoubleArray(np.array([x for s in known for x in s]), np.array([len(s) for s in known]))
    beginnings = {s[:n]: None for s in known for n in range(len(s) + 1)}
    nodes = {(): ROOT}
    for s in sorted(beginnings, key=len)[1:]:
        nodes[s] = int(trie.follow(np.array([nodes[s[:-1]]]), np.array([s[-1]]))[0])
    assert FREE not in nodes.values() and len(set(nodes.values())) == len(beginnings)
    for s, node in nodes.items():
        ids = [c for c in range(1000) if (*s, c) not in nodes]
        assert (trie.follow(np.full(len(ids), node), np.array(ids)) == FREE).all()


def test_arrays_stay_short():
    """5,000 beginnings with one to three children each, some of which occur everywhere."""
    rng = random.Random(5)
    known = sorted({(f"first {i}", rng.choice(["yes", "no", f"own {i} {j}"]), f"last {i} {j}") for i in range(5000) for j in range(3)})
    lengths = np.full(len(known), 3)
    trie = DoubleArray(dense_ids(pa.array([x for s in known for x in s]), lengths), lengths)
    assert len(trie.check) < 3 * len(np.unique(trie.nodes))


def plain_nodes(conversations):
    """``conversations``: a list of (role, text) for each id."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[child] for child in children[node]]
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        rows[node] = (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            sum(r[5] for r in below) or 1, saved + sum(r[6] for r in below), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return sorted(rows.values(), key=str)


def found_nodes(*frames):
    nodes = conversation_trie.conversation_nodes(*frames)
    assert nodes.columns == COLUMNS
    return sorted(map(tuple, nodes.collect()), key=str)


# Turns made up for the tests.
TURNS = [("user", "a b"), ("user", ""), ("", "a b"), ("assistant", "c d e"), ("assistant", "x\n y"), ("user", "é" * 9)]


@pytest.mark.parametrize("shard_turns", [10, 300, 50_000])
def test_nodes(spark, monkeypatch, shard_turns):
    """A third of the conversations are equal, and most share their first turns; some have none."""
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(4)
    conversations = {i: [rng.choice(TURNS[: 2 + d]) for d in range(rng.randrange(5))] for i in range(-20, 400)}
    conversations |= {i: [TURNS[0], TURNS[3]] * 2 for i in range(1000, 1900, 3)}
    conversations[5000] = [TURNS[3]] * 200
    rows = [(i, n, role, text, "clashing") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(7)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert found_nodes(turns, ids) == plain_nodes(conversations)


def test_odd_turns(spark):
    """NULL counts as the empty text and as the lowest number; rows without id are left out."""
    rows = [(1, 2, "b", None), (1, None, None, "a"), (1, 1, "b", "x"), (2, 0, "", "a"), (None, 0, "b", "x"), (3, 7, None, None), (3, 7, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found_nodes(turns) == plain_nodes({1: [("", "a"), ("b", "x"), ("b", "")], 2: [("", "a")], 3: [("", ""), ("", "")]})
    assert found_nodes(turns.limit(0)) == []
