"""Word-graph jobs against plain-Python graph algorithms."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from bruteforce import load

from wordloom.operators.components import connected_components

SCALES = ["sf0.001", "odd"]


def _heads(entries):
    heads = collections.defaultdict(list)
    for e in entries:
        if e["word"] is not None and e["lang"] is not None:
            heads[(e["lang"], e["word"])].append(e["entry_id"])
    return heads


def _edges(entries, columns):
    heads = _heads(entries)
    out = set()
    for e in entries:
        for c in columns:
            for item in e[c] or []:
                w = item["word"] if item else None
                for t in heads.get((e["lang"], w), []) if w is not None else []:
                    if t != e["entry_id"]:
                        out.add((e["entry_id"], t))
    return out


def test_components_of_long_chains(spark):
    """A chain of 1,000 nodes in random order is one component; repeated, self and NULL links add nothing."""
    order = np.random.default_rng(3).permutation(1000).tolist()
    links = list(zip(order, order[1:])) + [(5, 5), (None, 7), (2000, 2001), (2001, 2000)]
    found = connected_components(spark.createDataFrame(links, "src long, dst long"))
    want = {i: 0 for i in range(1000)} | {2000: 2000, 2001: 2000}
    assert {r.id: r.component_id for r in found.collect()} == want


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
