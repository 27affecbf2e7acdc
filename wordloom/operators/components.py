"""Connected components of a graph given as a table of edges.

Every round replaces the edges by stars: first each node hands its larger
neighbours to the smallest node it knows, then each node hands its smaller
neighbours to the smallest of them. The edges end as one star per component,
after a number of rounds that grows with the logarithm of the longest chain.

A round only groups by node with a minimum, which combines before the shuffle,
and joins each edge with its node's single minimum, so a node holding a third
of all edges can be split over many tasks. Every round is written to the shared
checkpoint folder and the one before it is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import StepTables


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first())


def _hand_to_smallest(pairs: DataFrame) -> DataFrame:
    """Large star, then small star; every resulting pair has ``node > root``."""
    both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    large = (
        both.join(lowest, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        .distinct()
    )
    lowest = large.groupBy("node").agg(F.min("root").alias("low"))
    small = large.join(lowest, "node").where(F.col("root") != F.col("low")).select(
        F.col("root").alias("node"), F.col("low").alias("root")
    )
    return small.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` of every node that has an edge to another node.

    ``edges`` holds ``src`` and ``dst`` of one orderable type, in any direction
    and possibly repeated; self-links and edges with a NULL end are ignored.
    ``component_id`` is the smallest node of the component. Nodes without an
    edge are not listed: each is its own component.
    """
    steps = StepTables(edges.sparkSession, "components")
    pairs = steps.save(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
        .distinct()
    )
    before, now = None, _fingerprint(pairs)
    while now != before:
        pairs = steps.save(_hand_to_smallest(pairs))
        steps.drop_older()
        before, now = now, _fingerprint(pairs)
    roots = pairs.select("root").distinct()
    return pairs.select(F.col("node").alias("id"), F.col("root").alias("component_id")).unionByName(
        roots.select(F.col("root").alias("id"), F.col("root").alias("component_id"))
    )
