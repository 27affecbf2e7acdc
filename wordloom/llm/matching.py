"""Finding groups of similar sets without comparing every pair.

Items (documents, passages) arrive with the set of shingles they consist of and
a few search keys; similar sets are very likely, or certain, to share a key.

1. Items that share a key are linked to the smallest of them, one link an item
   and key, and the connected components of these links are the *neighbourhoods*.
   Only items of one neighbourhood can be similar.
2. Inside a neighbourhood equal sets count once, and all different sets are
   compared exactly. A large neighbourhood is dealt into blocks of bounded size,
   and every two blocks meet in one task, so no task holds all of it.
3. A task returns one link an item, not one a pair: enough to connect everything
   that is similar. The connected components of these links are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.components import connected_components
from wordloom.session import StepTables

# Shingles and sets of one block: bound the memory and time for comparing two of them.
BLOCK_SHINGLES, BLOCK_SETS = 400_000, 2_000
# Sets that one task compares, about.
TASK_SETS = 5_000


def neighbourhoods(items: DataFrame) -> DataFrame:
    """``item, neighbourhood`` of the items that share a key with another item.

    ``items`` has ``item`` and ``keys`` (an array).
    """
    keyed = items.select("item", F.explode("keys").alias("key"))
    lowest = keyed.groupBy("key").agg(F.min("item").alias("low"), F.max("item").alias("high"))
    shared = lowest.where(F.col("low") != F.col("high")).select("key", "low")
    links = keyed.join(shared, "key").where(F.col("item") != F.col("low"))
    found = connected_components(links.select(F.col("item").alias("src"), F.col("low").alias("dst")))
    return found.select(F.col("id").alias("item"), F.col("component_id").alias("neighbourhood"))


def smallest_linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first index among the sets that similarity connects with it.

    Two sets are similar if their Jaccard similarity is ``percent`` or more.
    """
    labels = np.arange(len(sets))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return labels * (100 * common < percent * (sizes.sum() - common))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), np.int32)
    for i in range(len(sets) - 1):
        if (labels[i + 1 :] == labels[i]).all():
            continue
        own = flat[starts[i] : starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1])
        marked[own] = 0
        later = i + 1 + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common))
        joined = np.unique(labels[np.append(later, i)])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    return labels


def task_count(groups: DataFrame, task_rows: int) -> int:
    """Tasks for comparing ``groups`` of ``n`` rows in ``blocks`` blocks, so that each gets about ``task_rows``.

    Where there are several blocks, a row is copied for each block that its own one meets.
    """
    copied = groups.agg(F.sum(F.col("n") * F.greatest(F.col("blocks") - 1, F.lit(1)))).first()[0]
    return max(1, -(-(copied or 0) // task_rows))


def similarity_groups(items: DataFrame, contents: DataFrame | None, as_set: Callable[[object], np.ndarray],
                      percent: int) -> DataFrame:
    """``item, component_id`` of the items that are similar to another item.

    ``items`` has ``item`` (a long), ``set_id`` (equal for equal sets only), ``size`` (of
    the set), ``keys`` and, unless ``contents`` gives it by ``item``, ``content``,
    from which ``as_set`` makes the sorted set. It is read several times, so
    pass a written table. ``component_id`` is the smallest item of a group.
    """
    steps = StepTables(items.sparkSession, "similar")
    near = neighbourhoods(items)
    kept = [] if contents is not None else ["content"]
    near = steps.save(near.join(items.select("item", "set_id", "size", *kept), "item"))
    distinct = near.groupBy("neighbourhood", "set_id").agg(
        F.min("item").alias("item"), F.first("size").alias("size"), *[F.first(c).alias(c) for c in kept]
    )
    blocks = steps.save(distinct.groupBy("neighbourhood").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)).alias("blocks"),
        F.count(F.lit(1)).alias("n"),
    ).where("n > 1"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (
        distinct.join(blocks, "neighbourhood")
        .select("neighbourhood", "item", *kept, "blocks", own.alias("own"), other.alias("other"))
        .where((F.col("own") != F.col("other")) | (F.col("blocks") == 1))
        .select("item", *kept, F.xxhash64("neighbourhood", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))
    )
    tasks = task_count(blocks, TASK_SETS)
    if contents is not None:
        # Neither side is known to be small: never send one of them to all tasks.
        placed = placed.join(contents.hint("merge"), "item")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting")
        meeting, item = table["meeting"].to_numpy(), table["item"].to_numpy()
        first = np.arange(len(item))
        bounds = np.flatnonzero(np.diff(meeting, prepend=meeting[:1] - 1, append=meeting[-1:] + 1)).tolist()
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                first[a:b] = a + smallest_linked([as_set(x.as_py()) for x in table["content"][a:b]], percent)
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"src": item[linked], "dst": item[first[linked]]})

    links = placed.withColumn("task", F.pmod("meeting", F.lit(tasks))).groupBy("task").applyInArrow(compare, "src long, dst long")
    same = near.join(distinct.select("neighbourhood", "set_id", F.col("item").alias("dst")), ["neighbourhood", "set_id"])
    same = same.where(F.col("item") != F.col("dst")).select(F.col("item").alias("src"), "dst")
    found = connected_components(steps.save(links.unionByName(same)))
    return found.select(F.col("id").alias("item"), "component_id")
