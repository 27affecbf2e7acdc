"""Near-duplicate embeddings by lattice hashing.

In each of ``TABLES`` tables, a vector of length 1 is projected at random to eight
dimensions and decoded to the nearest point of the E8 lattice, and also to the cell
next to it in the direction in which it lies off that point. Vectors whose cosine is
0.98 share a cell of one table in about three of four cases, so all but one pair in a
million meet in some table. Vectors that meet are compared in double precision.

Cells are dealt into blocks of bounded size, and a task gives a count and one link
for each vector, never a row for each pair: a group of copies that holds a third of
the table stays a third of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.lattice import nearest_points
from wordloom.llm.matching import task_count
from wordloom.llm.shingles import mix, seeds
from wordloom.operators.components import connected_components
from wordloom.session import StepTables
from wordloom.sources.tables import read_table

TABLES = 10
# Size of a lattice cell, for vectors of length 1.
CELL = 0.5
BLOCK_VECTORS = 1000
# Rows that one task compares, about.
TASK_ROWS = 20_000


def cells(vectors: np.ndarray) -> np.ndarray:
    """For unit vectors: hashes of the own and the neighbouring cell in each table (vector, table, 2)."""
    random = np.random.default_rng(vectors.shape[1])
    found = np.empty((len(vectors), TABLES, 2), np.int64)
    for table in range(TABLES):
        axes = np.linalg.qr(random.normal(size=(vectors.shape[1], max(8, vectors.shape[1]))))[0][:, :8]
        axes = np.pad(axes, ((0, 0), (0, 8 - axes.shape[1])))
        at = vectors @ axes * (min(8, vectors.shape[1]) ** 0.5 / CELL) + random.random(8)
        own = nearest_points(at)
        for i, point in enumerate((own, nearest_points(2 * at - own))):
            doubled = (2 * point).astype(np.int64).view(np.uint64)
            found[:, table, i] = mix((mix(doubled + seeds(8)) * (seeds(8, 50) | np.uint64(1))).sum(axis=1) + np.uint64(table)).view(np.int64)
    return found


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.ravel()))


def _first_meeting(a: np.ndarray, b: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Whether ``cell`` of ``table`` is the first that the vectors with cells ``a`` and ``b`` share."""
    none = np.iinfo(np.int64).max
    shared = np.full(a.shape[:2], none)
    for i in range(2):
        for j in range(2):
            shared = np.minimum(shared, np.where(a[:, :, i] == b[:, :, j], a[:, :, i], none))
    return ((shared != none).argmax(axis=1) == table) & (shared[:, table] == cell)


def _compare(vectors: np.ndarray, found: np.ndarray, block: np.ndarray, blocks: int, table: int, cell: int,
             min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that are counted here, and the first vector it is connected to."""
    links, labels = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for i in range(len(vectors) - 1):
        later = i + 1 + np.flatnonzero(vectors[i + 1 :] @ vectors[i] >= min_cosine)
        if not len(later):
            continue
        joined = np.unique(labels[np.append(later, i)])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
        if blocks > 2:
            # Two vectors of one block meet whenever it meets another; the block after it counts.
            after = (block[i] + 1) % blocks
            later = later[(block[later] != block[i]) | np.isin(after, block)]
        own = np.broadcast_to(found[i], (len(later), *found[i].shape))
        later = later[_first_meeting(own, found[later], table, cell)]
        links[i] += len(later)
        links[later] += 1
    return links, labels


def similar_vectors(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Links between rows of ``embeddings`` (``vec_id, embedding, label``) with equal labels.

    Returns ``vec_id, n_links, component_id, kept`` for each row: the number of other
    rows with a cosine of ``min_cosine`` or more, the smallest ``vec_id`` that links
    lead to, and whether that is the row itself. A NULL label, and a vector that is
    NULL, empty, zero or holds NULL or a value that is not finite, links with nothing.
    A row without ``vec_id`` is kept, without links or component.
    """
    steps = StepTables(embeddings.sparkSession, "vectors")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in set(batch["size"].to_pylist()):
                part = batch.filter(pc.equal(batch["size"], size))
                raw = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                # Scaled first, so that squares of very small or large values stay in range.
                vectors = raw / np.abs(raw).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                found = cells(vectors).reshape(len(vectors), -1)
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], _lists(vectors), _lists(found)],
                                                 ["vec_id", "label", "unit", "cells"])

    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    placed = steps.save(usable.withColumn("size", F.size("embedding")).mapInArrow(
        place, "vec_id long, label string, unit array<double>, cells array<long>"
    ))
    # A cell is known by its hash, the label, the number of dimensions and its table.
    key = ["label", "dimensions", "table", "cell"]
    rows = placed.select("vec_id", "label", F.size("unit").alias("dimensions"), "unit", "cells",
                         F.posexplode(F.array_distinct("cells")).alias("at", "cell"))
    rows = rows.withColumn("table", F.floor((F.array_position("cells", F.col("cell")) - 1) / 2).cast("int")).drop("at")
    sizes = steps.save(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *key, "n", F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks")
    ))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = rows.join(sizes.drop("n"), key).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).withColumn("other", other)
    met = met.where((F.col("block") != F.col("other")) | (F.col("blocks") == 1)).withColumn(
        "group", F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other"))
    ).drop("other", "label", "dimensions")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        group, ids = table["group"].to_numpy(), table["vec_id"].to_numpy()
        number, cell, block, blocks = (table[c].to_numpy() for c in ("table", "cell", "block", "blocks"))
        units, found = table["unit"].combine_chunks(), table["cells"].combine_chunks()
        links, first = np.zeros(len(ids), np.int64), ids.copy()
        bounds = np.flatnonzero(np.diff(group, prepend=group[:1] - 1, append=group[-1:] + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a > 1:
                vectors = units[a:b].flatten().to_numpy().reshape(b - a, -1)
                own = found[a:b].flatten().to_numpy().reshape(b - a, TABLES, 2)
                links[a:b], labels = _compare(vectors, own, block[a:b], blocks[a], number[a], cell[a], min_cosine)
                first[a:b] = ids[a + labels]
        some = np.flatnonzero((links > 0) | (first != ids))
        return pa.table({"vec_id": ids[some], "links": links[some], "first": first[some]})

    tasks = task_count(sizes, TASK_ROWS)
    linked = steps.save(met.withColumn("task", F.pmod("group", F.lit(tasks))).groupBy("task").applyInArrow(
        compare, "vec_id long, links long, first long"
    ))
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(linked.select(F.col("vec_id").alias("src"), F.col("first").alias("dst")))
    component = F.coalesce("component_id", "vec_id")
    return (
        embeddings.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of table ``embeddings``: equal labels, cosine 0.98."""
    return similar_vectors(read_table(spark, root, "embeddings"))
