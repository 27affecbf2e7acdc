"""Embeddings whitened: projected on their main directions, each with variance 1.

The vectors are summed up where they lie, so only sums travel: one row for each dimension,
and one for each pair of dimensions. The largest eigenpairs of that covariance matrix come
from :mod:`wordloom.llm.eigenpairs`, on one machine, since a matrix of the embedding's
dimensions keeps its size however many vectors there are. The vectors are then projected
in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.eigenpairs import largest_eigenpairs
from wordloom.session import StepTables
from wordloom.sources.tables import read_table

# Entries become whole numbers, so that sums over all vectors are exact.
STEPS, SHIFT = 1024, 100_000
# Entries beyond this count as this, which keeps the sums of a billion vectors in range.
LARGEST = 2.0**22
COMPONENTS = 8

RESULT = "vec_id long, deviation decimal(38,0), whitened array<double>"


def whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """One row of whole numbers for each embedding of ``batch``."""
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return np.floor(STEPS * np.clip(values, -LARGEST, LARGEST)).astype(np.int64) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number and the totals of the vectors of each size."""
    found: dict[int, list] = {}
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes).tolist():
            numbers = whole_numbers(batch.filter(pa.array(sizes == size)))
            part = found.setdefault(size, [0, 0])
            part[0] += len(numbers)
            part[1] += numbers.sum(axis=0)
    for size, (n, total) in found.items():
        yield pa.RecordBatch.from_pydict({"size": pa.array(np.full(size, size, np.int32)), "n": np.full(size, n),
                                          "dimension": pa.array(np.arange(size, dtype=np.int32)), "total": total})


def _covariance(vectors: DataFrame, n: int, totals: np.ndarray) -> np.ndarray:
    size, mean = len(totals), totals / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = whole_numbers(batch) - mean
            total += centred.T @ centred
        for row in range(size):
            yield pa.RecordBatch.from_pydict({"row": pa.array(np.full(size, row, np.int32)),
                                              "column": pa.array(np.arange(size, dtype=np.int32)), "product": total[row]})

    found = np.zeros((size, size))
    pairs = vectors.mapInArrow(products, "row int, column int, product double").groupBy("row", "column")
    for row, column, product in pairs.agg(F.sum("product")).collect():
        found[row, column] = product / n
    return found


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``embeddings`` (``vec_id, embedding``) on their ``components`` main directions.

    One row for each vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors in all), ``deviation`` (squared distance of the vector from
    the mean, times ``n`` squared, exact), ``whitened``, ``explained`` (the component's share of
    the whole variance) and ``identity_error`` (how far the covariance of all ``whitened``
    is from the identity matrix, at most).

    Vectors that are NULL, empty or hold NULL or a value that is not finite are left out.
    So are vectors that don't have the most frequent number of dimensions (the greater one of
    two), as they can't be compared with the others. Directions without variance are no components:
    equal vectors have none, and give no rows. Repeated rows count each time.
    """
    steps = StepTables(embeddings.sparkSession, "whitening")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(finite & (F.size("embedding") > 0))
    sized = usable.select("embedding", F.size("embedding").alias("size"))
    by_size = sized.mapInArrow(_sums, "size int, n long, dimension int, total long").groupBy("size", "dimension").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    ).groupBy("size", "n").agg(F.array_sort(F.collect_list(F.struct("dimension", "total"))).alias("totals"))
    most = by_size.orderBy(F.desc("n"), F.desc("size")).first()
    n, totals = (most.n, np.array([x.total for x in most.totals])) if most else (1, np.zeros(1, np.int64))
    vectors = usable.where(F.size("embedding") == len(totals))
    covariance = _covariance(vectors.select("embedding"), n, totals)
    values, directions = largest_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch)
            away = numbers * n - totals
            if len(away) and np.abs(away).max() < (2**63 // len(totals)) ** 0.5:
                deviation = pa.array((away * away).sum(axis=1)).cast(pa.decimal128(19)).cast(pa.decimal128(38))
            else:
                deviation = pa.array([Decimal(sum(x * x for x in row)) for row in away.tolist()], pa.decimal128(38))
            whitened = (numbers - totals / n) @ scaled
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], deviation, pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    projected = steps.save(vectors.mapInArrow(project, RESULT))
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    measured = projected.agg(F.count(F.lit(1)), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max((abs(value - (i == j)) for (i, j), value in zip(pairs, measured[1:])), default=0.0)
    explained = F.array(*[F.lit(float(value)) for value in values / max(np.trace(covariance), 1e-300)])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Table ``embeddings`` on its eight main directions; a ``deviation`` too large for a long is NULL."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
