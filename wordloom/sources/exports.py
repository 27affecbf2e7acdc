"""Exports: CSV folders, single files and JDBC tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV options under which text round-trips: quotes escaped by doubling, no
# trimming of outer spaces, newlines kept inside quoted cells, and NULL written
# as \N so that it stays apart from the empty string. A cell with the text \N gets
# one more backslash, as do cells that differ from it by leading backslashes.
NULL_TOKEN = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_ESCAPE = (r"^(\\+N)$", r"\\$1")
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}


def _change_text(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, by) for c in texts})


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`write_csv` or :func:`write_single_file` wrote, every cell as it was."""
    return _change_text(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path), r"^\\(\\+N)$", "$1")


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a multi-part CSV folder with headers. Array columns must be text first."""
    w = _change_text(df, *_ESCAPE).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def _hadoop_fs(df: DataFrame, path: str):
    spark = df.sparkSession
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def write_single_file(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    order_by: Sequence[str] = (),
    options: dict | None = None,
) -> str:
    """Write ``df`` as exactly one file at ``path``, rows in ``order_by`` order.

    A single file has a single writer. The rows are sorted before, by many tasks, and kept
    in the shared checkpoint folder, so the writer holds few rows at a time. The part file is moved to ``path`` with the Hadoop file system of
    the target, so this works on any storage Spark writes to. ``path`` must
    not exist yet; the staging folder made here is removed afterwards.
    """
    opts = dict(CSV_WRITE_OPTIONS if fmt == "csv" else JSON_OPTIONS)
    opts.update(options or {})
    if order_by:
        ordered = df.orderBy(*order_by).checkpoint().coalesce(1)
    else:
        ordered = df.repartition(1)
    if fmt == "csv":
        ordered = _change_text(ordered, *_ESCAPE)
    staging = f"{path}._staging-{uuid.uuid4().hex[:12]}"
    ordered.write.mode("errorifexists").options(**opts).format(fmt).save(staging)
    jvm, target, fs = _hadoop_fs(df, path)
    stage_dir = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(stage_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move {parts[0]} to {path}")
    # A local checksum file follows the part it belongs to; it was made by this write.
    crc = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.crc")
    if fs.exists(crc):
        fs.delete(crc, False)
    fs.delete(stage_dir, True)
    return path


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    mode: str = "overwrite",
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to a JDBC table; each task inserts its rows in batches."""
    props = {"batchsize": str(batch_size), **properties}
    df.write.mode(mode).jdbc(url, table, properties=props)
