"""Session-level settings the jobs read: shared folders for outputs and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.wordloom.outputDir"
# While a step is written: its shuffle files go at the end, and Python workers get little at once,
# since they and the JVM hold each batch several times.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, so a lost executor never forces a
    replay of every earlier iteration.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    # The context keeps checkpoints in a fresh sub-folder of the configured one.
    return current.rstrip("/").rsplit("/", 1)[0]


def output_root(spark: SparkSession) -> str:
    """Root folder for the stages and exports the jobs write.

    ``spark.wordloom.outputDir`` when set, else a ``wordloom`` folder inside the
    shared checkpoint folder.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return f"{checkpoint_dir(spark)}/wordloom"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`output_root` for one run of a job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


class StepTables:
    """Intermediate tables of one run, written to the shared checkpoint folder.

    A written table cuts lineage like ``checkpoint()``: a lost executor never
    forces a replay of earlier steps, and the re-read table carries no inherited
    plan constraints, which keeps long iterative plans simple.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = f"{checkpoint_dir(spark)}/wordloom-tables/{name}-{uuid.uuid4().hex[:12]}"
        self._made: list[str] = []

    def new_path(self) -> str:
        """A folder of this run that nothing has been written to yet."""
        self._made.append(f"{self._root}/{len(self._made)}")
        return self._made[-1]

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new table and read it back.

        The table replaces the shuffles behind it, so their files are removed at once.
        """
        path, conf = self.new_path(), df.sparkSession.conf
        before = {name: conf.get(name) for name in _WRITING}
        try:
            for name, value in _WRITING.items():
                conf.set(name, value)
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                conf.set(name, value)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop_older(self, keep: int = 1) -> None:
        """Remove this run's tables except for the last ``keep``."""
        for i, path in enumerate(self._made[:-keep]):
            if path:
                target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
                self._made[i] = ""


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as one table in the shared checkpoint folder and read it back."""
    return StepTables(df.sparkSession, name).save(df)
