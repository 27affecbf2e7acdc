"""Exact duplicates by a stateful stream over text digests.

Documents arrive as rows of digest, id and the file that holds the text. A stream
keeps one entry for each digest, on disk and without expiry: the largest id, where its
text is, and how many rows had the digest. Counts combine before the shuffle, so a
text that a third of all rows share costs one row a task. A stream that is started
again on the same state folder reads only deliveries that it hasn't seen.

The texts of rows that hit an existing digest are then compared byte by byte with
the text that the entry points to; texts that differ in spite of equal digests are
told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import StepTables
from wordloom.sources.tables import read_table

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ARRIVAL = "digest binary, doc_id long, file string"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_state(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Take up what is new in folder ``arrivals`` (Parquet, columns ``ARRIVAL``); returns all entries.

    ``state`` is the stream's folder; both must be reachable from every executor. An
    entry is ``digest, keep_id, keep_file, group_size``.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many small stores: files are not to be allocated in advance.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # They share this much native memory on an executor, also while they wait to be unloaded.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "100")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    entries = session.readStream.schema(ARRIVAL).parquet(arrivals).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file")).alias("newest"), F.count(F.lit(1)).alias("group_size")
    )
    stream = entries.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
    stream.trigger(availableNow=True).start().awaitTermination()
    found = session.read.format("statestore").load(state)
    newest, size = (F.col("value")[name] for name in found.schema["value"].dataType.names)
    return found.select(F.col("key.digest"), newest["doc_id"].alias("keep_id"), newest["file"].alias("keep_file"),
                        size.alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups of equal texts: ``doc_id, keep_id, group_size, kept, digest`` for each row of ``docs``.

    Of equal texts, the row with the largest ``doc_id`` stays. NULL counts as the empty
    text. Rows without ``doc_id`` stay only if no equal text has one; rows that
    repeat both text and ``doc_id`` get the same answer.
    """
    spark = docs.sparkSession
    steps = StepTables(spark, "digests")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select(digest(F.col("text")).alias("digest"), "doc_id", "text")
    arrivals = steps.new_path()
    texts.select("digest", "doc_id", F.input_file_name().alias("file")).write.parquet(arrivals)
    rows = spark.read.schema(ARRIVAL).parquet(arrivals).select("digest", "doc_id")
    entries = steps.save(update_state(spark, arrivals, steps.new_path()))

    hits = steps.save(texts.join(entries.where("group_size > 1").select("digest", "keep_id"), "digest"))
    pointed = hits.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.min("text").alias("kept_text"))
    differing = steps.save(hits.join(pointed, "digest").where(F.col("text") != F.col("kept_text")).select("digest", "doc_id", "text"))
    if differing.isEmpty():
        found = rows.join(entries.drop("keep_file"), "digest")
    else:
        # Equal digests of different texts: these rows are grouped by the texts themselves.
        apart = differing.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        lost = differing.groupBy("digest").agg(F.count(F.lit(1)).alias("lost"))
        same = rows.exceptAll(differing.select("digest", "doc_id")).join(entries, "digest").join(lost, "digest", "left")
        found = same.select("digest", "doc_id", "keep_id", (F.col("group_size") - F.coalesce("lost", F.lit(0))).alias("group_size"))
        found = found.unionByName(differing.join(apart, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts in table ``documents``."""
    found = exact_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
