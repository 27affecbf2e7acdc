"""Conversations as a trie: which beginnings they share, and what sharing them saves.

1. A turn becomes a digest, and a conversation the row of its turns' digests. Equal
   conversations count once from here on, with their number.
2. In sorted order, the conversations below any node of the trie are neighbours. They are
   dealt into shards by ranges of that order, so a beginning that a third of all
   conversations share is spread over many shards.
3. Each shard packs its conversations into a double-array trie and adds up all nodes. Only
   the nodes on the way to its first and its last conversation can occur in other shards.
4. These few upper nodes are merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.double_array import FREE, ROOT, DoubleArray, dense_ids
from wordloom.session import StepTables

# Turns of the different conversations in one shard, about.
SHARD_TURNS = 50_000
# Conversations with one text are listed by so many neighbouring ids at a time.
ID_BLOCK = 256
DIGEST_BYTES = 16
NOBODY = hashlib.sha256().hexdigest()

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
SEQUENCE = "path binary, words array<long>, n_convs long, conv_id long, ends_sha256 string"
# ``key`` is that of a node which other shards may have too, ``parent_key`` that of such a parent.
PART = ("key binary, parent_key binary, shard int, side int, depth long, words long, conv_id long, parent_conv_id long, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different conversation, with the number and the digest of its ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, 2 * DIGEST_BYTES)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), words.alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    found = found.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    blocks = found.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.first("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A group may go on in the next batch, so only its digest and counts are kept.
        open_row, digest = None, None
        for batch in batches:
            done = []
            for path, words, n, low, ids in zip(*(batch[c].to_pylist() for c in ("path", "words", "n", "low", "ids"))):
                if open_row and open_row["path"] == path:
                    open_row["n_convs"] += n
                    digest.update(b"," + ids.encode())
                    continue
                if open_row:
                    done.append(open_row | {"ends_sha256": digest.hexdigest()})
                open_row, digest = {"path": path, "words": words, "n_convs": n, "conv_id": low}, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, SCHEMA)
        if open_row:
            yield pa.RecordBatch.from_pylist([open_row | {"ends_sha256": digest.hexdigest()}], SCHEMA)

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(join_blocks, SEQUENCE)


SCHEMA = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of ``path``, the empty one first."""
    digest = hashlib.blake2b(digest_size=DIGEST_BYTES)
    keys = [digest.digest()]
    for at in range(0, len(path), DIGEST_BYTES):
        digest.update(path[at : at + DIGEST_BYTES])
        keys.append(digest.copy().digest())
    return keys


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard of sorted sequences, added up as far as the shard knows them."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    paths = table["path"].to_pylist()
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // DIGEST_BYTES
    turns = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST_BYTES), int(lengths.sum()), [None, pa.py_buffer(b"".join(paths))])
    trie = DoubleArray(dense_ids(turns, lengths), lengths)
    nodes, size = trie.nodes, len(trie.check)
    ends = np.full(len(paths), ROOT)
    ends[lengths > 0] = nodes[np.cumsum(lengths)[lengths > 0] - 1]

    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    n, ids = table["n_convs"].to_numpy(), table["conv_id"].to_numpy()
    members[ROOT], smallest[ROOT] = n.sum(), ids.min()
    np.add.at(members, nodes, np.repeat(n, lengths))
    np.minimum.at(smallest, nodes, np.repeat(ids, lengths))
    words, depth = np.zeros(size, np.int64), np.zeros(size, np.int64)
    words[nodes] = np.concatenate([table["words"].combine_chunks().flatten().to_numpy()])
    depth[nodes] = np.arange(len(nodes)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    sha = np.full(size, None, object)
    sha[ends] = table["ends_sha256"].to_pylist()

    # The ways to the first and the last sequence: 0 for what they share, then 1 and 2.
    side, keys = np.full(size, -1), np.full(size, None, object)
    for number, row in ((1, 0), (2, len(paths) - 1)):
        end = int(lengths[: row + 1].sum())
        way = np.append(ROOT, nodes[end - lengths[row] : end])
        side[way] = np.where(side[way] < 0, number, 0)
        keys[way] = _keys(paths[row])

    used = np.flatnonzero(trie.check != FREE)
    used = used[np.argsort(depth[used], kind="stable")]
    parent, below = trie.check, used[1:]
    shared = side >= 0
    children = np.bincount(parent[below[~shared[below]]], minlength=size)
    saved = np.where(shared, 0, (members - 1) * words)
    leaves = (~shared & (children == 0)).astype(np.int64)
    level = np.searchsorted(depth[used], np.arange(depth.max() + 2))
    for at in range(len(level) - 2, 0, -1):
        here = used[level[at] : level[at + 1]]
        np.add.at(saved, parent[here], saved[here])
        np.add.at(leaves, parent[here], leaves[here])
    above = parent[used]
    yield pa.RecordBatch.from_pydict({
        "key": pa.array(keys[used], pa.binary()), "parent_key": pa.array(np.where(used == ROOT, None, keys[above]), pa.binary()),
        "shard": pa.array(np.full(len(used), TaskContext.get().partitionId(), np.int32)), "side": pa.array(side[used].astype(np.int32)),
        "depth": depth[used], "words": words[used], "conv_id": smallest[used], "parent_conv_id": smallest[above],
        "n_convs": members[used], "n_children": children[used], "n_leaves": leaves[used], "saved_tokens": saved[used],
        "ends_sha256": pa.array(sha[used], pa.string()),
    })


def _merge_shared(parts: DataFrame, steps: StepTables) -> DataFrame:
    """The nodes that several shards may have, each once, with the totals of all shards."""
    merged = parts.groupBy("key").agg(
        F.first("parent_key", ignorenulls=True).alias("parent_key"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner"),
        F.max("ends_sha256").alias("ends_sha256"), F.min("shard").alias("owner"),
    )
    outer = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("outer"))
    merged = steps.save(merged.join(outer, "key", "left").withColumn("n_children", F.col("inner") + F.coalesce("outer", F.lit(0))))
    # What a shared node itself adds is counted in one shard, for all nodes above it there.
    counts = merged.select("key", "owner", ((F.col("n_convs") - 1) * F.col("words")).alias("saves"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    rows = parts.select("key", "shard", "side", "depth", "n_leaves", "saved_tokens").join(counts, "key")
    own = {c: F.when(F.col("owner") == F.col("shard"), F.col(c)).otherwise(0) for c in ("saves", "leaf")}
    way = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    whole = Window.partitionBy("shard")

    def from_here(c: str):
        forks = F.when(F.col("side") == 0, F.sum(F.when(F.col("side") > 0, own[c]).otherwise(0)).over(whole)).otherwise(0)
        return F.sum(own[c]).over(way) + forks

    totals = rows.select("key", (F.col("saved_tokens") + from_here("saves")).alias("saved_tokens"), (F.col("n_leaves") + from_here("leaf")).alias("n_leaves"))
    totals = totals.groupBy("key").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))
    return steps.save(merged.join(totals, "key"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversations, one row each.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name by ``conv_id`` also those
    without turns. A node of depth d stands for the first d turns of the conversations that
    begin with them, its members; the root, at depth 0, has all of them. Turns are equal if role and text
    are. NULL counts as the empty text, a turn without number comes first, and turns with one
    number follow in an order of their content. Rows without ``conv_id`` are left out.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that of the parent,
    NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children from here
    on), ``saved_tokens`` (words that needn't be read again when each node from here on is read once) and
    ``ends_sha256`` (SHA-256 of the ids of the members that end here, in order and joined by
    commas).
    """
    steps = StepTables(turns.sparkSession, "conversations")
    found = steps.save(sequences(turns, conversations))
    shards = 1 + int((found.agg(F.sum(F.length("path"))).first()[0] or 0) // (DIGEST_BYTES * SHARD_TURNS))
    parts = steps.save(found.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(_shard_nodes, PART))
    shared = _merge_shared(parts.where("key is not null"), steps)
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")]
    inner = parts.where("key is null and parent_key is null")
    upper = parts.where("key is null and parent_key is not null").drop("parent_conv_id").join(above, "parent_key")
    top = shared.join(above, "parent_key", "left")
    nodes = inner.select(columns)
    for part in (upper, top):
        nodes = nodes.unionByName(part.withColumnRenamed("above", "parent_conv_id").select(columns))
    return nodes
