"""Upserting a newer dump into the stored entries, as a new snapshot.

Stored rows and incoming versions meet on their natural key (lang, word, pos, etymology_number; NULL equal to
NULL) and a digest of their content, so only these narrow columns travel to find what a dump changes. The
nested columns follow for what it did change: unchanged entries are copied where they lie, as
long as the ids of the changed ones are few enough to send around. Nothing is deleted, and the inputs are never
modified, so the previous snapshot stays intact.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ids import ranked_ids
from wordloom.schemas import CONTENT_COLUMNS, ENTRY_SCHEMA, NATURAL_KEY
from wordloom.session import StepTables

ENTRY_COLUMNS = tuple(f.name for f in ENTRY_SCHEMA.fields)
NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"


def content_digest() -> Column:
    """Equal for rows whose content columns are equal, element by element, and only for these."""
    return F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS), {"ignoreNullFields": "false"}), 256)


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    same = F.lit(True)
    for k in NATURAL_KEY:
        same = same & left[k].eqNullSafe(right[k])
    return same


def find_updates(stored: DataFrame, incoming: DataFrame, steps: StepTables) -> DataFrame:
    """The entries that ``incoming`` changes or adds: ``entry_id, date_added``, the natural key and ``change``.

    ``incoming`` has one row for each key, with its ``digest``. Several stored rows may share a key, and each is
    updated. New entries get ids above every stored one, in the order of a hash of
    their keys, so the same inputs give the same ids.
    """
    old = stored.select("entry_id", "date_added", *NATURAL_KEY, content_digest().alias("digest"))
    new = incoming.select(*NATURAL_KEY, F.col("digest").alias("new_digest"))
    met = steps.save(old.join(new, _same_key(old, new)).select(
        "entry_id", "date_added", *[old[k] for k in NATURAL_KEY], (F.col("digest") != F.col("new_digest")).alias("differs")
    ))
    added = new.join(met, _same_key(new, met), "left_anti").select(*NATURAL_KEY, F.md5(F.to_json(F.struct(*NATURAL_KEY))).alias("_k"))
    # A scalar subquery: evaluated once inside the plan, no round trip through Python.
    first_id = F.coalesce(stored.select(F.max("entry_id")).scalar(), F.lit(-1)) + 1
    numbered = ranked_ids(added, "_k", list(NATURAL_KEY), base=first_id).withColumn("date_added", F.lit(None).cast("timestamp_ntz"))
    columns = ["entry_id", "date_added", *NATURAL_KEY]
    return steps.save(met.where("differs").select(*columns, F.lit(CHANGED).alias("change")).unionByName(
        numbered.select(*columns, F.lit(NEW).alias("change"))
    ))


def updated_entries(updates: DataFrame, incoming: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """The changed and the new entries as they are after the update, with ``change``."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    joined = updates.join(incoming, _same_key(updates, incoming)).select(
        "entry_id", *[updates[k] for k in NATURAL_KEY], *CONTENT_COLUMNS,
        F.coalesce("date_added", stamp).alias("date_added"), stamp.alias("date_edited"), "change",
    )
    return joined.select(*ENTRY_COLUMNS, "change")


def merge_snapshot(stored: DataFrame, incoming: DataFrame, updates: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """All entries after the update, with ``change``: new, changed or unchanged."""
    changed = updates.where(F.col("change") == CHANGED).select("entry_id")
    kept = stored.join(changed, "entry_id", "left_anti").select(*ENTRY_COLUMNS, F.lit(UNCHANGED).alias("change"))
    return kept.unionByName(updated_entries(updates, incoming, as_of))


def change_counts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``lang, change, n_entries``, without making the snapshot."""
    changed = updates.where(F.col("change") == CHANGED)
    n = F.count(F.lit(1)).alias("n")
    parts = [
        stored.groupBy("lang").agg(n).withColumn("change", F.lit(UNCHANGED)),
        changed.groupBy("lang").agg((-F.count(F.lit(1))).alias("n")).withColumn("change", F.lit(UNCHANGED)),
        updates.groupBy("lang", "change").agg(n),
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("lang", "change").agg(F.sum("n").alias("n_entries"))
    return counts.where("n_entries > 0")
