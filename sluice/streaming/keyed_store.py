"""A keyed upsert store on plain files.

Parquet has no MERGE, so each micro-batch writes its compacted changes
(one row per key, with a ``live`` flag and a total-order ``seq``) into a
folder named by the batch id, with overwrite. Reading the store takes the
newest change per key by ``seq`` and drops keys whose newest change is a
delete. Replaying a batch rewrites its own folder; a delete is kept as a
tombstone so an older update cannot bring the key back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.keyed import latest_per_key


# Batches between snapshots of a keyed store written by the streaming jobs.
COMPACT_EVERY = 20


def write_changes(changes: DataFrame, root: str, batch_id: int,
                  keys: Sequence[str] | None = None,
                  compact_every: int | None = None,
                  partition_by: Sequence[str] = ()) -> str:
    """Store one batch of keyed changes (columns: keys, ``live``, ``seq``, payload).

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    writes a snapshot (see :func:`compact`). ``partition_by`` (key columns)
    lays each batch out in folders a filtered read can prune to.
    """
    target = os.path.join(root, f"batch={batch_id}")
    writer = changes.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if keys and compact_every and (batch_id + 1) % compact_every == 0:
        compact(changes.sparkSession, root, keys, batch_id, partition_by)
    return target


def compact(spark: SparkSession, root: str, keys: Sequence[str], upto_batch: int,
            partition_by: Sequence[str] = ()) -> str | None:
    """Write the newest change per key of batches up to ``upto_batch`` as a snapshot.

    Tombstones are kept, so a later read still knows a key was deleted. Reads
    then start from the newest snapshot, and their cost follows the number
    of keys instead of the length of the history. Writing the same snapshot
    again gives the same files, so a replayed batch may compact again.
    """
    current = read_store(spark, root, keys, keep_tombstones=True, before_batch=upto_batch + 1)
    if current is None:
        return None
    target = os.path.join(root, "_snapshots", f"upto={upto_batch}")
    writer = current.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def list_snapshots(spark: SparkSession, root: str) -> list[int]:
    """Batch ids up to which snapshots of the store were written, ascending."""
    return sorted(int(p.split("=", 1)[1])
                  for p in _list_dirs(spark, os.path.join(root, "_snapshots"))
                  if p.startswith("upto="))


def _list_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]


def list_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids stored under ``root``, from the cluster file system's listing."""
    return sorted(int(n.split("=", 1)[1]) for n in _list_dirs(spark, root)
                  if n.startswith("batch="))


def read_store(spark: SparkSession, root: str, keys: Sequence[str], schema: str | None = None,
               keep_tombstones: bool = False, before_batch: int | None = None,
               where: Column | None = None) -> DataFrame | None:
    """The live rows of the store: newest change per key, deletes removed.

    ``before_batch`` reads only earlier batches, so a batch that rereads the
    store while it is being replayed sees the same input as its first run.
    ``where`` filters the changes before the reduction (e.g. to a few days).
    Returns None when no batch is stored yet.
    """
    limit = before_batch if before_batch is not None else None
    snaps = [u for u in list_snapshots(spark, root) if limit is None or u < limit]
    start = max(snaps) if snaps else None
    batches = [b for b in list_batches(spark, root)
               if (limit is None or b < limit) and (start is None or b > start)]
    if not batches and start is None:
        return None
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    parts = []
    if batches:
        changes = reader.parquet(*[os.path.join(root, f"batch={b}") for b in batches])
        parts.append(changes.drop("batch") if "batch" in changes.columns else changes)
    if start is not None:
        snap_reader = spark.read.schema(schema) if schema else spark.read
        parts.append(snap_reader.parquet(os.path.join(root, "_snapshots", f"upto={start}")))
    # Filters on partition columns prune folders when applied to each part.
    if where is not None:
        parts = [p.where(where) for p in parts]
    changes = parts[0]
    for extra in parts[1:]:
        changes = changes.unionByName(extra, allowMissingColumns=True)
    latest = latest_per_key(changes, list(keys), [F.col("seq")])
    return latest if keep_tombstones else latest.where("live").drop("live")
