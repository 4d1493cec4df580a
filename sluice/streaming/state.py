"""A streaming job's saved state and progress, read as tables.

Spark keeps operator state and source offsets under the query's checkpoint
folder; these readers expose them for audits and debugging without stopping
the job's own code path.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# State on disk, in many small stores that share one limit of memory per executor.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's own settings come back after."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def state_rows(spark: SparkSession, checkpoint: str, operator_id: int = 0,
               batch_id: int | None = None) -> DataFrame:
    """Key and value rows held by a stateful operator (latest batch by default)."""
    reader = spark.read.format("statestore").option("operatorId", operator_id)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint)


def state_metadata(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per stateful operator: its name, partitions and batch range."""
    return spark.read.format("state-metadata").load(checkpoint)


def committed_offsets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The source offsets the job logged per batch, as text lines."""
    lines = spark.read.text(os.path.join(checkpoint, "offsets", "*"))
    return lines.select(
        F.regexp_extract(F.input_file_name(), r"offsets/([0-9]+)$", 1).cast("long").alias("batch_id"),
        F.col("value"),
    ).where(F.col("value").startswith("{") & ~F.col("value").contains("batchWatermarkMs"))
