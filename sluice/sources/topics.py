"""Topic messages as DataFrames of (key, value) frames.

A topic connector yields ``key``, ``value``, ``partition``, ``offset`` and
``timestamp`` columns; these helpers encode rows into message values and
decode values back with a declared schema, never inferring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_csv_messages(rows: DataFrame, sep: str = ",", key: str | None = None) -> DataFrame:
    """One CSV record per message value."""
    value = F.to_csv(F.struct(*[F.col(c) for c in rows.columns]), {"sep": sep})
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return rows.select(key_col.alias("key"), value.alias("value"))


def from_csv_messages(messages: DataFrame, schema: str, sep: str = ",") -> DataFrame:
    """Decode CSV message values with a declared schema."""
    return messages.select(
        F.from_csv(F.col("value").cast("string"), schema, {"sep": sep}).alias("r")
    ).select("r.*")


def text_values(messages: DataFrame) -> DataFrame:
    """Raw message values as text, unchanged."""
    return messages.select(F.col("value").cast("string").alias("value"))


def in_change_order(messages: DataFrame, key: Column, seq: Column,
                    partitions: int | None = None) -> DataFrame:
    """Route messages by key and order each key's messages by ``seq``.

    All messages of a key land in one topic partition in change order, which
    is what a compacting consumer of an upsert topic relies on.
    """
    staged = messages.withColumn("_k", key).withColumn("_s", seq)
    routed = staged.repartition(partitions, "_k") if partitions else staged.repartition("_k")
    return routed.sortWithinPartitions("_k", "_s").drop("_k", "_s")


def compact_upsert_topic(messages: DataFrame, key: str = "key", value: str = "value",
                         offset: str = "offset") -> DataFrame:
    """An upsert topic read as a table: newest value per key, null values deleting.

    Keys compare exactly; the value is returned unparsed. The newest message
    per key is a map-side-reduced ``max_by`` on the offset, so a hot key is
    reduced before the shuffle.
    """
    newest = messages.groupBy(key).agg(
        F.max_by(F.struct(F.col(value).alias("v"), F.col(offset).alias("o")), F.col(offset))
        .alias("_m"))
    return newest.where(F.col("_m.v").isNotNull()).select(
        key, F.col("_m.v").alias(value), F.col("_m.o").alias(offset))
