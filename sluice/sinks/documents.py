"""Search-index style document sinks kept as files.

A document is (``_index``, ``_id``, ``_source`` JSON). Documents of one
micro-batch are written to a folder named by the batch id with overwrite,
and the index is read as the newest document per (index, id), so replaying a
batch or re-sending a document rewrites it instead of duplicating it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
DOCUMENT_SCHEMA = "_index STRING, _id STRING, _source STRING, _batch BIGINT"


def to_documents(rows: DataFrame, doc_id: Column | None, fields: Sequence[str],
                 index_name: Column) -> DataFrame:
    """Rows as documents; a null ``doc_id`` lets the index assign one (append only)."""
    source = F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_OPTIONS)
    return rows.select(index_name.alias("_index"),
                       (doc_id if doc_id is not None else F.lit(None).cast("string")).alias("_id"),
                       source.alias("_source"))


def write_documents(docs: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch of documents partitioned by index name, replacing a replay."""
    target = os.path.join(root, f"_batch={batch_id}")
    docs.hint("rebalance", "_index").write.mode("overwrite").partitionBy("_index").parquet(target)
    return target


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan the index: the newest version of each (index, id)."""
    raw = spark.read.schema(DOCUMENT_SCHEMA).option("basePath", root).parquet(
        os.path.join(root, "_batch=*"))
    with_id = raw.where(F.col("_id").isNotNull())
    latest = with_id.groupBy("_index", "_id").agg(
        F.max_by("_source", "_batch").alias("_source"))
    return latest.unionByName(raw.where(F.col("_id").isNull()).select("_index", "_id", "_source"))


def parse_sources(docs: DataFrame, schema: str) -> DataFrame:
    """Documents with their JSON source parsed by a declared schema."""
    parsed = docs.withColumn("_doc", F.from_json("_source", schema, JSON_OPTIONS))
    return parsed.select("_index", "_id", "_doc.*")


def upsert_key(parts: Sequence[Column], separator: str = "$", null_text: str = "n/a") -> Column:
    """Document id from key fields joined by ``separator``, null parts as ``null_text``."""
    return F.concat_ws(separator, *[F.coalesce(p.cast("string"), F.lit(null_text)) for p in parts])
