"""File sinks and their readers, written so a replayed batch is harmless.

Append-style sinks write each micro-batch into a folder named by its batch
id with overwrite, so running a batch twice replaces its own output instead
of duplicating it. Readers always pass a declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Headerless pipe-delimited CSV with '\N' for null.
PIPE_CSV = {"sep": "|", "nullValue": "\\N", "header": "false", "quoteAll": "false",
            "escape": "\"", "emptyValue": "\"\"", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, options: dict[str, str] | None = None,
              mode: str = "overwrite") -> None:
    """Write CSV files (headerless, ``|``-delimited, ``\\N`` for null by default)."""
    df.write.mode(mode).options(**(options or PIPE_CSV)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str,
             options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files with a declared schema; quoted fields may span lines."""
    opts = dict(options or PIPE_CSV)
    opts.pop("quoteAll", None)
    # Empty text is written as a pair of quotes and read back as nothing between them.
    opts["emptyValue"] = ""
    opts["multiLine"] = "true"
    opts["mode"] = "PERMISSIVE"
    return spark.read.schema(schema).options(**opts).csv(path)


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None,
               mode: str = "overwrite") -> None:
    """Write Avro container files, with an explicit record schema when given."""
    writer = df.write.mode(mode).format(AVRO_FORMAT)
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Avro container files with a declared schema."""
    return spark.read.format(AVRO_FORMAT).schema(schema).load(path)


def write_batch_partitioned(df: DataFrame, root: str, batch_id: int, partition_col: str,
                            fmt: str = "text", value_col: str | None = None) -> str:
    """Write one batch under ``root/batch=<id>/<partition_col>=<v>/``.

    Overwriting the batch folder makes a replay of the same batch harmless.
    Rows of one partition value are shuffled together first, so each folder
    gets few files.
    """
    target = os.path.join(root, f"batch={batch_id}")
    staged = df.select(value_col, partition_col) if value_col else df
    staged = staged.hint("rebalance", partition_col)
    staged.write.mode("overwrite").partitionBy(partition_col).format(fmt).save(target)
    return target


def read_day_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Read JSON-line day buckets back, keeping ``dt`` as text (leading zeros kept)."""
    return (
        spark.read.option("basePath", root)
        .schema("value STRING, batch BIGINT, dt STRING")
        .text(os.path.join(root, "batch=*", "dt=*"))
        .withColumn("dt", F.regexp_extract(F.input_file_name(), r"dt=([^/]+)/", 1))
        .withColumn("batch", F.regexp_extract(F.input_file_name(), r"batch=([0-9]+)/", 1)
                    .cast("bigint"))
    )


def write_partitioned_parquet(df: DataFrame, path: str, partition_cols: list[str],
                              mode: str = "overwrite") -> None:
    """Parquet partitioned by ``partition_cols``; each partition's rows written together."""
    df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols).parquet(path)
