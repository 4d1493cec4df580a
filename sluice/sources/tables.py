"""Declared schemas of the workload's raw tables and a reader for them.

Schemas are fixed and declared, never inferred: a reader that trusts the files'
own footers would silently follow a producer's type drift.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "order_stream": (
        "msg_offset BIGINT, msg_partition INT, ingest_time TIMESTAMP, order_id STRING, "
        "item STRING, currency STRING, amount DOUBLE, order_time TIMESTAMP"
    ),
    "currency_rates": (
        "rate_id BIGINT, op STRING, currency_id BIGINT, currency_name STRING, "
        "country STRING, rate DECIMAL(18,6), gdp DECIMAL(38,18), currency_time TIMESTAMP"
    ),
    "country_cells": (
        "rowkey STRING, family STRING, qualifier STRING, cell_value STRING, cell_ts BIGINT"
    ),
    "service_log": (
        "log_seq BIGINT, dt TIMESTAMP, conn_id STRING, trace_id STRING, service_id STRING, "
        "servicename STRING, ret_code STRING, duration STRING, "
        "req_body MAP<STRING,STRING>, res_body MAP<STRING,STRING>, extra_info MAP<STRING,STRING>"
    ),
    "drivers": "uid STRING, vin STRING, vehicle_level STRING, updated_at TIMESTAMP",
    "tracking_log": (
        "page_id STRING, event_id STRING, recv_time STRING, item_code STRING, ts_ms BIGINT"
    ),
    "order_changes": (
        "msg_offset BIGINT, msg_time TIMESTAMP, msg_key STRING, msg_value STRING"
    ),
    "product_changes": (
        "msg_offset BIGINT, op STRING, product_id BIGINT, product_name STRING, "
        "description STRING, weight DECIMAL(10,3), price DECIMAL(10,4), currency STRING, "
        "update_time TIMESTAMP"
    ),
    "purchasers": "id BIGINT, first_name STRING, last_name STRING, email STRING",
    "order_states": (
        "msg_offset BIGINT, order_no STRING, order_state INT, pay_time STRING, "
        "create_time STRING, update_time STRING"
    ),
    "order_details": (
        "msg_offset BIGINT, order_no STRING, product_code STRING, quantity INT, "
        "create_time STRING, update_time STRING"
    ),
    "payment_log": (
        "msg_offset BIGINT, w_es BIGINT, w_type STRING, w_isddl BOOLEAN, "
        "w_data ARRAY<STRUCT<pay_info: STRING, online_fee: DOUBLE, sign: STRING, "
        "account_pay_fee: DOUBLE>>, w_ts TIMESTAMP, w_table STRING"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    """Path of a raw table inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same table as a file stream over ``folder``, taking only its own files.

    A file stream watches a directory; new files named like the table
    (``<name>.parquet`` or ``<name>-*.parquet``) become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
