"""Jobs over nested payment binlog messages.

Each message carries an array of payment elements. Element access is by a
1-based index computed from the message time, and totals are folded over the
array with higher-order functions, so no row is exploded unless needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.scalars import element_1based
from sluice.plans.tracking import from_json_messages, to_json_messages
from sluice.session import use_utc
from sluice.sources.tables import SCHEMAS, read_table

# Epoch second of 2026-03-01 00:00:00 UTC: message time offsets count from it.
PAYMENT_EPOCH_SECOND = 1772323200
# City id written on every extracted payment row.
PAYMENT_CITY = "test"


def payment_extract(spark: SparkSession, folder: str) -> DataFrame:
    """pay_info of the element picked by the message time offset, per message."""
    use_utc(spark)
    p = read_table(spark, folder, "payment_log")
    index = F.floor(F.col("w_es") / 1000) - F.lit(PAYMENT_EPOCH_SECOND) + F.lit(1)
    return p.select(
        "msg_offset", "w_ts", F.lit(PAYMENT_CITY).alias("city_id"),
        element_1based(F.col("w_data"), index)["pay_info"].alias("pay_info"), "w_type",
    )


def _sum_field(array, field: str):
    """Sum of a field over an array of structs; null if no element has a value."""
    present = F.filter(array, lambda x: x[field].isNotNull())
    return F.aggregate(present, F.lit(None).cast("double"),
                       lambda acc, x: F.coalesce(acc, F.lit(0.0)) + x[field])


def payment_fee_totals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily message and element counts with fee totals per source table."""
    use_utc(spark)
    p = read_table(spark, folder, "payment_log").where(~F.col("w_isddl"))
    return p.groupBy(F.to_date("w_ts").alias("day"), "w_table").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("w_data").isNull(), F.lit(0)).otherwise(F.size("w_data"))).cast("bigint").alias("elements"),
        F.sum(_sum_field(F.col("w_data"), "online_fee")).alias("online_fee"),
        F.sum(_sum_field(F.col("w_data"), "account_pay_fee")).alias("account_pay_fee"),
    )


def topic_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows written as JSON messages keyed by offset, decoded back."""
    use_utc(spark)
    messages = to_json_messages(read_table(spark, folder, "payment_log"), key="msg_offset")
    return from_json_messages(messages, SCHEMAS["payment_log"])


def payment_lines(messages: DataFrame) -> DataFrame:
    """One typed row per payment line of JSON messages, counted from 1 in each message.

    ``messages`` has the JSON text in ``value``. A message without lines gives no row;
    a null line gives a row with null fields.
    """
    read = from_json_messages(messages, SCHEMAS["payment_log"])
    lines = read.select("*", F.posexplode("w_data").alias("_at", "_line"))
    return lines.select(
        "msg_offset", (F.col("_at") + 1).alias("line_no"), "w_es", "w_type", "w_ts", "w_table",
        "_line.pay_info", "_line.online_fee", "_line.sign", "_line.account_pay_fee")
