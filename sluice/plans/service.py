"""Jobs over the driver-app service log and the driver registry.

The log carries request, response and context maps; the driver id, app id
and city code are map entries. The registry has no key constraint, so a
repeated driver id matches every one of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.sizing import broadcast_if_small
from sluice.session import use_utc
from sluice.sources.tables import read_table

# Location uploads of the fleet app that succeeded.
UPLOAD_SERVICE = "dispatch.uploadLocation"
FLEET_APP = "fleet_card"


def driver_id() -> Column:
    """The driver id of a log row: ``req_body['driverId']`` (null if absent)."""
    return F.col("req_body")["driverId"]


def city_code() -> Column:
    """The city of a log row: ``extra_info['cityCode']`` (null if absent)."""
    return F.col("extra_info")["cityCode"]


def location_uploads(log: DataFrame) -> DataFrame:
    """Successful location uploads of the fleet app (exact, case-sensitive)."""
    return log.where(
        (F.col("ret_code") == "0")
        & (F.col("servicename") == UPLOAD_SERVICE)
        & (F.col("req_body")["appId"] == FLEET_APP)
    )


def with_driver(log: DataFrame, drivers: DataFrame, columns: list[str]) -> DataFrame:
    """Left join to the registry on the driver id taken from the request map.

    The registry is a dimension; it is broadcast after a row-count check, so a
    hot driver does not pile onto one shuffle partition.
    """
    reg = broadcast_if_small(drivers.select(F.col("uid").alias("_uid"), *columns),
                             rows=drivers.count())
    return log.join(reg, driver_id() == reg["_uid"], "left").drop("_uid")


def active_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active drivers per 30 s window, city and vehicle level."""
    use_utc(spark)
    uploads = location_uploads(read_table(spark, folder, "service_log")).select(
        "dt", driver_id().alias("driver_id"), city_code().alias("city_code"), "req_body"
    )
    joined = with_driver(uploads, read_table(spark, folder, "drivers"), ["vehicle_level"])
    grouped = joined.groupBy(
        F.window("dt", "30 seconds").end.alias("index_time"), "city_code", "vehicle_level"
    ).agg(F.count_distinct("driver_id").alias("n"))
    return grouped.select("index_time", "city_code", "vehicle_level",
                          F.col("n").cast("string").alias("index_value"))


def approx_active_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active drivers per hour and city (HyperLogLog).

    A fixed-size sketch per group replaces the exact distinct set, so memory
    per group stays bounded however many drivers a city has. The sketch passes over
    empty text, so every id gets a character in front and an empty id counts too.
    """
    use_utc(spark)
    uploads = location_uploads(read_table(spark, folder, "service_log"))
    return uploads.groupBy(
        F.date_trunc("hour", "dt").alias("hour"), city_code().alias("city_code")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), driver_id()), 14))
          .cast("double").alias("approx_drivers"))


def city_service_errors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors and unknown outcomes per hour and city, with the error rate."""
    use_utc(spark)
    log = read_table(spark, folder, "service_log")
    grouped = log.groupBy(
        F.date_trunc("hour", "dt").alias("hour"), city_code().alias("city_code")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("ret_code").isNotNull() & (F.col("ret_code") != "0")).alias("errors"),
        F.count_if(F.col("ret_code").isNull()).alias("unknown"),
    )
    return grouped.withColumn("error_rate", F.col("errors") / F.col("requests"))


def lookup_join_map_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row left-joined to the registry on the request map's driver id."""
    use_utc(spark)
    log = read_table(spark, folder, "service_log").select("log_seq", "req_body")
    joined = with_driver(log, read_table(spark, folder, "drivers"), ["vin", "vehicle_level"])
    return joined.select("log_seq", driver_id().alias("driver_id"), "vin", "vehicle_level")
