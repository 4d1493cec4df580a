"""Jobs that turn dimension histories and raw cells into usable tables.

The currency and product dimensions arrive as change histories; these jobs
give their current state, a point-in-time snapshot, validity intervals, and a
few per-column summaries. The country dimension arrives as wide-column cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.registry import register_functions
from sluice.functions.scalars import time_of_day_text, ts_text
from sluice.operators.keyed import latest_per_key
from sluice.operators.sizing import broadcast_if_small
from sluice.plans.cdc import product_intervals
from sluice.plans.orders import rate_intervals
from sluice.session import use_utc
from sluice.sources.tables import read_table
from sluice.sources.wide_column import to_cells, wide_rows


def current_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The current currency dimension: newest row per code, unless it is a delete."""
    use_utc(spark)
    rates = read_table(spark, folder, "currency_rates")
    latest = latest_per_key(rates, ["currency_name"], ["currency_time", "rate_id"])
    return latest.where(F.col("op") != "d").select(
        "currency_name", "rate_id", "currency_id", "country", "rate", "gdp", "currency_time"
    )


def rate_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each currency version with the interval it is valid in (open if current)."""
    use_utc(spark)
    rates = read_table(spark, folder, "currency_rates")
    intervals = rate_intervals(rates)
    return intervals.select("rate_id", "currency_name", "rate", "valid_from", "valid_to")


def rate_snapshot_at_cutoff(spark: SparkSession, folder: str,
                            cutoff: dt.datetime = dt.datetime(2026, 3, 10, 10, 58,
                                                              tzinfo=dt.timezone.utc)
                            ) -> DataFrame:
    """Per currency, every row at its latest time not after ``cutoff`` (ties kept).

    The latest instant per code is a partial aggregate (one small row per
    code), joined back to the filtered history.
    """
    use_utc(spark)
    rates = read_table(spark, folder, "currency_rates").where(
        F.col("currency_time") <= F.lit(cutoff)
    )
    latest = rates.groupBy(F.col("currency_name").alias("_code")).agg(
        F.max("currency_time").alias("_at")
    )
    latest = broadcast_if_small(latest)
    kept = rates.join(
        latest,
        (rates["currency_name"] == latest["_code"]) & (rates["currency_time"] == latest["_at"]),
        "left_semi",
    )
    return kept.select("rate_id", "op", "currency_id", "currency_name", "country", "rate", "gdp",
                       "currency_time")


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price history of every product as validity intervals, current one marked."""
    use_utc(spark)
    products = read_table(spark, folder, "product_changes")
    intervals = product_intervals(products)
    return intervals.select(
        "msg_offset", "product_id", "price", "currency", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def product_column_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Maxima per product currency of a decimal, text, date, time-of-day,
    timestamp and boolean column (text by code point order)."""
    use_utc(spark)
    products = read_table(spark, folder, "product_changes").where(F.col("op") != "d")
    return products.groupBy("currency").agg(
        F.max("weight").alias("max_weight"),
        F.max("price").alias("max_price"),
        F.max("product_name").alias("max_name"),
        F.max(F.to_date("update_time")).alias("max_day"),
        F.max(time_of_day_text(F.col("update_time"))).alias("max_time"),
        F.max("update_time").alias("max_update"),
        F.max(F.col("weight") > F.lit(20)).alias("max_heavy"),
    )


def registered_udfs(spark: SparkSession, folder: str) -> DataFrame:
    """The project's SQL functions applied to product versions, called by name."""
    use_utc(spark)
    register_functions(spark)
    products = read_table(spark, folder, "product_changes").where(F.col("op") != "d")
    return products.selectExpr(
        "msg_offset",
        "times_hundred(price) AS price_x100",
        "add_one(product_id) AS id_plus_one",
        "unix_date(to_date(update_time)) AS epoch_day",
        "epoch_day_to_date(unix_date(to_date(update_time))) AS day_date",
    )


def wide_column_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Country cells read as one typed row per row key."""
    use_utc(spark)
    return wide_rows(read_table(spark, folder, "country_cells"))


def current_products(products: DataFrame) -> DataFrame:
    """Newest row per product; products whose newest row is a delete are gone."""
    latest = latest_per_key(products, ["product_id"], ["update_time", "msg_offset"])
    return latest.where(F.col("op") != "d")


def wide_column_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current product table as wide-column cells under family f1."""
    use_utc(spark)
    current = current_products(read_table(spark, folder, "product_changes"))
    return to_cells(
        current,
        F.col("product_id").cast("string"),
        "f1",
        {
            "product_name": F.col("product_name"),
            "description": F.col("description"),
            "weight": F.col("weight").cast("string"),
            "price": F.col("price").cast("string"),
            "currency": F.col("currency"),
            "update_time": ts_text(F.col("update_time")),
        },
    )


def currency_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low and close rate per currency from its version history.

    Versions are the non-delete rows; a day's open and close are its first and
    last version by (currency_time, rate_id). Null rates are ignored by high
    and low, but an open or close version with a null rate gives null.
    """
    use_utc(spark)
    rates = read_table(spark, folder, "currency_rates").where(F.col("op") != "d")
    order = F.struct("currency_time", "rate_id")
    return rates.groupBy("currency_name", F.to_date("currency_time").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("rate", order).alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        F.max_by("rate", order).alias("close_rate"),
    )


def driver_registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Driver ids registered more than once, with how their rows disagree.

    The registry has no key constraint; lookups by driver id fan out over
    every row of a repeated id, so these are the ids worth cleaning first.
    """
    use_utc(spark)
    drivers = read_table(spark, folder, "drivers")
    grouped = drivers.groupBy("uid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("vin").alias("distinct_vins"),
        F.count_distinct("vehicle_level").alias("distinct_levels"),
        F.max("updated_at").alias("last_update"),
        F.max_by(F.struct("vin", "vehicle_level"), F.struct("updated_at", "vin", "vehicle_level"))
        .alias("_latest"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "uid", "rows", "distinct_vins", "distinct_levels", "last_update",
        F.col("_latest.vin").alias("latest_vin"),
        F.col("_latest.vehicle_level").alias("latest_level"),
    )
