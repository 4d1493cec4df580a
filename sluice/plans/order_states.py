"""Jobs over order state messages and order line messages.

The latest state of an order is its message with the greatest update time
(text of fixed width, so text order is time order), ties broken by the
greater offset. Filters on the state come after taking the latest row, so a
later cancellation removes an order from every result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.keyed import latest_per_key
from sluice.session import use_utc
from sluice.sources.tables import read_table

CANCELLED, SHIPPED = 0, 3


def latest_states(states: DataFrame) -> DataFrame:
    """The latest state message per order number."""
    return latest_per_key(states, ["order_no"], ["update_time", "msg_offset"])


def creation_day(create_time) -> F.Column:
    """Creation day of an order message: the first ten characters of its create time."""
    return F.substring(create_time, 1, 10)


def net_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per creation day and product over orders not cancelled in the end."""
    states = latest_states(read_table(spark, folder, "order_states")).where(
        F.col("order_state") != CANCELLED
    ).select("order_no", creation_day(F.col("create_time")).alias("create_date"))
    details = read_table(spark, folder, "order_details").select(
        F.col("order_no").alias("_order"), "product_code", "quantity"
    )
    joined = states.join(details, states["order_no"] == details["_order"], "left")
    return joined.groupBy("create_date", "product_code").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )


def cancelled_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation day: orders ending cancelled, completed (paid or shipped), and the rate.

    After the latest-state reduction there is one row per order number, so a
    plain count gives the distinct orders without a second aggregation.
    """
    latest = latest_states(read_table(spark, folder, "order_states"))
    grouped = latest.groupBy(creation_day(F.col("create_time")).alias("create_date")).agg(
        F.count("order_no").alias("orders"),
        F.count_if(F.col("order_state") == CANCELLED).alias("cancelled"),
        F.count_if(F.col("order_state").isin(2, 3)).alias("completed"),
    )
    return grouped.withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation day: how many orders were paid and shipped, and how long it took.

    Percentiles are exact. They are read off the counts of equal durations, so a busy
    day costs one row per different duration, not one per order.
    """
    use_utc(spark)

    def moment(column: str) -> F.Column:
        return F.unix_seconds(F.try_to_timestamp(F.col(column), F.lit("yyyy-MM-dd HH:mm:ss")))

    orders = read_table(spark, folder, "order_states").groupBy("order_no").agg(
        F.min(moment("create_time")).alias("created"),
        F.min(moment("pay_time")).alias("paid"),
        F.min(F.when(F.col("order_state") == SHIPPED, moment("update_time"))).alias("shipped"),
    ).where(F.col("created").isNotNull())
    steps = F.array(*[
        F.struct(F.lit(step).alias("step"), (F.col(step) - F.col("created")).alias("seconds"))
        for step in ("created", "paid", "shipped")])
    counts = (orders.select(F.to_date(F.timestamp_seconds("created")).alias("create_date"), F.inline(steps))
              .where(F.col("seconds").isNotNull())
              .groupBy("create_date", "step", "seconds").agg(F.count(F.lit(1)).alias("n")))
    of_step = Window.partitionBy("create_date", "step")
    ranked = counts.withColumn("upto", F.sum("n").over(of_step.orderBy("seconds"))) \
        .withColumn("all", F.sum("n").over(of_step))

    def total(step: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col("n"))), F.lit(0))

    def percentile(step: str, p: int) -> F.Column:
        reached = (F.col("step") == step) & (F.col("upto") * 100 >= F.col("all") * p)
        return F.min(F.when(reached, F.col("seconds")))

    return ranked.groupBy("create_date").agg(
        total("created").alias("orders"), total("paid").alias("paid_orders"),
        total("shipped").alias("shipped_orders"),
        percentile("paid", 50).alias("pay_p50"), percentile("paid", 90).alias("pay_p90"),
        percentile("shipped", 50).alias("ship_p50"), percentile("shipped", 90).alias("ship_p90"),
    )


def latest_order_with_details(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of each order left-joined to its lines."""
    latest = latest_states(read_table(spark, folder, "order_states")).select(
        "order_no", "order_state", "create_time", "update_time"
    )
    details = read_table(spark, folder, "order_details").select(
        F.col("order_no").alias("_order"), F.col("msg_offset").alias("detail_offset"),
        "product_code", "quantity",
    )
    joined = latest.join(details, latest["order_no"] == details["_order"], "left")
    return joined.select("order_no", "order_state", "create_time", "update_time",
                         "detail_offset", "product_code", "quantity")


def stream_stream_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (state message, line message) pair of the same order number."""
    states = read_table(spark, folder, "order_states").select(
        F.col("msg_offset").alias("state_offset"), "order_no", "order_state"
    )
    details = read_table(spark, folder, "order_details").select(
        F.col("msg_offset").alias("detail_offset"), F.col("order_no").alias("_order"),
        "product_code", "quantity",
    )
    joined = states.join(details, states["order_no"] == details["_order"], "inner")
    return joined.select("state_offset", "detail_offset", "order_no", "order_state",
                         "product_code", "quantity")


def order_lines_with_day(spark: SparkSession, folder: str) -> DataFrame:
    """Order line messages with their creation day as ``create_date``."""
    use_utc(spark)
    lines = read_table(spark, folder, "order_details")
    return lines.withColumn("create_date", creation_day(F.col("create_time")))
