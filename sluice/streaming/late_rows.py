"""Windowed GMV that closes its windows, with the orders that come too late kept aside.

Two streams share the work. The first takes the order topic batch by batch. It decides for
every message whether its window was still open when it came, by the greatest event time of
all messages before it, and not by where a batch happened to end. Messages that came too
late go to a side table as they are; the others are priced with the rates known by then.
The second stream sums them up by window. Its watermark never runs ahead of the first
stream's decision, so it drops nothing; once it passes a window's end, the window is
appended to the result and its state is discarded.

Both streams resume from their checkpoints. A batch that runs again after a crash finds its
output complete and leaves it, so the second stream reads every order once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.scalars import kilograms
from sluice.plans.orders import price_orders, split_late
from sluice.session import job_folder, use_utc
from sluice.sources.tables import SCHEMAS, read_table
from sluice.streaming.jobs import GMV_KEYS, gmv_totals
from sluice.streaming.replay import replay
from sluice.streaming.state import disk_state, state_rows

PRICED = ("order_time TIMESTAMP, item STRING, amount DOUBLE, currency_time TIMESTAMP, rate DECIMAL(18,6), "
          "gdp DECIMAL(38,18)")
WINDOWS = ("window_end TIMESTAMP, item STRING, currency_time TIMESTAMP, rate DECIMAL(18,6), gdp DECIMAL(38,18), "
           "order_cnt BIGINT, kg DECIMAL(38,3)")


def write_once(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows to its own folder, whole or not at all, and only the first time.

    Readers pass over names that begin with an underscore until the folder is renamed.
    """
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    done, part = path(f"{folder}/batch={batch_id}"), path(f"{folder}/_unfinished-{batch_id}")
    files = done.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(done):
        rows.write.mode("overwrite").parquet(part.toString())
        if not files.rename(part, done):
            raise OSError(f"cannot rename {part.toString()}")


def start_lateness(orders: DataFrame, rates: Callable[[], DataFrame], root: str, checkpoint: str,
                   window_seconds: int = 10, delay_seconds: int = 0) -> StreamingQuery:
    """Split the order topic into priced orders in time and a side table of late ones.

    They lie in ``in_time`` and ``late`` under ``root``. ``rates`` gives the currency history
    anew for every batch.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        seen = None
        if batch_id:
            seen = spark.read.schema("seen TIMESTAMP").parquet(f"{root}/seen/batch={batch_id - 1}").first()[0]
        in_time, late = split_late(batch, window_seconds, delay_seconds, seen)
        write_once(price_orders(in_time, rates()).select("order_time", "item", "amount", *GMV_KEYS[2:]),
                   f"{root}/in_time", batch_id)
        write_once(late.drop("watermark"), f"{root}/late", batch_id)
        write_once(batch.agg(F.greatest(F.max("order_time"), F.lit(seen).cast("timestamp")).alias("seen")),
                   f"{root}/seen", batch_id)
        batch.unpersist()

    return (orders.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_closed_windows(spark: SparkSession, in_time: str, out: str, checkpoint: str,
                         window_seconds: int = 10, delay_seconds: int = 0) -> StreamingQuery:
    """Append each window to ``out`` once it is closed, from the orders of :func:`start_lateness`."""
    orders = spark.readStream.schema(PRICED).option("recursiveFileLookup", "true").parquet(in_time)
    windows = (orders.withWatermark("order_time", f"{delay_seconds} seconds")
               .groupBy(F.window("order_time", f"{window_seconds} seconds"), *GMV_KEYS[1:])
               .agg(F.count(F.lit(1)).alias("order_cnt"), F.sum(kilograms(F.col("amount"))).alias("kg"))
               .select(F.col("window.end").alias("window_end"), *GMV_KEYS[1:], "order_cnt",
                       F.col("kg").cast("decimal(38,3)").alias("kg")))
    with disk_state(spark):
        return (windows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped :func:`start_closed_windows` still holds open."""
    held = state_rows(spark, checkpoint)
    count, kg, *_ = (F.col("value")[f.name] for f in held.schema["value"].dataType.fields)
    return held.select(F.col("key.window.end").alias("window_end"), *(F.col("key")[k].alias(k) for k in GMV_KEYS[1:]),
                       count.alias("order_cnt"), kg.cast("decimal(38,3)").alias("kg"))


def run_windows(spark: SparkSession, folder: str, root: str, slice_seconds: int) -> None:
    """Replay the order topic through both streams, stopping them after every slice."""
    rates = lambda: read_table(spark, folder, "currency_rates")

    def start(orders: DataFrame) -> StreamingQuery:
        start_lateness(orders, rates, root, f"{root}/lateness").awaitTermination()
        return start_closed_windows(spark, f"{root}/in_time", f"{root}/windows", f"{root}/closing")

    replay(read_table(spark, folder, "order_stream"), "ingest_time", slice_seconds, f"{root}/topic", start)


def windowed_gmv_in_time(spark: SparkSession, folder: str, slice_seconds: int = 10 * 86400) -> DataFrame:
    """GMV per 10 s window, item and rate, without the orders that came after their window closed.

    The closed windows are read from the table they were appended to, and those open at the end
    from the stream's saved state.
    """
    use_utc(spark)
    root = job_folder(spark, "windows-in-time")
    run_windows(spark, folder, root, slice_seconds)
    if read_table(spark, folder, "order_stream").isEmpty():
        return gmv_totals(spark.createDataFrame([], WINDOWS))
    closed = spark.read.schema(WINDOWS).parquet(f"{root}/windows")
    return gmv_totals(closed.unionByName(open_windows(spark, f"{root}/closing")))
