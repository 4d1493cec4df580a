"""Streaming forms of the jobs, built on Structured Streaming micro-batches.

Every job keeps its progress in a checkpoint folder and writes through a
sink that absorbs a replayed batch (batch-id folders, keyed upserts, or the
file sink's own commit log), so a restart neither loses nor repeats output.
The ``*(spark, folder)`` functions replay a stored topic through the stream
(see :mod:`sluice.streaming.replay`) and return what the sinks hold at the end.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.scalars import kilograms, ts_text
from sluice.operators.changelog import keyed_events
from sluice.operators.versions import time_bucket
from sluice.plans.connectors import order_archive_row
from sluice.plans.orders import price_orders
from sluice.session import job_folder, use_utc
from sluice.sinks.files import write_batch_partitioned
from sluice.sources.tables import read_table
from sluice.streaming.keyed_store import COMPACT_EVERY, read_store, write_changes
from sluice.streaming.replay import replay
from sluice.streaming.state import disk_state, state_rows

GMV_KEYS = ["window_end", "item", "currency_time", "rate", "gdp"]
# One batch's share of the windows, as stored.
GMV_SHARES = ("window_end TIMESTAMP, item STRING, currency_time TIMESTAMP, rate DECIMAL(18,6), "
              "gdp DECIMAL(38,18), order_cnt BIGINT, kg DECIMAL(31,3), day DATE")


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Flagship: windowed GMV, updated as rows arrive
# ---------------------------------------------------------------------------

def start_windowed_gmv(orders: DataFrame, rates: Callable[[], DataFrame], store: str, checkpoint: str,
                       publish: Callable[[DataFrame], None] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stream of orders priced on arrival, counted and summed per 10 s window.

    ``rates`` gives the currency history anew for every batch, so a rate added while
    the stream runs prices the next orders; pass the ``get`` of a
    :class:`~sluice.streaming.stateful.Refreshing` to reload it at intervals. Each batch
    stores its own share of the windows by day, and reading adds the shares up: rows
    count however late they arrive, and a batch that runs again replaces its share.
    ``publish`` gets the new totals of the windows that a batch touched.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        priced = price_orders(batch.where(F.col("order_time").isNotNull()), rates())
        share = priced.groupBy(
            F.window("order_time", "10 seconds").end.alias("window_end"), *GMV_KEYS[1:]
        ).agg(F.count(F.lit(1)).alias("order_cnt"), F.sum(kilograms(F.col("amount"))).alias("kg"))
        path = os.path.join(store, f"batch={batch_id}")
        share.withColumn("day", F.to_date("window_end")).write.mode("overwrite").partitionBy("day").parquet(path)
        if publish:
            spark = batch.sparkSession
            touched = spark.read.schema(GMV_SHARES).parquet(path).select("day", *GMV_KEYS)
            days = [r.day for r in touched.select("day").distinct().collect()]
            shares = _gmv_shares(spark, store).where(F.col("day").isin(days) & (F.col("batch") <= batch_id))
            same = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in GMV_KEYS]
            publish(gmv_totals(shares.alias("s").join(touched.alias("t"), same, "left_semi")))

    return _run(orders.writeStream.foreachBatch(sink), checkpoint, available_now)


def _gmv_shares(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(f"{GMV_SHARES}, batch BIGINT").parquet(store)


def gmv_totals(shares: DataFrame) -> DataFrame:
    totals = shares.groupBy(*GMV_KEYS).agg(F.sum("order_cnt").alias("order_cnt"), F.sum("kg").alias("kg"))
    return totals.select(
        ts_text(F.col("window_end")).alias("log_ts"), "item", "order_cnt", "currency_time",
        "rate", (F.col("kg") * F.col("rate")).cast("decimal(38,18)").alias("gmv"), "gdp",
    )


def read_windowed_gmv(spark: SparkSession, store: str) -> DataFrame:
    """The windowed GMV held by the store of :func:`start_windowed_gmv`."""
    return gmv_totals(_gmv_shares(spark, store))


# ---------------------------------------------------------------------------
# Change-log mirror into a keyed store
# ---------------------------------------------------------------------------

def start_cdc_replicate(changes: DataFrame, store: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Mirror a change-log stream into a keyed store (upserts and tombstones).

    Each batch is compacted to its last event per key; the store orders
    events by (source time, offset), not by batch, so out-of-order batches and
    replays leave the same table.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        events = keyed_events(batch)
        cols = [c for c in events.columns if c not in ("order_number", "seq")]
        compact = events.groupBy("order_number").agg(
            F.max_by(F.struct(*cols), F.col("seq")).alias("_row"), F.max("seq").alias("seq")
        ).select("order_number", "_row.*", "seq")
        write_changes(compact, store, batch_id, ["order_number"], COMPACT_EVERY)

    return _run(changes.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_cdc_replica(spark: SparkSession, store: str) -> DataFrame:
    """The live order table held by the store of :func:`start_cdc_replicate`."""
    return read_store(spark, store, ["order_number"]).drop("seq")


# ---------------------------------------------------------------------------
# Jobs defined by their streaming behaviour
# ---------------------------------------------------------------------------

def _replay_orders(spark: SparkSession, folder: str, slice_seconds: int,
                   start: Callable[[DataFrame], StreamingQuery]) -> None:
    replay(read_table(spark, folder, "order_stream"), "ingest_time", slice_seconds,
           job_folder(spark, "order-topic"), start)


def stream_window_with_lateness(spark: SparkSession, folder: str, delay_seconds: int = 0,
                                slice_seconds: int = 3 * 86400) -> DataFrame:
    """10 s event-time window counts in append mode with a small watermark delay.

    The order topic is replayed in arrival order; rows for windows the
    watermark has closed are dropped as the stream runs, as a live job would.
    Returns the closed windows the file sink committed.
    """
    use_utc(spark)
    out = job_folder(spark, "window-counts")

    def start(orders: DataFrame) -> StreamingQuery:
        counts = (
            orders.where(F.col("order_time").isNotNull())
            .withWatermark("order_time", f"{delay_seconds} seconds")
            .groupBy(F.window("order_time", "10 seconds"))
            .agg(F.count(F.lit(1)).alias("order_cnt"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "order_cnt")
        )
        return _run(counts.writeStream.outputMode("append").format("parquet").option("path", out),
                    os.path.join(out, "_checkpoint"))

    _replay_orders(spark, folder, slice_seconds, start)
    return spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, order_cnt BIGINT") \
        .parquet(out)


def statement_set_fanout(spark: SparkSession, folder: str,
                         slice_seconds: int = 3 * 86400) -> DataFrame:
    """One read of the order stream feeding two sinks in one job.

    Each batch is persisted once, then written as day buckets (raw JSON
    lines) and as per-batch window counts, which are summed per window on reading.
    Returns the rows each sink holds at the end.
    """
    use_utc(spark)
    root = job_folder(spark, "fanout")
    buckets, counts = os.path.join(root, "day_buckets"), os.path.join(root, "window_counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_partitioned(order_archive_row(batch), buckets, batch_id, "dt", "text",
                                    value_col="value")
            partial = batch.where(F.col("order_time").isNotNull()).groupBy(
                F.window("order_time", "10 seconds").end.alias("window_end"), "item"
            ).agg(F.count(F.lit(1)).alias("order_cnt"))
            partial.write.mode("overwrite").parquet(os.path.join(counts, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    _replay_orders(spark, folder, slice_seconds, lambda orders: _run(
        orders.writeStream.foreachBatch(sink), os.path.join(root, "_checkpoint")))
    bucket_rows = spark.read.text(os.path.join(buckets, "batch=*", "dt=*")).select(
        F.lit("day_buckets").alias("sink"))
    count_rows = (spark.read.parquet(os.path.join(counts, "batch=*")).groupBy("window_end", "item")
                  .agg(F.sum("order_cnt").alias("order_cnt")).select(F.lit("window_counts").alias("sink")))
    return bucket_rows.unionByName(count_rows).groupBy("sink").agg(
        F.count(F.lit(1)).alias("rows"))


def processing_time_buckets(spark: SparkSession, folder: str,
                            slice_seconds: int = 3 * 86400,
                            max_records_per_file: int = 100_000) -> DataFrame:
    """Raw order messages rolled into text files by the wall-clock hour of writing.

    Returns the written lines with their hour folder; the folder depends on
    when the job runs, by design.
    """
    use_utc(spark)
    root = job_folder(spark, "clock-buckets")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = order_archive_row(batch).select(
            "value", F.date_format(F.current_timestamp(), "yyyy-MM-dd--HH").alias("hour"))
        (rows.write.mode("overwrite")
         .option("maxRecordsPerFile", max_records_per_file)
         .partitionBy("hour").text(os.path.join(root, f"batch={batch_id}")))

    _replay_orders(spark, folder, slice_seconds, lambda orders: _run(
        orders.writeStream.foreachBatch(sink), os.path.join(root, "_checkpoint")))
    return spark.read.option("basePath", root).text(os.path.join(root, "batch=*", "hour=*")) \
        .withColumn("hour", F.regexp_extract(F.input_file_name(), r"hour=([^/]+)/", 1))


def gmv_retract_changelog(spark: SparkSession, folder: str, step_seconds: int = 3600) -> DataFrame:
    """The running per-item GMV as a changelog of +I, -U and +U rows.

    Orders are priced on arrival and taken in arrival steps of
    ``step_seconds`` (one micro-batch each). After every step in which an item
    changed, the previous result is retracted (-U) and the new one emitted
    (+U); an item's first result is an insert (+I). GMV follows the running
    job: kilogram total times the highest rate so far. Per-step partial sums
    are reduced before the per-item running window, so a hot item costs one
    row per step.
    """
    use_utc(spark)
    orders = read_table(spark, folder, "order_stream").select(
        "ingest_time", "item", "currency", "amount")
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"))
    steps = priced.groupBy("item", time_bucket(F.col("ingest_time"), step_seconds).alias("step")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount") * F.lit(1000.0)).alias("kg"),
             F.max("rate").alias("rate"))
    upto = Window.partitionBy("item").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        "item", "step",
        F.sum("n").over(upto).alias("order_cnt"),
        (F.sum("kg").over(upto) * F.max("rate").over(upto).cast("double")).alias("gmv"),
    )
    prev = Window.partitionBy("item").orderBy("step")
    running = running.withColumn("_prev", F.lag(F.struct("order_cnt", "gmv")).over(prev))
    rows = F.array(
        F.when(F.col("_prev").isNotNull(),
               F.struct(F.lit("-U").alias("op"), F.col("_prev.order_cnt").alias("order_cnt"),
                        F.col("_prev.gmv").alias("gmv"))),
        F.struct(F.when(F.col("_prev").isNull(), F.lit("+I")).otherwise(F.lit("+U")).alias("op"),
                 F.col("order_cnt"), F.col("gmv")),
    )
    out = running.select(
        "item",
        F.timestamp_seconds((F.col("step") + 1) * step_seconds).alias("step_end"),
        F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r"),
    )
    return out.select("item", "step_end", "r.op", "r.order_cnt", "r.gmv")


def start_first_messages(orders: DataFrame, checkpoint: str) -> StreamingQuery:
    """Remember the message with the smallest offset of each order id; writes no output."""
    rest = F.struct(*(c for c in orders.columns if c != "order_id"))
    first = orders.groupBy("order_id").agg(F.min_by(rest, "msg_offset"))
    with disk_state(orders.sparkSession):
        return _run(first.writeStream.outputMode("update").format("noop"), checkpoint)


def first_messages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The first message of each order id, from the saved state of :func:`start_first_messages`."""
    held = state_rows(spark, checkpoint)
    message = held.schema["value"].dataType.fields[0].name
    return held.select("key.order_id", f"value.{message}.*")


def order_dedup_stream_state(spark: SparkSession, folder: str,
                             slice_seconds: int = 10 * 86400) -> DataFrame:
    """Producer retries dropped by a stream that remembers every order id.

    The stream stops after each slice of the topic and resumes from its saved state.
    An order keeps its message with the smallest offset, so the split into slices
    does not alter the result.
    """
    use_utc(spark)
    checkpoint = job_folder(spark, "first-messages")
    _replay_orders(spark, folder, slice_seconds, lambda orders: start_first_messages(orders, checkpoint))
    return first_messages(spark, checkpoint).select(
        "order_id", "msg_offset", "msg_partition", "ingest_time", "item", "currency", "amount",
        "order_time")


def start_order_memory(orders: DataFrame, checkpoint: str) -> StreamingQuery:
    """Remember per order id and topic partition the messages read; writes no output.

    What the stream knows is read from its saved state, see :func:`order_memory`.
    """
    seen = orders.groupBy("order_id", "msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset"), F.count(F.lit(1)))
    with disk_state(orders.sparkSession):
        return _run(seen.writeStream.outputMode("update").format("noop"), checkpoint)


def order_memory(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Position, messages and order ids per topic partition, from a stopped stream's state.

    An order id counts for the partition that its first message came from.
    """
    held = state_rows(spark, checkpoint).select(
        "key.order_id", "key.msg_partition", F.col("value.min").alias("first_offset"),
        F.col("value.max").alias("last_offset"), F.col("value.count").alias("messages"))
    read = held.groupBy("msg_partition").agg(
        F.max("last_offset").alias("last_offset"), F.sum("messages").alias("messages"))
    owned = held.groupBy("order_id").agg(F.min_by("msg_partition", "first_offset").alias("msg_partition"))
    owned = owned.groupBy("msg_partition").agg(F.count(F.lit(1)).alias("order_ids"))
    return read.join(owned, "msg_partition", "left").select(
        "msg_partition", "last_offset", "messages", F.coalesce("order_ids", F.lit(0)).alias("order_ids"))


def stream_state_report(spark: SparkSession, folder: str, slice_seconds: int = 10 * 86400) -> DataFrame:
    """Run a stream that remembers order ids over the whole topic, then report its saved state."""
    checkpoint = job_folder(spark, "order-memory")
    _replay_orders(spark, folder, slice_seconds, lambda orders: start_order_memory(orders, checkpoint))
    return order_memory(spark, checkpoint)


# ---------------------------------------------------------------------------
# Streams into databases and topics
# ---------------------------------------------------------------------------

def start_order_archive(orders: DataFrame, url: str, table: str, checkpoint: str,
                        flush_seconds: int = 2, flush_rows: int = 5000,
                        driver: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append order messages to a database table every ``flush_seconds``.

    Each micro-batch is written once even when it is retried or replayed
    after a restart (see :func:`sluice.sinks.jdbc.append_batch`).
    """
    from sluice.sinks import jdbc

    def sink(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_batch(batch, batch_id, url, table, driver or jdbc.DERBY_DRIVER,
                          flush_rows=flush_rows)

    writer = orders.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{flush_seconds} seconds")
    return writer.start()


def start_windowed_order_counts(orders: DataFrame, out: str, checkpoint: str,
                                late_delay: str | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Publish each 10 s window's order count and kilograms as JSON messages.

    Every order counts, however late: a window's message is sent again with its new totals
    whenever orders for it arrive, and the message of the newest batch holds. With a
    ``late_delay`` each window is sent once, after the watermark has passed its end, and
    orders that come later are dropped.
    """
    orders = orders.where(F.col("order_time").isNotNull())
    if late_delay:
        orders = orders.withWatermark("order_time", late_delay)
    counts = (
        orders.groupBy(F.window("order_time", "10 seconds").alias("w"), "item")
        .agg(F.count(F.lit(1)).alias("order_cnt"),
             F.sum(kilograms(F.col("amount"))).cast("bigint").alias("total_quality"))
        .select(F.col("item").alias("key"),
                F.to_json(F.struct(F.col("w.end").alias("window_end"), "item", "order_cnt",
                                   "total_quality"), {"ignoreNullFields": "false"}).alias("value"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").json(os.path.join(out, f"batch={batch_id}"))

    with disk_state(orders.sparkSession):
        writer = counts.writeStream.outputMode("append" if late_delay else "update").foreachBatch(publish)
        return _run(writer, checkpoint, available_now)


def start_page_views_per_minute(lines: DataFrame, url: str, table: str, checkpoint: str,
                                late_delay: str | None = None, driver: str | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Views per item per minute from epoch-millisecond client times, kept in a database table.

    The event time is computed from the message (milliseconds dropped). Every line counts,
    however late, and corrects its minute's row. With a ``late_delay`` each minute is appended
    once, after the watermark on the computed time has passed its end, and lines that come
    later are dropped.
    """
    from sluice.functions.scalars import epoch_ms_to_seconds_ts
    from sluice.sinks import jdbc

    lines = lines.where(F.col("ts_ms").isNotNull()).withColumn("t", epoch_ms_to_seconds_ts(F.col("ts_ms")))
    if late_delay:
        lines = lines.withWatermark("t", late_delay)
    views = (
        lines.groupBy(F.window("t", "1 minute").alias("w"), "item_code")
        .agg(F.count(F.lit(1)).alias("pv"))
        .select("item_code", F.date_format("w.start", "yyyy-MM-dd HH:mm").alias("dt"),
                F.date_format("w.end", "yyyy-MM-dd HH:mm").alias("dd"), "pv")
    )
    driver = driver or jdbc.DERBY_DRIVER

    def append(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_batch(batch, batch_id, url, table, driver)

    sink = append if late_delay else jdbc.upsert_sink(url, table, ["item_code", "dt"], views.columns, driver)
    with disk_state(lines.sparkSession):
        return _run(views.writeStream.outputMode("append" if late_delay else "update").foreachBatch(sink),
                    checkpoint, available_now)


def start_active_drivers(log: DataFrame, drivers: DataFrame, out: str, checkpoint: str,
                         late_delay: str = "60 seconds",
                         available_now: bool = True) -> StreamingQuery:
    """Distinct active drivers per 30 s window, city and vehicle level, appended as windows close.

    Two steps with state follow each other: the first lets each driver through once per window and
    group, the second counts. Both forget a window once the watermark has passed it, and no
    group ever holds its drivers in one place. Rows behind the watermark are dropped.
    """
    from sluice.plans.service import city_code, driver_id, location_uploads, with_driver

    uploads = location_uploads(log).withWatermark("dt", late_delay).select(
        "dt", driver_id().alias("driver_id"), city_code().alias("city_code"), "req_body")
    group = ["w", "city_code", "vehicle_level"]
    seen = with_driver(uploads, drivers, ["vehicle_level"]).select(
        F.window("dt", "30 seconds").alias("w"), *group[1:], "driver_id").dropDuplicates([*group, "driver_id"])
    counts = seen.groupBy(*group).agg(F.count("driver_id").alias("n")).select(
        F.col("w.end").alias("index_time"), *group[1:], F.col("n").cast("string").alias("index_value"))
    with disk_state(log.sparkSession):
        return _run(counts.writeStream.outputMode("append").format("parquet").option("path", out),
                    checkpoint, available_now)


def start_document_routing(lines: DataFrame, index_root: str, checkpoint: str,
                           flush_seconds: int = 1, available_now: bool = False) -> StreamingQuery:
    """Route tracking lines as documents to daily indexes, flushed every ``flush_seconds``."""
    from sluice.plans.tracking import TRACKING_COLUMNS, index_name
    from sluice.sinks import documents

    def sink(batch: DataFrame, batch_id: int) -> None:
        docs = documents.to_documents(batch, None, TRACKING_COLUMNS,
                                      index_name(F.col("ts_ms")))
        documents.write_documents(docs, index_root, batch_id)

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=f"{flush_seconds} seconds")
    return writer.start()


def start_windowed_gmv_to_database(orders: DataFrame, rates: Callable[[], DataFrame], url: str, table: str,
                                   store: str, checkpoint: str, driver: str | None = None,
                                   available_now: bool = True) -> StreamingQuery:
    """:func:`start_windowed_gmv` with its totals upserted into a database table."""
    from sluice.sinks import jdbc

    def publish(totals: DataFrame) -> None:
        jdbc.upsert(totals, url, table, ["log_ts", "item", "currency_time", "rate", "gdp"], totals.columns,
                    driver or jdbc.DERBY_DRIVER)

    return start_windowed_gmv(orders, rates, store, checkpoint, publish, available_now)


def start_running_gmv_to_database(orders: DataFrame, rates: DataFrame, url: str, table: str,
                                  checkpoint: str, driver: str | None = None,
                                  available_now: bool = True) -> StreamingQuery:
    """Running per-item totals, upserted by item as orders arrive.

    The rates are those known when the stream starts.
    """
    from sluice.sinks import jdbc

    grouped = price_orders(orders, rates).groupBy("item").agg(
        F.max(F.col("order_time") + F.expr("INTERVAL 1 SECOND")).alias("last_ts"),
        F.count(F.lit(1)).alias("order_cnt"),
        F.max("currency_time").alias("currency_time"),
        F.sum(F.col("amount") * F.lit(1000.0)).alias("kg"),
        F.max("rate").alias("max_rate"),
        F.max("gdp").alias("gdp"),
    )
    rows = grouped.select(
        ts_text(F.col("last_ts")).alias("log_ts"), "item", "order_cnt", "currency_time",
        (F.col("kg") * F.col("max_rate").cast("double")).alias("gmv"), "gdp")
    sink = jdbc.upsert_sink(url, table, ["item"], rows.columns, driver or jdbc.DERBY_DRIVER)
    return _run(rows.writeStream.outputMode("update").foreachBatch(sink), checkpoint,
                available_now)
