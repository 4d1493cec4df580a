"""Jobs over the order stream priced with the currency dimension.

Orders arrive as topic messages (``order_stream``); the currency dimension is
a change history (``currency_rates``). "Priced on arrival" means the currency
version live when the message reached the broker: the row of the same code
with the greatest (currency_time, rate_id) at or before ``ingest_time``. A
delete row, or no row at all, means no price. The event-time variant
(:func:`temporal_join`) asks the same question at ``order_time``.

Every job reads the whole tables, prices orders with one broadcast (or, past
the size bound, shuffled) bucketed as-of join, and aggregates with map-side
partial aggregation, so a hot item or currency is reduced before any shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.scalars import kilograms, ts_text
from sluice.operators.keyed import top_n_per_group
from sluice.operators.versions import asof_join, key_buckets, micros_bucket, validity_intervals
from sluice.session import use_utc
from sluice.sources.tables import read_table
from sluice.sources.wide_column import latest_cell_values, typed_cell

VERSION_COLUMNS = ["rate_id", "op", "rate", "gdp", "currency_time", "country"]


def rate_intervals(rates: DataFrame, deletes_are_versions: bool = False) -> DataFrame:
    """Validity intervals of the currency history, keyed by currency code.

    By default a delete row only ends the previous version; with
    ``deletes_are_versions`` it is kept as an interval of its own (op 'd'), so
    a lookup can tell "deleted" from "never existed".
    """
    is_delete = None if deletes_are_versions else (F.col("op") == "d")
    return validity_intervals(rates, "currency_name", "currency_time", "rate_id", is_delete)


def price_orders(orders: DataFrame, rates: DataFrame, how: str = "inner",
                 at: str = "ingest_time", deletes_are_versions: bool = False) -> DataFrame:
    """Attach the currency version live at column ``at`` to each order.

    Adds rate_id, op, rate, gdp, currency_time and country of the version.
    """
    intervals = rate_intervals(rates, deletes_are_versions)
    buckets = key_buckets(rates, "currency_name", "currency_time")
    return asof_join(orders, intervals, "currency", at, "currency_name", VERSION_COLUMNS, how,
                     buckets=buckets)


def country_attributes(cells: DataFrame) -> DataFrame:
    """Newest f1 attributes per country row key, as text and typed id."""
    wanted = [("f1", q) for q in ("country_id", "country_name", "country_name_cn",
                                  "currency", "region_name")]
    names = ["country_id_text", "country_name", "country_name_cn", "country_currency",
             "region_name"]
    latest = latest_cell_values(cells, wanted, names)
    return latest.withColumn("country_id", typed_cell(F.col("country_id_text"), "int")).drop(
        "country_id_text"
    )


def with_country(priced: DataFrame, cells: DataFrame, columns: list[str]) -> DataFrame:
    """Left lookup of the version's country in the wide-column country table.

    The country table is a fixed-size dimension; it is broadcast after a
    row-count check.
    """
    from sluice.operators.sizing import broadcast_if_small

    attrs = country_attributes(cells).select(F.col("rowkey").alias("_country_key"), *columns)
    # One row per row key, so the raw cell count bounds it (a metadata-only count).
    attrs = broadcast_if_small(attrs, rows=cells.count())
    return priced.join(attrs, priced["country"] == attrs["_country_key"], "left").drop(
        "_country_key"
    )


def _orders(spark: SparkSession, folder: str, *cols: str, timed: bool = False) -> DataFrame:
    orders = read_table(spark, folder, "order_stream")
    if timed:
        orders = orders.where(F.col("order_time").isNotNull())
    return orders.select(*cols) if cols else orders


def _window_end(ts: str, seconds: int):
    return F.window(ts, f"{seconds} seconds").end


# ---------------------------------------------------------------------------
# Windowed and running GMV
# ---------------------------------------------------------------------------

def windowed_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10 s event-time window, item and matched rate version: count and GMV.

    Orders with an event time are priced on arrival (inner: unpriced orders are
    dropped). GMV is the exact decimal sum of kilograms times the version's rate.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "item", "currency", "amount", "order_time",
                     timed=True)
    return gmv_windows(price_orders(orders, read_table(spark, folder, "currency_rates")))


def gmv_windows(priced: DataFrame) -> DataFrame:
    """Order count and GMV of priced orders per 10 s window, item and rate version."""
    grouped = priced.groupBy(
        _window_end("order_time", 10).alias("window_end"), "item", "currency_time", "rate", "gdp"
    ).agg(F.count(F.lit(1)).alias("order_cnt"), F.sum(kilograms(F.col("amount"))).alias("kg"))
    return grouped.select(
        ts_text(F.col("window_end")).alias("log_ts"),
        "item",
        "order_cnt",
        "currency_time",
        "rate",
        (F.col("kg") * F.col("rate")).cast("decimal(38,18)").alias("gmv"),
        "gdp",
    )


def windowed_gmv_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed GMV without the orders that came after their window had closed.

    A window is closed once an earlier message, priced or not, has an event time at
    or past its end. Windows still open at the end of the stream are returned too.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "ingest_time", "item", "currency", "amount",
                     "order_time")
    in_time, _ = split_late(orders)
    return gmv_windows(price_orders(in_time, read_table(spark, folder, "currency_rates")))


def split_late(orders: DataFrame, window_seconds: int = 10, delay_seconds: int = 0,
               seen: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Orders whose window was open when they came, and all others, to be kept aside.

    An order without an event time belongs to no window and so to the others. ``seen`` is
    the greatest event time of messages that came before these.
    """
    marked = with_watermark(orders, delay_seconds, seen=seen)
    size = window_seconds * 1_000_000
    end = (micros_bucket(F.unix_micros("order_time"), size) + 1) * size
    is_open = F.coalesce(end > F.coalesce(F.unix_micros("watermark"), end - 1), F.lit(False))
    return marked.where(is_open).drop("watermark"), marked.where(~is_open)


def gmv_restatement_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily GMV per currency as streamed and as restated afterwards.

    The streamed figure counts every message, retries included, at the rate live on
    arrival. The restated one counts each order once, by its first message, at the
    rate valid at order time.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "order_id", "ingest_time", "currency", "amount",
                     "order_time", timed=True)
    rates = read_table(spark, folder, "currency_rates")

    def daily(messages: DataFrame, at: str) -> DataFrame:
        priced = price_orders(messages, rates, at=at)
        # Whole kilograms times a rate of six decimals: six decimals hold it exactly.
        return priced.groupBy(F.to_date("order_time").alias("day"), "currency").agg(
            F.sum(_order_gmv(priced)).cast("decimal(36,6)").alias(at))

    both = daily(orders, "ingest_time").unionByName(
        daily(order_dedup(orders), "order_time"), allowMissingColumns=True)
    sums = both.groupBy("day", "currency").agg(
        F.max("ingest_time").alias("streamed"), F.max("order_time").alias("restated"))
    nothing = F.lit(0).cast("decimal(36,6)")
    change = F.coalesce("restated", nothing) - F.coalesce("streamed", nothing)
    return sums.where(F.coalesce("streamed", "restated").isNotNull()).select(
        "day", "currency", F.col("streamed").cast("decimal(38,9)").alias("streamed_gmv"),
        F.col("restated").cast("decimal(38,9)").alias("restated_gmv"),
        change.cast("decimal(38,9)").alias("difference"))


def windowed_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and total kilograms per item per 10 s event-time window."""
    use_utc(spark)
    orders = _orders(spark, folder, "item", "amount", "order_time", timed=True)
    grouped = orders.groupBy(_window_end("order_time", 10).alias("window_end"), "item").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum(kilograms(F.col("amount"))).alias("kg"),
    )
    return grouped.select("window_end", "item", "order_cnt",
                          F.col("kg").cast("bigint").alias("total_quality"))


def running_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-item totals over all priced orders (the final state).

    GMV is the kilogram total times the highest rate seen in the group; orders are
    not converted one by one.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "item", "currency", "amount", "order_time")
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"))
    grouped = priced.groupBy("item").agg(
        F.max(F.col("order_time") + F.expr("INTERVAL 1 SECOND")).alias("last_ts"),
        F.count(F.lit(1)).alias("order_cnt"),
        F.max("currency_time").alias("currency_time"),
        F.sum(F.col("amount") * F.lit(1000.0)).alias("kg"),
        F.max("rate").alias("max_rate"),
        F.max("gdp").alias("gdp"),
    )
    return grouped.select(
        ts_text(F.col("last_ts")).alias("log_ts"), "item", "order_cnt", "currency_time",
        (F.col("kg") * F.col("max_rate").cast("double")).alias("gmv"), "gdp",
    )


def windowed_gmv_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with currency then country (two left lookups), per 10 s window.

    Every group is returned; the row key (window end and item) may collide
    across countries, which the wide-column writer resolves.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "item", "currency", "amount", "order_time",
                     timed=True)
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"), how="left")
    placed = with_country(priced, read_table(spark, folder, "country_cells"),
                          ["country_name", "country_name_cn", "region_name", "country_currency"])
    grouped = placed.groupBy(
        _window_end("order_time", 10).alias("window_end"), "item", "currency_time", "rate",
        "country_name", "country_name_cn", "region_name", "country_currency",
    ).agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum(F.col("amount") * F.lit(1000.0)).alias("kg"),
    )
    log_ts = ts_text(F.col("window_end"))
    return grouped.select(
        F.concat(log_ts, F.lit("_"), F.col("item")).alias("rowkey"),
        log_ts.alias("log_ts"), "item", "country_name", "country_name_cn", "region_name",
        F.col("country_currency").alias("currency"), "order_cnt", "currency_time", "rate",
        (F.col("kg") * F.col("rate").cast("double")).alias("gmv"),
    )


def running_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key (order time + 1 s, item, country name): the latest parts.

    Rows whose key has a null part are left out (the wide-column store cannot
    hold them; :func:`sluice.sinks.wide_column.write_cells` sets them aside).
    """
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "item", "currency", "order_time")
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"), how="left")
    placed = with_country(priced, read_table(spark, folder, "country_cells"), ["country_name"])
    ts = ts_text(F.col("order_time") + F.expr("INTERVAL 1 SECOND"))
    keyed = placed.select(
        F.concat(ts, F.lit("_"), F.col("item"), F.lit("_"), F.col("country_name")).alias("rowkey"),
        ts.alias("ts"), "item", "country_name",
    ).where(F.col("rowkey").isNotNull())
    return keyed.groupBy("rowkey").agg(
        F.max("ts").alias("ts"), F.max("item").alias("item"),
        F.max("country_name").alias("country_name"),
    )


def _order_gmv(priced: DataFrame):
    return kilograms(F.col("amount")) * F.col("rate")


def top_items_by_gmv_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items with the highest GMV per UTC day (ties at rank 10 cut by item)."""
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "item", "currency", "amount", "order_time",
                     timed=True).where(F.col("item").isNotNull() & F.col("amount").isNotNull())
    priced = price_orders(orders, read_table(spark, folder, "currency_rates")).where(
        F.col("rate").isNotNull()
    )
    daily = priced.groupBy(F.to_date("order_time").alias("day"), "item").agg(
        F.sum(_order_gmv(priced)).cast("decimal(38,9)").alias("gmv")
    )
    top = top_n_per_group(daily, ["day"], [F.col("gmv").desc(), F.col("item").asc()], 10)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "item", "gmv")


def daily_gmv_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Daily GMV and order count per country region (priced on arrival)."""
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "currency", "amount", "order_time", timed=True)
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"))
    placed = with_country(priced, read_table(spark, folder, "country_cells"), ["region_name"])
    return placed.groupBy(F.to_date("order_time").alias("day"), "region_name").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum(_order_gmv(placed)).cast("decimal(38,9)").alias("gmv"),
    )


def windowed_gmv_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count and GMV per 10 s processing-time window and item.

    Arrival time stands in for the clock, so the result is reproducible.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "item", "currency", "amount")
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"))
    return priced.groupBy(_window_end("ingest_time", 10).alias("window_end"), "item").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum(_order_gmv(priced)).cast("decimal(38,9)").alias("gmv"),
    )


# ---------------------------------------------------------------------------
# Lookup joins
# ---------------------------------------------------------------------------

LOOKUP_COLUMNS = ["msg_offset", "order_id", "item", "currency", "amount", "order_time",
                  "rate_id", "rate", "currency_time"]


def lookup_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the currency version live on arrival; unpriced orders dropped."""
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "order_id", "item", "currency", "amount",
                     "order_time", "ingest_time")
    return price_orders(orders, read_table(spark, folder, "currency_rates")).select(
        *LOOKUP_COLUMNS)


def lookup_join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the currency version live on arrival, nulls where none is."""
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "order_id", "item", "currency", "amount",
                     "order_time", "ingest_time")
    return price_orders(orders, read_table(spark, folder, "currency_rates"), how="left").select(
        *LOOKUP_COLUMNS)


def lookup_join_chained(spark: SparkSession, folder: str) -> DataFrame:
    """Order to live currency version, then the version's country attributes."""
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "currency", "ingest_time")
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"), how="left")
    placed = with_country(priced, read_table(spark, folder, "country_cells"),
                          ["country_id", "country_name", "region_name", "country_currency"])
    return placed.select("msg_offset", "currency", "rate", "country", "country_id",
                         "country_name", "region_name", "country_currency")


def temporal_join(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time as-of join: each order with the currency version valid at its order time.

    Late orders get the same answer as timely ones, because the whole history
    is consulted rather than the state at arrival.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "order_id", "currency", "order_time")
    priced = price_orders(orders, read_table(spark, folder, "currency_rates"), how="left",
                          at="order_time")
    return priced.select("msg_offset", "order_id", "currency", "order_time", "rate_id", "rate",
                         "currency_time")


def unmatched_currency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose currency lookup fails, counted by raw code and reason."""
    use_utc(spark)
    orders = _orders(spark, folder, "currency", "ingest_time")
    looked = price_orders(orders, read_table(spark, folder, "currency_rates"), how="left",
                          deletes_are_versions=True)
    reason = (
        F.when(F.col("currency").isNull(), F.lit("null_currency"))
        .when(F.col("rate_id").isNull(), F.lit("no_version"))
        .when(F.col("op") == "d", F.lit("deleted"))
    )
    failed = looked.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return failed.groupBy("currency", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ingest_time").alias("first_seen")
    )


def unmatched_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Order rows whose currency lookup fails, for a quarantine table."""
    looked = price_orders(orders, rates, how="left", deletes_are_versions=True)
    return looked.where(
        F.col("currency").isNull() | F.col("rate_id").isNull() | (F.col("op") == "d")
    ).select(*orders.columns)


# ---------------------------------------------------------------------------
# Message-level reports over the raw stream
# ---------------------------------------------------------------------------

def with_watermark(orders: DataFrame, delay_seconds: int, bucket_seconds: int = 60,
                   seen: datetime | None = None) -> DataFrame:
    """Add ``watermark``, the event-time watermark just before each message.

    It is the greatest event time among the messages that arrived before, minus
    ``delay_seconds``; null at first, or ``seen`` where messages came before these. A running maximum over the whole stream is
    computed in two levels so that no single task holds the stream: within each
    arrival bucket, and across buckets from a table of one row per bucket, which
    grows with the span of time and not with the number of messages.
    """
    staged = orders.withColumn(
        "_ab", micros_bucket(F.unix_micros("ingest_time"), bucket_seconds * 1_000_000)
    )
    before = (Window.partitionBy("_ab").orderBy("ingest_time", "msg_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    staged = staged.withColumn("_in_bucket", F.max("order_time").over(before))
    per_bucket = staged.groupBy("_ab").agg(F.max("order_time").alias("_bucket_max"))
    earlier = Window.orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        F.col("_ab").alias("_cb"), F.max("_bucket_max").over(earlier).alias("_carry")
    )
    joined = staged.join(carry, staged["_ab"] == carry["_cb"], "left")
    high = F.greatest(F.col("_in_bucket"), F.col("_carry"), F.lit(seen).cast("timestamp"))
    return joined.withColumn(
        "watermark", high - F.make_dt_interval(secs=F.lit(delay_seconds))
    ).drop("_ab", "_in_bucket", "_cb", "_carry")


def late_order_report(spark: SparkSession, folder: str, delay_seconds: int = 5) -> DataFrame:
    """Messages that arrive behind the event-time watermark, with their lag."""
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "order_id", "order_time", "ingest_time")
    marked = with_watermark(orders, delay_seconds)
    late = marked.where(
        F.col("order_time").isNotNull() & (F.col("order_time") < F.col("watermark"))
    )
    return late.select(
        "msg_offset", "order_id", "order_time", "watermark",
        F.floor((F.unix_micros("watermark") - F.unix_micros("order_time")) / 1000)
        .cast("bigint").alias("lag_ms"),
    )


def order_dedup(orders: DataFrame) -> DataFrame:
    """First message (smallest offset) of each order id, all columns kept."""
    cols = [c for c in orders.columns if c != "order_id"]
    first = orders.groupBy("order_id").agg(
        F.min_by(F.struct(*cols), F.col("msg_offset")).alias("_row")
    )
    return first.select("order_id", *[F.col("_row")[c].alias(c) for c in cols])


def order_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries dropped: the first message of each order id."""
    use_utc(spark)
    orders = _orders(spark, folder)
    return order_dedup(orders).select("order_id", "msg_offset", "msg_partition", "ingest_time",
                                      "item", "currency", "amount", "order_time")


def duplicate_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids delivered more than once, the spread of arrivals, and agreement."""
    use_utc(spark)
    orders = _orders(spark, folder, "order_id", "msg_offset", "ingest_time", "item", "currency",
                     "amount", "order_time")
    content = F.struct("item", "currency", "amount", "order_time")
    grouped = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min(F.unix_micros("ingest_time")).alias("_first_us"),
        F.max(F.unix_micros("ingest_time")).alias("_last_us"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    ).where(F.col("n_messages") >= 2)
    return grouped.select(
        "order_id", "n_messages", "first_offset", "last_offset",
        F.floor((F.col("_last_us") - F.col("_first_us")) / 1000).cast("bigint").alias("spread_ms"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"),
    )


def order_day_bucket(order_time) -> F.Column:
    """Day folder of a message: 'yyyyMMdd' of its event time, '00000000' if unusable."""
    return F.coalesce(F.date_format(order_time, "yyyyMMdd"), F.lit("00000000"))


def order_day_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Day folder assigned to every raw order message."""
    use_utc(spark)
    orders = _orders(spark, folder, "msg_offset", "order_time")
    return orders.select("msg_offset", order_day_bucket(F.col("order_time")).alias("dt"))


def hourly_top_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour label, the ten largest five-minute order sums with their order ids.

    The label drops the minutes, so twelve windows share it and one order can
    take several places; equal (order, sum, label) rows collapse at the end.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "order_id", "amount", "order_time", timed=True)
    sums = orders.groupBy("order_id", F.window("order_time", "5 minutes").start.alias("w_start")).agg(
        F.sum(F.col("amount").cast("decimal(18,3)")).cast("decimal(28,3)").alias("rss")
    ).withColumn("start_time", F.date_format("w_start", "yyyy-MM-dd HH:00"))
    top = top_n_per_group(
        sums, ["start_time"],
        [F.col("rss").desc_nulls_last(), F.col("order_id").asc(), F.col("w_start").asc()], 10,
    )
    return top.select("order_id", "rss", "start_time").distinct()


def arrival_lag_hourly(spark: SparkSession, folder: str, late_after_ms: int = 60_000
                       ) -> DataFrame:
    """Per arrival hour: how far behind their event time order messages arrive.

    Gives message counts, approximate lag quantiles (p50, p95, p99) and the
    share of messages more than ``late_after_ms`` behind: the figures for
    choosing a watermark delay. Quantiles come from a fixed-size sketch per
    hour, so a busy hour costs no more memory than a quiet one.
    """
    use_utc(spark)
    orders = _orders(spark, folder, "ingest_time", "order_time")
    lag = F.floor((F.unix_micros("ingest_time") - F.unix_micros("order_time")) / 1000) \
        .cast("bigint")
    grouped = orders.withColumn("lag_ms", lag).groupBy(
        F.date_trunc("hour", "ingest_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag_ms").alias("timed"),
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], 10000).alias("q"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > late_after_ms).alias("late"),
    )
    return grouped.select(
        "hour", "messages", "timed",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"),
        "max_lag_ms",
        F.when(F.col("timed") > 0, F.col("late") / F.col("timed")).alias("late_share"),
    )
