"""Streaming jobs whose state outlives a micro-batch.

* Lookups whose dimension is reloaded when its time-to-live passes.
* An event-time temporal join that holds facts until the dimension has
  caught up with their time.
* A daily top-N that rewrites ranks and deletes evicted rows as totals grow.
* Retry removal that keeps the first message of each order id.
* Net product sales that retract an order's lines when it is cancelled later.
* The current currency table maintained as versions arrive.
* Live order count and quantity per product with -U/+U/-D retractions.

Per-order state that a retraction needs (an order's current row, or its
latest state and lines) lives in Spark's state store through
``applyInPandasWithState``, so the work of a batch follows the batch, not the
history. Outputs go to per-batch folders written with overwrite, and stores
are read only up to earlier batches (from their newest snapshot), so a
replayed batch reproduces its own output exactly. At scale, set the state
store provider to RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.scalars import kilograms
from sluice.operators.keyed import top_n_per_group
from sluice.plans.orders import order_dedup, price_orders
from sluice.streaming.keyed_store import COMPACT_EVERY, list_batches, read_store, write_changes

Loader = Callable[[], DataFrame]


class Refreshing:
    """A dimension that is loaded again once ``ttl_seconds`` have passed.

    A file-backed DataFrame keeps the file list it was created with, so a
    reload calls the loader again instead of reusing the old DataFrame.
    """

    def __init__(self, loader: Loader, ttl_seconds: float, clock: Callable[[], float] = time.time):
        self.loader, self.ttl, self.clock = loader, ttl_seconds, clock
        self.loaded_at: float | None = None
        self.current: DataFrame | None = None
        self.loads = 0

    def get(self) -> DataFrame:
        now = self.clock()
        if self.current is None or self.loaded_at is None or now - self.loaded_at >= self.ttl:
            self.current = self.loader()
            self.loaded_at = now
            self.loads += 1
        return self.current


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


# ---------------------------------------------------------------------------
# Lookup join with a refreshing dimension
# ---------------------------------------------------------------------------

def start_lookup_enrichment(orders: DataFrame, rates: Refreshing, out: str, checkpoint: str,
                            how: str = "inner", available_now: bool = True) -> StreamingQuery:
    """Price each micro-batch of orders with the currency version live on arrival.

    The dimension is taken from ``rates`` at each batch, so it is reloaded
    once its time-to-live has passed; rows already written are not revised.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        priced = price_orders(batch, rates.get(), how=how)
        priced.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(orders, sink, checkpoint, available_now)


def start_newest_partition_join(facts: DataFrame, newest: Refreshing, on: str, out: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Left lookup of each batch against the newest partition, rechecked by TTL."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        dim = newest.get()
        dim = dim.withColumnRenamed(on, "_dim_key")
        joined = batch.join(dim, batch[on] == dim["_dim_key"], "left").drop("_dim_key")
        joined.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(facts, sink, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Event-time temporal join that waits for the dimension
# ---------------------------------------------------------------------------

def start_temporal_join(facts: DataFrame, history: Loader, join: Callable[[DataFrame, DataFrame], DataFrame],
                        fact_time: str, history_time: str, out: str, pending: str,
                        checkpoint: str, delay_seconds: int = 0,
                        available_now: bool = True) -> StreamingQuery:
    """Join each fact to the version valid at its event time, once that is known.

    The dimension's watermark is its newest version time minus
    ``delay_seconds``. Facts at or before it are joined against the full
    history (so late facts get the same answer as timely ones); later facts
    are held in ``pending`` and retried with the next batch. Facts without a
    time are joined at once (they match nothing).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = [b for b in list_batches(spark, pending) if b < batch_id]
        todo = batch
        if held:
            todo = todo.unionByName(spark.read.schema(batch.schema).parquet(
                _batch_folder(pending, held[-1])))
        dim = history()
        mark = dim.agg(F.max(history_time)).first()[0]
        cutoff = F.lit(mark) - F.make_dt_interval(secs=F.lit(delay_seconds)) if mark else None
        ready_cond = F.col(fact_time).isNull()
        if cutoff is not None:
            ready_cond = ready_cond | (F.col(fact_time) <= cutoff)
        ready_cond = F.coalesce(ready_cond, F.lit(False))
        join(todo.where(ready_cond), dim).write.mode("overwrite").parquet(
            _batch_folder(out, batch_id))
        todo.where(~ready_cond).write.mode("overwrite").parquet(_batch_folder(pending, batch_id))

    return _start(facts, sink, checkpoint, available_now)


def flush_pending(spark: SparkSession, schema, history: DataFrame,
                  join: Callable[[DataFrame, DataFrame], DataFrame], out: str,
                  pending: str) -> None:
    """At the end of a stream, join the facts still held against the final history."""
    held = list_batches(spark, pending)
    if not held:
        return
    rest = spark.read.schema(schema).parquet(_batch_folder(pending, held[-1]))
    join(rest, history).write.mode("overwrite").parquet(os.path.join(out, "batch=final"))


# ---------------------------------------------------------------------------
# Daily top-N with eviction
# ---------------------------------------------------------------------------

TOTALS_SCHEMA = "day DATE, item STRING, gmv DECIMAL(38,9), live BOOLEAN, seq STRUCT<batch: BIGINT>"


def start_top_items_daily(orders: DataFrame, rates: DataFrame, totals: str, top: str,
                          changes: str, checkpoint: str, n: int = 10,
                          available_now: bool = True) -> StreamingQuery:
    """Ten items with the highest GMV per UTC day, kept current as orders stream in.

    Each batch adds its per (day, item) GMV to the stored totals, recomputes
    the ranking of the days it touched, upserts ranks (day, rank) and deletes
    ranks that no longer exist; ``changes`` records the rows that left or
    entered the top N (-D / +I), evictions included.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.where(F.col("order_time").isNotNull() & F.col("item").isNotNull()
                             & F.col("amount").isNotNull())
        priced = price_orders(usable, rates).where(F.col("rate").isNotNull())
        partial = priced.groupBy(F.to_date("order_time").alias("day"), "item").agg(
            F.sum(kilograms(F.col("amount")) * F.col("rate")).cast("decimal(38,9)").alias("add"))
        partial = partial.persist()
        days = [r.day for r in partial.select("day").distinct().collect()]
        in_days = F.col("day").isin(days)
        before = read_store(spark, totals, ["day", "item"], TOTALS_SCHEMA,
                            before_batch=batch_id, where=in_days)
        if before is None:
            before = spark.createDataFrame([], "day DATE, item STRING, gmv DECIMAL(38,9), seq STRUCT<batch: BIGINT>")
        merged = partial.join(before.select("day", "item", "gmv"), ["day", "item"], "left")
        updated = merged.select(
            "day", "item",
            (F.coalesce(F.col("gmv"), F.lit(0)) + F.col("add")).cast("decimal(38,9)").alias("gmv"),
            F.lit(True).alias("live"),
            F.struct(F.lit(batch_id).cast("long").alias("batch")).alias("seq"),
        )
        write_changes(updated, totals, batch_id, ["day", "item"], COMPACT_EVERY, ["day"])
        now = read_store(spark, totals, ["day", "item"], TOTALS_SCHEMA,
                         before_batch=batch_id + 1, where=in_days)
        ranked = top_n_per_group(now, ["day"], [F.col("gmv").desc(), F.col("item").asc()], n) \
            .select("day", F.col("rank").cast("int").alias("rank"), "item", "gmv")
        old = read_store(spark, top, ["day", "rank"], before_batch=batch_id, where=in_days)
        old = old.select("day", "rank", "item", "gmv") if old is not None else \
            spark.createDataFrame([], "day DATE, rank INT, item STRING, gmv DECIMAL(38,9)")
        seq = F.struct(F.lit(batch_id).cast("long").alias("batch")).alias("seq")
        gone = old.join(ranked, ["day", "rank"], "left_anti")
        rows = ranked.select("*", F.lit(True).alias("live"), seq).unionByName(
            gone.select("*", F.lit(False).alias("live"), seq))
        write_changes(rows, top, batch_id, ["day", "rank"], COMPACT_EVERY, ["day"])
        left = old.join(ranked, ["day", "item"], "left_anti").select(
            F.lit("-D").alias("op"), "day", "rank", "item", "gmv")
        entered = ranked.join(old, ["day", "item"], "left_anti").select(
            F.lit("+I").alias("op"), "day", "rank", "item", "gmv")
        left.unionByName(entered).write.mode("overwrite").parquet(_batch_folder(changes, batch_id))
        partial.unpersist()

    return _start(orders, sink, checkpoint, available_now)


def read_top(spark: SparkSession, top: str) -> DataFrame:
    """The current daily top N held by :func:`start_top_items_daily`."""
    rows = read_store(spark, top, ["day", "rank"])
    return rows.select("day", "rank", "item", "gmv")


# ---------------------------------------------------------------------------
# Retry removal
# ---------------------------------------------------------------------------

def start_order_dedup(orders: DataFrame, store: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """First message (smallest offset) of each order id, kept across batches.

    A streaming aggregation keeps one row per order id in the state store and
    emits the ids a batch touched; the keyed store upserts them, so a retry
    arriving hours later leaves the first message in place.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    first = orders.groupBy("order_id").agg(
        F.min_by(F.struct(*cols), F.col("msg_offset")).alias("_row"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("order_id", "_row.*", F.lit(True).alias("live"),
                            F.struct(F.lit(batch_id).cast("long").alias("batch")).alias("seq"))
        write_changes(rows, store, batch_id, ["order_id"], COMPACT_EVERY)

    writer = first.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_dedup(spark: SparkSession, store: str) -> DataFrame:
    """The first message per order id held by :func:`start_order_dedup`."""
    return read_store(spark, store, ["order_id"]).drop("seq")


def dedup_batch(orders: DataFrame) -> DataFrame:
    """The batch form, for comparison: :func:`sluice.plans.orders.order_dedup`."""
    return order_dedup(orders)


# ---------------------------------------------------------------------------
# Net product sales with retractions
# ---------------------------------------------------------------------------

SALES_KEYS = ["create_date", "product_code"]


SALES_DELTA_SCHEMA = "create_date STRING, product_code STRING, sign INT, quantity INT"
SALES_SUMS_SCHEMA = ("product_code STRING, rows_n BIGINT, qty_n BIGINT, qty_sum BIGINT, "
                     "live BOOLEAN, seq STRUCT<batch: BIGINT>, create_date STRING")
ORDER_LINES_STATE_SCHEMA = (
    "update_time STRING, state_offset BIGINT, order_state INT, create_time STRING, "
    "lines ARRAY<STRUCT<offset: BIGINT, product_code: STRING, quantity: INT>>"
)


def _contribution(state_row, lines):
    """Signed-free rows an order adds to the sales totals: one per line, or one
    row without a product when it has no lines; nothing if cancelled or unknown."""
    from sluice.plans.order_states import CANCELLED

    if state_row is None or state_row[2] == CANCELLED:
        return []
    day = state_row[3][:10] if state_row[3] is not None else None
    if not lines:
        return [(day, None, None)]
    return [(day, code, qty) for _, code, qty in lines]


def _order_sales_deltas(key, batches, state):
    """Per order number: retract its old contribution and add its new one.

    The latest state message and the order's lines live in the state store;
    lines are kept by offset, so a replayed message is not counted twice.
    """
    import pandas as pd

    msgs = pd.concat(list(batches), ignore_index=True)
    old = state.get if state.exists else None
    latest = None if old is None or old[0] is None else (old[0], old[1], old[2], old[3])
    lines = {} if old is None else {ln[0]: (ln[0], ln[1], ln[2]) for ln in (old[4] or [])}
    before = _contribution(latest, sorted(lines.values()))
    for m in msgs.itertuples(index=False):
        if m.kind == "state":
            cand = (m.update_time, int(m.msg_offset), int(m.order_state), m.create_time)
            if latest is None or (cand[0], cand[1]) > (latest[0], latest[1]):
                latest = cand
        else:
            qty = None if pd.isna(m.quantity) else int(m.quantity)
            lines[int(m.msg_offset)] = (int(m.msg_offset), m.product_code, qty)
    after = _contribution(latest, sorted(lines.values()))
    state.update((*(latest if latest is not None else (None, None, None, None)),
                  [list(v) for v in sorted(lines.values())]))
    rows = [(d, c, -1, q) for d, c, q in before] + [(d, c, 1, q) for d, c, q in after]
    if rows:
        yield pd.DataFrame(rows, columns=["create_date", "product_code", "sign", "quantity"]) \
            .astype({"sign": "int32", "quantity": "Int32"})


def start_net_product_sales(messages: DataFrame, sums: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Quantity per creation day and product over orders not cancelled in the end.

    ``messages`` carries both order state and order line messages, tagged by
    ``kind`` ('state' or 'detail') with their own columns. Per order number
    the streaming state store keeps its latest state and its lines; each batch
    retracts a touched order's old contribution and adds its new one, so a
    later cancellation removes the order's quantities. The signed rows are
    summed per (creation day, product) and added to the stored totals; a group
    whose last row is retracted is deleted.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    deltas = messages.select(
        "kind", "order_no", "msg_offset", "order_state", "create_time", "update_time",
        "product_code", "quantity",
    ).groupBy("order_no").applyInPandasWithState(
        _order_sales_deltas, SALES_DELTA_SCHEMA, ORDER_LINES_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy(*SALES_KEYS).agg(
            F.sum("sign").alias("d_rows"),
            F.sum(F.col("sign") * F.col("quantity").isNotNull().cast("int")).alias("d_qn"),
            F.sum(F.col("sign") * F.col("quantity")).alias("d_qs"),
        ).where((F.col("d_rows") != 0) | (F.col("d_qn") != 0)
                | (F.coalesce(F.col("d_qs"), F.lit(0)) != 0))
        delta = delta.persist()
        days = [r.create_date for r in delta.select("create_date").distinct().collect()]
        in_days = F.col("create_date").isin([d for d in days if d is not None])
        if None in days:
            in_days = in_days | F.col("create_date").isNull()
        old = read_store(spark, sums, SALES_KEYS, SALES_SUMS_SCHEMA, before_batch=batch_id,
                         where=in_days)
        if old is None:
            old = spark.createDataFrame(
                [], "create_date STRING, product_code STRING, rows_n BIGINT, qty_n BIGINT, "
                    "qty_sum BIGINT")
        old = old.select(*SALES_KEYS, "rows_n", "qty_n", "qty_sum")
        cond = F.col("d.create_date").eqNullSafe(F.col("o.create_date")) & \
            F.col("d.product_code").eqNullSafe(F.col("o.product_code"))
        merged = delta.alias("d").join(old.alias("o"), cond, "left").select(
            F.col("d.create_date").alias("create_date"),
            F.col("d.product_code").alias("product_code"),
            (F.coalesce(F.col("o.rows_n"), F.lit(0)) + F.col("d_rows")).alias("rows_n"),
            (F.coalesce(F.col("o.qty_n"), F.lit(0)) + F.col("d_qn")).alias("qty_n"),
            (F.coalesce(F.col("o.qty_sum"), F.lit(0)) + F.coalesce(F.col("d_qs"), F.lit(0)))
            .alias("qty_sum"),
        )
        rows = merged.select(
            "*", (F.col("rows_n") > 0).alias("live"),
            F.struct(F.lit(batch_id).cast("long").alias("batch")).alias("seq"))
        write_changes(rows, sums, batch_id, SALES_KEYS, COMPACT_EVERY, ["create_date"])
        delta.unpersist()

    return _start(deltas, sink, checkpoint, available_now)


def read_net_product_sales(spark: SparkSession, sums: str) -> DataFrame:
    """The net sales held by :func:`start_net_product_sales`."""
    rows = read_store(spark, sums, SALES_KEYS, SALES_SUMS_SCHEMA)
    return rows.select(*SALES_KEYS, F.when(F.col("qty_n") > 0, F.col("qty_sum"))
                       .cast("bigint").alias("quantity"))


# ---------------------------------------------------------------------------
# Current dimension state as an upsert table
# ---------------------------------------------------------------------------

def start_current_rates(rates: DataFrame, store: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain the current currency table as versions arrive.

    Each batch keeps its newest row per code; the store orders rows by
    (currency_time, rate_id), so a version that arrives late cannot replace a
    newer one, and a delete is a tombstone.
    """
    cols = [c for c in rates.columns if c != "currency_name"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("currency_name").agg(
            F.max_by(F.struct(*cols), F.struct("currency_time", "rate_id")).alias("_r"))
        rows = newest.select(
            "currency_name", "_r.*", (F.col("_r.op") != "d").alias("live"),
            F.struct(F.col("_r.currency_time").alias("t"), F.col("_r.rate_id").alias("id"))
            .alias("seq"))
        write_changes(rows, store, batch_id, ["currency_name"], COMPACT_EVERY)

    return _start(rates, sink, checkpoint, available_now)


def read_current_rates(spark: SparkSession, store: str) -> DataFrame:
    """The current currency table held by :func:`start_current_rates`."""
    rows = read_store(spark, store, ["currency_name"])
    return rows.select("currency_name", "rate_id", "currency_id", "country", "rate", "gdp",
                       "currency_time")


# ---------------------------------------------------------------------------
# Live aggregates over a change log, with retractions
# ---------------------------------------------------------------------------

DELTA_SCHEMA = "product_id BIGINT, sign INT, quantity INT"
ORDER_STATE_SCHEMA = ("live BOOLEAN, product_id BIGINT, quantity INT, ts_ms BIGINT, "
                      "offset BIGINT, step INT")


def _order_deltas(key, batches, state):
    """Per order number: the signed rows its newest events add to and take from
    the per-product totals. The order's current row lives in the state store."""
    import pandas as pd

    events = pd.concat(list(batches), ignore_index=True)
    # Missing source times sort first, as in the batch reduction.
    events = events.sort_values(["ts_ms", "offset", "step"], kind="stable", na_position="first")
    last = events.iloc[-1]
    def order(ts, offset, step):
        return (ts is not None and not pd.isna(ts), -1 if ts is None or pd.isna(ts) else ts,
                offset, step)

    new_seq = order(last["ts_ms"], last["offset"], last["step"])
    old = state.get if state.exists else None
    out = []
    if old is not None and order(*old[3:6]) >= new_seq:
        return
    if old is not None and old[0]:
        out.append((old[1], -1, old[2]))
    if bool(last["live"]):
        out.append((last["product_id"], 1, last["quantity"]))
    state.update((bool(last["live"]),
                  None if pd.isna(last["product_id"]) else int(last["product_id"]),
                  None if pd.isna(last["quantity"]) else int(last["quantity"]),
                  None if pd.isna(last["ts_ms"]) else int(last["ts_ms"]),
                  int(last["offset"]), int(last["step"])))
    if out:
        yield pd.DataFrame(out, columns=["product_id", "sign", "quantity"]).astype(
            {"product_id": "Int64", "sign": "int32", "quantity": "Int32"})


def start_live_quantity_by_product(changes: DataFrame, sums: str, changelog: str,
                                   checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Order count and quantity per product over the live order table, as a stream.

    Each order's current row is kept in the streaming state store, keyed by
    order number: a batch's events for an order retract its old row and add
    its new one, so work per batch follows the batch, not the history. The
    signed rows are summed per product and added to the stored totals, and a
    changelog records -U and +U when a product's result changes, +I for a new
    product and -D when its last live order is deleted or moved away.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from sluice.operators.changelog import keyed_events

    events = keyed_events(changes).select(
        "order_number", "live", "product_id", "quantity",
        F.col("seq.ts_ms").alias("ts_ms"), F.col("seq.offset").alias("offset"),
        F.col("seq.step").alias("step"))
    deltas = events.groupBy("order_number").applyInPandasWithState(
        _order_deltas, DELTA_SCHEMA, ORDER_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy("product_id").agg(
            F.sum("sign").alias("d_cnt"),
            F.sum(F.col("sign") * F.col("quantity").isNotNull().cast("int")).alias("d_qn"),
            F.sum(F.col("sign") * F.col("quantity")).alias("d_qs"),
        ).where((F.col("d_cnt") != 0) | (F.col("d_qn") != 0)
                | (F.coalesce(F.col("d_qs"), F.lit(0)) != 0)).persist()
        old = read_store(spark, sums, ["product_id"], before_batch=batch_id)
        if old is None:
            old = spark.createDataFrame(
                [], "product_id BIGINT, order_cnt BIGINT, qty_n BIGINT, qty_sum BIGINT")
        old = old.select("product_id", "order_cnt", "qty_n", "qty_sum")
        joined = delta.alias("d").join(
            old.alias("o"), F.col("d.product_id").eqNullSafe(F.col("o.product_id")), "left")
        new = joined.select(
            F.col("d.product_id").alias("product_id"),
            F.col("o.order_cnt").alias("old_cnt"), F.col("o.qty_n").alias("old_qn"),
            F.col("o.qty_sum").alias("old_qs"),
            (F.coalesce(F.col("o.order_cnt"), F.lit(0)) + F.col("d_cnt")).alias("order_cnt"),
            (F.coalesce(F.col("o.qty_n"), F.lit(0)) + F.col("d_qn")).alias("qty_n"),
            (F.coalesce(F.col("o.qty_sum"), F.lit(0)) + F.coalesce(F.col("d_qs"), F.lit(0)))
            .alias("qty_sum"),
        ).persist()
        seq = F.struct(F.lit(batch_id).cast("long").alias("batch")).alias("seq")
        write_changes(new.select("product_id", "order_cnt", "qty_n", "qty_sum",
                                 (F.col("order_cnt") > 0).alias("live"), seq), sums, batch_id,
                      ["product_id"], COMPACT_EVERY)
        old_q = F.when(F.col("old_qn") > 0, F.col("old_qs"))
        new_q = F.when(F.col("qty_n") > 0, F.col("qty_sum"))
        had, has = F.coalesce(F.col("old_cnt"), F.lit(0)) > 0, F.col("order_cnt") > 0
        rows = F.filter(F.array(
            F.when(had & has, F.struct(F.lit("-U").alias("op"), F.col("old_cnt").alias("order_cnt"),
                                       old_q.alias("quantity"))),
            F.when(had & has, F.struct(F.lit("+U").alias("op"), F.col("order_cnt"),
                                       new_q.alias("quantity"))),
            F.when(~had & has, F.struct(F.lit("+I").alias("op"), F.col("order_cnt"),
                                        new_q.alias("quantity"))),
            F.when(had & ~has, F.struct(F.lit("-D").alias("op"), F.col("old_cnt").alias("order_cnt"),
                                        old_q.alias("quantity"))),
        ), lambda r: r.isNotNull())
        new.select("product_id", F.explode(rows).alias("r")).select(
            "product_id", "r.op", "r.order_cnt", "r.quantity"
        ).write.mode("overwrite").parquet(_batch_folder(changelog, batch_id))
        new.unpersist()
        delta.unpersist()

    return _start(deltas, sink, checkpoint, available_now)


def read_live_quantity_by_product(spark: SparkSession, sums: str) -> DataFrame:
    """The per-product totals held by :func:`start_live_quantity_by_product`."""
    rows = read_store(spark, sums, ["product_id"])
    return rows.select("product_id", "order_cnt",
                       F.when(F.col("qty_n") > 0, F.col("qty_sum")).cast("bigint").alias("quantity"))
