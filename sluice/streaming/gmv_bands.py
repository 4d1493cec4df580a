"""Running totals over a changelog that are a changelog themselves.

An order adds to its item's GMV. Every change of an item's total takes the old total back
and adds the new one, and the totals per size band are kept from those changes alone: an
item that outgrows its band leaves it with all it had, and a band without items is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sluice.functions.scalars import kilograms
from sluice.operators.aggregates import current_rows, sign_of
from sluice.plans.orders import price_orders
from sluice.session import job_folder, use_utc
from sluice.sources.tables import read_table
from sluice.streaming.replay import replay
from sluice.streaming.state import disk_state

TOTALS = "rows BIGINT, messages BIGINT, gmv DECIMAL(38,9)"
# Sums that a task holds back to add more to them; a few MB at most.
MOST_SUMS = 50_000


class ChangingTotals(StatefulProcessor):
    """Sums signed rows per key and emits each change of the sums as changelog rows.

    Input rows have ``sign``, ``messages`` and ``gmv``; rows with a negative sign are taken
    back. Output rows have the key as ``key`` and the sums after ``op``: +I for a new key, -U
    and +U for the old and the new sums, -D when no row is left.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", TOTALS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        old = self.totals.get() or (0, 0, Decimal(0))
        count, messages, gmv = old
        for r in rows:
            count += r.sign
            messages += r.messages if r.sign > 0 else -r.messages
            gmv += r.gmv if r.sign > 0 else -r.gmv
        new = (count, messages, gmv)
        if new == tuple(old):
            return
        if count:
            self.totals.update(new)
        else:
            self.totals.clear()
        if old[0]:
            yield Row(op="-U" if count else "-D", key=key[0], rows=old[0], messages=old[1], gmv=old[2])
        if count:
            yield Row(op="+U" if old[0] else "+I", key=key[0], rows=count, messages=messages, gmv=gmv)


def changing_totals(changes: DataFrame, key: str, key_type: str) -> DataFrame:
    """The totals of a stream of signed rows per ``key``, as a changelog."""
    return changes.groupBy(key).transformWithState(
        ChangingTotals(), f"op STRING, key {key_type}, {TOTALS}", "Append", "None")


def combined(orders: DataFrame) -> DataFrame:
    """Sums of ``messages`` and ``gmv`` per item and stretch of rows, so a hot item moves as few rows.

    A stretch ends where its items no longer fit in :data:`MOST_SUMS`.
    """
    def total(parts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(parts).group_by("item").aggregate([("messages", "sum"), ("gmv", "sum")])
        return sums.rename_columns({"messages_sum": "messages", "gmv_sum": "gmv"}).select(["item", "messages", "gmv"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(total([pa.Table.from_batches([batch])]))
            if sum(t.num_rows for t in held) > MOST_SUMS:
                held = [total(held)]
                if held[0].num_rows > MOST_SUMS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from total(held).to_batches()

    return orders.select("item", "messages", "gmv").mapInArrow(
        add_up, "item STRING, messages BIGINT, gmv DECIMAL(38,9)")


def band_of(gmv: Column) -> Column:
    """Digits before the decimal point; 0 for less than one."""
    return F.when(F.abs(gmv) < 1, 0).otherwise(F.length(F.floor(F.abs(gmv)).cast("string"))).cast("int")


def start_item_totals(orders: DataFrame, rates: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append to ``out`` how every item's GMV changes as priced orders arrive."""
    priced = price_orders(orders, rates)
    gmv = (kilograms(F.col("amount")) * F.col("rate")).cast("decimal(38,9)")
    sums = combined(priced.select("item", F.lit(1).cast("long").alias("messages"), gmv.alias("gmv")).where("gmv IS NOT NULL"))
    totals = changing_totals(sums.withColumn("sign", F.lit(1)), "item", "STRING").withColumnRenamed("key", "item")
    return _append(totals, out, checkpoint)


def start_band_totals(items: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append to ``out`` how the bands' totals change with the changelog of :func:`start_item_totals`."""
    signed = items.select(band_of(F.col("gmv")).alias("band"), sign_of().alias("sign"), "messages", "gmv")
    totals = changing_totals(signed, "band", "INT").withColumnRenamed("key", "band").withColumnRenamed("rows", "items")
    return _append(totals, out, checkpoint)


def _append(changes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    with disk_state(changes.sparkSession):
        return (changes.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def run_bands(spark: SparkSession, folder: str, root: str, slice_seconds: int) -> DataFrame:
    """Replay the order topic through both streams and return the changelog of the bands."""
    rates = read_table(spark, folder, "currency_rates")

    def start(orders: DataFrame) -> StreamingQuery:
        start_item_totals(orders, rates, f"{root}/items", f"{root}/items-state").awaitTermination()
        items = spark.readStream.schema(f"op STRING, item STRING, {TOTALS}").parquet(f"{root}/items")
        return start_band_totals(items, f"{root}/bands", f"{root}/bands-state")

    topic = read_table(spark, folder, "order_stream").select("ingest_time", "item", "currency", "amount")
    replay(topic, "ingest_time", slice_seconds, f"{root}/topic", start)
    schema = "op STRING, band INT, items BIGINT, messages BIGINT, gmv DECIMAL(38,9)"
    return spark.createDataFrame([], schema) if topic.isEmpty() else spark.read.schema(schema).parquet(f"{root}/bands")


def item_gmv_bands(spark: SparkSession, folder: str, slice_seconds: int = 10 * 86400) -> DataFrame:
    """Items, their messages and GMV per size band of the items' running GMV."""
    use_utc(spark)
    return current_rows(run_bands(spark, folder, job_folder(spark, "gmv-bands"), slice_seconds))
