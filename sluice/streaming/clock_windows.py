"""GMV per item and window of the wall clock.

An order belongs to the window in which it is read. Each window is emitted once, when the
clock passes its end, whether or not anything else arrives by then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sluice.functions.scalars import kilograms
from sluice.plans.orders import price_orders
from sluice.streaming.state import disk_state

SUMS = "order_cnt BIGINT, gmv DECIMAL(38,9)"


class ClockWindows(StatefulProcessor):
    """Counts and sums one item's orders per window of ``seconds`` by the clock of the stream."""

    def __init__(self, seconds: int):
        self.length = seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState("windows", "end_ms BIGINT", SUMS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        end = (timerValues.getCurrentProcessingTimeInMs() // self.length + 1) * self.length
        count, gmv = self.windows.getValue((end,)) or (0, None)
        for r in rows:
            count += 1
            if r.gmv is not None:
                gmv = (gmv or Decimal(0)) + r.gmv
        self.windows.updateValue((end,), (count, gmv))
        self.handle.registerTimer(end)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        count, gmv = self.windows.getValue((end,))
        self.windows.removeKey((end,))
        yield Row(window_end=datetime.fromtimestamp(end / 1000, timezone.utc), item=key[0], order_cnt=count, gmv=gmv)


def start_clock_windows(orders: DataFrame, rates: DataFrame, append: Callable[[DataFrame, int], None],
                        checkpoint: str, window_seconds: int = 10, trigger_seconds: int = 1) -> StreamingQuery:
    """Hand every closed window to ``append``, which gets the rows and the number of their batch.

    Orders are priced on arrival; those without a price are dropped. To append the windows to a
    database table, pass a function that calls :func:`sluice.sinks.jdbc.append_batch`.
    """
    priced = price_orders(orders, rates)
    gmv = (kilograms(F.col("amount")) * F.col("rate")).cast("decimal(38,9)")
    windows = priced.select("item", gmv.alias("gmv")).groupBy("item").transformWithState(
        ClockWindows(window_seconds), f"window_end TIMESTAMP, item STRING, {SUMS}", "Append", "ProcessingTime")
    with disk_state(orders.sparkSession):
        return (windows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
                .trigger(processingTime=f"{trigger_seconds} seconds").start())
