"""Orders joined to their lines while both arrive.

State messages tell how an order stands, line messages what it holds, and either may
come first. Two joins are kept:

* every pair of a state message and a line message of one order, by Spark's own join of
  two streams, which remembers both sides without end;
* the latest state of each order with its lines, as a log of changes. An order without
  lines has one row with nulls in their place. That row is withdrawn when the first line
  arrives, and all rows of an order are replaced when a newer state does.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sluice.operators.aggregates import current_rows
from sluice.session import job_folder
from sluice.sources.tables import read_table
from sluice.streaming.replay import replay_together
from sluice.streaming.state import disk_state

PAIRS = ("state_offset BIGINT, detail_offset BIGINT, order_no STRING, order_state INT, product_code STRING, "
         "quantity INT")
LATEST = "update_time STRING, msg_offset BIGINT, order_state INT, create_time STRING"
ORDER = (f"latest STRUCT<{LATEST}>, "
         "lines ARRAY<STRUCT<msg_offset BIGINT, product_code STRING, quantity INT>>")
ROWS = ("order_no STRING, order_state INT, create_time STRING, update_time STRING, detail_offset BIGINT, "
        "product_code STRING, quantity INT")


def start_state_line_pairs(states: DataFrame, lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append every pair of a state message and a line message of the same order to ``out``.

    There is no time bound: a message finds partners however much later they come.
    """
    left = states.select(F.col("msg_offset").alias("state_offset"), "order_no", "order_state")
    right = lines.select(F.col("msg_offset").alias("detail_offset"), "order_no", "product_code", "quantity")
    pairs = left.join(right, "order_no").select(
        "state_offset", "detail_offset", "order_no", "order_state", "product_code", "quantity")
    with disk_state(states.sparkSession):
        return (pairs.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


class JoinedLines(StatefulProcessor):
    """Keeps one order's latest state and its lines, and tells how its joined rows change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # One value for all of an order: every call to the state costs more than the work on its rows.
        self.order = handle.getValueState("order", ORDER)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        was, known = self.order.get() or (None, None)
        was = None if was is None else tuple(was)
        held = {at: (product, quantity) for at, product, quantity in known or ()}
        now, arrived = was, {}
        for r in rows:
            if r.is_line:
                # A line says nothing new when its message is read again.
                if r.msg_offset not in held:
                    arrived[r.msg_offset] = (r.product_code, r.quantity)
            elif now is None or (r.update_time, r.msg_offset) > (now[0], now[1]):
                now = (r.update_time, r.msg_offset, r.order_state, r.create_time)
        moved = now != was
        if moved or arrived:
            self.order.update((now, [(at, *line) for at, line in (held | arrived).items()]))
        if now is None:
            return
        if moved:
            if was is not None:
                yield from self.rows("-D", key, was, held)
            yield from self.rows("+I", key, now, held | arrived)
        elif arrived:
            if not held:
                yield from self.rows("-D", key, now, {})
            yield from self.rows("+I", key, now, arrived)

    @staticmethod
    def rows(op: str, key, state, lines: dict) -> Iterator[Row]:
        """The joined rows of a state and some lines; one row with nulls if there are none."""
        for at, line in (lines or {None: (None, None)}).items():
            yield Row(op=op, order_no=key[0], order_state=state[2], create_time=state[3], update_time=state[0],
                      detail_offset=at, product_code=line[0], quantity=line[1])


def start_latest_with_lines(states: DataFrame, lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append to ``out`` how the join of every order's latest state with its lines changes.

    Rows marked -D are withdrawn and rows marked +I added; :func:`~sluice.operators.aggregates.current_rows` gives
    what is left.
    """
    both = states.select(
        "order_no", F.lit(False).alias("is_line"), "msg_offset", "order_state", "create_time", "update_time",
        F.lit(None).cast("string").alias("product_code"), F.lit(None).cast("int").alias("quantity")).unionByName(
        lines.select("order_no", F.lit(True).alias("is_line"), "msg_offset", "product_code", "quantity"),
        allowMissingColumns=True)
    changes = both.groupBy("order_no").transformWithState(JoinedLines(), f"op STRING, {ROWS}", "Append", "None")
    with disk_state(states.sparkSession):
        return (changes.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def _replayed(spark: SparkSession, folder: str, schema: str, slices: int, start) -> DataFrame:
    root = job_folder(spark, "order-lines")
    topics = [(read_table(spark, folder, name), "msg_offset", slices) for name in ("order_states", "order_details")]
    replay_together(topics, f"{root}/topics", lambda states, lines: start(
        states, lines, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(schema).parquet(f"{root}/out")


def state_line_pairs(spark: SparkSession, folder: str, slices: int = 2) -> DataFrame:
    """Every pair of a state and a line message of one order, joined as both topics arrive."""
    return _replayed(spark, folder, PAIRS, slices, start_state_line_pairs)


def latest_with_lines(spark: SparkSession, folder: str, slices: int = 2) -> DataFrame:
    """The latest state of each order with its lines, kept current as both topics arrive."""
    return current_rows(_replayed(spark, folder, f"op STRING, {ROWS}", slices, start_latest_with_lines))
