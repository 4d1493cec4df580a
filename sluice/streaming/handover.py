"""A table that starts from a database snapshot and goes on with the change log.

The log usually begins before the snapshot was taken, so its first messages are already in
the snapshot. The snapshot's time is its position in the log: messages up to it are passed
over, whatever they say, and later ones apply in their own order. So an old message neither
undoes a newer row nor brings back a deleted one, however long the two overlap.

The stream remembers the last change of every key that changed since the snapshot, and no
others; the snapshot itself is never copied into its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.changelog import ORDER_FIELDS, keyed_events
from sluice.streaming.state import disk_state, state_rows


def start_after_snapshot(log: DataFrame, snapshot_ms: int, checkpoint: str) -> StreamingQuery:
    """Follow a stream of change messages from a snapshot that was taken at ``snapshot_ms``.

    The stream writes no output; :func:`table_now` reads what it knows.
    """
    events = keyed_events(log).where(F.col("seq.ts_ms") > snapshot_ms)
    row = F.struct("live", *ORDER_FIELDS[1:])
    last = events.groupBy("order_number").agg(F.max_by(row, "seq").alias("row"))
    with disk_state(log.sparkSession):
        return (last.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def table_now(snapshot: DataFrame, checkpoint: str) -> DataFrame:
    """The snapshot's rows with all later changes applied; ``from_log`` marks rows written since."""
    held = state_rows(snapshot.sparkSession, checkpoint)
    row = F.col("value")[held.schema["value"].dataType.fields[0].name]
    changed = held.select(F.col("key.order_number").alias("order_number"), row["live"].alias("live"),
                          *(row[f].alias(f) for f in ORDER_FIELDS[1:]))
    kept = snapshot.join(changed, "order_number", "left_anti").select(*ORDER_FIELDS, F.lit(False).alias("from_log"))
    return kept.unionByName(changed.where("live").select(*ORDER_FIELDS, F.lit(True).alias("from_log")))
