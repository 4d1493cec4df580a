"""Windows of the wall clock come out once each, without further input."""

import time
from collections import Counter

from pyspark.sql import functions as F

from sluice.streaming.clock_windows import start_clock_windows


def test_each_window_comes_once_after_its_end(spark, scratch):
    def orders(items):
        return spark.createDataFrame([(i, "EUR", 2.0) for i in items], "item string, currency string, amount double") \
            .withColumn("ingest_time", F.timestamp_seconds(F.lit(100)))

    rates = spark.range(1).select(
        F.lit(1).cast("long").alias("rate_id"), F.lit("c").alias("op"), F.lit("EUR").alias("currency_name"),
        F.lit("x").alias("country"), F.lit(3).cast("decimal(18,6)").alias("rate"),
        F.lit(1).cast("decimal(38,18)").alias("gdp"), F.timestamp_seconds(F.lit(50)).alias("currency_time"))
    out, counted = [], Counter()

    def append(rows, batch_id):
        out.extend((time.time(), r) for r in rows.collect())

    orders(["pen", "pen", None]).write.parquet(f"{scratch}/topic")
    topic = spark.readStream.schema(orders([]).schema).parquet(f"{scratch}/topic")
    query = start_clock_windows(topic, rates, append, f"{scratch}/state", window_seconds=4)
    try:
        for round_, items in enumerate([["cup"], []]):
            wanted = 3 + round_
            until = time.time() + 90
            while sum(r.order_cnt for _, r in out) < wanted and time.time() < until and query.isActive:
                time.sleep(0.5)
            orders(items).write.mode("append").parquet(f"{scratch}/topic")
    finally:
        query.stop()
    for seen, r in out:
        assert r.window_end.timestamp() <= seen and r.gmv == 6000 * r.order_cnt
        counted[r["item"]] += r.order_cnt
    assert counted == {"pen": 2, None: 1, "cup": 1}
    windows = [(r.window_end, r["item"]) for _, r in out]
    assert len(set(windows)) == len(windows)
