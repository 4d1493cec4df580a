"""Answers on inputs at the edges of what the jobs accept, with hand-written expectations."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.scalars import element_1based, int_div
from sluice.operators.versions import asof_join, key_buckets, micros_bucket, validity_intervals
from sluice.sinks.files import read_csv, write_csv
from sluice.sources.tables import read_table
from sluice.streaming import jobs


def test_division_of_longs_is_exact(spark):
    a = 2**62 + 1
    row = spark.range(1).select(int_div(F.lit(a), F.lit(1)), int_div(F.lit(-7), F.lit(2)), int_div(F.lit(1), F.lit(0)))
    assert tuple(row.first()) == (a, -3, None)


def test_array_index_far_beyond_the_end_gives_null(spark):
    pick = [element_1based(F.array(F.lit("a"), F.lit("b")), F.lit(i)) for i in (2, 3, 0, -5, 2**40)]
    assert tuple(spark.range(1).select(*pick).first()) == ("b", None, None, None, None)


def test_empty_text_survives_csv(spark, scratch):
    rows = [("", "x"), (None, ""), ("a|b", 'say "hi"')]
    write_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/csv")
    assert {tuple(r) for r in read_csv(spark, f"{scratch}/csv", "a string, b string").collect()} == set(rows)


def test_long_lived_versions_stay_few_and_are_found_without_a_broadcast(spark):
    keys = spark.range(1000).select(F.col("id").alias("k"), F.explode(F.array(F.lit(0), F.lit(1))).alias("v"))
    history = keys.withColumn("at", F.timestamp_seconds(F.lit(1_600_000_000) + F.col("v") * 3 * 365 * 86400))
    buckets = key_buckets(history, "k", "at")
    intervals = validity_intervals(history, "k", "at", "v")
    ends = F.coalesce(micros_bucket(F.unix_micros("valid_to") - 1, F.col("_bsize")), F.col("_btop") + 1)
    starts = micros_bucket(F.unix_micros("valid_from"), F.col("_bsize"))
    exploded = intervals.join(buckets, F.col("k") == F.col("_bk")).agg(F.sum(ends - starts + 1)).first()[0]
    assert exploded < 5000
    facts = spark.range(1000).select(F.col("id").alias("f"), F.timestamp_seconds(
        F.lit(1_600_000_000) + F.col("id") % 2 * 4 * 365 * 86400).alias("t"))
    for limit in (0, 1 << 26):
        found = asof_join(facts, intervals, "f", "t", "k", ["v"], buckets=buckets, max_broadcast_bytes=limit)
        assert {(r.f, r.v) for r in found.collect()} == {(i, i % 2) for i in range(1000)}


def test_replayed_windows_do_not_depend_on_the_number_of_files(spark, odd, scratch):
    orders = read_table(spark, odd, "order_stream")
    found = []
    for files in (1, 4):
        folder = os.path.join(scratch, str(files))
        orders.repartition(files).write.parquet(f"{folder}/order_stream.parquet")
        found.append({tuple(r) for r in jobs.stream_window_with_lateness(spark, folder).collect()})
    assert found[0] and found[0] == found[1]


def test_fanout_counts_each_window_once(spark, odd):
    rows = {r.sink: r.rows for r in jobs.statement_set_fanout(spark, odd).collect()}
    windows = read_table(spark, odd, "order_stream").where("order_time IS NOT NULL").select(
        F.window("order_time", "10 seconds"), "item").distinct().count()
    assert rows["window_counts"] == windows
