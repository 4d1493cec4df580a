import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from sluice.operators.aggregates import retracting_sum
from sluice.operators.versions import asof_join, validity_intervals
from sluice.sources.topics import from_csv_messages, to_csv_messages


def test_retracting_sum_drops_emptied_groups(spark):
    # Made-up changelog: a cancelled order and a changed quantity.
    rows = [("+I", "p1", 5), ("+I", "p1", 3), ("-D", "p1", 3), ("+I", "p2", 4),
            ("-U", "p2", 4), ("+U", "p2", 6), ("+I", "p3", 2), ("-D", "p3", 2),
            ("+I", "p4", None)]
    df = spark.createDataFrame(rows, "op string, product string, qty int")
    got = {r.product: (r.qty, r.live_rows) for r in retracting_sum(df, ["product"], "qty").collect()}
    assert got == {"p1": (5, 1), "p2": (6, 1), "p4": (None, 1)}


def test_asof_edges(spark):
    # Made-up versions: a tie at one instant, a delete, a null field, and an open end.
    versions = spark.createDataFrame([
        ("A", 1, 10, "x", "u"), ("A", 2, 10, "y", "u"), ("A", 3, 20, None, "u"),
        ("A", 4, 30, "z", "d"), ("A", 5, 40, "w", "u"), ("B", 6, 5, "b", "u"),
    ], "k string, id int, t int, v string, op string").withColumn(
        "ts", F.timestamp_seconds("t"))
    iv = validity_intervals(versions, "k", "ts", "id", F.col("op") == "d")
    facts = spark.createDataFrame([
        (1, "A", 9), (2, "A", 10), (3, "A", 25), (4, "A", 35), (5, "A", 400000),
        (6, None, 50), (7, "B", None), (8, "C", 50),
    ], "f int, k string, t int").withColumn("ft", F.timestamp_seconds("t"))
    got = {r.f: (r.id, r.v) for r in
           asof_join(facts, iv, "k", "ft", "k", ["id", "v"], bucket_seconds=7).collect()}
    assert got == {1: (None, None), 2: (2, "y"), 3: (3, None), 4: (None, None),
                   5: (5, "w"), 6: (None, None), 7: (None, None), 8: (None, None)}


def test_csv_messages_roundtrip(spark):
    df = spark.createDataFrame([("a", 1), ("b c", None)], "s string, n int")
    back = from_csv_messages(to_csv_messages(df, sep=" "), "s string, n int", sep=" ")
    assert sorted(back.collect(), key=str) == sorted(
        [Row(s="a", n=1), Row(s="b c", n=None)], key=str)


def test_per_key_buckets_agree_with_global_buckets_on_skewed_history(spark):
    from sluice.operators.versions import key_buckets

    # Made-up history: one hot key with a version every second for an hour,
    # one quiet key with three versions over a week, and a delete.
    hot = [("H", i, i, "d" if i == 1800 else "u") for i in range(3600)]
    quiet = [("Q", 10_000 + i, i * 200_000, "u") for i in range(3)]
    history = spark.createDataFrame(hot + quiet, "k string, id int, t long, op string") \
        .withColumn("ts", F.timestamp_seconds("t")).withColumn("v", F.col("id") * 10)
    iv = validity_intervals(history, "k", "ts", "id", F.col("op") == "d")
    facts = spark.range(0, 700_000, 997).select(
        F.col("id").alias("f"), F.when(F.col("id") % 2 == 0, "H").otherwise("Q").alias("k"),
        F.timestamp_seconds(F.col("id") / 150).alias("ft"))
    buckets = key_buckets(history, "k", "ts")
    sizes = {r._bk: r._bsize for r in buckets.collect()}
    assert sizes["H"] < sizes["Q"]
    adaptive = asof_join(facts, iv, "k", "ft", "k", ["id", "v"], buckets=buckets)
    fixed = asof_join(facts, iv, "k", "ft", "k", ["id", "v"], bucket_seconds=3600)
    got = sorted(tuple(r) for r in adaptive.select("f", "id", "v").collect())
    want = sorted(tuple(r) for r in fixed.select("f", "id", "v").collect())
    assert got == want and any(r[1] is not None for r in got)


def test_keyed_store_snapshots_do_not_change_reads(spark, scratch):
    from sluice.streaming.keyed_store import compact, list_snapshots, read_store, write_changes

    def batch(rows, b):
        df = spark.createDataFrame(rows, "k string, v int, live boolean")
        return df.withColumn("seq", F.struct(F.lit(b).cast("long").alias("batch")))

    # Made-up changes: updates, a delete, a re-insert and a key that stays deleted.
    changes = [
        [("a", 1, True), ("b", 1, True), ("c", 1, True)],
        [("a", 2, True), ("b", None, False)],
        [("b", 3, True), ("c", None, False)],
        [("a", 4, True), ("d", 1, True)],
    ]
    plain, snap = os.path.join(scratch, "plain"), os.path.join(scratch, "snap")
    for i, rows in enumerate(changes):
        write_changes(batch(rows, i), plain, i)
        write_changes(batch(rows, i), snap, i, ["k"], compact_every=2)
    assert list_snapshots(spark, snap) == [1, 3]
    compact(spark, snap, ["k"], 3)
    for before in (None, 1, 2, 3, 4):
        want = read_store(spark, plain, ["k"], before_batch=before)
        got = read_store(spark, snap, ["k"], before_batch=before)
        rows = lambda df: sorted((r.k, r.v) for r in df.collect()) if df is not None else None
        assert rows(got) == rows(want), before
