import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.json_fields import missing_paths, require_paths
from sluice.functions.scalars import int_div, ts_text
from sluice.functions.schema import bind_by_position
from sluice.sources.topics import compact_upsert_topic, in_change_order


def test_missing_field_is_not_explicit_null(spark):
    # Made-up messages: one complete, one with an explicit null, one missing a field.
    rows = [('{"a":1,"b":{"c":2}}',), ('{"a":null,"b":{"c":null}}',), ('{"b":{}}',)]
    df = spark.createDataFrame(rows, "v string")
    got = [r.m for r in df.select(missing_paths(F.col("v"), ["a", "b.c"]).alias("m")).collect()]
    assert got == [[], [], ["a", "b.c"]]
    assert require_paths(df, "v", ["a"], fail_on_missing=False).where(
        F.size("missing_fields") > 0).count() == 1
    with pytest.raises(Exception, match="missing required field"):
        require_paths(df, "v", ["a"], fail_on_missing=True).count()


def test_upsert_topic_page_views(spark):
    # Made-up page-view upserts: two keys, three writes, then a tombstone for a third key.
    msgs = [("test1", json.dumps({"region": "test1", "pv": 100, "uv": 20}), 1),
            ("test2", json.dumps({"region": "test2", "pv": 200, "uv": 20}), 2),
            ("test1", json.dumps({"region": "test1", "pv": 101, "uv": 20}), 3),
            ("test3", json.dumps({"region": "test3", "pv": 1, "uv": 1}), 4),
            ("test3", None, 5)]
    df = spark.createDataFrame(msgs, "key string, value string, offset bigint")
    table = compact_upsert_topic(df).select(
        "key", F.from_json("value", "region string, pv bigint, uv bigint").alias("r"))
    got = sorted((r.r.region, r.r.pv, r.r.uv) for r in table.collect())
    assert got == [("test1", 101, 20), ("test2", 200, 20)]


def test_bind_by_position_coerces(spark):
    df = spark.createDataFrame([("p1", 1.25)], "pageId string, v float")
    target = StructType.fromDDL("aggId STRING, amount DECIMAL(10,2)")
    row = bind_by_position(df, target).first()
    assert row.aggId == "p1" and str(row.amount) == "1.25"


def test_int_div_truncates(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, 0)], "a int, b int")
    assert [r.q for r in df.select(int_div(F.col("a"), F.col("b")).alias("q")).collect()] == [
        3, -3, None]


def test_window_end_keeps_milliseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 6, 8, 18, 13),)], "t timestamp")
    assert df.select(ts_text(F.col("t")).alias("s")).first().s == "2020-06-08 18:13:00.000"


def test_change_order_per_key(spark):
    rows = [(k, s) for s in range(20) for k in ("a", "b", "c")]
    df = spark.createDataFrame(rows, "k string, s int").repartition(5)
    routed = in_change_order(df, F.col("k"), F.col("s"), partitions=3)
    per_part = routed.withColumn("p", F.spark_partition_id()).collect()
    seen = {}
    for r in per_part:
        seen.setdefault(r.k, []).append((r.p, r.s))
    for k, items in seen.items():
        assert len({p for p, _ in items}) == 1
        assert [s for _, s in items] == sorted(s for _, s in items)
