import pytest


def test_split_index_edges(spark):
    from pyspark.sql import functions as F

    from sluice.functions.scalars import split_index

    df = spark.createDataFrame([("a__b",), ("solo",), ("页_面",), (None,), ("a.b_c",)], "s string")
    rows = df.select(split_index(F.col("s"), "_", 0).alias("p0"),
                     split_index(F.col("s"), "_", 1).alias("p1"),
                     split_index(F.col("s"), "_", 2).alias("p2")).collect()
    assert [tuple(r) for r in rows] == [
        ("a", "", "b"), ("solo", None, None), ("页", "面", None), (None, None, None),
        ("a.b", "c", None),
    ]


def test_day_minute_label_fixture(spark):
    from pyspark.sql import functions as F

    from sluice.functions.scalars import day_minute_label

    row = spark.sql("SELECT TIMESTAMP '2019-08-09 07:05:00' AS t").select(
        day_minute_label(F.col("t")).alias("l")).first()
    assert row.l == "9 7：5"
