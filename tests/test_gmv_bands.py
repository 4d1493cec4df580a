"""Band totals kept from a changelog of item totals."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.operators.aggregates import current_rows
from sluice.plans.sql import reference_sql
from sluice.streaming import gmv_bands

from oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("slice_seconds", [13 * 86400, 40 * 86400])
def test_bands_equal_plain_totals(spark, odd, slice_seconds):
    got = gmv_bands.item_gmv_bands(spark, odd, slice_seconds)
    assert_same_rows(got.collect(), duck_rows(odd, reference_sql("item_gmv_bands")))


def test_an_item_leaves_the_band_it_outgrows(spark, scratch):
    schema = f"op STRING, item STRING, {gmv_bands.TOTALS}"
    steps = [
        [("+I", "pen", 1, 1, Decimal(5)), ("+I", "cup", 1, 2, Decimal(7))],
        [("-U", "pen", 1, 1, Decimal(5)), ("+U", "pen", 4, 4, Decimal(20))],
        [("-U", "cup", 1, 2, Decimal(7)), ("+U", "cup", 3, 3, Decimal("10.5"))],
    ]
    want = [{(1, 2, 3, 12)}, {(1, 1, 2, 7), (2, 1, 4, 20)}, {(2, 2, 7, Decimal("30.5"))}]
    for n, rows in enumerate(steps):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/items")
        items = spark.readStream.schema(schema).parquet(f"{scratch}/items")
        gmv_bands.start_band_totals(items, f"{scratch}/bands", f"{scratch}/state").awaitTermination()
        changes = spark.read.parquet(f"{scratch}/bands")
        assert {tuple(r) for r in current_rows(changes).collect()} == want[n]
    # The first band is deleted when its last item has left.
    assert [tuple(r) for r in changes.where("op = '-D'").collect()] == [("-D", 1, 1, 2, 7)]


@pytest.mark.parametrize("items, rows, most", [(3, 35_000, 3), (70_000, 140_000, 140_000)])
def test_sums_of_an_item_span_many_rows(spark, items, rows, most):
    item = F.expr(f"nullif(CAST(id % {items} AS STRING), '0')").alias("item")
    orders = spark.range(rows).coalesce(1).select(
        item, F.lit(1).cast("long").alias("messages"), (F.col("id") / 4).cast("decimal(38,9)").alias("gmv"))
    sums = gmv_bands.combined(orders)
    assert sums.count() <= most
    per_item = lambda df: df.groupBy("item").agg(F.sum("messages"), F.sum("gmv"))
    assert per_item(sums).exceptAll(per_item(orders)).isEmpty() and per_item(sums).count() == items


def test_no_orders_give_no_sums(spark):
    none = spark.createDataFrame([], "item STRING, messages BIGINT, gmv DECIMAL(38,9)")
    assert gmv_bands.combined(none).collect() == []
