"""Windows that close as the stream runs, and the side table of orders that came too late."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluice.plans import orders
from sluice.sources.tables import read_table
from sluice.streaming import late_rows
from sluice.streaming.jobs import gmv_totals

from oracle import assert_same_rows


@pytest.mark.parametrize("slice_seconds", [13 * 86400, 40 * 86400])
def test_windows_and_side_table_hold_every_order(spark, odd, scratch, slice_seconds):
    late_rows.run_windows(spark, odd, scratch, slice_seconds)
    topic = read_table(spark, odd, "order_stream")
    _, late = orders.split_late(topic)
    aside = spark.read.schema(topic.schema).parquet(f"{scratch}/late").select(topic.columns)
    assert_same_rows(aside.collect(), late.select(topic.columns).collect())
    closed = spark.read.schema(late_rows.WINDOWS).parquet(f"{scratch}/windows")
    still_open = late_rows.open_windows(spark, f"{scratch}/closing")
    assert closed.select(late_rows.GMV_KEYS).distinct().count() == closed.count() > still_open.count() > 0
    priced = orders.price_orders(topic, read_table(spark, odd, "currency_rates")).select("msg_offset")
    late_priced = aside.join(priced, "msg_offset", "left_semi").count()
    assert closed.unionByName(still_open).agg(F.sum("order_cnt")).first()[0] + late_priced == priced.count()


def test_result_equals_the_batch_job(spark, odd):
    assert_same_rows(late_rows.windowed_gmv_in_time(spark, odd).collect(),
                     orders.windowed_gmv_late_rows(spark, odd).collect())


def test_a_batch_that_ran_before_is_left_alone(spark, scratch):
    late_rows.write_once(spark.range(3), scratch, 0)
    late_rows.write_once(spark.range(5), scratch, 0)
    spark.range(7).write.parquet(f"{scratch}/_unfinished-1")
    assert spark.read.parquet(scratch).count() == 3
    late_rows.write_once(spark.range(2), scratch, 1)
    assert spark.read.parquet(scratch).count() == 5


def test_a_crash_before_the_commit_loses_and_repeats_nothing(spark, odd, scratch, monkeypatch):
    topic, rates = read_table(spark, odd, "order_stream"), read_table(spark, odd, "currency_rates")
    topic.coalesce(1).write.parquet(f"{scratch}/topic")
    write = late_rows.write_once
    for crash_after in ("in_time", "seen", None):
        def failing(rows, folder, batch_id, last=crash_after):
            write(rows, folder, batch_id)
            if last and folder.endswith(last):
                raise RuntimeError("the job dies here")

        monkeypatch.setattr(late_rows, "write_once", failing)
        orders_stream = spark.readStream.schema(topic.schema).parquet(f"{scratch}/topic")
        query = late_rows.start_lateness(orders_stream, lambda: rates, scratch, f"{scratch}/lateness")
        if crash_after:
            with pytest.raises(StreamingQueryException, match="dies here"):
                query.awaitTermination()
        else:
            query.awaitTermination()
        # The second stream runs on whatever is there.
        late_rows.start_closed_windows(spark, f"{scratch}/in_time", f"{scratch}/windows", f"{scratch}/closing").awaitTermination()
    closed = spark.read.schema(late_rows.WINDOWS).parquet(f"{scratch}/windows")
    got = gmv_totals(closed.unionByName(late_rows.open_windows(spark, f"{scratch}/closing")))
    assert_same_rows(got.collect(), orders.windowed_gmv_late_rows(spark, odd).collect())
