import os

from pyspark.sql import functions as F

from sluice.plans import orders
from sluice.sources.tables import read_table
from sluice.streaming import jobs

from oracle import assert_same_rows


def test_window_with_lateness_drops_only_late_rows(spark, odd):
    counted = jobs.stream_window_with_lateness(spark, odd).agg(F.sum("order_cnt")).first()[0]
    total = read_table(spark, odd, "order_stream").where("order_time IS NOT NULL").count()
    assert 0 < counted <= total


def test_retract_changelog_ends_at_running_totals(spark, odd):
    log = jobs.gmv_retract_changelog(spark, odd)
    assert {r.op for r in log.select("op").distinct().collect()} <= {"+I", "-U", "+U"}
    last = log.where("op <> '-U'").groupBy("item").agg(
        F.max_by(F.struct("order_cnt", "gmv"), "step_end").alias("s")
    ).select("item", "s.order_cnt", "s.gmv")
    final = orders.running_gmv(spark, odd).select("item", "order_cnt", "gmv")
    assert_same_rows(last.collect(), final.collect())


def test_fanout_writes_both_sinks(spark, odd):
    rows = {r.sink: r.rows for r in jobs.statement_set_fanout(spark, odd).collect()}
    assert rows["day_buckets"] == read_table(spark, odd, "order_stream").count()
    assert rows["window_counts"] == orders.windowed_order_counts(spark, odd).count()


def test_retract_changelog_matches_reference_sql(spark, sf001, odd):
    from sluice.plans.sql import reference_sql

    from oracle import check_against_sql

    for folder in (sf001, odd):
        assert check_against_sql(jobs.gmv_retract_changelog(spark, folder), folder,
                                 reference_sql("gmv_retract_changelog")) > 0


def test_clock_buckets_hold_every_message(spark, odd):
    import re

    out = jobs.processing_time_buckets(spark, odd)
    assert out.count() == read_table(spark, odd, "order_stream").count()
    hours = [r.hour for r in out.select("hour").distinct().collect()]
    assert hours and all(re.fullmatch(r"\d{4}-\d{2}-\d{2}--\d{2}", h) for h in hours)


def test_table_stream_reads_only_its_table(spark, odd):
    from sluice.sources.tables import read_table_stream

    stream = read_table_stream(spark, odd, "order_states")
    q = stream.writeStream.format("memory").queryName("states_stream_probe") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT count(*) AS n FROM states_stream_probe").first().n
    assert got == read_table(spark, odd, "order_states").count()
