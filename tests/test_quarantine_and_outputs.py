import os

from pyspark.sql import functions as F

from sluice.sources.tables import SCHEMAS, read_table

from oracle import assert_same_rows


def test_unmatched_orders_feed_the_report(spark, odd):
    from sluice.plans.orders import unmatched_currency_report, unmatched_orders

    orders = read_table(spark, odd, "order_stream")
    rows = unmatched_orders(orders, read_table(spark, odd, "currency_rates"))
    assert rows.columns == orders.columns
    report = unmatched_currency_report(spark, odd).agg(F.sum("n_rows")).first()[0]
    assert rows.count() == report


def test_payment_extract_written_as_csv(spark, odd, scratch):
    from sluice.plans.payments import payment_extract
    from sluice.sinks.files import read_csv, write_csv

    rows = payment_extract(spark, odd)
    out = os.path.join(scratch, "payments")
    write_csv(rows, out)
    schema = "msg_offset BIGINT, w_ts TIMESTAMP, city_id STRING, pay_info STRING, w_type STRING"
    assert_same_rows(read_csv(spark, out, schema).collect(), rows.collect())
