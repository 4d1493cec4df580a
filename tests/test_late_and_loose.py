"""Late orders, loosely typed payments, joined changes and saved state, on made-up rows."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sluice.plans.orders import order_dedup_stream, split_late
from sluice.plans.payments import payment_lines
from sluice.streaming import jobs

from oracle import assert_same_rows


def test_only_orders_of_closed_windows_are_late(spark):
    # Arrival second and event second; windows are 10 s long.
    rows = [(1, 0, 5), (2, 100, 12), (3, 101, 9), (4, 102, 10), (5, 103, None), (6, 104, 20), (7, 104, 19)]
    orders = spark.createDataFrame(rows, "msg_offset long, a long, e long").select(
        "msg_offset", F.timestamp_seconds("a").alias("ingest_time"), F.timestamp_seconds("e").alias("order_time"))
    in_time, late = split_late(orders)
    assert {r.msg_offset for r in in_time.collect()} == {1, 2, 4, 6}
    assert {r.msg_offset for r in late.collect()} == {3, 5, 7}


def test_payment_lines_accept_quoted_and_plain_numbers(spark):
    # Made-up payment messages.
    lines = [{"pay_info": "a", "online_fee": "89.0", "sign": None, "account_pay_fee": 1.5}, None,
             {"pay_info": "", "online_fee": "free", "sign": "s", "account_pay_fee": None}]
    message = {"msg_offset": 7, "w_es": 5, "w_type": "INSERT", "w_isddl": False, "w_ts": "2026-03-01T00:00:01Z",
               "w_table": "t"}
    texts = [(json.dumps(message | {"w_data": data}),) for data in (lines, [], None)]
    got = payment_lines(spark.createDataFrame(texts, "value string")).orderBy("line_no").select(
        "line_no", F.unix_seconds("w_ts"), "pay_info", "online_fee", "sign", "account_pay_fee")
    at = 1772323201
    assert [tuple(r) for r in got.collect()] == [
        (1, at, "a", 89.0, None, 1.5), (2, at, None, None, None, None), (3, at, "", None, "s", None)]


@pytest.mark.parametrize("days", [4, 11, 60])
def test_first_messages_do_not_depend_on_where_the_stream_stopped(spark, odd, days):
    got = jobs.order_dedup_stream_state(spark, odd, days * 86400)
    assert_same_rows(got.collect(), order_dedup_stream(spark, odd).collect())
    report = jobs.stream_state_report(spark, odd, days * 86400)
    assert report.agg(F.sum("order_ids")).first()[0] == got.count()
