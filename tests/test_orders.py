import pytest

from sluice.plans import orders

JOBS = [
    "windowed_gmv",
    "windowed_order_counts",
    "running_gmv",
    "windowed_gmv_by_country",
    "running_country_rollup",
    "top_items_by_gmv_daily",
    "daily_gmv_by_region",
    "windowed_gmv_processing_time",
    "lookup_join_inner",
    "lookup_join_left",
    "lookup_join_chained",
    "temporal_join",
    "unmatched_currency_report",
    "late_order_report",
    "order_dedup_stream",
    "duplicate_order_messages",
    "order_day_buckets",
    "hourly_top_orders",
    "windowed_gmv_late_rows",
    "gmv_restatement_daily",
]


def test_arrival_lag_quantiles_are_close(spark, sf001):
    from oracle import duck_rows

    got = {r.hour.isoformat(): r for r in orders.arrival_lag_hourly(spark, sf001).collect()}
    exact = duck_rows(sf001, """
        WITH l AS (SELECT make_timestamp((epoch_us(ingest_time) // 3600000000) * 3600000000) AS hour,
                          (epoch_us(ingest_time) - epoch_us(order_time)) // 1000 AS lag
                   FROM order_stream)
        SELECT hour, count(*), count(lag), max(lag),
               quantile_disc(lag, 0.49), quantile_disc(lag, 0.51),
               count(*) FILTER (WHERE lag > 60000)
        FROM l GROUP BY hour""")
    assert len(exact) == len(got)
    for hour, n, timed, mx, lo, hi, late in exact:
        r = got[hour.isoformat()]
        assert (r.messages, r.timed, r.max_lag_ms) == (n, timed, mx)
        if timed:
            assert lo <= r.p50_ms <= hi
            assert abs(r.late_share - late / timed) < 1e-12
