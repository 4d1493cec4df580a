import pytest
from pyspark.sql import functions as F

from sluice.plans import dimensions, service
from sluice.plans.sql import reference_sql

from oracle import check_against_sql

JOBS = [
    (dimensions, "current_rates"),
    (dimensions, "rate_validity_intervals"),
    (dimensions, "rate_snapshot_at_cutoff"),
    (dimensions, "product_price_history"),
    (dimensions, "product_column_maxima"),
    (dimensions, "registered_udfs"),
    (dimensions, "wide_column_scan"),
    (dimensions, "wide_column_export"),
    (dimensions, "currency_rate_daily"),
    (dimensions, "driver_registry_conflicts"),
    (service, "active_drivers"),
    (service, "city_service_errors_hourly"),
    (service, "lookup_join_map_key"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql(spark, sf001, odd, module, name):
    job = getattr(module, name)
    for folder in (sf001, odd):
        n = check_against_sql(job(spark, folder), folder, reference_sql(name))
        assert n > 0


def test_approx_drivers_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        approx = service.approx_active_drivers(spark, folder)
        uploads = service.location_uploads(
            spark.read.parquet(f"{folder}/service_log.parquet"))
        exact = uploads.groupBy(
            F.date_trunc("hour", "dt").alias("hour"), service.city_code().alias("city_code")
        ).agg(F.count_distinct(service.driver_id()).alias("exact"))
        exact = exact.withColumnRenamed("hour", "h").withColumnRenamed("city_code", "c")
        cond = (approx["hour"] == exact["h"]) & approx["city_code"].eqNullSafe(exact["c"])
        joined = approx.join(exact, cond, "full_outer").collect()
        assert joined
        for r in joined:
            assert r.approx_drivers is not None and r.exact is not None
            assert abs(r.approx_drivers - r.exact) <= 0.05 * r.exact


def test_registered_functions_callable_from_sql(spark):
    from sluice.functions.registry import register_functions

    register_functions(spark)
    row = spark.sql(
        "SELECT times_hundred(CAST(1.2345 AS DECIMAL(10,4))) a, add_one(41) b, "
        "epoch_day_to_date(18473) c, "
        "day_minute_label(TIMESTAMP '2019-08-09 07:05:00') d"
    ).first()
    assert str(row.a) == "123.45000" and row.b == 42
    assert str(row.c) == "2020-07-30" and row.d == "9 7：5"
