"""The physical plans the jobs are designed for, checked on the executed plan."""


from sluice.operators.versions import asof_join
from sluice.plans import orders
from sluice.plans.orders import VERSION_COLUMNS, rate_intervals
from sluice.sources.tables import read_table

from oracle import assert_same_rows


def _plan(df) -> str:
    """The executed plan; for an adaptive plan, its final form only."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_prunes_pushes_and_broadcasts(spark, sf001):
    plan = _plan(orders.windowed_gmv(spark, sf001))
    scans = [ln for ln in plan.splitlines() if "order_stream" in ln and "ReadSchema" in ln]
    assert scans, "the order scan should appear in the plan"
    read_schema = scans[0].split("ReadSchema: ")[1]
    assert "ingest_time" in read_schema
    for unused in ("msg_offset", "msg_partition", "order_id"):
        assert unused not in read_schema
    assert "IsNotNull(order_time)" in scans[0]
    assert "BroadcastHashJoin" in plan


def test_asof_shuffle_fallback_gives_same_rows(spark, sf001):
    facts = read_table(spark, sf001, "order_stream").select("msg_offset", "currency",
                                                             "ingest_time")
    iv = rate_intervals(read_table(spark, sf001, "currency_rates"))
    small = asof_join(facts, iv, "currency", "ingest_time", "currency_name", VERSION_COLUMNS)
    forced = asof_join(facts, iv, "currency", "ingest_time", "currency_name", VERSION_COLUMNS,
                       max_broadcast_bytes=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(forced)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert_same_rows(forced.collect(), small.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_top_n_limits_before_the_exchange(spark, sf001):
    plan = _plan(orders.top_items_by_gmv_daily(spark, sf001))
    assert "WindowGroupLimit" in plan
