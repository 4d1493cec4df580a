from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators.versions import asof_join, key_buckets, validity_intervals

KEYS = ["a", "b", "c", None]


@st.composite
def cases(draw):
    """Made-up version histories and facts: ties at one instant, deletes, null
    keys and times, facts before the first and after the last version."""
    versions = [(draw(st.sampled_from(KEYS)), i, draw(st.integers(0, 60)),
                 draw(st.sampled_from(["u", "u", "u", "d"])), draw(st.one_of(st.none(), st.integers(0, 9))))
                for i in range(draw(st.integers(0, 25)))]
    facts = [(j, draw(st.sampled_from(KEYS)), draw(st.one_of(st.none(), st.integers(-5, 80))))
             for j in range(draw(st.integers(1, 25)))]
    return versions, facts


def _expected(versions, facts):
    out = {}
    for f, k, t in facts:
        best = None
        if k is not None and t is not None:
            for vk, vid, vt, op, val in versions:
                if vk == k and vt <= t and (best is None or (vt, vid) > (best[2], best[1])):
                    best = (vk, vid, vt, op, val)
        out[f] = (best[1], best[4]) if best is not None and best[3] != "d" else (None, None)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(cases(), st.sampled_from([1, 7, 3600]))
def test_asof_equals_brute_force(spark, case, bucket_seconds):
    versions, facts = case
    hist = spark.createDataFrame(versions, "k string, id int, t int, op string, v int") \
        .withColumn("ts", F.timestamp_seconds("t"))
    fdf = spark.createDataFrame(facts, "f int, k string, t int") \
        .withColumn("ft", F.timestamp_seconds("t"))
    iv = validity_intervals(hist, "k", "ts", "id", F.col("op") == "d", bucket_seconds=bucket_seconds)
    want = _expected(versions, facts)
    fixed = asof_join(fdf, iv, "k", "ft", "k", ["id", "v"], bucket_seconds=bucket_seconds)
    adaptive = asof_join(fdf, iv, "k", "ft", "k", ["id", "v"],
                         buckets=key_buckets(hist, "k", "ts", target_per_bucket=2))
    for joined in (fixed, adaptive):
        got = {r.f: (r.id, r.v) for r in joined.collect()}
        assert got == want
