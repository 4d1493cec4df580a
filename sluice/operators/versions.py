"""Versioned dimensions: validity intervals and as-of lookups.

A dimension history holds many versions per key. A version is valid from its
own time, inclusive, until the time of the next row of the same key (any
operation, deletes included); a delete row opens no interval. Versions that
share an instant are ordered by a tie-breaker column, so the earlier one gets
an empty interval and is never the answer.

Both operators here are written to survive a hot key holding a large share of
the rows. The "next row" step partitions by (key, time bucket) rather than by
key alone, and repairs bucket edges from a small per-bucket table. The lookup
explodes each interval into the time buckets it covers and equi-joins facts on
(key, bucket), so every fact meets only the few intervals of its own bucket and
matches at most one of them: no pair explosion, and the fact side is never
sorted by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small

HOUR = 3600


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Floor of ``ts`` to ``bucket_seconds``, as a bucket number (exact integer math)."""
    size = bucket_seconds * 1_000_000
    return micros_bucket(F.unix_micros(ts), size)


def micros_bucket(micros: Column, size_micros: int | Column) -> Column:
    """Floor of epoch microseconds to buckets of ``size_micros`` (a number or a column)."""
    size = F.lit(size_micros) if isinstance(size_micros, int) else size_micros
    return ((micros - F.pmod(micros, size)) / size).cast("long")


def with_next_time(df: DataFrame, key: str, time_col: str, order_col: str,
                   out: str = "valid_to", bucket_seconds: int = HOUR) -> DataFrame:
    """Add ``out``: the ``time_col`` of the next row of the same key by (time, order).

    Rows with a null key are dropped: they can never be looked up. Rows are
    ordered within buckets of time, and then only the first instants of the
    buckets are, so that no task sorts the whole history of a busy key.
    """
    base = df.where(F.col(key).isNotNull())
    staged = base.withColumn("_vb", time_bucket(F.col(time_col), bucket_seconds))
    in_bucket = Window.partitionBy(key, "_vb").orderBy(F.col(time_col), F.col(order_col))
    staged = staged.withColumn("_nx", F.lead(time_col).over(in_bucket))

    heads = staged.groupBy(F.col(key).alias("_hk"), F.col("_vb").alias("_hb")).agg(
        F.min(time_col).alias("_head")
    )
    by_bucket = Window.partitionBy("_hk").orderBy("_hb")
    heads = heads.withColumn("_nh", F.lead("_head").over(by_bucket)).drop("_head")

    joined = staged.join(
        heads, (staged[key] == heads["_hk"]) & (staged["_vb"] == heads["_hb"]), "left"
    )
    return joined.withColumn(out, F.coalesce(F.col("_nx"), F.col("_nh"))).drop(
        "_vb", "_nx", "_hk", "_hb", "_nh"
    )


def validity_intervals(history: DataFrame, key: str, time_col: str, order_col: str,
                       is_delete: Column | None = None,
                       bucket_seconds: int = HOUR) -> DataFrame:
    """Versions of ``history`` with ``valid_from`` and ``valid_to`` (null = still valid).

    Delete rows end the previous version but are not versions themselves.
    Versions whose interval is empty (the next row has the same instant) are
    left out.
    """
    staged = history
    if is_delete is not None:
        staged = staged.withColumn("_is_delete", F.coalesce(is_delete, F.lit(False)))
    else:
        staged = staged.withColumn("_is_delete", F.lit(False))
    nxt = with_next_time(staged, key, time_col, order_col, "valid_to", bucket_seconds)
    nxt = nxt.withColumn("valid_from", F.col(time_col))
    keep = (~F.col("_is_delete")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    )
    return nxt.where(keep).drop("_is_delete")


def history_bounds(history: DataFrame, key: str, time_col: str,
                   bucket_seconds: int = HOUR) -> tuple[int, int]:
    """(top bucket, proven upper bound of exploded rows) for one global bucket size.

    For one key the exploded intervals are disjoint and ordered, so they
    cover at most (rows of the key) + (bucket span + 1) buckets. One light
    aggregate over two columns gives the bound without building intervals.
    """
    b = time_bucket(F.col(time_col), bucket_seconds)
    row = history.where(F.col(key).isNotNull()).agg(
        F.max(b).alias("top"), F.min(b).alias("low"), F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.col(key)).alias("keys"),
    ).first()
    if row["top"] is None:
        return 0, 0
    return row["top"], row["n"] + row["keys"] * (row["top"] - row["low"] + 2)


def key_buckets(history: DataFrame, key: str, time_col: str, target_per_bucket: int = 8,
                min_seconds: int = 1) -> DataFrame:
    """Bucket size and top bucket per key, from each key's own version density.

    A key's bucket spans about ``target_per_bucket`` of its versions (at least
    ``min_seconds``), so a hot key gets fine buckets and a quiet
    key coarse ones: a fact meets a handful of candidate intervals whatever
    its key, and a key explodes into at most its version count over
    ``target_per_bucket`` plus two buckets beyond its own versions.
    Columns: ``_bk`` (key), ``_bsize`` (micros), ``_btop``, ``_bn``, ``_blo``.
    """
    t = F.unix_micros(F.col(time_col))
    stats = history.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_bk")).agg(
        F.count(F.lit(1)).alias("_bn"), F.min(t).alias("_blo"), F.max(t).alias("_bhi"))
    seconds = F.floor((F.col("_bhi") - F.col("_blo")) * F.lit(target_per_bucket)
                      / F.col("_bn") / F.lit(1_000_000))
    size = F.greatest(F.lit(min_seconds), seconds).cast("long") * F.lit(1_000_000)
    sized = stats.withColumn("_bsize", size)
    return sized.withColumn("_btop", micros_bucket(F.col("_bhi"), F.col("_bsize"))).select(
        "_bk", "_bsize", "_btop", "_bn", "_blo")


def _interval_bounds(iv: DataFrame, size: int) -> tuple[int, int]:
    lo_micros = F.unix_micros("valid_from")
    hi_micros = F.unix_micros("valid_to") - F.lit(1)
    stats = iv.agg(
        F.max(micros_bucket(F.greatest(lo_micros, F.coalesce(hi_micros, lo_micros)), size))
        .alias("top"),
        F.sum(F.when(F.col("valid_to").isNotNull(),
                     micros_bucket(hi_micros, size) - micros_bucket(lo_micros, size) + 1))
        .alias("closed"),
        F.sum(F.when(F.col("valid_to").isNull(), F.lit(1))).alias("n_open"),
        F.sum(F.when(F.col("valid_to").isNull(), micros_bucket(lo_micros, size)))
        .alias("open_lo"),
    ).first()
    top = stats["top"] if stats["top"] is not None else 0
    rows = (stats["closed"] or 0) + (stats["n_open"] or 0) * (top + 2) - (stats["open_lo"] or 0)
    return top, rows


def asof_join(facts: DataFrame, intervals: DataFrame, fact_key: str, fact_time: str,
              key: str, columns: Sequence[str], how: str = "left",
              bucket_seconds: int = HOUR,
              max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
              keep_interval: bool = False,
              bounds: tuple[int, int] | None = None,
              buckets: DataFrame | None = None) -> DataFrame:
    """Attach to each fact the ``columns`` of the interval of its key holding ``fact_time``.

    ``intervals`` comes from :func:`validity_intervals` (or any table of
    disjoint ``[valid_from, valid_to)`` intervals per key). With ``how="left"``
    every fact is kept and a miss gives nulls; with ``"inner"`` misses are
    dropped. A null key or time matches nothing. The payload columns travel
    together, so a null field is never filled from another version.

    With ``buckets`` (from :func:`key_buckets` on the raw history) each key
    uses its own bucket size; the per-key table is broadcast to the fact side, or
    joined by key where it is too large for that. Otherwise one global ``bucket_seconds`` is used, with
    ``bounds`` = (top bucket, row bound) from :func:`history_bounds`, or both
    measured on ``intervals``. The exploded interval table is broadcast only
    when its row bound times its estimated row width is under
    ``max_broadcast_bytes``; otherwise the join shuffles on (key, bucket).
    """
    iv = intervals.select(
        F.col(key).alias("_ik"), "valid_from", "valid_to", *[F.col(c) for c in columns]
    )
    lo_micros = F.unix_micros("valid_from")
    hi_micros = F.unix_micros("valid_to") - F.lit(1)
    per_key = None
    if buckets is not None:
        stats = buckets.agg(
            F.count(F.lit(1)).alias("keys"),
            F.sum(F.col("_bn") + F.col("_btop") + F.lit(2)
                  - micros_bucket(F.col("_blo"), F.col("_bsize"))).alias("rows"),
        ).first()
        rows = stats["rows"] or 0
        per_key = broadcast_if_small(buckets.select("_bk", "_bsize", "_btop"), max_broadcast_bytes,
                                     rows=stats["keys"])
    if per_key is not None:
        with_size = iv.join(per_key, iv["_ik"] == per_key["_bk"], "inner")
        exploded = with_size.withColumn("_ib", F.explode(F.sequence(
            micros_bucket(lo_micros, F.col("_bsize")),
            F.coalesce(micros_bucket(hi_micros, F.col("_bsize")), F.col("_btop") + 1),
        ))).drop("_bk", "_bsize", "_btop")
        staged = facts.join(per_key, facts[fact_key] == per_key["_bk"], "left")
        staged = staged.withColumn("_fb", F.least(
            micros_bucket(F.unix_micros(F.col(fact_time)), F.col("_bsize")), F.col("_btop") + 1
        )).drop("_bk", "_bsize", "_btop")
    else:
        size = bucket_seconds * 1_000_000
        if bounds is None:
            bounds = _interval_bounds(iv, size)
        top, rows = bounds
        # Facts beyond every version change fall in one overflow bucket that
        # holds the still-open versions.
        overflow = top + 1
        exploded = iv.withColumn("_ib", F.explode(F.sequence(
            micros_bucket(lo_micros, size),
            F.coalesce(micros_bucket(hi_micros, size), F.lit(overflow)),
        )))
        staged = facts.withColumn(
            "_fb", F.least(time_bucket(F.col(fact_time), bucket_seconds), F.lit(overflow)))
    exploded = broadcast_if_small(exploded, max_broadcast_bytes, rows=rows)
    cond = (
        (staged[fact_key] == exploded["_ik"])
        & (staged["_fb"] == exploded["_ib"])
        & (exploded["valid_from"] <= staged[fact_time])
        & (exploded["valid_to"].isNull() | (staged[fact_time] < exploded["valid_to"]))
    )
    joined = staged.join(exploded, cond, how).drop("_fb", "_ik", "_ib")
    if not keep_interval:
        joined = joined.drop("valid_from", "valid_to")
    return joined
