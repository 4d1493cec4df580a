"""Keyed reductions: latest row per key and top N per group.

Both are written so that a hot key or group is reduced before the shuffle:
``max_by`` aggregates partially on the map side, and a ``row_number`` filter
lets Spark insert a partial group limit ahead of the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Null keys form their own group. ``order`` should be unique within a key
    (end it with a source offset) so the answer does not depend on partitioning.
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order: add tie-breakers)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)
