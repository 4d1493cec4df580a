"""Connected components of a large graph, by shrinking every component to a star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, hub: Column, other: Column, keep: Column) -> DataFrame:
    """Link each hub's neighbours, and the hub, to the smallest of them."""
    pairs = links.select(hub.alias("hub"), other.alias("other"))
    least = pairs.groupBy("hub").agg(F.min("other").alias("least")).select(
        "hub", F.least("hub", "least").alias("least"))
    return pairs.join(least, "hub").where(keep).select(F.col("other").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two columns of node ids, one row per link, in either direction
    and as often as it likes. Links alternate between two steps until nothing
    changes: larger neighbours of each node move to its smallest neighbour, then
    smaller ones do. The number of links never grows, and each round is a grouped
    minimum and a join, so no component is gathered in one place. Nodes without a
    link, and links with a null end, have no row.
    """
    a, b = (F.col(c) for c in links.columns)
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("a"), F.col("b"), F.col("other") > F.col("hub")).distinct()
        small = _to_smallest(large, F.col("a"), F.col("b"), F.lit(True))
        roots = large.groupBy("a").agg(F.min("b").alias("b"))
        now = small.where("a != b").unionByName(roots).distinct().checkpoint()
    tips = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tips.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
