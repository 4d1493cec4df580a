"""Aggregates over updating input: sums that subtract retracted rows.

A changelog row carries an operation: +I and +U add a row, -U and -D take a
row back. Folding the sign into the aggregate keeps a sum correct when an
order is cancelled or changed later, in batch or as a streaming aggregation
(every term is an ordinary ``sum``, so it combines partially on the map side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDS = ("+I", "+U")


def sign_of(op_col: str = "op") -> Column:
    """1 for a changelog row that adds, -1 for one that takes back."""
    return F.when(F.col(op_col).isin(*ADDS), F.lit(1)).otherwise(F.lit(-1))


def retracting_sum(changes: DataFrame, group: Sequence[str], value: str,
                   op_col: str = "op") -> DataFrame:
    """Per group: the sum of ``value`` over live rows and the live row count.

    Groups whose live count drops to zero vanish. The sum is null when no
    live row has a non-null value.
    """
    sign = sign_of(op_col)
    has_value = F.col(value).isNotNull().cast("int")
    grouped = changes.groupBy(*group).agg(
        F.sum(sign * F.col(value)).alias("_sum"),
        F.sum(sign).alias("live_rows"),
        F.sum(sign * has_value).alias("_valued"),
    )
    return grouped.where(F.col("live_rows") > 0).select(
        *group, F.when(F.col("_valued") > 0, F.col("_sum")).alias(value), "live_rows"
    )


def current_rows(changes: DataFrame, op_col: str = "op") -> DataFrame:
    """The rows that a changelog leaves, in whatever order it is read."""
    columns = [c for c in changes.columns if c != op_col]
    return changes.groupBy(*columns).agg(F.sum(sign_of(op_col)).alias("_times")).where("_times > 0").select(columns)
