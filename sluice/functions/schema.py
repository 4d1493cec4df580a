"""Binding rows to a target table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def bind_by_position(df: DataFrame, target: StructType) -> DataFrame:
    """Rename and cast columns by position, as an ``INSERT ... SELECT`` binds.

    The n-th column lands in the n-th target column whatever its name, and is
    cast to its type (a FLOAT into a DECIMAL, say). ``DataFrame.to`` binds by
    name, which would be wrong here.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} columns for {len(target.fields)} target columns")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, target.fields)])
