"""Size-checked broadcast.

A side is broadcast only when an upper bound of its rows, times an estimated
row width from its schema, is under a byte limit; above it the join falls
back to a shuffle on its keys, which Spark can split further when a key is
hot (AQE skew join). The row bound must be proven by the caller (an exact
count, or a bound such as the raw table's row count for a table with at most
one row per raw row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

# Bytes of a broadcast table that may be copied to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Width assumed for variable-length values (text, binary) in the estimate.
VARIABLE_WIDTH = 64


def value_width(t: DataType) -> int:
    """Estimated bytes of one value of type ``t`` in a broadcast hash table."""
    if isinstance(t, (BooleanType, ByteType)):
        return 1
    if isinstance(t, ShortType):
        return 2
    if isinstance(t, (IntegerType, DateType)):
        return 4
    if isinstance(t, DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, (StringType, BinaryType)):
        return VARIABLE_WIDTH
    if isinstance(t, StructType):
        return sum(value_width(f.dataType) for f in t.fields)
    if isinstance(t, (ArrayType, MapType)):
        return 4 * VARIABLE_WIDTH
    return 8


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row: values plus an 8-byte header and null bits."""
    return 8 + sum(value_width(f.dataType) + 1 for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                       rows: int | None = None) -> DataFrame:
    """Return ``df`` with a broadcast hint when its estimated size is under ``max_bytes``.

    ``rows`` is a proven upper bound of the row count; without it the rows
    are counted.
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows * row_width(df) <= max_bytes else df
