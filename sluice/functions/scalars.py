"""Scalar column functions shared by the jobs.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of timestamps in row keys and labels: milliseconds always shown.
TS_MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Day-of-month, hour and minute label, unpadded, with a full-width colon (U+FF1A).
DAY_MINUTE_FORMAT = "d H：m"


def ts_text(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss.SSS' in the session zone (UTC)."""
    return F.date_format(ts, TS_MILLIS_FORMAT)


def time_of_day_text(ts: Column) -> Column:
    """Time of day as 'HH:mm:ss.SSS' text; fixed width, so text order is time order."""
    return F.date_format(ts, "HH:mm:ss.SSS")


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (null for a zero divisor).

    Spark's ``/`` gives a double, which cannot hold every long; ``div`` stays
    with integers.
    """
    a, b = a.cast("long"), b.cast("long")
    return F.when(b != 0, F.call_function("div", a, b))


def kilograms(amount: Column) -> Column:
    """Tonnes with three decimals, as exact kilograms: DECIMAL(18,3) times 1000."""
    return (amount.cast("decimal(18,3)") * F.lit(1000)).cast("decimal(21,3)")


def day_minute_label(ts: Column) -> Column:
    """Day of month, space, hour, full-width colon, minute; no zero padding."""
    return F.date_format(ts, DAY_MINUTE_FORMAT)


def epoch_day_to_date(days: Column) -> Column:
    """Days since 1970-01-01 to a DATE."""
    return F.date_from_unix_date(days.cast("int"))


def times_hundred(value: Column) -> Column:
    """Exact decimal product with 100.0."""
    return value * F.lit(Decimal("100.0"))


def add_one(value: Column) -> Column:
    """The value plus one, as a long."""
    return value.cast("long") + F.lit(1)


def split_index(text: Column, separator: str, index: int) -> Column:
    """Piece ``index`` (from 0) of ``text`` split on the literal ``separator``.

    Null when the position is absent, negative positions included; empty
    pieces stay empty strings.
    """
    pieces = F.split(text, _literal_pattern(separator), -1)
    if index < 0:
        return F.lit(None).cast("string")
    return F.get(pieces, index)


def _literal_pattern(separator: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)


def element_1based(array: Column, index: Column) -> Column:
    """``array[index]`` counted from 1; null for index < 1 or beyond the end."""
    return F.when(index >= 1, F.get(array, (index - 1).try_cast("int")))


def epoch_ms_to_seconds_ts(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP with the milliseconds dropped."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def epoch_ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP."""
    return F.timestamp_millis(ms)


def null_safe_key(parts: list[Column], separator: str = "$", null_text: str = "n/a") -> Column:
    """Parts joined by ``separator``, a null part written as ``null_text``."""
    return F.concat_ws(separator, *[F.coalesce(p.cast("string"), F.lit(null_text)) for p in parts])
