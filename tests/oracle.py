"""Compare a Spark job's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from sluice.sources.tables import SCHEMAS


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # Structs come back as dicts in field order.
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, show: int = 5) -> None:
    got, want = normalized(spark_rows), normalized(expected_rows)
    if got != want:
        extra = list((got - want).elements())[:show]
        missing = list((want - got).elements())[:show]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} expected={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in expected: {missing}"
        )


def check_against_sql(df, folder: str, sql: str) -> int:
    rows = df.collect()
    assert_same_rows(rows, duck_rows(folder, sql))
    return len(rows)
