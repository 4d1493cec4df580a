"""Scalar functions callable by name from SQL.

They are registered as SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``),
which Spark inlines into the plan: a query that calls them keeps whole-stage
code generation, unlike a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> SQL definition body (parameters and return type included).
SQL_FUNCTIONS: dict[str, str] = {
    "times_hundred": "(v DECIMAL(10,4)) RETURNS DECIMAL(14,5) RETURN v * 100.0",
    "add_one": "(v BIGINT) RETURNS BIGINT RETURN v + 1",
    "epoch_day_to_date": "(d INT) RETURNS DATE RETURN date_from_unix_date(d)",
    "day_minute_label": (
        "(t TIMESTAMP) RETURNS STRING RETURN date_format(t, 'd H：m')"
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register every function of :data:`SQL_FUNCTIONS` in the session."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
