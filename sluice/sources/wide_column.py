"""Wide-column tables stored as raw cells (row key, family, qualifier, value, version).

A wide-column row is rebuilt by taking, for every declared (family,
qualifier), the cell with the greatest version and casting its text to the
declared type. Unknown qualifiers are ignored; text that does not parse gives
null rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared column families of the country table and the type of each qualifier.
COUNTRY_FAMILIES: dict[str, dict[str, str]] = {
    "f1": {
        "country_id": "int",
        "country_name": "string",
        "country_name_cn": "string",
        "currency": "string",
        "region_name": "string",
    },
    "f2": {
        "record_timestamp3": "timestamp_millis_text",
        "gdp": "decimal(10,4)",
    },
}


def latest_cell_values(cells: DataFrame, wanted: Sequence[tuple[str, str]],
                       names: Sequence[str] | None = None) -> DataFrame:
    """One row per row key with the newest text of each (family, qualifier).

    One aggregation with map-side partial reduction: each row key is reduced
    to one row per partition before the shuffle.
    """
    names = list(names or [q for _, q in wanted])
    aggs = []
    for (family, qualifier), name in zip(wanted, names):
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(
            F.max_by(F.when(hit, F.col("cell_value")), F.when(hit, F.col("cell_ts"))).alias(name)
        )
    return cells.groupBy("rowkey").agg(*aggs)


def typed_cell(text: Column, kind: str) -> Column:
    """Cast cell text to a declared type; unparsable text gives null."""
    if kind == "string":
        return text
    if kind == "timestamp_millis_text":
        return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    return text.try_cast(kind)


def wide_rows(cells: DataFrame, families: dict[str, dict[str, str]] = COUNTRY_FAMILIES,
              nested: bool = False) -> DataFrame:
    """Cells to one typed row per row key.

    Flat by default (one column per qualifier); with ``nested`` each family is
    a struct column named after it.
    """
    wanted = [(f, q) for f, quals in families.items() for q in quals]
    names = [f"{f}__{q}" for f, q in wanted]
    latest = latest_cell_values(cells, wanted, names)
    if nested:
        return latest.select(
            "rowkey",
            *[F.struct(*[typed_cell(F.col(f"{f}__{q}"), t).alias(q) for q, t in quals.items()])
              .alias(f) for f, quals in families.items()],
        )
    return latest.select(
        "rowkey",
        *[typed_cell(F.col(f"{f}__{q}"), t).alias(q)
          for f, quals in families.items() for q, t in quals.items()],
    )


def to_cells(rows: DataFrame, rowkey: Column, family: str, fields: dict[str, Column]) -> DataFrame:
    """Rows to (rowkey, family, qualifier, cell_value): one text cell per non-null field."""
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.cast("string").alias("cell_value"))
                      for q, v in fields.items()])
    out = rows.select(rowkey.alias("rowkey"), F.lit(family).alias("family"),
                      F.explode(cells).alias("c"))
    return out.select("rowkey", "family", "c.qualifier", "c.cell_value").where(
        F.col("cell_value").isNotNull()
    )
