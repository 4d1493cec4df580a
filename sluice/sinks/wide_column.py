"""Wide-column writes: rows as text cells under a row key, kept as a keyed store.

Each field becomes one cell (row key, family, qualifier, text value). Rows
whose row key is null cannot be stored and are set aside in a quarantine
folder with the batch. A deleted row writes tombstones for all of its cells,
so none of them survives; otherwise the newest cell per (row key, family,
qualifier) wins, which makes rows that collide on a row key overwrite each
other cell by cell, as the store itself would.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.streaming.keyed_store import COMPACT_EVERY, read_store, write_changes

CELL_KEYS = ["rowkey", "family", "qualifier"]


def write_cells(rows: DataFrame, rowkey: Column, family: str, fields: dict[str, Column],
                store: str, batch_id: int, quarantine: str | None = None,
                deleted: Column | None = None, order: Column | None = None) -> None:
    """Upsert rows as cells of ``family``; ``deleted`` rows remove all their cells.

    ``order`` ranks rows of the same batch that share a row key (the greater
    wins); by default the batch's own row order is not relied on and the
    greatest cell text wins.
    """
    staged = rows.select(
        rowkey.alias("rowkey"),
        (deleted if deleted is not None else F.lit(False)).alias("_deleted"),
        (order if order is not None else F.lit(0)).cast("long").alias("_order"),
        *[v.cast("string").alias(f"_f_{q}") for q, v in fields.items()],
    )
    if quarantine:
        staged.where(F.col("rowkey").isNull()).write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch={batch_id}"))
    keyed = staged.where(F.col("rowkey").isNotNull())
    cells = keyed.select(
        "rowkey", "_deleted", "_order",
        F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(f"_f_{q}").alias("v"))
                            for q in fields])).alias("c"),
    ).select(
        "rowkey", F.lit(family).alias("family"), F.col("c.qualifier").alias("qualifier"),
        F.col("c.v").alias("cell_value"),
        (~F.col("_deleted") & F.col("c.v").isNotNull()).alias("live"),
        F.struct(F.lit(batch_id).cast("long").alias("batch"), F.col("_order").alias("order"),
                 F.coalesce(F.col("c.v"), F.lit("")).alias("value")).alias("seq"),
    )
    write_changes(cells, store, batch_id, CELL_KEYS, COMPACT_EVERY)


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """Current cells: (rowkey, family, qualifier, cell_value)."""
    cells = read_store(spark, store, CELL_KEYS)
    if cells is None:
        return spark.createDataFrame(
            [], "rowkey STRING, family STRING, qualifier STRING, cell_value STRING")
    return cells.select(*CELL_KEYS, "cell_value")
