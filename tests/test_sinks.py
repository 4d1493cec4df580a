import os

from pyspark.sql import functions as F

from sluice.plans import dimensions
from sluice.sinks.wide_column import read_cells, write_cells
from sluice.sources.tables import read_table

from oracle import assert_same_rows


def test_wide_column_upsert_delete_and_quarantine(spark, odd, scratch):
    products = dimensions.current_products(read_table(spark, odd, "product_changes"))
    fields = {"product_name": F.col("product_name"), "price": F.col("price")}
    store, bad = os.path.join(scratch, "cells"), os.path.join(scratch, "bad")
    write_cells(products, F.col("product_id").cast("string"), "f1", fields, store, 0)
    some = products.orderBy("product_id").limit(1)
    gone = some.first().product_id
    # Batch 1 deletes one product and carries a row with a null key.
    rows = some.unionByName(some.withColumn("product_id", F.lit(None).cast("bigint")))
    write_cells(rows, F.col("product_id").cast("string"), "f1", fields, store, 1, bad,
                deleted=F.col("product_id").isNotNull())
    cells = read_cells(spark, store)
    assert cells.where(F.col("rowkey") == str(gone)).count() == 0
    assert spark.read.parquet(bad).count() == 1
    expected = []
    for r in products.collect():
        if r.product_id == gone:
            continue
        if r.product_name is not None:
            expected.append((str(r.product_id), "f1", "product_name", r.product_name))
        if r.price is not None:
            expected.append((str(r.product_id), "f1", "price", str(r.price)))
    assert_same_rows(cells.collect(), expected)
