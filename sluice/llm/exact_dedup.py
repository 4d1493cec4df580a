"""Exact deduplication with a stream whose state never expires.

A document's digest, id and file are fed to a streaming aggregation keyed by the
digest. Its state lives on disk (RocksDB) and keeps, for every digest ever seen,
the id of the document that stays, where that document lies, and how many texts
had the digest. No watermark is set, so no key is forgotten; given the same
state folder, a later run only reads what is new.

A shared digest is only a hint: every text that hits a known digest is compared
in full with the text that stays. Texts that differ despite an equal digest are
grouped again by their whole content.

Texts are equal when they are identical after lower-casing A-Z; null counts as
empty. Of equal texts the one with the largest id stays. Rows that repeat both
id and text are one document and get one verdict; :func:`without_copies` leaves
one of them. Rows without an id are never dropped. Other columns pass through
untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import ascii_lower, read_table, text_of
from sluice.session import job_folder
from sluice.streaming.state import disk_state, state_rows

# Copies of one text that are compared with it in one task.
COPIES_PER_TASK = 500


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def remember(spark: SparkSession, feed: str, schema, state: str) -> DataFrame:
    """Stream the rows of folder ``feed`` into the state folder and return what it holds.

    One row per digest: ``digest``, ``group_size``, ``keep_id``, ``keep_file``.
    """
    seen = (spark.readStream.schema(schema).parquet(feed).groupBy("digest")
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", "file")).alias("keep")))
    with disk_state(spark):
        query = (seen.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
    query.awaitTermination()
    held = state_rows(spark, state)
    size, keep = (F.col("value")[f.name] for f in held.schema["value"].dataType.fields)
    return held.select(F.col("key.digest").alias("digest"), size.alias("group_size"),
                       keep["doc_id"].alias("keep_id"), keep["file"].alias("keep_file"))


def compared(docs: DataFrame, hits: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``hits`` whose text differs from the text that stays, with that text.

    ``hits`` has the rows of all digests met more than once. Only their texts are
    read again. The text that stays is repeated once per ``COPIES_PER_TASK``
    copies, so a group of any size is compared in many tasks.
    """
    ids = hits.select("doc_id").distinct()
    texts = docs.join(ids, "doc_id", "left_semi").select(
        "doc_id", ascii_lower(text_of()).alias("text")).withColumn("digest", digest(F.col("text")))
    shares = F.ceil(F.col("group_size") / COPIES_PER_TASK).cast("int")
    groups = hits.select("digest", F.col("keep_id").alias("doc_id"), shares.alias("shares")).distinct()
    stays = texts.join(groups, ["digest", "doc_id"]).select(
        "digest", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        F.col("text").alias("keep_text"))
    copies = texts.join(groups.select("digest", "shares"), "digest").withColumn(
        "share", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int"))
    return copies.join(stays, ["digest", "share"]).where("text != keep_text").select("digest", "doc_id", "text")


def copies_report(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every row's group: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``."""
    spark = docs.sparkSession
    folder = job_folder(spark, "exact-dedup")
    feed = docs.select("doc_id", digest(ascii_lower(text_of())).alias("digest"),
                       F.input_file_name().alias("file"))
    feed.write.parquet(f"{folder}/feed")
    state = remember(spark, f"{folder}/feed", feed.schema, f"{folder}/state")
    rows = (spark.read.parquet(f"{folder}/feed").join(state, "digest")
            .select("doc_id", "digest", "keep_id", "group_size").checkpoint())
    remove_folder(spark, folder)

    hits = rows.where("group_size > 1")
    differing = compared(docs, hits, digest).select("digest").distinct().checkpoint()
    if not differing.isEmpty():
        rows = regrouped(docs, rows, differing, digest)
    kept = F.col("doc_id").isNull() | (F.col("doc_id") == F.col("keep_id"))
    return rows.withColumn("kept", kept)


def regrouped(docs: DataFrame, rows: DataFrame, differing: DataFrame,
              digest: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with the groups of the ``differing`` digests formed anew by whole text."""
    texts = docs.select("doc_id", ascii_lower(text_of()).alias("text")).withColumn(
        "digest", digest(F.col("text"))).join(differing, "digest", "left_semi")
    groups = texts.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    again = texts.join(groups, ["digest", "text"]).select("doc_id", "digest", "keep_id", "group_size")
    return rows.join(differing, "digest", "left_anti").select(again.columns).unionByName(again)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run made in the shared file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns."""
    report = copies_report(docs)
    dropped = report.where(~F.col("kept")).select(F.col("doc_id").alias("id"), "digest").distinct()
    same = (F.col("doc.doc_id") == F.col("id")) & (sha256(ascii_lower(text_of("doc.text"))) == F.col("digest"))
    left = docs.select(F.struct("*").alias("doc")).join(dropped, same, "left_anti").select("doc.*")
    repeated = report.where("kept AND group_size > 1 AND doc_id IS NOT NULL").groupBy("doc_id", "digest").count()
    if repeated.where("count > 1").isEmpty():
        return left
    with_id = left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    return with_id.unionByName(left.where("doc_id IS NULL"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copies_report(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
