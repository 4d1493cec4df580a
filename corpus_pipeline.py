"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left and is written to the
shared folder before the next one starts, so a lost executor costs one stage at
most. The stages drop documents of poor quality, exact copies and near copies,
repeat and select documents until every source has its share of the mix, and pack
the mix into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from sluice.llm.corpus import read_table
from sluice.llm.token_ids import read_tokenizer
from sluice.session import job_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.accepted(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.packed(docs, read_tokenizer())


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of folder ``sf_dir``."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
