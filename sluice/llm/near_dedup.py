"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has one bit for each of the 64 bits of its shingles' hashes, set
where more than half of the hashes have it. Two documents are linked when their
fingerprints differ in at most ``MAX_BITS`` bits, and linked documents form
groups. Equal fingerprints are reduced to one before any search.

Search is an inverted index over fingerprint bytes by position. Two fingerprints
within two bits differ in at most two of their eight bytes, so they share at
least six. A posting list for a single byte would hold a 256th of the corpus;
lists are therefore kept for bytes at four positions, chosen so that any six
shared bytes cover one of the choices. For each pair that meets in a list the
shared bytes are tallied, pairs with fewer than six are dropped, and the rest are
verified bit by bit.

Where many near copies crowd one list, its members are not paired. They are
linked through the fingerprints one bit away instead: two fingerprints are within
two bits exactly when both lie within one bit of a third, and at most 65 can lie
that close to the same one. That keeps every link at a cost linear in the
members.

Null and empty texts have no shingles and share the fingerprint zero. Documents
without an id are fingerprinted but never dropped. Rows that repeat an id stay or
go together. Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.corpus import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Members of a posting list up to which they are compared pair by pair.
PAIRED_MEMBERS = 64

# Bits of each byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
POSITIONS = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    values = hashes.view(np.uint8).reshape(-1, 8) + POSITIONS
    votes = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every document."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def byte_at(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(0xFF)


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``max_bits`` differing bytes leave one set whole.

    The positions are cut into ``max_bits + 2`` blocks; a set is all but
    ``max_bits`` of them.
    """
    blocks = np.array_split(np.arange(8), max_bits + 2)
    return [tuple(int(p) for i in chosen for p in blocks[i]) for chosen in combinations(range(len(blocks)), 2)]


def postings(prints: DataFrame, max_bits: int) -> DataFrame:
    """The inverted index: each fingerprint under the bytes it has at each position set."""
    value = F.col("fingerprint")
    keys = []
    for number, positions in enumerate(position_sets(max_bits)):
        mask = sum(0xFF << (8 * p) for p in positions)
        mask -= 1 << 64 if mask >> 63 else 0
        keys.append(F.struct(F.lit(number).alias("set"), value.bitwiseAND(F.lit(mask)).alias("bytes")))
    return prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "first_id")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints, named by the first document of each.

    ``prints`` has one row per fingerprint with its smallest document id,
    ``first_id``. Every pair within ``max_bits`` is linked, directly or over
    others.
    """
    index = postings(prints, max_bits)
    lists = index.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = index.join(lists, "key").checkpoint()

    left = shared.where(F.col("members") <= PAIRED_MEMBERS).select(
        "key", F.col("fingerprint").alias("x"), F.col("first_id").alias("a"))
    right = left.select("key", F.col("x").alias("y"), F.col("a").alias("b"))
    tally = sum((byte_at(F.col("x"), p) == byte_at(F.col("y"), p)).cast("int") for p in range(8))
    pairs = (left.join(right, "key").where(F.col("x") < F.col("y")).where(tally >= 8 - max_bits)
             .where(F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits).select("a", "b"))

    crowded = shared.where(F.col("members") > PAIRED_MEMBERS).select("fingerprint", "first_id").distinct()
    return pairs.unionByName(bridged(crowded, max_bits))


def bridged(prints: DataFrame, max_bits: int) -> DataFrame:
    """The links among ``prints`` through values half of ``max_bits`` away, without pairing them."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: links are found through a value half way")
    single = [1 << b if b < 63 else -(1 << 63) for b in range(64)]
    flips = [reduce(xor, bits, 0) for n in range(max_bits // 2 + 1) for bits in combinations(single, n)]
    near = prints.select("first_id", F.explode(F.transform(
        F.array(*map(F.lit, flips)), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("middle"))
    groups = near.groupBy("middle").agg(F.collect_list("first_id").alias("ids")).where(F.size("ids") > 1)
    return groups.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).where("a != b").distinct()


def grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id of the group) of every document."""
    marked = fingerprints(docs, shingle_words).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    joined = components(links(prints.where("first_id IS NOT NULL"), max_bits))
    groups = prints.join(joined, prints.first_id == joined.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with its own columns."""
    dropped = grouped(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return grouped(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
