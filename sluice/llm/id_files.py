"""Token-id files with constant-time access by document key.

A corpus is stored as shards in ascending order of document id. A shard has two
files. ``<shard>.ids`` is the raw ids of its documents one behind the other, two
bytes each where the vocabulary allows it and four otherwise. ``<shard>.idx`` is
a minimal perfect hash index: it gives each of the shard's keys its own slot among
exactly as many slots as keys, and the slot holds a 32-bit fingerprint of the key,
the offset and the number of ids. Looking a key up takes two hashes and one read.
A key that the shard lacks meets another key's fingerprint and is refused. The folder
``directory`` is a small table of the range of document ids that each shard holds, so a
document is found by its key alone.

Layout of ``.idx``, little-endian: id width, keys, hash seeds (three 32-bit
numbers), one signed 32-bit seed per key, then the slots: fingerprints (32 bits),
offsets and counts in ids (64 bits).

The seeds are found by hash and displace: keys fall into as many buckets as there
are keys; a bucket of several gets the first seed that sends its keys to free
slots, a bucket of one names a free slot itself, as a negative seed.

A key is an id and its number among rows that repeat it in the shard, so repeated
ids keep all their documents; a null id is a key as well. Null and empty texts are
stored as their end id alone. Files are written under a temporary name and then
moved, so a task that runs again leaves whole files. An empty table has no shards.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyarrow import dataset, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.corpus import read_table
from sluice.llm.token_ids import encoder, read_tokenizer
from sluice.session import job_folder

END_OF_TEXT = 0
# Characters of text that one shard is meant to hold.
SHARD_CHARACTERS = 16_000_000
SLOT = np.dtype([("mark", "<u4"), ("offset", "<i8"), ("count", "<i8")])


def key_bytes(doc_id: int | str | None, repeat: int) -> bytes:
    return f"{'' if doc_id is None else doc_id}#{repeat}".encode()


def _slot(key: bytes, seed: int, slots: int) -> int:
    return xxhash.xxh64_intdigest(key, seed) % slots


def perfect_hash(keys: list[bytes]) -> np.ndarray:
    """One seed per bucket, such that every key gets a slot of its own."""
    n = len(keys)
    buckets = defaultdict(list)
    for key in keys:
        buckets[_slot(key, 0, n)].append(key)
    seeds, taken = np.zeros(n, "<i4"), bytearray(n)
    free = n
    for at, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
        if len(members) > 1:
            seed = 1
            while len(slots := {_slot(k, seed, n) for k in members}) < len(members) or any(taken[s] for s in slots):
                seed += 1
            seeds[at] = seed
            for s in slots:
                taken[s] = 1
        else:
            free = taken.rfind(0, 0, free)
            taken[free] = 1
            seeds[at] = -free - 1
    return seeds


def slot_of(key: bytes, seeds: np.ndarray) -> int:
    """The slot of ``key``; any slot if it is not one of the keys."""
    seed = int(seeds[_slot(key, 0, len(seeds))])
    return -seed - 1 if seed < 0 else _slot(key, seed, len(seeds))


def write_file(path: str, data: list[bytes]) -> None:
    """Write ``path`` whole or not at all."""
    system, name = fs.FileSystem.from_uri(path)
    part = f"{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for block in data:
            out.write(block)
    system.move(part, name)


def write_shard(path: str, keys: list[bytes], ids: list[bytes], width: int) -> None:
    """Store the documents ``ids`` (four bytes an id) under ``keys`` as one shard."""
    counts = np.array([len(x) // 4 for x in ids], "<i8")
    seeds = perfect_hash(keys)
    slots = np.zeros(len(keys), SLOT)
    at = np.array([slot_of(k, seeds) for k in keys])
    slots["mark"][at] = [xxhash.xxh32_intdigest(k) for k in keys]
    slots["offset"][at] = np.cumsum(counts) - counts
    slots["count"][at] = counts
    write_file(f"{path}.ids", [np.frombuffer(x, "<u4").astype(f"<u{width}").tobytes() for x in ids])
    write_file(f"{path}.idx", [np.array([width, len(keys), 0], "<u4").tobytes(), seeds.tobytes(), slots.tobytes()])


class Shard:
    """Reads documents of one shard by key."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_stream(f"{name}.idx") as f:
            index = f.read()
        width, keys, _ = np.frombuffer(index, "<u4", 3)
        self.width = int(width)
        self.seeds = np.frombuffer(index, "<i4", keys, 12)
        self.slots = np.frombuffer(index, SLOT, keys, 12 + 4 * int(keys))
        self.ids = system.open_input_file(f"{name}.ids")

    def find(self, doc_id: int | None, repeat: int = 0) -> tuple[int, np.ndarray] | None:
        """Offset and ids of a document, or None if the shard has no such key."""
        key = key_bytes(doc_id, repeat)
        mark, offset, count = self.slots[slot_of(key, self.seeds)].tolist()
        if mark != xxhash.xxh32_intdigest(key):
            return None
        data = self.ids.read_at(count * self.width, offset * self.width)
        return offset, np.frombuffer(data, f"<u{self.width}").astype("<u4")


@lru_cache(maxsize=2)
def open_shard(path: str) -> Shard:
    return Shard(path)


def write_directory(keys: DataFrame, folder: str) -> None:
    """Store which ids each shard holds: the first, the last, and whether some documents have none."""
    doc_id = F.col("doc_id")
    keys.groupBy("shard").agg(
        F.min(doc_id).alias("first"), F.max(doc_id).alias("last"), F.bool_or(doc_id.isNull()).alias("without_id"),
    ).write.mode("overwrite").parquet(f"{folder}/directory")


def find(folder: str, doc_id: int | None, repeat: int = 0) -> np.ndarray | None:
    """The token ids of a stored document, or None if the folder has no such key."""
    system, name = fs.FileSystem.from_uri(f"{folder}/directory")
    first, last, without_id = map(dataset.field, ("first", "last", "without_id"))
    holds = without_id if doc_id is None else (first <= doc_id) & (last >= doc_id)
    shards = dataset.dataset(name, filesystem=system, format="parquet").to_table(["shard"], filter=holds)
    for shard in shards["shard"].to_pylist():
        if found := open_shard(f"{folder}/{shard:06d}").find(doc_id, repeat):
            return found[1]
    return None


def write_ids(docs: DataFrame, folder: str, tokenizer: str, shards: int, end: int = END_OF_TEXT) -> DataFrame:
    """Write ``docs`` to ``folder`` in ascending order of id; returns the stored keys.

    One row per document: ``shard``, ``doc_id``, ``repeat``.
    """
    last = np.array([end], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, found, seen, shard = [], [], Counter(), None
        for batch in batches:
            for doc_id, part, data in zip(batch["doc_id"], batch["shard"], encoder(tokenizer).encode(batch["text"]),
                                          strict=True):
                shard = int(part)
                found.append((shard, doc_id, seen[doc_id]))
                seen[doc_id] += 1
                ids.append(data + last)
        if found:
            width = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
            write_shard(f"{folder}/{shard:06d}", [key_bytes(d, r) for _, d, r in found], ids, width)
            yield pd.DataFrame(found, columns=["shard", "doc_id", "repeat"])

    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    # Ids travel as text: pandas would round large ones next to a null.
    keys = (ordered.select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().alias("shard"))
            .mapInPandas(write, "shard int, doc_id string, repeat int"))
    keys = keys.withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint()
    write_directory(keys, folder)
    return keys


def read_ids(keys: DataFrame, folder: str) -> DataFrame:
    """Look every key up in its shard: where its ids lie, how many, and their checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shard, doc_id, repeat in batch.itertuples(index=False):
                offset, ids = open_shard(f"{folder}/{int(shard):06d}").find(doc_id, int(repeat))
                rows.append((shard, doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
            yield pd.DataFrame(rows, columns=["shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    found = keys.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        read, "shard int, doc_id string, offset long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids and read them back, with each document's place in the whole.

    ``start`` adds the ids of all earlier shards to the offset in the shard; that
    sum runs over one row per shard.
    """
    docs = read_table(spark, folder, "documents")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    store = job_folder(spark, "token-ids")
    make_folder(spark, store)
    keys = write_ids(docs, store, read_tokenizer(), max(1, round(characters / SHARD_CHARACTERS)))
    found = read_ids(keys, store).checkpoint()
    every = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = found.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(every), F.lit(0)).alias("before"))
    return found.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder in the shared file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
