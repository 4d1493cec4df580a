"""Packing documents into fixed-length training sequences.

Documents are tokenized, ended with a separator id, and cut at every multiple of
the sequence length. Full pieces are sequences already. The rest is packed by
first-fit decreasing: longest piece first, each into the first open sequence with
room. A tournament tree over the free room of all sequences finds it in
logarithmic time.

Pieces are dealt to groups at random and each group is packed on its own, so work
spreads over the cluster and no group grows with the corpus. Only piece lengths
and checksums are shuffled; texts and ids never are.

Null and empty texts are packed as their separator alone. Rows that repeat an id
are packed as documents of their own. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import read_table
from sluice.llm.token_ids import encoder, read_tokenizer

SEQUENCE_TOKENS = 2048
SEPARATOR = 1
# Pieces that one group is expected to hold.
GROUP_PIECES = 8192
SEED = 29

# Ids travel as text: pandas would round large ones next to a null.
PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, every item put into the first bin with room.

    The leaves of the tree are bins and an inner node holds the most room below
    it, so the first bin with room is found by going left wherever the left half
    has enough.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        at = 1
        while at < leaves:
            at *= 2
            if room[at] < length:
                at += 1
        bins.append(at - leaves)
        offsets.append(capacity - room[at])
        room[at] -= length
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return bins, offsets


def pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS,
           separator: int = SEPARATOR) -> DataFrame:
    """Every document cut into pieces of at most ``tokens`` ids, with a checksum of the ids."""
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer).encode(batch["text"]), strict=True):
                ids += end
                rows += [(doc_id, at // 4, len(part := ids[at:at + 4 * tokens]) // 4, zlib.crc32(part), len(ids) // 4)
                         for at in range(0, len(ids), 4 * tokens)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES)


def packed(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS,
           separator: int = SEPARATOR) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset`` there."""
    cut = pieces(docs, tokenizer, tokens, separator).withColumn(
        "draw", F.xxhash64(F.lit(SEED), F.monotonically_increasing_id())).checkpoint()
    groups = max(1, round(cut.where(F.col("length") < tokens).count() / GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "draw"], ascending=False, kind="stable")
        full = int((group["length"] == tokens).sum())
        bins, offsets = first_fit(group["length"].iloc[full:].tolist(), tokens)
        number = np.concatenate([np.arange(full), np.array(bins, "int64") + full]).astype("int64")
        group["sequence_id"] = (group["part"].to_numpy("int64") << 32) + number
        group["offset"] = np.concatenate([np.zeros(full), offsets]).astype("int64")
        return group.drop(columns=["draw", "part"])

    return (cut.withColumn("part", F.pmod("draw", F.lit(groups))).groupBy("part")
            .applyInPandas(pack, PIECES + ", sequence_id long, offset long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packed(read_table(spark, folder, "documents"), read_tokenizer())
