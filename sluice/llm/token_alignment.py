"""How two tokenizers cut the same texts, and which of their ids go together.

A token of one tokenizer is linked to every token of the other that shares bytes with
it. How often a pair of ids is linked in the whole corpus tells how well the two fit.

Those counts come from inverted bitmaps. Documents are gathered in blocks and numbered
there. For every id pair a block has a compressed bitmap of the documents that link it,
split into planes: a document is in plane k if bit k of its number of links is set. The
OR of the planes counts the documents of a pair, and each plane adds its documents times
2**k to the links. Blocks share no documents, so the corpus is the sum of its blocks. The
same bitmaps carry the counts back: every document in them gets its pair's count as often
as it has the link.

A pair has one row per block, however common it is, and a block has a bounded number of
characters and documents, so no pair and no document gathers the corpus in one task.

Texts are encoded with a space before them and without special tokens. Null and empty
texts have no tokens, nor have texts that either tokenizer alters. Rows that repeat an
id, and rows without one, are documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import read_table
from sluice.llm.token_ids import bytes_of_ids, encoder, read_tokenizer

BLOCK_CHARACTERS = 16_000_000
BLOCK_DOCUMENTS = 1 << 16
# Texts that are encoded at a time.
BATCH_TEXTS = 256
# Bytes of lined up pieces that one worker remembers, and what each takes besides its links and groups.
MAX_KNOWN_BYTES = 160_000_000
PIECE_BYTES = 300


def bytes_of_pieces(model) -> list[bytes]:
    """The bytes of every id of a sentence-piece model."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


class Alignment(NamedTuple):
    """Tokens of one text and how they are linked.

    ``tokens`` is ``n_a << 32 | n_b``, and so sums of it hold both sums. ``links`` has
    ``a << 32 | b`` for each link, as bytes. ``groups`` has a semicolon after each group.
    """

    tokens: int
    links: bytes
    groups: str


class Aligner:
    """Encodes texts with both tokenizers and lines their tokens up.

    Both tokenizers cut before single spaces and line breaks between words. What stands
    between two such cuts recurs, so it is lined up once and remembered. Texts with other
    white space are lined up whole, with the same result.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = encoder(tokenizer_json, True)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes = bytes_of_ids(tokenizer_json), bytes_of_pieces(self.b)
        self.lengths = [np.array(list(map(len, side)), "<i8") for side in self.bytes]
        # Every id followed by the sign that comes after it: within a side, after side A, after a group.
        self.written = [np.array([f"{i}{sign}" for i in range(len(side)) for sign in (",", last)], object)
                        for side, last in zip(self.bytes, "|;", strict=True)]
        self.by_piece = self.a.by_piece and not any(b" " in p.lstrip(b" ") or b"\n" in p[1:] for p in self.bytes[1])
        self.ranked = self.a.ranked
        self.known: dict[str, Alignment | None] = {}
        self.known_bytes = 0

    def align(self, texts: list[str | None]) -> list[Alignment | None]:
        """Line up each text, with a space before it; None for texts without tokens."""
        # The letter before the text is a piece of its own, which is dropped.
        cut = [self.a.pieces("x " + t) if t and self.by_piece else None for t in texts]
        self.learn(set().union(*(parts[1:] for parts in cut if parts)))
        out = []
        for text, parts in zip(texts, cut, strict=True):
            found = [self.known[p] for p in parts[1:]] if parts else [None]
            if None in found:
                found = self.lined_up([" " + text]) if text else [None]
            if found[0] is None:
                out.append(None)
            else:
                tokens, links, groups = zip(*found, strict=True)
                out.append(Alignment(sum(tokens), b"".join(links), "".join(groups)))
        return out

    def learn(self, pieces: set[str]) -> None:
        """Line up the pieces not yet known, all in one text; None for those that a tokenizer alters."""
        if self.known_bytes > MAX_KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = list(pieces.difference(self.known))
        parts = [" x", *(p if p[0] == "\n" else " " + p for p in new)]
        found = self.lined_up(parts, self.ranked)
        if found[0] is None:
            found = [None, *(self.lined_up(parts[:1] + [p], self.ranked)[1] for p in parts[1:])]
        self.known.update(zip(new, found[1:], strict=True))
        self.known_bytes += sum(PIECE_BYTES + len(x.links) + len(x.groups) for x in found[1:] if x)

    def lined_up(self, parts: list[str], ranked=None) -> list[Alignment] | list[None]:
        """Line up the text that ``parts`` make together, the first beginning with a space.

        Both tokenizers must cut between the parts. None for all of them if either
        tokenizer alters the text.
        """
        text = "".join(parts)
        a = np.array(ranked.encode_ordinary(text), "<i8") if ranked else \
            np.frombuffer(self.a.whole(text), "<u4").astype("<i8")
        b = np.array(self.b.encode(text[1:]), "<i8")
        raw = text.encode()
        if any(b"".join(map(side.__getitem__, ids.tolist())) != raw for side, ids in zip(self.bytes, (a, b), strict=True)):
            return [None] * len(parts)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        # Each end of a token closes one stretch of bytes that lies in one token of each side.
        last_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        ends = np.sort(np.concatenate([ends_a, ends_b[~last_b]]))
        links = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        # Number the groups and write each group's A ids before its B ids.
        last_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        order = np.argsort(np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1]),
                           kind="stable")
        written = np.concatenate([self.written[0][2 * a + last_a], self.written[1][2 * b + last_b]])[order].tolist()
        cuts = np.cumsum([0, *(len(p.encode()) for p in parts)])
        to_a, to_b, to_link = (np.searchsorted(e, cuts, "right").tolist() for e in (ends_a, ends_b, ends))
        raw_links = links.tobytes()
        return [Alignment((to_a[i + 1] - to_a[i] << 32) + to_b[i + 1] - to_b[i],
                          raw_links[8 * to_link[i]:8 * to_link[i + 1]],
                          "".join(written[to_a[i] + to_b[i]:to_a[i + 1] + to_b[i + 1]])) for i in range(len(parts))]


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """This worker's aligner, kept from task to task."""
    return Aligner(tokenizer_json, piece_model)


def packed_set(members: np.ndarray) -> bytes:
    """A set of ascending 16-bit numbers as a list or as a bitmap, whichever is shorter."""
    if len(members) and 2 * len(members) > members[-1] // 8 + 1:
        bits = np.zeros(int(members[-1]) + 1, np.uint8)
        bits[members] = 1
        return b"b" + np.packbits(bits, bitorder="little").tobytes()
    return b"l" + members.astype("<u2").tobytes()


def members_of(packed: bytes) -> np.ndarray:
    """The numbers of a set from :func:`packed_set`."""
    if packed[:1] == b"l":
        return np.frombuffer(packed, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1), bitorder="little"))


ROWS = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("slot", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("planes", pa.list_(pa.binary())), ("documents", pa.int64()),
    ("links", pa.int64())])
ROWS_DDL = ("block long, doc_id long, slot int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "a int, b int, planes array<binary>, documents long, links long")


def rows_of(**columns) -> pa.RecordBatch:
    """A batch of :data:`ROWS` with nulls in the columns not given."""
    count = len(next(iter(columns.values())))
    filled = {name: v if isinstance(v, pa.Array) else pa.array(v, ROWS.field(name).type) for name, v in columns.items()}
    return pa.RecordBatch.from_arrays([filled.get(f.name, pa.nulls(count, f.type)) for f in ROWS], schema=ROWS)


def postings(block: int, pairs: list[np.ndarray], slots: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
    """One row per id pair of a block, with its bitmap planes.

    The three lists have, document by document, the pairs it links, its slot and how
    often it links them.
    """
    pair = np.concatenate(pairs)
    order = np.argsort(pair, kind="stable")
    pair, slot, often = pair[order], np.concatenate(slots)[order], np.concatenate(times)[order]
    keys, starts = np.unique(pair, return_index=True)
    ends = np.append(starts[1:], len(pair))
    planes = [[] for _ in keys]
    for k in range(int(often.max(initial=0)).bit_length()):
        held = np.flatnonzero(often >> k & 1)
        cuts = np.searchsorted(held, np.append(starts, len(pair)))
        in_plane = slot[held]
        for plane, lo, hi in zip(planes, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            plane.append(packed_set(in_plane[lo:hi]))
    return rows_of(block=np.full(len(keys), block), a=(keys >> 32).astype("<i4"), b=(keys & 0xFFFFFFFF).astype("<i4"),
                   planes=planes, documents=ends - starts, links=np.add.reduceat(often, starts) if len(keys) else [])


def indexed(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """A row for every document, and one for every id pair of each block (``a`` and ``b`` are set)."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = aligner(tokenizer_json, piece_model)
        number = documents = characters = 0
        pairs, slots, times = [], [], []
        for batch in batches:
            for first in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(first, BATCH_TEXTS)
                texts = part["text"].to_pylist()
                block = part["part"][0].as_py() << 32 | number
                found = []
                for slot, one in enumerate(lines.align(texts), documents):
                    if one is None:
                        found.append((0, 0, 0, 0, ""))
                        continue
                    pair, often = np.unique(np.frombuffer(one.links, "<i8"), return_counts=True)
                    pairs.append(pair)
                    slots.append(np.full(len(pair), slot))
                    times.append(often)
                    found.append((one.tokens >> 32, one.tokens & 0xFFFFFFFF, one.groups.count("|"), len(one.links) // 8,
                                  hashlib.sha256(one.groups[:-1].encode()).hexdigest()))
                n_a, n_b, n_groups, n_links, digests = zip(*found, strict=True)
                yield rows_of(block=[block] * len(part), doc_id=part["doc_id"],
                              slot=range(documents, documents + len(part)), n_a=n_a, n_b=n_b, n_groups=n_groups,
                              n_links=n_links, groups_sha256=digests)
                documents += len(part)
                characters += sum(map(len, filter(None, texts)))
                if characters > BLOCK_CHARACTERS or documents + BATCH_TEXTS > BLOCK_DOCUMENTS:
                    if pairs:
                        yield postings(block, pairs, slots, times)
                    number, documents, characters, pairs, slots, times = number + 1, 0, 0, [], [], []
        if pairs:
            yield postings(block, pairs, slots, times)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.spark_partition_id().cast("long").alias("part")).mapInArrow(index, ROWS_DDL)


def pair_counts(index: DataFrame) -> DataFrame:
    """``a``, ``b``, ``links``, ``documents``, and ``best``: no other A id is linked to this B id more often."""
    counts = index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum("links").alias("links"), F.sum("documents").alias("documents"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "links", "documents", (F.col("links") == F.col("most")).alias("best"))


def returned(group: pd.DataFrame) -> pd.DataFrame:
    """Give every document of a block the counts of the pairs it links."""
    count_sum, n_best = np.zeros((2, BLOCK_DOCUMENTS), "int64")
    for planes, links, best in zip(group["planes"], group["links"].tolist(), group["best"].tolist(), strict=True):
        for k, plane in enumerate(planes):
            slots = members_of(plane)
            count_sum[slots] += links << k
            if best:
                n_best[slots] += 1 << k
    slots = np.flatnonzero(count_sum)
    return pd.DataFrame({"block": group["block"].iloc[0], "slot": slots.astype("int32"),
                         "n_best": n_best[slots], "count_sum": count_sum[slots]})


def aligned(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Every document's tokens, groups and links, and how common its links are in all ``docs``."""
    index = indexed(docs, tokenizer_json, piece_model).checkpoint()
    scores = pair_counts(index).select("a", "b", "links", "best")
    scored = index.where("a IS NOT NULL").select("block", "a", "b", "planes").join(scores, ["a", "b"])
    sums = scored.select("block", "planes", "links", "best").groupBy("block").applyInPandas(
        returned, "block long, slot int, n_best long, count_sum long")
    return index.where("a IS NULL").join(sums, ["block", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def read_pieces(path: str | None = None) -> bytes:
    """The content of a sentence-piece model file, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """The two tokenizers lined up on every document."""
    return aligned(read_table(spark, folder, "documents"), read_tokenizer(), read_pieces())
