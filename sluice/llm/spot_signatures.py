"""Fingerprints of documents from what follows their common words, and how alike they are.

Common words such as articles and auxiliaries stand all over running text, whereas
menus, adverts and lists have few. Each of them is an anchor. The anchor and the next
content words after it form one signature, so a fingerprint follows the sentences of a
text and hardly notices what surrounds them. The fingerprint is the set of all
signatures, each as eight hexadecimal digits of its hash, in ascending order.

The likeness of two fingerprints is their Jaccard similarity. Sets can only be as alike
as the shorter is to the longer, so sets are dealt to partitions by length: with a
likeness of at least ``least``, a set needs to be compared only with those of its own
and the next partitions. In a comparison the same bound is drawn tighter as signatures
turn out not to be shared, and it stops once ``least`` is out of reach.

Texts without a common word, and texts of nothing else, take every word as an anchor and
every word as content. Null texts, and texts without words, have the empty fingerprint,
which is wholly like itself and wholly unlike any other. Every row is treated by itself;
an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The commonest function words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their
there they this to was we were which who will with would you
aber als am auch auf aus bei das dem den der des die ein eine einem einen einer es für hat ich ihr im ist mit nach
nicht noch nur oder sich sie sind so über um und von war wie wird zu zum zur
au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que
qui sa se ses son sont sur un une vous
al como con del el ella ellos era es esta este fue ha las lo los más no para pero por se ser sin sobre su sus una y
""".split())
# Content words of one signature; with the anchor it spans five words.
CHAIN_WORDS = 4
DIGITS = 8
LIKENESS = 0.8
# Rows whose texts a task holds at a time.
BATCH_TEXTS = 256
WORD = re.compile(r"\w+")


def signatures(text: str | None, chain_words: int = CHAIN_WORDS) -> set[str]:
    """The anchors of a text, each with the content words that follow it.

    Anchors too near the end to have all their content words are left out, unless the text
    has no others.
    """
    words = WORD.findall((text or "").lower())
    found, content = [], []
    for word in words:
        if word in ANCHORS:
            found.append((word, len(content)))
        else:
            content.append(word)
    whole = [(anchor, at) for anchor, at in found if at + chain_words <= len(content)]
    chains = whole or [(anchor, at) for anchor, at in found if at < len(content)]
    if chains:
        return {" ".join((anchor, *content[at:at + chain_words])) for anchor, at in chains}
    return {" ".join(words[at:at + 1 + chain_words]) for at in range(len(words))}


def fingerprint(text: str | None, chain_words: int = CHAIN_WORDS) -> str:
    """The signatures' hashes in ascending order, without anything between them."""
    return "".join(sorted({xxhash.xxh32_hexdigest(s) for s in signatures(text, chain_words)}))


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """The Jaccard similarity of two fingerprints; 0 if it is below ``least``."""
    if a == b:
        return 1.0
    a, b = sorted((a, b), key=len)
    short, long = len(a) // DIGITS, len(b) // DIGITS
    # Signatures of the shorter set that the longer may lack before ``least`` is out of reach.
    allowed = short - least * (short + long) / (1 + least) + 1e-9
    if not short or allowed < 0:
        return 0.0
    other = [b[i:i + DIGITS] for i in range(0, len(b), DIGITS)]
    missing = at = 0
    for i in range(0, len(a), DIGITS):
        one = a[i:i + DIGITS]
        at = bisect_left(other, one, at)
        if at == long or other[at] != one:
            missing += 1
            if missing > allowed:
                return 0.0
    shared = short - missing
    return shared / (short + long - shared)


def compared(rows: DataFrame, text: str = "text", others: Sequence[str] = (), least: float = 0.0,
             chain_words: int = CHAIN_WORDS) -> DataFrame:
    """Fingerprints of the column ``text`` and of the ``others``, and how alike they are.

    The texts' columns give way to ``fingerprint`` and, for each other text ``x``,
    ``x_fingerprint`` and ``near_x``, the likeness to the first. Further columns pass through.
    """
    rest = [c for c in rows.columns if c not in (text, *others)]
    added = [("fingerprint", StringType()), *((f"{x}_fingerprint", StringType()) for x in others),
             *((f"near_{x}", DoubleType()) for x in others)]
    schema = StructType([*(rows.schema[c] for c in rest), *(StructField(name, kind) for name, kind in added)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(first, BATCH_TEXTS)
                prints = [[fingerprint(t, chain_words) for t in part[c].to_pylist()] for c in (text, *others)]
                near = [[likeness(a, b, least) for a, b in zip(prints[0], other, strict=True)] for other in prints[1:]]
                new = [pa.array(values, pa.string()) for values in prints] + [pa.array(v, pa.float64()) for v in near]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in rest), *new], names=schema.names)

    return rows.mapInArrow(compare, schema)


def _signatures_of(prints: DataFrame) -> DataFrame:
    """``prints`` with one row per signature and the length of the set."""
    parts = F.regexp_extract_all("fingerprint", F.lit(f".{{{DIGITS}}}"), F.lit(0))
    return prints.select("*", F.size(parts).alias("size"), F.explode(parts).alias("signature"))


def matches(queries: DataFrame, prints: DataFrame, least: float = LIKENESS) -> DataFrame:
    """``query_id``, ``id`` and ``likeness`` of all ``prints`` that are like a query.

    Both tables have ``id`` and ``fingerprint``. The index holds every signature by the
    length partition of its set. A set that is like a query lacks few of its signatures, so
    only the rarest ones of a query are looked up, one more than may be lacking, in the
    query's own partition and its neighbours. Empty fingerprints match nothing, and rows
    without an id are left out.
    """
    partition = F.floor(F.log(F.col("size").cast("double")) / -math.log(least) + 1e-9)
    index = _signatures_of(prints.select("id", "fingerprint").where("id IS NOT NULL")).withColumn("partition", partition)
    common = index.groupBy("signature").agg(F.count(F.lit(1)).alias("sets"))
    rarest = Window.partitionBy("query_id", "query").orderBy(F.coalesce("sets", F.lit(0)), "signature")
    asked = queries.select(F.col("id").alias("query_id"), "fingerprint").where("query_id IS NOT NULL").distinct()
    asked = (_signatures_of(asked).withColumnRenamed("fingerprint", "query").join(common, "signature", "left")
             .withColumn("rank", F.row_number().over(rarest))
             .where(F.col("rank") <= F.col("size") - F.ceil(least * F.col("size") - 1e-9) + 1)
             .select("query_id", "query", "signature", F.explode(F.array(*(partition + d for d in (-1, 0, 1)))).alias("partition")))

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y, least) for x, y in zip(a, b, strict=True)], dtype=float)

    found = asked.join(index, ["signature", "partition"]).select("query_id", "query", "id", "fingerprint").distinct()
    return found.select("query_id", "id", alike("query", "fingerprint").alias("likeness")).where("likeness > 0")
