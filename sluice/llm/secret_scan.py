"""Finding secrets in documents by pattern and by randomness.

Known kinds are found by pattern: assignments to secret-sounding names, access
keys and long hexadecimal strings. Other long tokens are tested for randomness.
Signs like - and / can belong to a token or join it to a prefix or a path, so a
token is tested in whole and in its long parts between such signs, and what is
found there is reported as one secret where it overlaps.
The encoding of a token is inferred from the characters it uses; letters of one
case only are taken for words. Under the encoding the token must
look like independent uniform symbols to three tests: chi-squared uniformity over
the alphabet, the number of runs above and below its middle, and the correlation
of neighbours. The smallest of the three p-values, corrected for three tests, is
the token's own.

Short strings of ordinary writing can pass such tests by chance more easily than
long ones, so the p-value needed depends on length. Random tokens spread evenly
over all p-values and ordinary ones crowd near zero. For each class of lengths the
counts over the whole corpus show how many tokens above a cut are more than an
even spread explains, and the lowest cut is taken at which these are few. A token
counts once however often it occurs, since its copies all have one p-value; the cut
then applies to every copy.

Null texts count as empty and have no secrets. Every row is scanned by itself, and
repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 6

TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
# Alphabets of common encodings, smallest first.
ENCODINGS = (
    DIGITS,
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    UPPER + "234567",
    DIGITS + LOWER,
    DIGITS + UPPER,
    UPPER + LOWER,
    UPPER + LOWER + DIGITS,
    UPPER + LOWER + DIGITS + "+/",
    UPPER + LOWER + DIGITS + "-_",
)
# Words of one case, alone or joined by signs.
PLAIN = re.compile(r"[a-z+/_-]*|[A-Z+/_-]*")
# What lies between the signs of one encoding, of the other, and of both.
PARTS = tuple(re.compile(f"[{signs}]{{20,}}") for signs in ("A-Za-z0-9_-", "A-Za-z0-9+/", "A-Za-z0-9"))
CELLS = 8
# Bins of the p-value, and the share of ordinary tokens accepted among those reported.
BINS = 50
FALSE_SHARE = 0.05


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret found by pattern, in that order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def parts_of(start: int, token: str) -> list[tuple[int, int]]:
    """(start, end) of a token that begins at ``start``, and of its long parts between signs."""
    inner = {(start + m.start(), start + m.end()) for part in PARTS for m in part.finditer(token)}
    return sorted(inner | {(start, start + len(token))})


def inferred_alphabet(token: str) -> str | None:
    """The smallest alphabet that has all characters of the token; None for words of one case."""
    if PLAIN.fullmatch(token):
        return None
    used = set(token)
    return next((alphabet for alphabet in ENCODINGS if used <= set(alphabet)), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(values: list[int], size: int) -> float:
    """P-value of the chi-squared test over ``CELLS`` even parts of the alphabet."""
    counts, expected = [0] * CELLS, [0.0] * CELLS
    for v in values:
        counts[v * CELLS // size] += 1
    for v in range(size):
        expected[v * CELLS // size] += len(values) / size
    chi = sum((c - e) ** 2 / e for c, e in zip(counts, expected, strict=True))
    # The cube root of chi-squared per degree of freedom is close to normal.
    spread = 2 / (9 * (CELLS - 1))
    return math.erfc((((chi / (CELLS - 1)) ** (1 / 3)) - 1 + spread) / math.sqrt(2 * spread)) / 2


def runs(values: list[int], size: int) -> float:
    """P-value of the number of runs above and below the middle of the alphabet."""
    high = [2 * v >= size for v in values]
    a, n = sum(high), len(high)
    b = n - a
    if not a or not b:
        return 0.0
    mean = 1 + 2 * a * b / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    return _two_sided((1 + sum(x != y for x, y in pairwise(high)) - mean) / math.sqrt(variance)) if variance > 0 else 0.0


def serial_correlation(values: list[int]) -> float:
    """P-value of the correlation between neighbours."""
    n = len(values)
    mean = sum(values) / n
    away = [v - mean for v in values]
    power = sum(x * x for x in away)
    return _two_sided(sum(x * y for x, y in pairwise(away)) / power * math.sqrt(n)) if power else 0.0


def randomness(token: str) -> float | None:
    """P-value of a token under its inferred encoding; None if it has none."""
    alphabet = inferred_alphabet(token)
    if not alphabet:
        return None
    values = [alphabet.index(c) for c in token]
    return min(1.0, 3 * min(uniformity(values, len(alphabet)), runs(values, len(alphabet)), serial_correlation(values)))


def length_class(length: int) -> int:
    """Lengths from 20 on in steps of a quarter power of two."""
    return int(4 * math.log2(length / 20))


def token_key(token: str) -> int:
    """A 64-bit hash that all copies of a token share."""
    return int.from_bytes(hashlib.blake2b(token.encode(), digest_size=8).digest(), "big", signed=True)


def as_text(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SPAN = "start int, kind int, end int"
# Ids travel as text: pandas would round large ones next to a null.
FOUND = (f"doc_id string, n_assign long, n_access long, n_hex long, base_sha256 string, base array<struct<{SPAN}>>, "
         "tokens array<array<struct<start int, kind int, end int, class int, bin int, key long>>>")


def scanned(docs: DataFrame) -> DataFrame:
    """Spans by pattern of every document, and its tokens, each with all tested parts."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                text = text or ""
                base = pattern_spans(text)
                tokens = []
                for m in TOKEN.finditer(text):
                    known = [(start, end) for start, _, end in base if start < m.end() and m.start() < end]
                    tested = []
                    for start, end in parts_of(m.start(), m[0]):
                        part = text[start:end]
                        if any(a < end and start < b for a, b in known) or (p := randomness(part)) is None:
                            continue
                        tested.append((start, 3, end, length_class(len(part)), min(int(p * BINS), BINS - 1),
                                       token_key(part)))
                    if tested:
                        tokens.append(tested)
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(as_text(base).encode()).hexdigest()
                rows.append((doc_id, *(kinds.count(k) for k in range(3)), digest, base, tokens))
            columns = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "base", "tokens"]
            out = pd.DataFrame(rows, columns=columns)
            named = lambda names, xs: [dict(zip(names, x, strict=True)) for x in xs]
            out["base"] = [named(("start", "kind", "end"), xs) for xs in out["base"]]
            out["tokens"] = [[named(("start", "kind", "end", "class", "bin", "key"), x) for x in xs]
                             for xs in out["tokens"]]
            yield out

    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(scan, FOUND)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def length_cuts(counts: dict[int, dict[int, int]], false_share: float = FALSE_SHARE) -> dict[int, int]:
    """For each class of lengths, the lowest p-value bin from which tokens are reported.

    ``counts`` has the different tokens of each class by bin. The upper half of the p-values
    tells how many random tokens fall into a bin.
    """
    cuts = {}
    for length, bins in counts.items():
        per_bin = sum(n for b, n in bins.items() if b >= BINS // 2) / (BINS - BINS // 2)
        cuts[length] = BINS // 2
        for cut in range(BINS // 2, 0, -1):
            above = sum(n for b, n in bins.items() if b >= cut)
            if above - per_bin * (BINS - cut) > max(false_share * above, math.sqrt(above)):
                break
            cuts[length] = cut
    return cuts


def united(spans: Column) -> Column:
    """Spans in order, with those that overlap made one."""

    def add(out: Column, span: Column) -> Column:
        last = F.get(out, F.size(out) - 1)
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"),
                          F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] > span["start"], F.concat(F.slice(out, 1, F.size(out) - 1), F.array(longer))) \
            .otherwise(F.concat(out, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<struct<{SPAN}>>"), add)


def secrets(docs: DataFrame) -> DataFrame:
    """Every document's secrets: counts and digest of those by pattern, and all spans."""
    found = scanned(docs).checkpoint()
    counts = defaultdict(dict)
    # At most BINS rows for each class of lengths.
    different = found.select(F.explode(F.flatten("tokens")).alias("t")).select("t.class", "t.bin", "t.key").distinct()
    for row in different.groupBy("class", "bin").count().collect():
        counts[row["class"]][row["bin"]] = row["count"]
    cuts = length_cuts(counts)
    cut = F.create_map(*(F.lit(x) for item in cuts.items() for x in item)) if cuts else None
    random = lambda parts: F.filter(parts, lambda t: t["bin"] >= F.element_at(cut, t["class"])) if cuts else parts
    plain = lambda parts: F.transform(random(parts), lambda t: F.struct(
        t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
    found_random = F.flatten(F.transform("tokens", lambda parts: united(plain(parts))))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("base", found_random)), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                        F.array_join(spans, ",").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secrets(read_table(spark, folder, "documents"))
