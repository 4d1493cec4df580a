"""Document quality rules, applied as a short-circuit cascade.

Every rule is a yes-or-no test on a document's measures. A document is rejected
by the first rule that holds, and later rules are then not evaluated. The order
is chosen from a bounded sample: each rule is timed on it and its rejections are
counted, and rules run by rejections per second. The order changes the cost of a
run, never its verdicts.

Null texts count as empty, and an empty text has no words and is rejected. An
empty table gives an empty result. Other columns pass through untouched,
whatever their names.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import bound, read_table, text_of

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
# Scripts that put no spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
# Documents that the cost and selectivity of the rules are estimated on.
SAMPLE_DOCUMENTS = 256


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the text.

    Runs are compared by a 64-bit hash. Texts whose runs all differ, which most
    do, stop at the distinct count and are never sorted.
    """

    def covered(keys: Column) -> Column:
        pairs = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = lambda x, at: F.coalesce(F.get(p, at)["k"] == x["k"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(p, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

        def total(s: Column) -> Column:
            spans = F.transform(
                s, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - x, F.lit(window))))
            return F.aggregate(spans, F.lit(0), lambda a, b: a + b)

        return bound(bound(pairs, starts), total)

    def count(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(w, i, window)))
        return F.when(F.size(w) < window, 0).otherwise(bound(
            runs, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k))))

    return bound(words, count).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """The measures that rules read, as expressions over a text and its words."""
    return {
        "text": text,
        "words": words,
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": count_of(text, SYMBOLS),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(words),
    }


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps the measures to a boolean column."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


def _unspaced(text: Column) -> Column:
    """True where most letters are of scripts without spaces between words."""
    without = lambda characters: F.length(F.regexp_replace(text, characters, ""))
    return without(rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]") > without(f"[{UNSPACED}]")


def _odd_length(m: dict[str, Column]) -> Column:
    # Without spaces between words, what stands between spaces is a sentence or a paragraph.
    mean = m["word_chars"] / F.greatest(m["n_words"], F.lit(1))
    return (mean < 2) | ((mean > 20) & ~_unspaced(m["text"]))


def _shouted(m: dict[str, Column]) -> Column:
    upper = F.filter(m["words"], lambda w: (w == F.upper(w)) & (w != F.lower(w)))
    return F.size(upper) * 2 > m["n_words"]


def _stuttered(m: dict[str, Column]) -> Column:
    again = lambda words: F.size(F.filter(words, lambda w, i: F.get(words, i - 1) == w))
    return bound(m["words"], again) * 3 > m["n_words"]


BASE_RULES = (
    Rule("few words", lambda m: m["n_words"] < MIN_WORDS),
    Rule("repeated passages", lambda m: m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT),
)
STYLE_RULES = (
    Rule("symbols", lambda m: m["n_symbols"] * 5 > m["n_words"]),
    Rule("word length", _odd_length),
    Rule("exclamations", lambda m: count_of(m["text"], "!") * 5 > m["n_words"]),
    Rule("upper case", _shouted),
    Rule("stuttered words", _stuttered),
    Rule("repeated lines",
         lambda m: (m["n_dup_lines"] > 2)
         & (m["n_dup_lines"] * 100 > F.size(F.split(m["text"], "\n")) * MAX_REPEATED_PERCENT)),
)


def by_rejections_per_cost(docs: DataFrame, rules: Sequence[Rule],
                           sample_documents: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """``rules`` ordered by the documents each rejects per second on a small sample."""
    rows = docs.select(text_of().alias("text")).take(sample_documents)
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame([(r["text"],) for r in rows], "text string")
    sample = sample.coalesce(1).withColumn("words", words_of(F.col("text"))).cache()
    own = measures(F.col("text"), F.col("words"))

    def run(test: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(test)).first()[0]
        return time.perf_counter() - began, hits

    run(F.lit(False))
    idle = min(run(F.lit(False))[0] for _ in range(2))
    value = {}
    for rule in rules:
        tries = [run(rule.rejects(own)) for _ in range(2)]
        value[rule.name] = tries[0][1] / max(min(t for t, _ in tries) - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -value[rule.name])


def cascade(rules: Sequence[Rule], of: dict[str, Column]) -> Column:
    """True where a rule rejects; each rule is evaluated only where none before it did."""
    return reduce(lambda rest, rule: F.when(F.coalesce(rule.rejects(of), F.lit(False)), True).otherwise(rest),
                  reversed(rules), F.lit(False))


def accepted(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    ordered = by_rejections_per_cost(docs, rules)
    parts = docs.select(F.struct("*").alias("doc"), text_of().alias("text"))
    parts = parts.withColumn("words", words_of(F.col("text")))
    rejected = cascade(ordered, measures(F.col("text"), F.col("words")))
    return parts.where(~rejected).select("doc.*")


def judged(docs: DataFrame) -> DataFrame:
    """Every document's measures, whether it fails the base rules, and the verdict."""
    ordered = by_rejections_per_cost(docs, STYLE_RULES)
    parts = docs.select("doc_id", text_of().alias("text")).withColumn("words", words_of(F.col("text")))
    of = measures(F.col("text"), F.col("words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    parts = parts.select("doc_id", "text", "words", *(of[n].alias(n) for n in names))
    known = {n: F.col(n) for n in parts.columns}
    parts = parts.withColumn("base_failed", cascade(BASE_RULES, known))
    return parts.select(
        "doc_id", *names, "base_failed",
        F.when(F.col("base_failed"), False).otherwise(~cascade(ordered, known)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judged(read_table(spark, folder, "documents"))
