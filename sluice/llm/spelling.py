"""Grouping spelling variants of words with permuterm rotations.

Two words are near when one inserted, deleted or replaced character turns one into
the other. Every word gets an end mark, and its rotations put each character last in
turn. A rotation without that last character is a prefix that says all about the word
but the character itself. Words that share such a prefix differ in one replaced
character. A word whose whole rotation equals the prefix lacks the character. So all
near words lie side by side once the prefixes are sorted, and no pair has to be tested.

A group under one prefix has at most one word for each character of the alphabet, and
one more. Each member learns how many near words the group gives it and which is the
commonest, so the work grows with the members and not with their pairs. A character
within a run of equal ones could be missing at several places; only the first place
counts.

Words are compared as they are, by code points. Null words are ignored, and an empty
table gives no rows. Words may not contain the character U+0000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.corpus import ascii_lower, text_of

LEAST_LENGTH = 5
LEAST_COUNT = 3
# How many times commoner a near word must be to count as the right form.
COMMONER = 2
END = "\x00"
LETTERS = "A-Za-zÀ-ÿ"


def words_of(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, A-Z lower-cased."""
    runs = F.regexp_extract_all(text_of(), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def counted(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, of the words that are long and common enough."""
    return (words.where(F.length("word") >= least_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def rotations(words: DataFrame) -> DataFrame:
    """``prefix`` and ``member`` for every rotation of the words, with and without its last character.

    ``whole`` marks rotations that kept it; ``first`` those that lost the first of a run.
    """
    word, at = F.col("word"), F.col("at")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before = word.substr(F.lit(1), at)
    whole = F.struct(F.concat(word.substr(at + 1, F.length(word)), F.lit(END), before).alias("prefix"),
                     F.lit(True).alias("whole"), F.lit(False).alias("first"))
    shorter = F.struct(F.concat(word.substr(at + 2, F.length(word)), F.lit(END), before).alias("prefix"),
                       F.lit(False).alias("whole"),
                       ((at == 0) | (word.substr(at, F.lit(1)) != word.substr(at + 1, F.lit(1)))).alias("first"))
    both = F.when(at < F.length(word), F.array(whole, shorter)).otherwise(F.array(whole))
    return turned.select("word", "n", F.explode(both).alias("r")).select(
        "r.prefix", F.struct((-F.col("n")).alias("rank"), "word", "r.whole", "r.first").alias("member"))


def _near(member: Column, count: Column, best: Column) -> Column:
    """What one group tells a member: the near words it has there and the commonest of them."""
    return F.struct(member["word"].alias("word"), count.cast("long").alias("n_near"),
                    F.when(best.isNotNull(), F.struct(best["rank"].alias("rank"), best["word"].alias("word"))).alias("best"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` from every group of rotations that gives the word a near one."""
    groups = rotations(words).groupBy("prefix").agg(F.array_sort(F.collect_list("member")).alias("members")) \
        .where(F.size("members") > 1).select(
            F.filter("members", lambda m: ~m["whole"]).alias("replaced"),
            F.filter("members", lambda m: m["first"]).alias("longer"),
            F.get(F.filter("members", lambda m: m["whole"]), F.lit(0)).alias("shorter"))
    replaced, longer, shorter = F.col("replaced"), F.col("longer"), F.col("shorter")
    most, second = F.get(replaced, F.lit(0)), F.get(replaced, F.lit(1))
    by_replacing = F.when(F.size(replaced) > 1, F.transform(replaced, lambda m: _near(
        m, F.size(replaced) - 1, F.when(m["word"] == most["word"], second).otherwise(most))))
    by_deleting = F.when(shorter.isNotNull(), F.transform(longer, lambda m: _near(m, F.lit(1), shorter)))
    by_inserting = F.when(shorter.isNotNull() & (F.size(longer) > 0),
                          F.array(_near(shorter, F.size(longer), F.get(longer, F.lit(0)))))
    found = F.flatten(F.array_compact(F.array(by_replacing, by_deleting, by_inserting)))
    return groups.select(F.explode(found).alias("f")).select("f.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Forms get commoner at every step, so there are no rings. Each round doubles the
    steps taken, and a chain has fewer steps than the highest count has bits.
    """
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = now.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word with its near words and the form it is a variant of.

    ``words`` has one row per occurrence in its column ``word``. ``form`` is the commonest
    near word (ties: the first by code point) if it is at least ``COMMONER`` times as common
    as the word, else null; ``root`` is where the forms lead.
    """
    known = counted(words, least_length, least_count).checkpoint()
    none = known.select("word", F.lit(0).cast("long").alias("n_near"),
                        F.lit(None).cast("struct<rank: bigint, word: string>").alias("best"), "n")
    near = neighbours(known).withColumn("n", F.lit(None).cast("long")).unionByName(none).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    right = -F.col("best.rank") >= COMMONER * F.col("n")
    rows = near.select("word", "n", "n_near", F.when(right, F.col("best.word")).alias("form"),
                       F.when(right, -F.col("best.rank")).alias("form_n")).checkpoint()
    ends = roots(rows.where("form IS NOT NULL"))
    return rows.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
