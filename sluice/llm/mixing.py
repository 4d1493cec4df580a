"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix. A target of 1.4 times a source's words means
one complete epoch and a selection of documents for the other 0.4. The selection
draws an exponential key per document, divided by the document's quality weight,
and takes documents by ascending key until their words reach the budget. Better
documents have smaller keys and come first; the draw is a hash of the seed and
the id, so reruns agree.

A source is never sorted as a whole. Keys fall into fixed ranges, ranges are
summed, and only the documents of the one range in which a source's budget runs
out are sorted. What remains of a source is its cut: a document is selected when
its key lies below it. Finding the selected documents again needs no join on ids.

The document at the cut is taken up to the word that fills the budget, so every
source meets its target to the word. Null and empty texts have size zero and take
nothing; a null source is a source of its own. Rows that repeat an id enter or leave
together, and at the cut they share what is left. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.corpus import WORD, read_table, text_of
from sluice.operators.sizing import broadcast_if_small

WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17
# Ranges of the sampling key within a source.
RANGES = 4096
SPACED_WORD = rf"[\x20\x09-\x0D]*{WORD}"


def size_of(text: Column) -> Column:
    """Words of a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0.1 and 1: the fewer markup symbols per word, the higher."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.1), 1 - symbols / F.greatest(size, F.lit(1)))


def sampling_key(doc_id: Column, weight: Column, seed: int = SEED) -> Column:
    """An exponential draw divided by ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source.

    Sources, ordered by code point with null last, take the weights in turn. The
    mix is ``share`` times all words. A source cannot give more than
    ``max_epochs`` times its own, and what it cannot give goes to the others by
    weight. Filling up by weight ends at one common level: sources are sorted by
    the level at which each is exhausted, and the level is where the running sums
    meet the size of the mix. The windows have one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    by_level = every.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * share
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("level", level)
    # Past the first source that is not exhausted, the levels only fall.
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every)
    return sources.withColumn("open_level", open_level).select(
        "source", "source_size",
        F.least(F.col("most").cast("double"),
                F.coalesce(F.col("open_level") * F.col("weight"), F.col("most"))).alias("target"))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with each source's complete ``epochs`` and where one more ends.

    Documents with a key below ``cut`` are taken once more, and ``share`` of those at it.
    """
    part = F.floor(F.col("key") / (F.col("key") + 1) * RANGES)
    plan = targets.withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    plan = plan.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")).select(
        F.col("source").alias("of"), "source_size", "target", "epochs", "budget")
    ranges = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy("part")
    ends = ranges.withColumn("end", F.sum("words").over(along)).withColumn("start", F.col("end") - F.col("words"))
    last = (ends.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of")))
            .where("start <= budget AND budget < end").select("source", "part", "start", "budget"))
    inner = sized.select(F.col("source").alias("of"), part.alias("at"), "size", "key")
    inner = inner.join(broadcast_if_small(last), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    keys = inner.groupBy("source", "start", "budget", "key").agg(F.sum("size").alias("words"))
    end = F.col("start") + F.sum("words").over(Window.partitionBy("source").orderBy("key"))
    share = (F.col("budget") - F.col("end") + F.col("words")) / F.col("words")
    cuts = (keys.withColumn("end", end).where("end > budget").groupBy(F.col("source").alias("cut_source"))
            .agg(F.min(F.struct(F.col("key").alias("cut"), share.alias("share"))).alias("last")))
    return (plan.join(cuts, F.col("of").eqNullSafe(F.col("cut_source")), "left")
            .select("of", "source_size", "target", "epochs", "last.cut", "last.share"))


def planned(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sized and keyed documents, and the cut of every source."""
    size, text = F.col("size"), text_of()
    sized = docs.select("doc_id", "source", text.alias("text"), size_of(text).alias("size")).select(
        "doc_id", "source", "size",
        sampling_key(F.col("doc_id"), quality_weight(F.col("text"), size)).alias("key")).checkpoint()
    return sized, source_cuts(sized, source_targets(sized)).checkpoint()


def with_copies(rows: DataFrame, cuts: DataFrame, source: Column, size: Column, key: Column) -> DataFrame:
    """``rows`` with their source's cut, how often the mix takes each in whole, and the words of one more copy."""
    joined = rows.join(broadcast_if_small(cuts), source.eqNullSafe(F.col("of")))
    below, at = (F.coalesce(x, F.lit(False)) for x in (key < F.col("cut"), key == F.col("cut")))
    return joined.withColumn("copies", F.col("epochs") + below.cast("long")).withColumn(
        "more", F.when(at, F.round(size * F.col("share"))).otherwise(0).cast("long"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of word number ``count``."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)), F.lit(1), count.cast("int")), "")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix: documents repeated as often as it takes them, with their own columns."""
    _, cuts = planned(docs)
    text = text_of()
    rows = docs.select(F.struct("*").alias("doc"), size_of(text).alias("size"), sampling_key(
        F.col("doc_id"), quality_weight(text, size_of(text))).alias("key"))
    taken = with_copies(rows, cuts, F.col("doc.source"), F.col("size"), F.col("key"))
    taken = taken.withColumn("all", F.col("copies") + (F.col("more") > 0).cast("long")).where("all > 0")
    taken = taken.select("doc", "copies", "more", F.explode(F.sequence(F.lit(1), F.col("all"))).alias("copy"))
    text = F.when(F.col("copy") > F.col("copies"), first_words(F.col("doc.text"), F.col("more"))).otherwise(F.col("doc.text"))
    return taken.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes of it."""
    sized, cuts = planned(read_table(spark, folder, "documents"))
    return with_copies(sized, cuts, F.col("source"), F.col("size"), F.col("key")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("more")).alias("taken"))
