"""Spot signatures by hand, and likeness against plain set arithmetic."""

import random

from pyspark.sql import functions as F

from sluice.llm.spot_signatures import compared, fingerprint, likeness, matches, signatures


def test_signatures_follow_the_anchors():
    text = "The quick fox has eaten a very small mouse."
    assert signatures(text) == {"the quick fox eaten very", "has eaten very small mouse"}
    assert signatures("It is late") == {"it late", "is late"}
    assert signatures("the of and") == {"the of and", "of and", "and"}
    assert signatures("Menu Login Cart", 2) == {"menu login cart", "login cart", "cart"}
    assert signatures(None) == signatures(" .,\n") == set()


def plain(a, b):
    x, y = ({s[i:i + 8] for i in range(0, len(s), 8)} for s in (a, b))
    return len(x & y) / len(x | y) if x | y else 1.0


def test_likeness_equals_plain_jaccard():
    draw = random.Random(2)
    prints = [fingerprint(""), fingerprint("one")]
    for _ in range(150):
        words = draw.choices(["the", "is", "of", *"abcdefgh"], k=draw.randint(1, 60))
        prints.append(fingerprint(" ".join(words)))
        words[draw.randrange(len(words))] = "changed"
        prints.append(fingerprint(" ".join(words)))
    for a in prints:
        for b in prints:
            want = plain(a, b)
            assert likeness(a, b) == want
            for least in (0.5, 0.8):
                assert likeness(a, b, least) == (want if want >= least else 0.0)


def test_frame_around_a_text_is_hardly_noticed():
    body = "The council has approved the new bridge over the river. It is to be built in the spring. " \
           "A group of residents was against the plan, but they were outvoted by the members. " \
           "The money for it is to come from a tax on hotels, which the owners of the hotels have called unfair. " \
           "The mayor said that the old bridge is not safe for heavy lorries and that a repair would cost more."
    framed = f"Home News Sport Weather\n{body}\nShare Print Subscribe"
    assert likeness(fingerprint(body), fingerprint(framed)) >= 0.8
    assert likeness(fingerprint(body), fingerprint("This is another text about the price of bread in the city.")) < 0.1


def test_columns_take_nulls_and_long_texts(spark):
    rows = [(1, None), (2, ""), (None, "the end of it"), (2 ** 60 + 1, "the end of it"), (4, "the word " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("empty", F.lit(""))
    found = compared(docs.withColumn("same", F.col("text")), "text", ["empty", "same"]).collect()
    assert [(r.doc_id, r.fingerprint) for r in found] == [(i, fingerprint(t)) for i, t in rows]
    assert [r.near_empty for r in found] == [1.0, 1.0, 0.0, 0.0, 0.0]
    assert {r.near_same for r in found} == {1.0} and compared(docs.limit(0)).count() == 0


def test_matches_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    prints = [(None, fingerprint("the end of it")), (0, fingerprint(""))]
    for i in range(1, 60):
        words = draw.choices(["the", "is", "of", *"abcdefghijklmn"], k=draw.randint(2, 80))
        for copy in range(4):
            prints.append((4 * i + copy, fingerprint(" ".join(words))))
            words[draw.randrange(len(words))] = "changed"
    frame = spark.createDataFrame(prints, "id long, fingerprint string")
    for least in (0.5, 0.8):
        want = {(i, j): plain(a, b) for i, a in prints[2::5] for j, b in prints[1:] if plain(a, b) >= least}
        found = matches(spark.createDataFrame(prints[2::5], frame.schema), frame, least)
        rows = [((r.query_id, r.id), r.likeness) for r in found.collect()]
        assert len(rows) == len(want) and dict(rows) == want
