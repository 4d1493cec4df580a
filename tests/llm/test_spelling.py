"""Spelling variants against a plain comparison of all pairs of words."""

import random
from collections import Counter

from sluice.llm.spelling import variants, words_of


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, least_length, least_count):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    words = []
    for _ in range(400):
        # Few letters and long runs, so that words lie near each other in several ways.
        words += ["".join(draw.choice("aabé") for _ in range(draw.randint(1, 7)))] * draw.choice((1, 1, 2, 3, 9, 30))
    words += [None, "", "÷÷÷"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    for least_length, least_count in ((1, 1), (3, 2)):
        found = [tuple(r) for r in variants(frame, least_length, least_count).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_variants(words, least_length, least_count)


def test_forms_lead_to_the_commonest_word(spark):
    words = ["abcde"] * 40 + ["abcdf"] * 20 + ["abcgf"] * 10 + ["abhgf"] * 5
    rows = {r["word"]: r for r in variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert {r.root for r in rows.values()} == {"abcde"}
    assert rows["abhgf"].form == "abcgf" and rows["abhgf"].form_n == 10


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-Cafés Étoile9 four", 7), (2, None, 7), (3, "", 7)],
                                 "doc_id long, text string, word int")
    assert [r["word"] for r in words_of(docs).collect()] == ["straßen", "cafés", "Étoile"]
    assert variants(words_of(docs.limit(0))).count() == 0
