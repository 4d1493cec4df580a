"""Quality rules, the quality classifier and source mixing on small made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm.mixing import mixed, planned, source_mix, with_copies
from sluice.llm.quality_model import MEASURES, fitted, passages, scored
from sluice.llm.quality_rules import accepted, judged

PROSE = "One fine morning the two of us walked down to the old harbour and watched the boats come in with the tide."
RUN = "again we say these eight plain words here "
TEXTS = [PROSE, None, "", "short text", RUN * 5, PROSE + "\n" + RUN + "then " + RUN, "a\tb\x0bc d " * 9,
         PROSE + "\nx\nx\n \n \nx", "### " * 30, (PROSE + " ") * 2000, "é😀 " * 25]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures_match_a_plain_count(spark):
    rows = judged(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(t) for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert [r.doc_id for r in rows if r.kept and r.doc_id < 2] == [0]


def test_accepted_keeps_all_columns_and_agrees_with_the_report(spark):
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, words string, n_words int")
    left = accepted(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in judged(docs).where("kept").collect()}
    assert accepted(docs.limit(0)).count() == 0


def test_long_words_are_judged_only_where_spaces_part_words(spark):
    draw = np.random.default_rng(5)
    # Made-up articles of 25 paragraphs: Chinese, Thai, and Latin letters without spaces.
    signs = ["山水花鳥風月春夏秋冬東西南北天地人心", "กขคงจชซดตถทนบปผพมยรลวสหอ", "abcdefghijklmnopqrstuvwxyz"]
    texts = ["\n".join("".join(draw.choice(list(x), 60)) + "。2024" for _ in range(25)) for x in signs]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in accepted(docs).collect()} == {0, 1}
    assert {r.doc_id: r.kept for r in judged(docs).collect()} == {0: True, 1: True, 2: False}


def test_classifier_finds_the_bad_passage_from_document_labels(spark):
    draw = np.random.default_rng(1)
    names = ["river", "stone", "walks", "quiet", "under", "light", "seven", "green", "house", "paper"]
    prose = lambda n: " ".join(draw.choice(names, n)) + "."
    texts = [prose(200) if i % 2 else prose(120) + " $$$ ### %%% &&&" * 20 for i in range(300)]
    labels = np.array([i % 2 for i in range(300)], "f8")
    model = fitted([passages(t) for t in texts[:200]], labels[:200])
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts[200:] + [None, "", "x " * 50_000])],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in scored(docs, model).collect()}
    right = sum(got[i].predicted == labels[200 + i] for i in range(100))
    assert right >= 95 and len(got) == 103 and all(0 <= r.score <= 1 for r in got.values())


def test_gradients_match_differences():
    draw = np.random.default_rng(2)
    bags = [draw.normal(size=(n, MEASURES)) for n in (1, 3, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = fitted(bags, labels)
    x, starts = np.concatenate(bags), np.array([0, 1, 4])

    def loss():
        p = np.clip(model.forward(x, starts)[0], 1e-12, 1 - 1e-12)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for value in model.parameters.values():
        value[...] = draw.normal(0, 0.3, value.shape)
    for name, gradient in model.gradients(x, starts, labels).items():
        value = model.parameters[name]
        at = tuple(0 for _ in value.shape)
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        assert gradient[at] == pytest.approx((up - loss()) / 2e-5, abs=1e-6)
        value[at] += 1e-5


@pytest.mark.parametrize("labels", [[], [1.0, 1.0]])
def test_one_sided_labels_give_a_constant_score(labels):
    model = fitted([passages("a b")] * len(labels), np.array(labels))
    assert model.forward(np.zeros((1, MEASURES)), np.array([0]))[0][0] == pytest.approx(0.999 if labels else 0.5, abs=1e-3)


def test_mix_meets_targets_to_the_word(spark):
    rows = [(i, "w " * (5 + i % 40), source, "own") for i, source in enumerate(["a", "b", "b", "b", "c", None] * 300)]
    docs = spark.createDataFrame(rows + [(9999, None, "a", "own"), (9998, "", "d", "own")],
                                 "doc_id long, text string, source string, key string")
    sized, cuts = planned(docs)
    plan = {r.of: r for r in cuts.collect()}
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(text.split())
    weight, left, goal = {"a": 5, "b": 2, "c": 1, None: 2}, 1.5 * sum(sizes.values()), {}
    while over := {s for s in sizes if s not in goal and left * weight[s] / sum(
            w for x, w in weight.items() if x not in goal) > 2 * sizes[s]}:
        goal |= {s: 2.0 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(goal.values())
    rest = sum(w for s, w in weight.items() if s not in goal)
    goal |= {s: left * weight[s] / rest for s in sizes if s not in goal}
    assert {s: plan[s].target for s in sizes} == pytest.approx(goal)
    taken = Counter()
    for r in with_copies(sized, cuts, sized.source, sized["size"], sized.key).collect():
        assert 0 <= r.copies * r.size + r.more <= 2 * r.size
        taken[r.source] += r.copies * r.size + r.more
    assert all(abs(taken[s] - goal[s]) <= 1 for s in sizes)
    mix = mixed(docs)
    assert mix.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mix.collect()) == sum(taken.values())
    assert mixed(docs.limit(0)).count() == 0


def test_the_last_document_is_taken_in_part(spark):
    docs = spark.createDataFrame([(1, " one\ttwo  three\nfour ", "a"), (2, "x " * 4, "b")],
                                 "doc_id long, text string, source string")
    # Of 12 words in all, the first source can give 8 and the second gets the other 4.
    assert sorted(r.text for r in mixed(docs).collect()) == [" one\ttwo  three\nfour "] * 2 + ["x " * 4]
    docs = docs.unionByName(spark.createDataFrame([(3, "p\tq r  s t u", "c")], docs.schema))
    texts = sorted(r.text for r in mixed(docs).where("source <> 'a'").collect())
    # 21 words; 13 are left for weights 2 and 1, of which the second can give 8.
    assert texts == ["p\tq r  s t", "x " * 4, "x " * 4]


def test_copies_of_one_row_share_the_rest(spark):
    rows = [(7, "w " * 10, "a")] * 3 + [(8, "w " * 90, "b"), (9, "w " * 100, "c")]
    sized, cuts = planned(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = with_copies(sized, cuts, sized.source, sized["size"], sized.key).collect()
    assert len(got) == 5 and len({(r.copies, r.more) for r in got if r.doc_id == 7}) == 1


def test_every_source_of_the_tables_meets_its_target(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = source_mix(spark, folder).join(
            spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").distinct(), "doc_id").collect()
        taken, target = Counter(), {}
        for r in rows:
            taken[r.source] += r.taken
            target[r.source] = r.target
            assert 0 <= r.taken <= 2 * r.size
        assert all(abs(taken[s] - t) <= 0.01 * t + 1 for s, t in target.items())
