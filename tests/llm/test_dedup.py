"""Exact and near deduplication and components against brute force on small made-up rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.exact_dedup import copies_report, sha256, without_copies
from sluice.llm.near_dedup import fingerprint, grouped, links, without_near_copies

SCHEMA = "doc_id long, text string, digest string, kept string"
TEXTS = ["a b", "A B", "é", "É", None, "", "a  b", "x" * 200_000]
ROWS = [(i, TEXTS[i % len(TEXTS)], "own", "own") for i in range(24)] + [(None, "a b", "own", "own")]


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(sha256(text), 1, 0)])
def test_exact_groups_hold_even_where_digests_collide(spark, digest):
    want = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        want[ascii_lower(text)].append(doc_id)
    want = {i: (max(j for j in ids if j is not None), len(ids)) for ids in want.values() for i in ids if i is not None}
    rows = copies_report(spark.createDataFrame(ROWS, SCHEMA), digest).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows) and len(rows) == 24


def test_without_copies_keeps_columns_repeats_once_and_rows_without_id(spark):
    docs = spark.createDataFrame(ROWS + [(23, TEXTS[7], "own", "own"), (23, "other", "own", "own")], SCHEMA)
    left = without_copies(docs)
    assert left.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in left.collect()]
    assert sorted(i for i, _ in rows if i is not None) == [17, 18, 19, 21, 22, 23, 23]
    assert (None, "a b") in rows and (23, "other") in rows


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert without_copies(docs).count() == 0
    assert without_near_copies(docs).count() == 0


def smallest_reachable(pairs):
    root = {x: x for p in pairs for x in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_random_graphs(spark):
    draw = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(50, i) for i in range(200, 260)]
    pairs += [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(70)] + [(7, 7)]
    want = smallest_reachable([p for p in pairs if p[0] != p[1]])
    got = components(spark.createDataFrame([*pairs, (None, 5)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_links_connect_what_all_pairs_connect_also_in_crowded_lists(spark):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(60)}
    centre = draw.getrandbits(64)
    for _ in range(300):  # one crowd of near copies around a value
        values.add(centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    for v in list(values)[:30]:
        values.add(v ^ (1 << 63) ^ 1)
    values = sorted(values)
    want = smallest_reachable([(i, j) for i, x in enumerate(values) for j, y in enumerate(values)
                               if i < j and (x ^ y).bit_count() <= 2])
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    got = components(links(spark.createDataFrame(signed, "fingerprint long, first_id long"))).collect()
    assert {r.node: r.component for r in got} == want


def test_near_groups_of_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (8, text + " more"), (9, "something else entirely here"), (1, None), (2, "")]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA)
    groups = {r.doc_id: r.component_id for r in grouped(docs).collect()}
    assert groups[5] == groups[3] == 3 and groups[9] == 9 and groups[1] == groups[2] == 1
    assert fingerprint(None) == 0
    left = without_near_copies(docs)
    assert left.columns == docs.columns and {1, 3, 9} <= {r.doc_id for r in left.collect()}


def test_crowded_lists_keep_every_link_at_other_distances(spark):
    draw = random.Random(4)
    values = sorted({sum(1 << b for b in draw.sample(range(12), 4)) for _ in range(90)})
    prints = spark.createDataFrame(list(enumerate(values)), "first_id long, fingerprint long")
    for bits in (2, 4):
        near = {(i, j) for i, x in enumerate(values) for j, y in enumerate(values) if i < j and (x ^ y).bit_count() <= bits}
        group = list(range(len(values)))
        for _ in values:
            for i, j in near:
                group[i] = group[j] = min(group[i], group[j])
        found = {r.node: r.component for r in components(links(prints, bits)).collect()}
        assert [found.get(i, i) for i in range(len(values))] == group
    with pytest.raises(ValueError, match="even"):
        links(prints, 3)
