"""Two tokenizers lined up, against a comparison of every pair of tokens."""

import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import token_alignment
from sluice.llm.token_alignment import aligned, aligner, members_of, packed_set, read_pieces
from sluice.llm.token_ids import read_tokenizer

TEXTS = ["Hello there, it's 9 o'clock.\nA line", None, "", " ", "a  b\n\nc\td", "é漢字 😀 naïve", "unbelievable words " * 300,
         "\n", "same text", "same text", "a piece ▁ mark", "<|endoftext|> <s> <0x41>", "\x00", "  two before"]


def plain_alignment(text):
    """Tokens of both sides, the linked pairs and the groups, found the slow way."""
    from tokenizers import Tokenizer

    lines = aligner(read_tokenizer(), read_pieces())
    plain = Tokenizer.from_str(read_tokenizer())
    plain.encode_special_tokens = True
    sides = [plain.encode(" " + text, add_special_tokens=False).ids, lines.b.encode(text)] if text else [[], []]
    if not text or any(b"".join(table[i] for i in ids) != (" " + text).encode()
                       for table, ids in zip(lines.bytes, sides, strict=True)):
        return [], [], [], ""
    spans = []
    for table, ids in zip(lines.bytes, sides, strict=True):
        at, side = 0, []
        for i in ids:
            side.append((at, at := at + len(table[i]), i))
        spans.append(side)
    links = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]
    ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for _, e, i in side if lo < e <= hi) for side in spans)
              for lo, hi in zip([0, *ends], ends, strict=False)]
    return *sides, links, ";".join(groups)


def check(spark, texts):
    docs = spark.createDataFrame([(2 ** 60 + i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    rows = {r.doc_id - 2 ** 60: r for r in aligned(docs, read_tokenizer(), read_pieces()).collect()}
    plain = [plain_alignment(t) for t in texts]
    counts = Counter(link for _, _, links, _ in plain for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (a, b, links, groups) in enumerate(plain):
        assert tuple(rows[i])[1:] == (
            len(a), len(b), groups.count("|"), len(links), sum(counts[x] == most[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if links else ""), texts[i]


def test_links_equal_a_comparison_of_all_tokens(spark):
    check(spark, TEXTS)


def test_counts_add_up_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_TEXTS", 2)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    whole = sorted(map(tuple, aligned(docs, read_tokenizer(), read_pieces()).collect()))
    apart = sorted(map(tuple, aligned(docs.repartition(5), read_tokenizer(), read_pieces()).collect()))
    assert whole == apart


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one text"), (2 ** 60 + 1, "one text"), (2 ** 60 + 1, None)], "doc_id long, text string")
    rows = aligned(docs, read_tokenizer(), read_pieces()).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in rows) == [(0, 2), (2 ** 60 + 1, 0), (2 ** 60 + 1, 2)]
    assert aligned(docs.limit(0), read_tokenizer(), read_pieces()).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab'sT1. \n\t \x1cé!漢▁"), max_size=30))
def test_groups_of_any_text(text):
    a, b, links, groups = plain_alignment(text)
    found = aligner(read_tokenizer(), read_pieces()).align([text])[0]
    assert (found.groups if found else ";") == groups + ";"
    if found:
        assert found.tokens == len(a) << 32 | len(b)
        assert Counter(np.frombuffer(found.links, "<i8").tolist()) == Counter(x << 32 | y for x, y in links)


@given(st.sets(st.integers(0, 65535)))
def test_packed_sets_keep_their_members(numbers):
    assert members_of(packed_set(np.array(sorted(numbers), "int64"))).tolist() == sorted(numbers)
