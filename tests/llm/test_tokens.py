"""Token ids, packing and id files: exact round trips."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm.id_files import find, key_bytes, open_shard, perfect_hash, read_ids, slot_of, write_ids
from sluice.llm.packing import first_fit, packed
from sluice.llm.token_ids import encoder, read_tokenizer

TEXTS = ["Hello there, it's 9 o'clock.\nA line", None, "", " ", "a  b\n\nc\td", "x", "é漢字 😀", "word " * 5000, "\n", "same", "same"]


def direct(text):
    ids = encoder(read_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab'sT1. \n\t \x1cé!漢"), max_size=30))
def test_ids_equal_those_of_the_whole_text(text):
    assert encoder(read_tokenizer()).encode([text]) == [direct(text).tobytes()]


def test_first_fit_equals_a_plain_search():
    draw = random.Random(1)
    lengths = sorted((draw.randint(1, 100) for _ in range(500)), reverse=True)
    room, want = [], []
    for n in lengths:
        at = next((i for i, r in enumerate(room) if r >= n), len(room))
        room += [100] * (at == len(room))
        want.append((at, 100 - room[at]))
        room[at] -= n
    assert list(zip(*first_fit(lengths, 100), strict=True)) == want


def test_packed_pieces_hold_every_id_once(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)] + [(3, "again", "own")],
                                 "doc_id long, text string, part string")
    sequences, lengths = defaultdict(list), defaultdict(int)
    for r in packed(docs, read_tokenizer(), 64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
        if r.doc_id != 3:
            ids = np.append(direct(TEXTS[r.doc_id]), 1).astype("<u4")
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    assert lengths[7] == len(direct(TEXTS[7])) + 1 and len(lengths) == len(TEXTS)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packed(docs.limit(0), read_tokenizer()).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    for n in (1, 2, 3, 1000):
        keys = [key_bytes(i * 7, 0) for i in range(n)]
        seeds = perfect_hash(keys)
        assert sorted(slot_of(k, seeds) for k in keys) == list(range(n))


@pytest.mark.parametrize("shards", [1, 3])
def test_documents_are_found_by_key(spark, scratch, shards):
    rows = list(enumerate(TEXTS)) + [(5, "repeated id"), (None, "no id")]
    folder = f"file://{scratch}"
    keys = write_ids(spark.createDataFrame(rows, "doc_id long, text string"), folder, read_tokenizer(), shards)
    found = keys.collect()
    assert len(found) == len(rows)
    stored = defaultdict(list)
    for r in found:
        _, ids = open_shard(f"{folder}/{r['shard']:06d}").find(r["doc_id"], r["repeat"])
        stored[r["doc_id"]].append(ids.tolist())
    for doc_id, text in rows:
        assert [*direct(text).tolist(), 0] in stored[doc_id]
    assert open_shard(f"{folder}/{found[0]['shard']:06d}").find(123456) is None
    for doc_id, ids in stored.items():
        assert sorted(find(folder, doc_id, n).tolist() for n in range(len(ids))) == sorted(ids)
        assert find(folder, doc_id, len(ids)) is None
    assert find(folder, 123456) is None and find(folder, -1) is None
    assert sum(r.n_tokens for r in read_ids(keys, folder).collect()) == sum(len(direct(t)) + 1 for _, t in rows)
