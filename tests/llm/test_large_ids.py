"""Ids beyond the whole numbers of a double stay exact next to rows without an id."""

from sluice.llm.id_files import read_ids, write_ids
from sluice.llm.packing import packed
from sluice.llm.secret_scan import secrets
from sluice.llm.token_ids import read_tokenizer

IDS = [2 ** 60 + 1, 2 ** 60 + 2, None]


def test_large_ids_are_not_rounded(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in IDS], "doc_id long, text string").coalesce(1)
    keys = write_ids(docs, f"file://{scratch}", read_tokenizer(), 1)
    for found in (secrets(docs), packed(docs, read_tokenizer()), keys, read_ids(keys, f"file://{scratch}")):
        assert {r.doc_id for r in found.collect()} == set(IDS)
