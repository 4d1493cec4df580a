"""Streams that join orders to their lines give the batch result for any split and restart."""

import pytest

from sluice.plans import order_states
from sluice.sources.tables import SCHEMAS
from sluice.streaming import order_lines

from oracle import assert_same_rows


@pytest.mark.parametrize("slices", [1, 3])
def test_pairs_of_two_streams_equal_the_batch_join(spark, odd, slices):
    got = order_lines.state_line_pairs(spark, odd, slices)
    assert_same_rows(got.collect(), order_states.stream_stream_join(spark, odd).collect())


@pytest.mark.parametrize("slices", [1, 3])
def test_latest_states_keep_their_lines(spark, odd, slices):
    got = order_lines.latest_with_lines(spark, odd, slices)
    assert_same_rows(got.collect(), order_states.latest_order_with_details(spark, odd).collect())


def test_rows_are_withdrawn_when_lines_and_states_arrive(spark, scratch):
    # Made-up messages of one order: created, a line, a stale state, paid, the line again.
    state = "order_no STRING, msg_offset BIGINT, order_state INT, create_time STRING, update_time STRING"
    line = "order_no STRING, msg_offset BIGINT, product_code STRING, quantity INT"
    steps = [([("a", 5, 1, "08", "10")], []), ([], [("a", 1, "pen", 2)]), ([("a", 2, 0, "08", "09")], []),
             ([("a", 7, 2, "08", "11")], [("a", 1, "pen", 2)])]
    seen = []
    for n, (states, lines) in enumerate(steps):
        for name, rows, schema in (("states", states, state), ("lines", lines, line)):
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/{n}")
        streams = [spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}")
                   for name, schema in (("states", state), ("lines", line))]
        order_lines.start_latest_with_lines(*streams, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        rows = [(r.op, r.order_state, r.detail_offset) for r in spark.read.parquet(f"{scratch}/out").collect()]
        new = list(rows)
        for r in seen:
            new.remove(r)
        seen = rows
        assert sorted(new) == [[("+I", 1, None)], [("+I", 1, 1), ("-D", 1, None)], [], [("+I", 2, 1), ("-D", 1, 1)]][n]


# Made-up messages, with positions as far apart as those of a topic that was moved.
FAR = 10**15
STATES = [(0, "a", 1, None, "08", "08"), (FAR, "a", 2, "09", "08", "09"), (FAR + 1, "b", 1, None, "10", "10")]
LINES = [(5, "a", "pen", 2, "08", "08"), (2 * FAR, "a", "cap", 1, "08", "08")]


def write_far_topics(spark, folder):
    for name, rows in (("order_states", STATES), ("order_details", LINES)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_latest_states_of_topics_with_gaps(spark, scratch):
    write_far_topics(spark, scratch)
    got = order_lines.latest_with_lines(spark, scratch).select("order_no", "order_state", "detail_offset").collect()
    assert sorted(map(tuple, got), key=str) == [("a", 2, 2 * FAR), ("a", 2, 5), ("b", 1, None)]


def test_pairs_of_topics_with_gaps(spark, scratch):
    write_far_topics(spark, scratch)
    got = order_lines.state_line_pairs(spark, scratch).select("state_offset", "detail_offset").collect()
    assert sorted(map(tuple, got)) == [(0, 5), (0, 2 * FAR), (FAR, 5), (FAR, 2 * FAR)]


def test_topics_without_messages_give_no_pairs(spark, scratch):
    for name in ("order_states", "order_details"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert order_lines.state_line_pairs(spark, scratch).collect() == []
