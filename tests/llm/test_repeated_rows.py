"""Rows without an id and repeated rows, on made-up texts."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from souk.llm.source_mixing import mixed, schedule
from souk.llm.token_counts import count_trees, edited_counts
from souk.llm.tokens import default_vocabulary

ROWS = [(1, "one two three", "a"), (1, "one two three", "a"), (1, "one two three", "a"), (2, "four five", "b"), (2, "six", "b"),
        (None, "seven eight nine", "a"), (None, "ten", "b"), (None, "six", "b"), (None, None, None), (3, "", "a"), (3, "", "a")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").repartition(3)


def test_every_row_is_mixed_as_often_as_scheduled(rows):
    want = Counter()
    for r in schedule(rows, kept=("text",)).collect():
        want[r.id, r.text, r.source] += r.copies
    assert Counter(map(tuple, mixed(rows).collect())) == +want
    assert sum(want.values()) >= len(ROWS) / 2 and any(i is None for i, _, _ in +want)


def test_one_row_of_each_group_of_copies_stays(spark, rows):
    got = Counter(map(tuple, corpus_pipeline.drop_near_copies(spark, rows, "").collect()))
    assert got == Counter([ROWS[0], *ROWS[3:7], *ROWS[8:]])


def test_every_row_is_counted_once(spark, rows):
    edits = spark.createDataFrame([(1, 1, 0, 4, ""), (2, 1, 0, 0, "new "), (None, 1, 0, 9, "")],
                                  "id long, turn int, start long, removed long, inserted string")
    vocabulary = default_vocabulary()
    got = edited_counts(rows, count_trees(rows, vocabulary), edits, vocabulary).collect()
    assert Counter((r.id, r.tokens_after - r.tokens_before) for r in got) == {(1, -1): 3, (2, 1): 2, (None, 0): 4, (3, 0): 2}
