"""Token counts that follow edits without encoding whole texts again.

A text is cut at white space into segments. A tree over the segments holds
their lengths and token counts, so a position is found and a sum renewed by
touching one path. An edit encodes anew only the segments that it touches and
the word before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.tables import map_batches, saved
from souk.llm.tokens import word_tokenizer

SEGMENT_CHARACTERS = 400
_SPACE = re.compile(r"[ \t\n\v\f\r]")


def segment_lengths(text: str) -> list[int]:
    """Lengths of the segments of a text; all but the first start with white space."""
    lengths, at = [], 0
    while at < len(text):
        end = _SPACE.search(text, at + SEGMENT_CHARACTERS)
        to = end.start() if end else len(text)
        lengths.append(to - at)
        at = to
    return lengths or [0]


class CountTree:
    """Sums of lengths and token counts over the segments of one text."""

    def __init__(self, lengths: list[int], counts: list[int]):
        self.width = 1 << (len(lengths) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(lengths)] = np.column_stack([lengths, counts])
        for level in range(self.width.bit_length() - 2, -1, -1):
            nodes = np.arange(1 << level, 2 << level)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]
        self.starts = np.r_[0, np.cumsum(lengths)].tolist()
        self.renewed: dict[int, str] = {}

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The segment that holds a character and the place where the segment starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def put(self, segment: int, text: str, tokens: int) -> None:
        self.renewed[segment] = text
        node = segment + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, original: str, start: int, removed: int, inserted: str, count) -> int:
        """Replace characters and renew the counts; returns how many characters were encoded."""
        length = int(self.sums[1, 0])
        start = min(max(start, 0), length)
        removed = min(max(removed, 0), length - start)
        first, begin = self.find(max(start - 1, 0)) if length else (0, 0)
        last, _ = self.find(max(start + removed - 1, start - 1, 0)) if length else (0, 0)
        text = "".join(self.renewed[i] if i in self.renewed else original[self.starts[i]:self.starts[i + 1]]
                       for i in range(first, last + 1))
        text = text[:start - begin] + inserted + text[start - begin + removed:]
        for i in range(first + 1, last + 1):
            self.put(i, "", 0)
        self.put(first, text, count(text))
        return len(text)


def _counter(vocabulary: str):
    tokenizer = word_tokenizer(vocabulary)
    return lambda text: len(tokenizer.encode(text.encode())) // 4


def _own(id_column: str, text_column: str) -> Column:
    """What joins a text with its tree: ids may be null or stand at several texts."""
    return F.xxhash64(F.col(id_column).cast("long"), text_column)


def count_trees(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Segment lengths and token counts of every text: own (a hash of its id and text), edited (its id), lengths, counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary)
        for batch in batches:
            lengths, counts = [], []
            for text in map(lambda t: t.as_py() or "", batch.column(1)):
                own = segment_lengths(text)
                ends = np.cumsum(own).tolist()
                lengths.append(own)
                counts.append([count(text[end - n:end]) for n, end in zip(own, ends)])
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(lengths, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], ["own", "edited", "lengths", "counts"])

    return map_batches(docs.select(_own(id_column, text_column).alias("own"), text_column, F.col(id_column).cast("long").alias("edited")), run,
                       "own long, edited long, lengths array<int>, counts array<int>")


def edited_counts(docs: DataFrame, trees: DataFrame, edits: DataFrame, vocabulary: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Token counts of all texts after their edits.

    trees: the result of count_trees for the same texts. edits: id, turn,
    start, removed, inserted; the edits of a text apply one after the other by turn, each
    replacing ``removed`` characters from ``start`` on by ``inserted``. Places
    outside the text are moved to its end; null numbers count as 0 and null
    insertions as nothing. Returns id, tokens_before, tokens_after and encoded
    (characters encoded again) for every row. Rows that share an id all get its edits;
    rows without an id get none. Null texts are empty texts; texts without edits keep
    their counts; empty tables are allowed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary)
        for batch in batches:
            rows = []
            for own, text, lengths, counts, changes in zip(*(c.to_pylist() for c in batch.columns)):
                before, encoded = sum(counts), 0
                if changes:
                    tree = CountTree(lengths, counts)
                    for change in changes:
                        encoded += tree.edit(text or "", change["start"], change["removed"], change["inserted"], count)
                rows.append((own, before, tree.tokens if changes else before, encoded))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                                  ["id", "tokens_before", "tokens_after", "encoded"])

    changes = edits.where("id is not null").groupBy(F.col("id").alias("edited")).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(0)).alias("turn"), F.coalesce("start", F.lit(0)).cast("long").alias("start"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("inserted", F.lit("")).alias("inserted")))).alias("changes"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        _own(id_column, text_column).alias("own"))
    # The edits join the small trees, so that the texts are shuffled only once.
    rows = texts.join(trees.dropDuplicates(["own"]).join(changes, "edited", "left"), "own")
    return map_batches(rows.select("id", "text", "lengths", "counts", "changes"), run,
                       "id long, tokens_before long, tokens_after long, encoded long")


def recount(docs: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Count all texts once, keep the trees, and follow the edits."""
    return edited_counts(docs, saved(count_trees(docs, vocabulary), "token-counts"), edits, vocabulary)
