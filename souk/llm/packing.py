"""Pack tokenized texts into training sequences of equal attention cost.

A piece of n tokens costs ``LINEAR * n + n * n``: the linear layers see every
token once, attention compares each token with those of its own piece. Texts
are taken by descending cost and each goes to the cheapest sequence that still
has room for it; only what fits nowhere whole is cut. Texts are packed where
they are read, pool by pool, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from souk.llm.tables import map_batches, read
from souk.llm.tokens import default_vocabulary, word_tokenizer

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2

# Cost of a token in the linear layers, in units of one attention score.
LINEAR = 8192

# Sequences filled together: enough texts to balance, few enough to hold.
POOL_SEQUENCES = 256


def cost(tokens: int) -> int:
    return LINEAR * tokens + tokens * tokens


def pack(lengths: list[int], size: int, last: bool) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """Pack texts of the given token counts.

    Returns the pieces (text, start, length, sequence, offset) and what is left
    over (text, start): the tail of texts that would not fill a sequence. With
    ``last`` nothing is left over; the remaining tokens go to sequences whose
    lengths are powers of two, which need no padding.
    """
    pieces, rest, sequences = [], [], 0
    for text, length in enumerate(lengths):
        whole = length // size
        pieces += [(text, i * size, size, sequences + i, 0) for i in range(whole)]
        sequences += whole
        if length % size:
            rest.append((length % size, text, whole * size))
    rest.sort(key=lambda x: (-x[0], x[1]))

    total = sum(length for length, _, _ in rest)
    bins, spare = [size] * (total // size), total % size
    if last:
        bins += [1 << bit for bit in reversed(range(size.bit_length())) if spare >> bit & 1]
        spare = 0
    free, cheapest = list(bins), [(0, b) for b in range(len(bins))]
    cut = []
    for length, text, start in rest:
        full = []
        while cheapest and free[cheapest[0][1]] < length:
            full.append(heapq.heappop(cheapest))
        if cheapest:
            paid, b = heapq.heappop(cheapest)
            pieces.append((text, start, length, sequences + b, bins[b] - free[b]))
            free[b] -= length
            if free[b]:
                heapq.heappush(cheapest, (paid + cost(length), b))
        else:
            cut.append((length, text, start))
        for entry in full:
            heapq.heappush(cheapest, entry)

    left, open_bins = [], [b for _, b in sorted(cheapest)]
    for length, text, start in cut:
        while length and open_bins:
            b = open_bins[-1]
            part = min(length, free[b])
            pieces.append((text, start, part, sequences + b, bins[b] - free[b]))
            free[b] -= part
            length, start = length - part, start + part
            if not free[b]:
                open_bins.pop()
        if length:
            left.append((text, start))
    return pieces, left


def _pack_texts(id_column: str, text_column: str, size: int, end: int, vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        closing = int(end).to_bytes(4, "little")
        first_sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, bytes, int]] = []
        held = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal waiting, held, first_sequence
            pieces, left = pack([len(ids) // 4 - start for _, ids, start in waiting], size, last)
            rows = []
            for text, start, length, sequence, offset in pieces:
                own, ids, before = waiting[text]
                start += before
                rows.append((own, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4,
                             first_sequence + sequence, offset))
            first_sequence = max((row[5] for row in rows), default=first_sequence - 1) + 1
            waiting = [(waiting[text][0], waiting[text][1], waiting[text][2] + start) for text, start in left]
            held = sum(len(ids) // 4 - start for _, ids, start in waiting)
            columns = zip(*rows) if rows else [[]] * 7
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                   ["id", "start", "length", "ids_crc32", "tokens", "sequence_id", "offset"])

        for batch in batches:
            for own, text in zip(batch.column(id_column).to_pylist(), batch.column(text_column).cast(pa.binary())):
                ids = tokenizer.encode(text.as_py() or b"") + closing
                waiting.append((own, ids, 0))
                held += len(ids) // 4
                if held >= POOL_SEQUENCES * size:
                    yield packed(last=False)
        if waiting:
            yield packed(last=True)
    return run


def pack_sequences(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                   size: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Assign every token of every text to a place in a training sequence.

    docs: any table with a whole-number id and a text; other columns are
    ignored. A text is encoded with the vocabulary file and closed with the id
    ``end``; a null or empty text is that id alone. Returns one row per piece:
    id, start (tokens of its text before it), length, ids_crc32 (checksum of
    its ids as little-endian 32-bit numbers), tokens (of the whole text),
    sequence_id and offset (its place there). Every token lies in exactly one
    piece and every sequence is full: ``size`` tokens, or at the end of a task
    a power of two. Repeated rows are packed once each; an empty table gives an
    empty result.
    """
    if size & (size - 1):
        raise ValueError("the sequence length must be a power of two")
    return map_batches(docs.select(id_column, text_column),
                       _pack_texts(id_column, text_column, size, end, vocabulary),
                       "id long, start long, length long, ids_crc32 long, tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return pack_sequences(read(spark, data_dir, "documents"), default_vocabulary()) \
        .withColumnsRenamed({"id": "doc_id", "tokens": "doc_tokens"})
