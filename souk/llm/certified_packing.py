"""Pack tokenized texts into as few sequences as possible, with a proof of how few.

Texts are packed in parts by best-fit decreasing: the longest first, each into
the sequence that it fills best. Dual-feasible functions give a number of
sequences below which no packing of the same texts can go. A part that reaches
its bound is certified and gives up only its emptiest sequence; a part that
misses it gives up the texts of all sequences with room left. These texts are
exchanged between the parts and packed again, until the whole collection
reaches its bound or an exchange saves nothing more. Only lengths and checksums
are shuffled, never texts or tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.byte_tokens import byte_tokenizer, default_byte_vocabulary
from souk.llm.tables import map_batches, read, saved
from souk.llm.words import slices
from souk.session import ship_package

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

# Pieces packed together; more waste less and still fit into any task.
PART_PIECES = 50_000
EXCHANGES = 6

# Multiples tried for the family of bounds that counts how often a piece fits.
MOST_MULTIPLES = 60

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long"


def least_sequences(counts: np.ndarray) -> float:
    """A lower bound for packing counts[n] pieces of n tokens into sequences of len(counts) - 1 tokens.

    The largest total of three families of dual-feasible functions: the length
    itself; for each small e, lengths below e count nothing and lengths above
    size - e a whole sequence; and lengths rounded down to multiples of a
    (k + 1)th part, each worth 1 / k.
    """
    size = len(counts) - 1
    lengths = np.arange(size + 1)
    volume = counts * lengths
    best = volume.sum() / size
    # Totals for every e at once, from running sums over the lengths.
    below, number = np.cumsum(volume), np.cumsum(counts)
    e = np.arange(1, size // 2 + 1)
    best = max(best, ((below[size - e] - below[e - 1]) / size + number[-1] - number[size - e]).max())
    for k in range(1, MOST_MULTIPLES):
        multiples = (k + 1) * lengths
        worth = np.where(multiples % size == 0, lengths * k, multiples // size * size)
        best = max(best, (counts * worth).sum() / (k * size))
    return float(best)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and place there, and the room left in each sequence."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    # Sequences by room left; bit n of ``rooms`` is set where some have room for exactly n.
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, left = 0, []
    for place, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            own, room = len(left), size
            left.append(size)
        sequence[place], offset[place] = own, size - room
        left[own] = room = room - length
        if room:
            by_room[room].append(own)
            rooms |= 1 << room
    return sequence, offset, np.array(left, np.int64)


def _cut(id_column: str, text_column: str, size: int, end: int, vocabulary: str):
    """The pieces of every text; the first one takes what does not fill a sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary)
        for batch in slices(batches, text_column):
            rows = []
            for own, ids in zip(batch.column(id_column).to_pylist(),
                                tokenizer.encode([text or "" for text in batch.column(text_column).to_pylist()])):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                rows += [(own, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["id", "piece", "start", "length", "ids_crc32"])
    return run


def _own_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each full piece a sequence of its own, numbered below zero."""
    first = -1 - (TaskContext.get().partitionId() << 32)
    for batch in batches:
        yield pa.record_batch([*batch.columns, pa.array(first - np.arange(len(batch))), pa.array(np.zeros(len(batch), np.int64))],
                              [*batch.schema.names, "sequence_id", "offset"])
        first -= len(batch)


def _pack_part(size: int, exchange: int):
    """Pack one part; ``given_up`` marks the pieces that another exchange may place better."""
    def run(part: pa.Table) -> pa.Table:
        lengths = part["length"].to_numpy()
        sequence, offset, left = best_fit(lengths, size)
        certified = len(left) == np.ceil(least_sequences(np.bincount(lengths, minlength=size + 1)) - 1e-6)
        given_up = (np.arange(len(left)) == left.argmax() if certified else np.full(len(left), True)) & (left > 0)
        first = (exchange << 58) + (part["part"][0].as_py() << 24)
        return part.select(["id", "piece", "start", "length", "ids_crc32"]) \
            .append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset)) \
            .append_column("given_up", pa.array(given_up[sequence]))
    return run


def _packed(pieces: DataFrame, parts: int, size: int, exchange: int) -> DataFrame:
    ship_package(pieces.sparkSession)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(parts)))
    return saved(dealt.groupBy("part").applyInArrow(_pack_part(size, exchange), f"{PLACES}, given_up boolean"), "certified-packing")


def pack_certified(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                   size: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT, part_pieces: int = PART_PIECES) -> DataFrame:
    """Place all tokens of every text in as few sequences as possible.

    docs: any table with a whole-number id and a text; other columns are
    ignored. A text is encoded with the vocabulary file and closed with the id
    ``end``; a null or empty text is that id alone. Texts of more than ``size``
    tokens are cut into full pieces, the first of which takes what is left over.
    Returns one row per piece: id, piece (from 0), start (tokens of its text
    before it), length, ids_crc32 (checksum of its ids as little-endian 32-bit
    numbers), sequence_id and offset (its place there, without gaps). Repeated
    rows and rows without an id are packed once each; an empty table gives an
    empty result.
    """
    pieces = saved(map_batches(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")),
                               _cut("id", "text", size, end, vocabulary), PIECES), "certified-packing")
    placed = map_batches(pieces.where(F.col("length") == size), _own_sequences, PLACES)

    waiting = pieces.where(F.col("length") < size)
    counts = np.zeros(size + 1, np.int64)
    for row in waiting.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    bound, settled, held = np.ceil(least_sequences(counts) - 1e-6), 0, None
    for exchange in range(EXCHANGES):
        parts = max(1, -(-waiting.count() // part_pieces))
        packed = _packed(waiting, parts, size, exchange)
        # Every sequence has one piece at its start.
        given_up, kept = (packed.where(f"offset = 0 and {side}").count() for side in ("given_up", "not given_up"))
        if held is not None and given_up + kept >= held[1]:
            break
        if held is not None:
            placed = placed.union(held[0].where("not given_up").drop("given_up"))
        held = packed, given_up
        settled += kept
        if parts == 1 or settled + given_up <= bound:
            break
        waiting = packed.where("given_up").select(*pieces.columns)
    return placed.union(held[0].drop("given_up"))


def fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in as few sequences of 2048 tokens as possible."""
    return pack_certified(read(spark, data_dir, "documents"), default_byte_vocabulary()).withColumnRenamed("id", "doc_id")
