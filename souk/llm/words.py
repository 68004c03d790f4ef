"""Vectorised word and word-window hashes over Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Because
every separator is a single byte, words are found on the UTF-8 bytes without
decoding. Hashes are 64-bit polynomial sums over per-byte random numbers,
computed for a whole slice of documents with prefix sums, so the cost is a few
array passes however many words or windows are wanted. They depend on the
words alone, never on the slice or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text handled in one go; a longer document forms a slice of its own.
SLICE_BYTES = 2_000_000

SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        base, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
    return _powers, _inverses


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span, from one prefix sum."""
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass
class Words:
    """The words of a slice of documents, in order.

    bounds[i]:bounds[i + 1] are the words of document i; starts and ends are
    byte positions in data.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def span_hash(self, start: int, end: int) -> np.ndarray:
        """Hash of the words start:end, as an array of one."""
        return _span_hashes(self.hashes[start:end], np.array([0]), np.array([end - start]))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash of the size words from each word on.

        Entries whose window would leave its document or the slice mean
        nothing; window_bounds tells which ones count.
        """
        n = len(self.hashes)
        starts = np.arange(n)
        return _span_hashes(self.hashes, starts, np.minimum(starts + size, n))

    def window_counts(self, size: int) -> np.ndarray:
        """Number of whole windows of each document."""
        return np.maximum(np.diff(self.bounds) - size + 1, 0)

    def window_places(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Document and first word, counted over the slice, of every whole window."""
        counts = self.window_counts(size)
        documents = np.repeat(np.arange(len(counts)), counts)
        return documents, np.arange(len(documents)) + (self.bounds[:-1] - np.cumsum(counts) + counts)[documents]


def byte_set(characters: bytes) -> np.ndarray:
    """Which of the 256 bytes are among the given ones."""
    known = np.zeros(256, bool)
    known[list(characters)] = True
    return known


def read_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SPACE) -> Words:
    """Find and hash the words of a text column; null counts as no text.

    lower: hash A-Z as a-z. separators: the bytes that end a word, as a ``byte_set``.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]] if data_buffer else np.zeros(0, np.uint8)
    offsets = offsets.astype(np.int64) - int(offsets[0])
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _span_hashes(values, starts, ends))


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text at most."""
    for batch in batches:
        sizes = batch.column(text).fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1] \
            if len(sizes) else np.zeros(1, np.int64)
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
