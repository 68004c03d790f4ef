"""Align the tokens of two vocabularies over the same texts.

Both vocabularies cut a text's bytes into tokens. Two tokens are linked when
their byte ranges overlap; where tokens of both end at one byte, the text is
cut into groups. All texts of a chunk are merged in lockstep: one array holds
every text's place in both token lists, and each step records one link a text
and moves on whichever token ends first. How many texts of the whole collection
hold a pair of ids linked is counted from one row per chunk and pair, and goes
back to the chunks the same way, so that neither texts nor single links are
shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from souk.llm.byte_tokens import Remembered, byte_tokenizer, default_byte_vocabulary, split_words
from souk.llm.tables import map_batches, read, saved
from souk.llm.words import slices
from souk.session import ship_package

# Tokens after which a long text goes on as one more lane of the lockstep merge,
# from the next byte at which both vocabularies end a token.
LANE_TOKENS = 512

TEXT = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
CHUNK = "chunk long, places binary, times binary, pairs binary, texts binary"


def default_piece_vocabulary() -> str:
    """The sentence-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTokenizer:
    """A sentence-piece model whose pieces hold blanks only at their start."""

    def __init__(self, model: str):
        self.model = SentencePieceProcessor(model_file=model)
        self.tokens = [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                       else self.model.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(self.model.get_piece_size())]
        self.words = Remembered(self._whole, self.tokens)

    def _whole(self, text: str) -> np.ndarray:
        ids = self.model.encode(text)
        same = b"".join(map(self.tokens.__getitem__, ids)) == f" {text}".encode()
        return np.array(ids if same else [], np.uint32)

    def encode_after_blank(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of a blank and each text, given as its words; none if their bytes are not those, or the text is empty."""
        self.words.learn(texts)
        packed = [list(map(self.words.__getitem__, words)) for words in texts]
        return [np.frombuffer(b"".join(ids) if all(ids) else b"", np.uint32) for ids in packed]


@cache
def piece_tokenizer(model: str) -> PieceTokenizer:
    """The tokenizer of a model file, loaded once per worker process."""
    return PieceTokenizer(model)


def _lanes(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First tokens of every lane, and the token of A at which it stops."""
    a, b = [a_first[:-1]], [b_first[:-1]]
    for text in np.flatnonzero(np.diff(a_first) > LANE_TOKENS):
        i, j = a_first[text], b_first[text]
        common = np.intersect1d(a_ends[i:a_first[text + 1]], b_ends[j:b_first[text + 1]], assume_unique=True)
        wanted = np.searchsorted(common, a_ends[i + LANE_TOKENS - 1:a_first[text + 1]:LANE_TOKENS])
        starts = common[np.unique(wanted)][:-1]
        a.append(np.searchsorted(a_ends, starts) + 1)
        b.append(np.searchsorted(b_ends, starts) + 1)
    a, b = np.concatenate(a), np.concatenate(b)
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    return a, b, np.r_[a[1:], a_first[-1]]


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray):
    """Links and cuts of many texts at once.

    a_ends and b_ends: where each token ends, counted over the bytes of all
    texts; a_first and b_first: the first token of every text, and the total.
    Returns the linked tokens of A and of B, and the last tokens of A and of B
    in every group, in order.
    """
    i, j, stop = _lanes(a_ends, b_ends, a_first, b_first)
    running = i < stop
    i, j, stop = i[running], j[running], stop[running]
    links, cuts = [], []
    while len(i):
        links.append((i, j))
        a, b = a_ends[i], b_ends[j]
        both = a == b
        if both.any():
            cuts.append((i[both], j[both]))
        i, j = i + (a <= b), j + (b <= a)
        running = i < stop
        if not running.all():
            i, j, stop = i[running], j[running], stop[running]
    none = [np.zeros(0, np.int64)] * 2
    left, right = (np.concatenate(x) for x in zip(none, *links))
    last_a, last_b = (np.sort(np.concatenate(x)) for x in zip(none, *cuts))
    return left, right, last_a, last_b


@cache
def _written(size: int, *ends: str) -> np.ndarray:
    """Every id as decimal text, followed by each of the given characters."""
    return np.array([[f"{i}{end}" for end in ends] for i in range(size)], object)


def _digests(a_ids, b_ids, a_first, b_first, last_a, last_b, a_size: int, b_size: int) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
    groups_a = np.searchsorted(last_a, np.arange(len(a_ids)))
    groups_b = np.searchsorted(last_b, np.arange(len(b_ids)))
    written = np.empty(len(a_ids) + len(b_ids), object)
    ends_a, ends_b = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    ends_a[last_a], ends_b[last_b] = 1, 1
    # A group's tokens of A stand before its tokens of B.
    written[np.arange(len(a_ids)) + np.r_[0, last_b + 1][groups_a]] = _written(a_size, ",", "|")[a_ids, ends_a]
    written[np.arange(len(b_ids)) + last_a[groups_b] + 1] = _written(b_size, ",", ";")[b_ids, ends_b]
    written, first = written.tolist(), (a_first + b_first).tolist()
    return [hashlib.sha256("".join(written[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip(first, first[1:])]


def _align(byte_vocabulary: str, piece_vocabulary: str):
    """One row per text, and one per chunk with its linked pairs and how often each text links them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_tokenizer(byte_vocabulary), piece_tokenizer(piece_vocabulary)
        a_sizes, b_sizes = (np.array([len(t) for t in x.tokens], np.int64) for x in (a, b))
        chunk = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            texts = [split_words(text or "") for text in batch.column("text").to_pylist()]
            own_b = b.encode_after_blank(texts)
            own_a = a.encode_after_blank([words if len(ids) else [] for words, ids in zip(texts, own_b)])
            n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (own_a, own_b))
            a_first, b_first = np.r_[0, np.cumsum(n_a)], np.r_[0, np.cumsum(n_b)]
            a_ids, b_ids = (np.concatenate(ids).astype(np.int64) for ids in (own_a, own_b))
            left, right, last_a, last_b = merge(np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids]), a_first, b_first)
            text = np.repeat(np.arange(len(batch)), n_a)
            # Distinct (text, pair), how often the text links it, and the chunk's distinct pairs.
            pairs, place = np.unique(a_ids[left] << 32 | b_ids[right], return_inverse=True)
            held, times = np.unique(text[left] * len(pairs) + place, return_counts=True)
            holder, place = np.divmod(held, max(len(pairs), 1))
            edges = np.searchsorted(holder, np.arange(len(batch) + 1))
            place, times = place.astype("<u4"), times.astype("<u4")
            none = pa.nulls(len(batch), pa.binary())
            yield pa.record_batch([
                batch.column("id"), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text[last_a], minlength=len(batch))),
                pa.array(np.bincount(text[left], minlength=len(batch))),
                pa.array(_digests(a_ids, b_ids, a_first, b_first, last_a, last_b, len(a.tokens), len(b.tokens))),
                pa.array(np.full(len(batch), chunk)),
                *(pa.array([x[p:q].tobytes() for p, q in zip(edges, edges[1:])], pa.binary()) for x in (place, times)),
                none, none], [*_names(TEXT), *_names(CHUNK)])
            if len(pairs):
                yield pa.record_batch([
                    *(pa.nulls(1, pa.string() if name == "groups_sha256" else pa.int64()) for name in _names(TEXT)),
                    pa.array([chunk]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([pairs.tobytes()]),
                    pa.array([np.bincount(place, minlength=len(pairs)).tobytes()])], [*_names(TEXT), *_names(CHUNK)])
            chunk += 1
    return run


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(", ")]


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, pairs, texts in zip(*(c.to_pylist() for c in batch.columns)):
            pairs = np.frombuffer(pairs, np.int64)
            yield pa.record_batch([pa.array(np.full(len(pairs), chunk)), pa.array(np.arange(len(pairs))), pa.array(pairs >> 32),
                                   pa.array(pairs & 0xFFFFFFFF), pa.array(np.frombuffer(texts, np.int64))],
                                  ["chunk", "place", "a", "b", "texts"])


def _sums(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Per text of one chunk, the sum of its links' counts and how many of them are their token's best."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy()[order]
    n_best, count_sum = [], []
    for places, times in zip(texts["places"], texts["times"]):
        places, times = (np.frombuffer(x.as_buffer(), "<u4").astype(np.int64) for x in (places, times))
        n_best.append(int(times[best[places]].sum()))
        count_sum.append(int((times * count[places]).sum()))
    return texts.select(_names(TEXT)).append_column("n_best", pa.array(n_best, pa.int64())) \
        .append_column("count_sum", pa.array(count_sum, pa.int64()))


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Compare how two vocabularies cut every text.

    docs: any table with a whole-number id and a text; other columns are
    ignored. A is the byte-level vocabulary, over a space and the text; B the
    sentence-piece model, which adds that space itself. Special tokens' strings
    are plain text. Returns a row for every row:
    id, n_a and n_b (tokens), n_groups (pieces between common token ends),
    n_links (overlapping token pairs), n_best (links whose pair of ids is
    linked in as many texts as any with the same id of A), count_sum (over the
    links, how many texts link that pair) and groups_sha256 (of the groups
    written as ``a1,a2|b1;a3|b2,b3``). A null or empty text, or one that the
    tokens do not reproduce byte for byte, has no tokens: zeros and an empty
    text. Repeated rows count as texts of their own.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = saved(map_batches(texts, _align(byte_vocabulary, piece_vocabulary), f"{TEXT}, {CHUNK}"), "token-alignment")
    held = map_batches(rows.where("pairs is not null").select("chunk", "pairs", "texts"), _unpack,
                       "chunk long, place long, a long, b long, texts long")
    counts = held.groupBy("a", "b").agg(F.sum("texts").alias("count")) \
        .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    answers = held.join(counts, ["a", "b"]).select("chunk", "place", "count", "best")
    return rows.where("places is not null").groupBy("chunk").cogroup(answers.groupBy("chunk")) \
        .applyInArrow(_sums, f"{TEXT}, n_best long, count_sum long")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece vocabulary cut every document."""
    return aligned_tokens(read(spark, data_dir, "documents"), default_byte_vocabulary(), default_piece_vocabulary()) \
        .withColumnRenamed("id", "doc_id")
