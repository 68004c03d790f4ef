"""Find the phrases of each language whose words stand together more often than by chance.

First, every task counts the phrases of one to five words that it meets, by
64-bit hash, and sends the counts to hash partitions. Each partition merges them
into one Misra-Gries summary. Its capacity exceeds the partition's number of
phrases divided by the wanted frequency, so every phrase as frequent as that
stays in it, however many rare ones pass through. The surviving hashes set bits
of a map of fixed size. A second pass over the texts counts exactly, by their
words, the phrases that the map lets through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.tables import map_batches, read, saved
from souk.llm.words import Words, byte_set, mix, read_words, slices

LONGEST = 5
LEAST_FREQUENCY = 100
TOP = 2000

# A phrase never reaches over one of these; words end at them and at blanks and tabs.
BREAKS = b".,;:!?\n\v\f\r"
_BREAKS, _ENDS = byte_set(BREAKS), byte_set(BREAKS + b" \t")

# Summaries, each for the hashes with the same first bits.
PARTITION_BITS = 8
PARTITIONS = 1 << PARTITION_BITS
# Bits of a hash by which a summary tells phrases apart. Those that share them are
# counted as one, so a frequent phrase is never missed.
KEY_BITS = 32

# Size of the map of surviving hashes: 16 MB, whatever the input. Rare phrases that
# share a bit with a frequent one are counted too and dropped by their count.
MAP_BITS = 27

# Phrases counted at a time by one task.
HELD = 2_000_000


def _language_keys(languages: pa.Array) -> np.ndarray:
    """A number for each row's language."""
    coded = languages.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[coded.indices.to_numpy()]


def _phrases(batch: pa.RecordBatch) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of a slice, and for every length the first words and hashes of its phrases."""
    words = read_words(batch.column("text"), lower=True, separators=_ENDS)
    text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
    # Words stand in one piece of one text when neither number changes between them.
    piece = np.r_[0, np.cumsum(_BREAKS[words.data])][words.starts] + text
    languages = _language_keys(batch.column("lang"))[text]
    found = []
    for length in range(1, LONGEST + 1):
        first = np.flatnonzero(piece[length - 1:] == piece[:max(len(piece) - length + 1, 0)]) if len(piece) >= length else np.zeros(0, np.int64)
        found.append((first, mix(words.window_hashes(length)[first] ^ languages[first])))
    return words, found


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words by language, and phrases by hash partition."""
    masses = np.zeros(PARTITIONS, np.int64)
    for batch in slices(batches, "text"):
        words, found = _phrases(batch)
        yield pa.record_batch([batch.column("lang"), pa.array(np.diff(words.bounds)), pa.nulls(len(batch), pa.int64())],
                              ["lang", "words", "partition"])
        for _, hashes in found:
            masses += np.bincount((hashes >> np.uint64(64 - PARTITION_BITS)).astype(np.int64), minlength=PARTITIONS)
    yield pa.record_batch([pa.nulls(PARTITIONS, pa.string()), pa.array(masses), pa.array(np.arange(PARTITIONS))],
                          ["lang", "words", "partition"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct phrases met, packed by hash partition."""
    def packed() -> pa.RecordBatch:
        hashes = np.concatenate(held)
        held.clear()
        hashes >>= np.uint64(64 - PARTITION_BITS - KEY_BITS)
        hashes.sort()
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        counts = np.diff(starts, append=len(hashes)).astype("<u4")
        hashes = hashes[starts]
        edges = np.searchsorted(hashes, np.arange(PARTITIONS + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
        offsets = pa.py_buffer((4 * edges).astype(np.int32))
        return pa.record_batch([pa.array(np.arange(PARTITIONS)), *(
            pa.Array.from_buffers(pa.binary(), PARTITIONS, [None, offsets, pa.py_buffer(x)]) for x in (hashes.astype("<u4"), counts))],
            ["partition", "hashes", "counts"])

    held: list[np.ndarray] = []
    for batch in slices(batches, "text"):
        held += [hashes for _, hashes in _phrases(batch)[1]]
        if sum(map(len, held)) > HELD:
            yield packed()
    if any(map(len, held)):
        yield packed()


class Summary:
    """A mergeable Misra-Gries summary.

    Keeps at most ``capacity`` keys between merges. A key that occurs more than
    (all occurrences) / (capacity + 1) times is always among them, and its true
    count is at most ``missed`` above the kept one.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of distinct keys."""
        self.keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            # Take the largest count that finds no room from every key.
            surplus = len(self.keys) - self.capacity - 1
            least = int(np.partition(self.counts, surplus)[surplus])
            self.counts -= least
            self.missed += least
            kept = self.counts > 0
            self.keys, self.counts = self.keys[kept], self.counts[kept]

    def frequent(self, least: int) -> np.ndarray:
        """The keys that may occur ``least`` times."""
        return self.keys[self.counts + self.missed >= least]


def _survivors(capacities: list[int], least: int):
    """Each partition's share of the map of surviving hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for partition, hashes, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if partition not in summaries:
                    summaries[partition] = Summary(capacities[partition])
                summaries[partition].merge(np.frombuffer(hashes.as_buffer(), "<u4"), np.frombuffer(counts.as_buffer(), "<u4"))
        for partition, summary in summaries.items():
            bits = np.zeros(1 << (MAP_BITS - PARTITION_BITS), bool)
            bits[summary.frequent(least) >> np.uint64(KEY_BITS + PARTITION_BITS - MAP_BITS)] = True
            yield pa.record_batch([pa.array([partition]), pa.array([np.packbits(bits).tobytes()])], ["partition", "bits"])
    return run


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _written(words: Words, first: np.ndarray, length: int) -> pa.Array:
    """The phrases from the given words on, in lower case, joined by single blanks."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    # Of what stands between two words, one byte is kept and made a blank.
    kept = inside.copy()
    kept[words.ends[words.ends < len(kept)]] = True
    data = np.where(inside, words.data, 32)[kept]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    place = np.r_[0, np.cumsum(kept)]
    starts, sizes = place[words.starts[first]], place[words.ends[first + length - 1]] - place[words.starts[first]]
    offsets = np.r_[0, np.cumsum(sizes)]
    data = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _exact(survivors):
    """Counts of the phrases that the map lets through, by their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(survivors.value, np.uint8)
        for batch in slices(batches, "text"):
            words, found = _phrases(batch)
            text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            for length, (first, hashes) in enumerate(found, 1):
                bit = _bit(hashes)
                let_through = (bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)
                _, example, counts = np.unique(hashes[let_through], return_index=True, return_counts=True)
                first = first[let_through][example]
                yield pa.record_batch([batch.column("lang").take(pa.array(text[first])), _written(words, first, length),
                                       pa.array(np.full(len(first), length, np.int32)), pa.array(counts)],
                                      ["lang", "phrase", "length", "count"])
    return run


def frequent_phrases(texts: DataFrame, capacities: list[int], least: int) -> DataFrame:
    """Exact counts of all phrases (lang, phrase, length, count) that occur ``least`` times in their language."""
    spark = texts.sparkSession
    counted = map_batches(texts, _counted, "partition long, hashes binary, counts binary")
    shares = map_batches(counted.repartition(PARTITIONS, "partition"), _survivors(capacities, least), "partition long, bits binary")
    found = {row["partition"]: bytes(row["bits"]) for row in shares.collect()}
    empty = bytes((1 << MAP_BITS) // 8 // PARTITIONS)
    survivors = spark.sparkContext.broadcast(b"".join(found.get(partition, empty) for partition in range(PARTITIONS)))
    return map_batches(texts, _exact(survivors), "lang string, phrase string, length int, count long") \
        .groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = LEAST_FREQUENCY,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of every language, by how much more often than by chance they occur.

    docs: any table with a text and a language; other columns are ignored. A-Z
    count as a-z. A phrase that occurs a times, at least ``least``, is cut in
    two where that gives the lowest score floor(1000 * a * n / (l * r)): l and r
    are the counts of its two parts and n all words of the language. A phrase
    is left out when a longer one that holds it occurs as often. Returns lang,
    rank (from 1), phrase, a, l, r, n and score, by descending score, then
    descending a, then phrase. A null language is ``und``; null and empty texts
    have no words; repeated rows count each time; an empty table gives an empty
    result.
    """
    texts = docs.select(F.coalesce(language_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    totals = saved(map_batches(texts, _totals, "lang string, words long, partition long")
                   .groupBy("lang", "partition").agg(F.sum("words").alias("n")), "phrases")
    masses = {row["partition"]: row["n"] for row in totals.where("partition is not null").collect()}
    phrases = saved(frequent_phrases(texts, [masses.get(p, 0) // least + 1 for p in range(PARTITIONS)], least), "phrases")

    words = F.split("phrase", " ")
    # A phrase holds two phrases that are one word shorter. A longer one that occurs as often means that these do.
    shorter = phrases.where("length > 2").select("lang", "count", F.explode(F.array(
        F.array_join(F.slice(words, 1, F.col("length") - 1), " "), F.array_join(F.slice(words, 2, F.col("length") - 1), " "))).alias("phrase"))
    covered = shorter.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    candidates = phrases.where("length > 1").join(covered, ["lang", "phrase"], "left").where("longer is null or longer < count")

    cut = candidates.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"),
                            F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
                            F.array_join(F.slice(words, F.col("k") + 1, F.col("length") - F.col("k")), " ").alias("right"))
    part = {side: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(side)) for side, name in (("l", "left"), ("r", "right"))}
    n = totals.where("partition is null").select("lang", "n")
    score = F.expr("cast(1000 as decimal(4, 0)) * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0))"
                   " div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    scored = cut.join(part["l"], ["lang", "left"]).join(part["r"], ["lang", "right"]).join(n, "lang").withColumn("score", score) \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read(spark, data_dir, "documents"))
