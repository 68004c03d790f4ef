"""Remove passages that stand more than once in a text collection.

Seed and extend: every window of words is represented by one seed, the
smallest hash among the shorter word runs inside it (winnowing), so equal
windows always share their seed. Texts are joined on their seeds; where a seed
occurs twice it is extended both ways to the windows around it, the windows
are compared, and overlapping repeats grow together to maximal ones. Nothing is
paired: a seed's occurrences are compared by sorting, so a passage in a
million documents costs a million entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.tables import map_batches, partitions, read
from souk.llm.words import read_words, slices

WINDOW_WORDS = 35
SEED_WORDS = 12

# Bytes of a window's hash that are kept beside its seed's 64 bits.
CHECK_BYTES = 5

RUN = np.dtype([("seed", "<u8"), ("text", "<i8"), ("start", "<u4"), ("windows", "<u4")])


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of the size values from each place on; the end is cut short."""
    smallest, width = values, 1
    while width < size:
        step = min(width, size - width)
        shifted = np.concatenate([smallest[step:], np.full(min(step, len(smallest)), np.iinfo(values.dtype).max,
                                                           values.dtype)])
        smallest, width = np.minimum(smallest, shifted), width + step
    return smallest


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows begins that are equal in all columns."""
    begins = np.ones(len(columns[0]), bool)
    if len(begins) > 1:
        begins[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(begins)


def _seeds(size: int, buckets: int):
    """The windows of every text as runs with a common seed, packed by bucket of the seed.

    Windows that occur twice within a slice are known to be repeats at once:
    they go out as found, and only their first occurrence is asked about
    elsewhere. So a passage that very many texts share sends one entry per
    slice to its bucket, not one per text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = read_words(batch.column("text"))
            documents, places = words.window_places(size)
            if not len(places):
                continue
            texts = batch.column("key").to_numpy()[documents]
            starts = places - words.bounds[documents]
            windows = words.window_hashes(size)[places]
            seeds = smallest_in_window(words.window_hashes(SEED_WORDS), size - SEED_WORDS + 1)[places]
            _, first, same, count = np.unique(windows, return_index=True, return_inverse=True, return_counts=True)

            known = np.flatnonzero(count[same] > 1)
            if len(known):
                begins = _runs(texts[known], starts[known] - np.arange(len(known)))
                found = np.empty(len(begins), RUN)
                found["seed"], found["text"], found["start"] = 0, texts[known][begins], starts[known][begins]
                found["windows"] = np.diff(np.r_[begins, len(known)])
                yield pa.record_batch([pa.array([int(texts[0]) % buckets], pa.int32()), pa.array([found.tobytes()]),
                                       pa.array([None], pa.binary())], ["bucket", "runs", "checks"])

            asked = np.sort(first)
            begins = _runs(seeds[asked], texts[asked], starts[asked] - np.arange(len(asked)))
            lengths = np.diff(np.r_[begins, len(asked)])
            rows = np.empty(len(begins), RUN)
            rows["seed"], rows["text"] = seeds[asked][begins], texts[asked][begins]
            rows["start"], rows["windows"] = starts[asked][begins], lengths
            bucket = (rows["seed"] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            windows = windows[asked][np.argsort(np.repeat(bucket, lengths), kind="stable")]
            checks = windows.view(np.uint8).reshape(-1, 8)[:, :CHECK_BYTES]
            used, at = np.unique(bucket[order], return_index=True)
            rows, ends = rows[order], np.cumsum(lengths[order])
            yield pa.record_batch([
                pa.array(used, pa.int32()), pa.array([x.tobytes() for x in np.split(rows, at[1:])], pa.binary()),
                pa.array([x.tobytes() for x in np.split(checks, ends[at[1:] - 1])], pa.binary())],
                ["bucket", "runs", "checks"])
    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occur elsewhere, from all occurrences of some seeds."""
    def found(texts, starts, windows):
        return pa.record_batch([pa.array(texts, pa.int64()), pa.array(starts.astype(np.int64)),
                                pa.array(windows.astype(np.int64))], ["key", "start", "windows"])

    runs, checks = [], []
    for batch in batches:
        for packed, check in zip(batch.column("runs"), batch.column("checks")):
            rows = np.frombuffer(packed.as_buffer(), RUN)
            if check.is_valid:
                runs.append(rows)
                checks.append(np.frombuffer(check.as_buffer(), np.uint8).reshape(-1, CHECK_BYTES))
            else:
                yield found(rows["text"], rows["start"], rows["windows"])
    if not runs:
        return
    rows = np.concatenate(runs)
    _, same, count = np.unique(rows["seed"], return_inverse=True, return_counts=True)
    several = count[same] > 1
    windows = np.concatenate(checks)[np.repeat(several, rows["windows"])]
    rows, same = rows[several], same[several]
    if not len(rows):
        return
    lengths = rows["windows"].astype(np.int64)
    check = np.zeros((len(windows), 8), np.uint8)
    check[:, :CHECK_BYTES] = windows
    check, seed = check.view(np.uint64).ravel(), np.repeat(same, lengths)
    order = np.lexsort((check, seed))
    begins = _runs(seed[order], check[order])
    sizes = np.diff(np.r_[begins, len(order)])
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    run = np.repeat(np.arange(len(rows)), lengths)[repeated]
    if not len(run):
        return
    starts = (np.arange(len(repeated)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[repeated] \
        + rows["start"][run]
    begins = _runs(run, starts - np.arange(len(starts)))
    yield found(rows["text"][run[begins]], starts[begins], np.diff(np.r_[begins, len(run)]))


def _cut(size: int):
    """Drop the words that repeated windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, totals, removed = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("found")):
                words = text.as_py().split() if text.is_valid else []
                totals.append(len(words))
                cut = 0
                if found.is_valid:
                    starts, windows = found.values.field(0).to_numpy(), found.values.field(1).to_numpy()
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + windows + size - 1, -1)
                    free = np.cumsum(edges[:-1]) == 0
                    words = list(compress(words, free.tolist()))
                    cut = totals[-1] - len(words)
                removed.append(cut)
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that belongs to a repeated window of ``window_words`` words.

    docs: any table with a whole-number id and a text; other columns are
    ignored. A window is repeated when its words also start anywhere else, in
    another text or in the same one, overlapping or not; all occurrences go,
    and windows are judged on the texts as given. Words are compared exactly as
    written. Returns for every row (id, n_words, n_removed, kept_text), the
    kept words joined by one space. Null, empty and short texts have no
    windows and keep all their words (null: none). Repeated rows each count as
    an occurrence and each give a row; an empty table gives an empty result.
    Windows are compared by hashes of 104 bits.
    """
    if window_words <= SEED_WORDS:
        raise ValueError(f"a window needs more than {SEED_WORDS} words")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(id_column, text_column).alias("key"))
    n = partitions(spark)
    packed = map_batches(texts.select("key", "text"), _seeds(window_words, 4 * n),
                         "bucket int, runs binary, checks binary")
    repeats = map_batches(packed.repartition(n, "bucket"), _extend, "key long, start long, windows long") \
        .groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    return map_batches(texts.join(repeats, "key", "left").select("id", "text", "found"), _cut(window_words),
                       "id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, of words in repeated passages, and the digest of what is kept."""
    return remove_repeated_passages(read(spark, data_dir, "documents")) \
        .select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
