"""Groups of texts whose word shingles overlap: a prefix-tree similarity join.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. All sets are put into one global order, rare shingles first, so two
linked texts must share a shingle within a short prefix of both. The prefixes
are dealt out by shingle; texts that meet there are compared exactly, by
walking a prefix tree of the ordered sets. A few comparisons for each text
join most copies into groups; after them only members of different groups are
compared, again a few for each text at a time, until so few pairs are left
that all are compared. So a family of thousands of copies costs thousands of
comparisons, not millions, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.tables import discard, map_batches, partitions, read, saved
from souk.llm.words import Words, mix, read_words, slices

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75

# The frequency table has 2**CELL_BITS counters whatever the size of the input,
# kept in CELL_PARTS parts. It only decides the global order, so shingles that
# share a counter cost time at most, never a link.
CELL_BITS = 20
CELL_PARTS = 256

# Texts compared with one other text by one task.
GROUP_SIZE = 200

# Most turns of a few comparisons for every text, first with one text of its meeting,
# then in circles, before all texts that are still apart are compared.
TURNS = 3
# Pairs compared in one turn at a meeting: so many for each text, and so many more.
PAIRS_PER_TEXT = 8
FEW_PAIRS = 1000

POSTING = np.dtype([("shingle", "<u8"), ("text_class", "<i8"), ("size", "<u4"), ("place", "<u4")])


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a slice.

    A document with fewer words than a shingle has its whole text as its only
    shingle; one without words has none.
    """
    windows, counts = words.window_hashes(SHINGLE_WORDS), words.window_counts(SHINGLE_WORDS)
    sets = []
    for start, end, count in zip(words.bounds[:-1], words.bounds[1:], counts):
        if count:
            sets.append(np.unique(windows[start:start + count]))
        else:
            sets.append(words.span_hash(start, end) if end > start else np.zeros(0, np.uint64))
    return sets


def set_class(shingles: np.ndarray) -> int:
    """A 64-bit digest that texts with equal shingle sets share."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def needed_overlap(left, right, percent: int):
    """Smallest intersection of two sets of these sizes that reaches the threshold."""
    return -(-percent * (left + right) // (100 + percent))


def _describe(id_column: str, text_column: str):
    """Per document its set size and class; per task the shingle counts by table cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_shingles", "text_class", "part", "counts"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in slices(batches, text_column):
            sets = shingle_sets(read_words(batch.column(text_column), lower=True))
            hashes = np.concatenate(sets)
            cells += np.bincount((hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64),
                                 minlength=len(cells)).astype(np.uint32)
            empty = pa.nulls(len(batch))
            yield pa.record_batch([
                batch.column(id_column).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_class(s) if len(s) else None for s in sets], pa.int64()),
                empty.cast(pa.int32()), empty.cast(pa.binary())], names)
        if cells.any():
            empty = pa.nulls(CELL_PARTS)
            yield pa.record_batch([empty.cast(t) for t in types[:3]] + [
                pa.array(range(CELL_PARTS), pa.int32()),
                pa.array([part.tobytes() for part in cells.reshape(CELL_PARTS, -1)], pa.binary())], names)
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each part and reduce them to logarithmic frequency classes."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
    yield pa.record_batch([
        pa.array(list(sums), pa.int32()),
        pa.array([(4 * np.log2(s + 1)).astype(np.uint8).tobytes() for s in sums.values()], pa.binary())],
        ["part", "classes"])


def _frequency_classes(described: DataFrame) -> bytes:
    """The frequency class of every table cell: one megabyte, whatever the input."""
    parts = map_batches(described.where("part is not null").select("part", "counts").repartition("part"),
                        _add_counts, "part int, classes binary")
    found = {row.part: bytes(row.classes) for row in parts.collect()}
    empty = bytes((1 << CELL_BITS) // CELL_PARTS)
    return b"".join(found.get(part, empty) for part in range(CELL_PARTS))


def in_global_order(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A sorted set in the order all texts share: rare shingles first, then by hash."""
    frequency = classes[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    return shingles[np.argsort(frequency, kind="stable")]


def _prefixes(text_column: str, percent: int, buckets: int, shared):
    """The first shingles of every text, packed by bucket of the shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            found, seen = [], set()
            for part in slices(iter([batch]), text_column):
                for shingles in shingle_sets(read_words(part.column(text_column), lower=True)):
                    n = len(shingles)
                    if not n or (own := set_class(shingles)) in seen:
                        continue
                    seen.add(own)
                    first = in_global_order(shingles, classes)[:n + 1 + -percent * n // 100]
                    rows = np.empty(len(first), POSTING)
                    rows["shingle"], rows["text_class"], rows["size"] = first, own, n
                    rows["place"] = np.arange(len(first))
                    found.append(rows)
            if not found:
                continue
            rows = np.concatenate(found)
            bucket = (rows["shingle"] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            used, starts = np.unique(bucket[order], return_index=True)
            rows = rows[order]
            yield pa.record_batch([
                pa.array(used, pa.int32()),
                pa.array([x.tobytes() for x in np.split(rows, starts[1:])], pa.binary())], ["bucket", "postings"])
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that share a prefix shingle, one meeting for each set of texts that meets."""
    rows = [np.frombuffer(x.as_buffer(), POSTING) for batch in batches for x in batch.column("postings")]
    if not rows:
        return
    rows = np.concatenate(rows)
    rows = rows[np.lexsort((rows["text_class"], rows["shingle"]))]
    fresh = np.r_[True, (rows["shingle"][1:] != rows["shingle"][:-1])
                  | (rows["text_class"][1:] != rows["text_class"][:-1])]
    rows = rows[fresh]
    starts = np.flatnonzero(np.r_[True, rows["shingle"][1:] != rows["shingle"][:-1]])
    lengths = np.diff(np.r_[starts, len(rows)])
    meeting = np.add.reduceat(mix(rows["text_class"].astype(np.uint64)), starts)
    several = np.repeat(lengths > 1, lengths)
    meeting, rows = np.repeat(meeting, lengths)[several], rows[several]
    if not len(rows):
        return
    order = np.lexsort((rows["text_class"], meeting))
    meeting, rows = meeting[order], rows[order]
    kept = np.flatnonzero(np.r_[True, (meeting[1:] != meeting[:-1])
                                | (rows["text_class"][1:] != rows["text_class"][:-1])])
    place, rows = np.minimum.reduceat(rows["place"], kept), rows[kept]
    yield pa.record_batch([pa.array(meeting[kept].view(np.int64)), pa.array(rows["text_class"]),
                           pa.array(rows["size"].astype(np.int64)), pa.array(place.astype(np.int64))],
                          ["meeting", "text_class", "size", "place"])


class PrefixTree:
    """Ordered sets with their common beginnings shared.

    The sets are held in the order of a walk through the tree, each with the
    depth at which it leaves the branch of the set before it.
    """

    STEP = 64

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.shared = [0]
        for one, other in zip(self.sets, self.sets[1:]):
            n = min(len(one), len(other))
            differs = np.flatnonzero(one[:n] != other[:n])
            self.shared.append(int(differs[0]) if len(differs) else n)

    def linked(self, query: np.ndarray, percent: int) -> list[int]:
        """Indices of the sets whose overlap with the query reaches the threshold.

        The overlap gathered along a branch serves every set below it, and a
        set is left as soon as the shingles it has left cannot reach the
        threshold any more.
        """
        known, found = np.sort(query), []
        path, valid = np.zeros(1, np.int64), 0
        for index, one, shared in zip(self.order, self.sets, self.shared):
            valid = depth = min(valid, shared)
            path = path[:depth + 1]
            needed = needed_overlap(len(known), len(one), percent)
            while depth < len(one) and path[-1] + len(one) - depth >= needed:
                step = one[depth:depth + self.STEP]
                at = np.minimum(np.searchsorted(known, step), len(known) - 1)
                path = np.concatenate([path, path[-1] + np.cumsum(known[at] == step)])
                depth += len(step)
            valid = depth
            if depth == len(one) and path[-1] >= needed:
                found.append(index)
        return found


def _compare(percent: int, shared):
    """Compare the first text of a group with all others of it."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        classes = np.frombuffer(shared.value, np.uint8)
        first, sets = group["first_class"].iloc[0], {}
        for part in slices(iter([pa.record_batch([pa.array(group["text"], pa.string())], ["text"])]), "text"):
            for shingles in shingle_sets(read_words(part.column(0), lower=True)):
                if len(shingles):
                    sets[set_class(shingles)] = in_global_order(shingles, classes)
        query = sets.pop(first, None)
        others = list(set(group["text_class"]) & sets.keys())
        hits = PrefixTree([sets[x] for x in others]).linked(query, percent) if query is not None and others else []
        return pd.DataFrame({"left": np.full(len(hits), first, np.int64),
                             "right": np.array([others[i] for i in hits], np.int64)})
    return run


def _links(pairs: DataFrame, texts: DataFrame, percent: int, shared) -> DataFrame:
    """The pairs (first_class, text_class) that reach the threshold.

    texts: a text for each class. Only those that stand in a pair are fetched.
    A text with many partners is compared in groups of bounded size.
    """
    groups = pairs.groupBy("first_class").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("groups"))
    members = pairs.join(groups, "first_class") \
        .withColumn("part", F.pmod(F.xxhash64("text_class"), "groups"))
    firsts = groups.select("first_class", F.col("first_class").alias("text_class"),
                           F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    wanted = members.select("first_class", "text_class", "part").union(firsts).join(texts, "text_class")
    return saved(wanted.select("first_class", "part", "text_class", "text").groupBy("first_class", "part")
                 .applyInPandas(_compare(percent, shared), "left long, right long"), "similar-texts")


def _firsts(members: DataFrame, *more: str) -> DataFrame:
    """The members as the other side of a pair."""
    return members.select("meeting", *more, *(F.col(c).alias(f"first_{c.removeprefix('text_')}")
                                              for c in ("text_class", "size", "place", "root")))


def _with_one(members: DataFrame) -> DataFrame:
    """Pair the text of each meeting that has the fewest shingles of its own with all others.

    In a family of copies that is the one nearest to their original, and the same at most meetings.
    """
    own = members.groupBy("text_class").agg(F.min("place").alias("own"))
    ones = members.join(own, "text_class").groupBy("meeting") \
        .agg(F.min(F.struct("own", "text_class", "size", "place", "root")).alias("one")) \
        .select("meeting", "one.*")
    return members.join(_firsts(ones), "meeting").where("root <> first_root")


def _circles(members: DataFrame) -> DataFrame:
    """The largest group of each meeting, and into how many circles its texts are drawn.

    The more pairs of texts in different groups there are for each text, the
    more circles. With one circle, all these pairs are compared.
    """
    present = members.groupBy("meeting", "root").agg(F.count("*").cast("double").alias("n"))
    pairs = (F.pow(F.sum("n"), 2) - F.sum(F.pow("n", F.lit(2)))) / 2
    halvings = F.ceil(F.log2(pairs / (PAIRS_PER_TEXT * F.sum("n") + FEW_PAIRS)))
    return present.groupBy("meeting").agg(F.max(F.struct("n", "root")).alias("largest"), halvings.alias("halvings")) \
        .select("meeting", F.col("largest.root").alias("largest"), F.expr("shiftleft(1L, cast(greatest(halvings, 0) as int))").alias("circles"))


def _in_circles(members: DataFrame, circles: DataFrame, turn: int) -> DataFrame:
    """Pair the texts of each circle that are in different groups.

    The circles are drawn anew every turn and are the same for meetings of as many circles.
    Members of the largest group only meet those outside it.
    """
    drawn = members.join(circles, "meeting").withColumn("circle", F.pmod(F.xxhash64("text_class", F.lit(turn)), "circles"))
    others = _firsts(drawn.where("root <> largest"), "circle")
    return drawn.join(others, ["meeting", "circle"]).where("root = largest or root < first_root")


def _still_open(members: DataFrame, percent: int) -> DataFrame:
    """Leave out meetings within one group, and texts that can link with nobody at their meeting.

    The shingles of a text before its place at a meeting are not shared with
    those it first meets there. If too few follow for a link with even the
    smallest text present, the text need not be compared at this meeting.
    """
    present = members.groupBy("meeting").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                             F.min("size").alias("smallest")) \
        .where("low <> high").select("meeting", "smallest")
    return members.join(present, "meeting") \
        .where(f"(size - place) * {100 + percent} >= {percent} * (size + greatest(smallest, ceil({percent} * size / 100)))") \
        .drop("smallest")


def _possible(left: str, right: str, percent: int) -> str:
    """Condition: the sizes and the places of the first common shingle allow a link."""
    n, m, i, j = (f"{left}size", f"{right}size", f"{left}place", f"{right}place")
    return f"least({n} - {i}, {m} - {j}) * {100 + percent} >= {percent} * ({n} + {m})"


def similar_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group texts by word-shingle similarity.

    docs: any table with a whole-number id and a text; other columns are
    ignored. A-Z count as a-z. Returns for every row (id, n_shingles,
    component_id): the size of its set of distinct five-word shingles and the
    smallest id reachable over links of at least ``percent`` similarity. Texts
    that are null, empty or without words have no shingles and link with
    nothing; a text of fewer than five words has one shingle. Repeated rows
    each give a row. A row without an id gives a row too, but never names a
    group. An empty table gives an empty result. Shingles and sets are compared by
    64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = saved(map_batches(texts, _describe("id", "text"),
                                  "id long, n_shingles long, text_class long, part int, counts binary"),
                      "similar-texts")
    shared = spark.sparkContext.broadcast(_frequency_classes(described))
    rows = described.where("part is null").select("id", "n_shingles", "text_class")
    owners = rows.where("text_class is not null and id is not null").groupBy("text_class") \
        .agg(F.min("id").alias("id"))

    n = partitions(spark)
    postings = map_batches(texts.select("text"), _prefixes("text", percent, 4 * n, shared),
                           "bucket int, postings binary")
    # Tasks name a meeting by its texts, so the same meeting found by many tasks counts once.
    meetings = map_batches(postings.repartition(n, "bucket"), _meetings,
                           "meeting long, text_class long, size long, place long") \
        .groupBy("meeting", "text_class").agg(F.max("size").alias("size"), F.min("place").alias("place"))
    met = saved(meetings.withColumn("root", F.col("text_class")), "similar-texts")
    members = saved(_still_open(_still_open(met, percent), percent), "similar-texts")
    discard(met)
    # Most texts meet nobody. The others are set apart once, so that no turn shuffles the whole collection.
    wanted = saved(members.select("text_class").distinct().join(owners, "text_class").join(texts, "id")
                   .select("text_class", "text"), "similar-texts")
    links = tested = None
    for turn in range(TURNS + 1):
        if turn:
            circles = _circles(members)
            circles = saved(circles if turn < TURNS else circles.withColumn("circles", F.lit(1).cast("long")), "similar-texts")
        pairs = (_in_circles(members, circles, turn) if turn else _with_one(members)) \
            .where(_possible("", "first_", percent)) \
            .select(F.least("first_class", "text_class").alias("first_class"),
                    F.greatest("first_class", "text_class").alias("text_class")).distinct()
        pairs = saved(pairs if tested is None else
                      pairs.join(tested, ["first_class", "text_class"], "left_anti"), "similar-texts")
        found = _links(pairs, wanted, percent, shared)
        tested, links = (pairs, found) if tested is None else (tested.union(pairs), links.union(found))
        if turn:
            # A meeting of one circle is finished.
            unfinished = circles.where("circles > 1")
            if unfinished.isEmpty():
                break
            left = members.join(unfinished, "meeting", "left_semi")
        else:
            left = members
        groups = connected_components(links, "left", "right")
        known = left.drop("root").join(groups, F.col("text_class") == groups.node, "left") \
            .select("meeting", "text_class", "size", "place", F.coalesce("root", "text_class").alias("root"))
        fewer = saved(_still_open(known, percent), "similar-texts")
        discard(members)
        members = fewer
    discard(wanted)

    # The last groups are formed of ids, so that each is named by its smallest.
    ends = links.join(owners.select(F.col("text_class").alias("left"), F.col("id").alias("left_id")), "left") \
        .join(owners.select(F.col("text_class").alias("right"), F.col("id").alias("right_id")), "right")
    groups = connected_components(ends, "left_id", "right_id")
    named = owners.join(groups, owners.id == groups.node, "left") \
        .select("text_class", F.coalesce("root", "id").alias("component_id"))
    return rows.join(named, "text_class", "left") \
        .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id of its group of near copies."""
    return similar_text_groups(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
