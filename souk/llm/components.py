"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.tables import discard, map_batches, saved

# Links that one task joins up before any are shuffled.
LINKS_PER_TASK = 200_000


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a task's links to the smallest node that it reaches by them."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for high, low in zip(batch.column("high").to_pylist(), batch.column("low").to_pylist()):
            one, other = root(high), root(low)
            above[max(one, other)] = min(one, other)
    ends = [(node, low) for node in above if (low := root(node)) != node]
    yield pa.record_batch([pa.array([node for node, _ in ends], pa.int64()),
                           pa.array([low for _, low in ends], pa.int64())], ["high", "low"])


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")) \
        .union(edges.select("high", "low"))
    smallest = both.groupBy("node").agg(F.min("other").alias("best"))
    return edges.join(smallest, edges.low == smallest.node) \
        .select("high", F.least("low", "best").alias("low")).distinct()


def _onto_smallest(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("best"))
    joined = edges.join(smallest, edges.high == smallest.node)
    return joined.select(F.explode(F.array(
        F.struct(F.col("high"), F.col("best").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("best").alias("low")))).alias("edge")) \
        .select("edge.*").where("high <> low").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, root) for every linked node; root is the smallest node reachable.

    links holds pairs of numbers in two columns; order, repeats, nulls and
    links of a node to itself do not matter. Tasks of bounded size join up
    their own links first; if there are several tasks, passes over the links
    that are left join up the rest. Each pass shuffles only these links, a
    hub's links are split over tasks by the skew join, and each pass is saved,
    so that its lineage stays short. The number of passes grows with the
    logarithm of the longest chain.
    """
    given = saved(links.select(F.greatest(left, right).cast("long").alias("high"), F.least(left, right).cast("long").alias("low"))
                  .where("high <> low"), "components")
    tasks = 1 + given.count() // LINKS_PER_TASK
    edges = saved(map_batches(given.coalesce(tasks), _joined_up, "high long, low long"), "components")
    discard(given)
    before = None
    while tasks > 1:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        closer = saved(_onto_smallest(_towards_smallest(edges)), "components")
        discard(edges)
        edges = closer
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")) \
        .union(edges.select("low", "low").distinct())
