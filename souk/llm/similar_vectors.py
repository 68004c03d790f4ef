"""Groups of embedding vectors that point the same way.

Spherical k-means cuts the space into cells. A vector is compared with all
vectors of its own cell and, as a visitor, of every cell that could hold a
partner of it, so the cells lose no link. Cells are compared in blocks of
bounded size by matrix products; a block gives link counts and its local
groups, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.tables import map_batches, read, saved
from souk.session import ship_package

SIMILARITY = 0.98

# One cell for so many vectors; k-means is fitted on a bounded sample, drawn by
# a hash of the id, and all vectors are assigned.
CELL_ROWS = 20_000
MOST_CELLS = 1_024
SAMPLE_ROWS = 20_000
PASSES = 10

# Vectors of a block; two blocks are compared by one task.
BLOCK_ROWS = 2_048


def unit_vectors(values: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spherical_kmeans(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Directions of up to ``cells`` cells; the start is spread over the sample, so runs agree."""
    centres = vectors[np.unique(np.linspace(0, len(vectors) - 1, cells).astype(int))]
    for _ in range(PASSES):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
    return centres


def _assign(centres: dict[int, np.ndarray], similarity: float):
    """Give each vector its own cell and the cells that it visits.

    Two linked vectors are at most sqrt(2 - 2 * similarity) apart, so a vector
    can have a partner in another cell only if it lies that close to the plane
    between the two cells.
    """
    reach = np.sqrt(2 - 2 * similarity) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                middle = centres.get(int(size), np.zeros((1, int(size))))
                near = unit_vectors(rows.column("vector")) @ middle.T
                own = near.argmax(axis=1)
                apart = np.sqrt(((middle[own][:, None] - middle) ** 2).sum(axis=2))
                open_to = near.max(axis=1, keepdims=True) - near <= reach * apart
                row, cell = np.nonzero(open_to)
                taken = rows.take(pa.array(row))
                yield pa.record_batch([*taken.columns, pa.array(cell.astype(np.int32)), pa.array(own[row] == cell)],
                                      [*batch.schema.names, "cell", "home"])
    return run


def local_groups(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable from each row of a symmetric link matrix."""
    roots = ids
    while True:
        best = np.minimum(roots, np.where(links, roots, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (best == roots).all():
            return roots
        roots = best


def _compare(similarity: float):
    """Links between the two blocks of a group, or within it if both are the same."""
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, block = group["id"].to_numpy(), group["block"].to_numpy()
        home = group["home"].to_numpy(zero_copy_only=False)
        vectors = unit_vectors(group["vector"].chunk(0))
        left, right = np.flatnonzero(block == group["left"][0].as_py()), np.flatnonzero(block == group["right"][0].as_py())
        links = (vectors[left] @ vectors[right].T >= similarity) & (ids[left][:, None] != ids[right])
        counts = np.zeros(len(ids), np.int64)
        counts[right] = links.sum(axis=0)
        counts[left] = links.sum(axis=1)
        linked = np.flatnonzero(counts)
        place = np.full(len(ids), -1)
        place[linked] = np.arange(len(linked))
        a, b = np.nonzero(links)
        a, b = place[left[a]], place[right[b]]
        matrix = np.zeros((len(linked), len(linked)), bool)
        matrix[a, b] = matrix[b, a] = True
        return pa.table({"id": ids[linked], "links": np.where(home[linked], counts[linked], 0),
                         "root": local_groups(matrix, ids[linked])})
    return run


def similar_vector_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                          label_column: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """Group vectors whose cosine is at least ``similarity``.

    vectors: any table with a whole-number id, an array of numbers and a
    label; other columns are ignored. Only vectors with equal labels and equal
    lengths are compared. Null vectors, zero vectors, vectors with null or
    non-finite parts and vectors without a label link with nothing. Returns
    for every row: id, n_links (vectors linked directly), component_id
    (smallest id reachable over links) and kept (true for one vector of each
    group). Rows that share an id are not compared with each other and get the
    same links. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    centres, total = {}, usable.count()
    cells = min(MOST_CELLS, 1 + total // CELL_ROWS)
    if cells > 1:
        sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("size", "vector").toArrow()
        sizes = sample["size"].to_numpy()
        for size in np.unique(sizes):
            chosen = sample.filter(pa.array(sizes == size)).combine_chunks()["vector"].chunk(0)
            centres[int(size)] = spherical_kmeans(unit_vectors(chosen), cells)

    placed = saved(map_batches(usable, _assign(centres, similarity),
                               "id long, label string, vector array<double>, size int, cell int, home boolean"),
                   "similar-vectors")
    place = ["label", "size", "cell"]
    blocks = placed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    pairs = placed.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select(*place, "id", "vector", "home", "block", F.least("block", "other").alias("left"),
                F.greatest("block", "other").alias("right"))
    found = saved(pairs.groupBy(*place, "left", "right")
                  .applyInArrow(_compare(similarity), "id long, links long, root long"), "similar-vectors")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links")).withColumnRenamed("id", "node")
    groups = connected_components(found, "id", "root").join(links, "node")
    return rows.select("id").join(groups, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and the group it belongs to."""
    return similar_vector_groups(read(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
