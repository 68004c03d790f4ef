"""Join and ordering helpers that keep work spread across the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the limit the frame is returned as is, so the join shuffles both
    sides on the key (with adaptive skew-join splitting) instead.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def _partition_offsets(totals: DataFrame, value: str) -> DataFrame:
    """Exclusive prefix sums of per-partition totals (one row per partition)."""
    from pyspark.sql import Window
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_before", F.coalesce(F.sum(value).over(w), F.lit(0)))


def running_sum(df: DataFrame, order_cols: list[str], value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` in the global order of ``order_cols``.

    The rows are range-partitioned on the order, each task sums its own
    sorted slice, and only the per-slice totals (one row per task) are
    combined, so no task ever holds more than its slice.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    in_schema = ranged.schema
    out_schema = StructType(in_schema.fields + [StructField("_pid", LongType()),
                                                StructField("_local", LongType())])
    value_index = in_schema.fieldNames().index(value)

    def slice_sums(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        carried = 0
        for batch in batches:
            col = batch.iloc[:, value_index].fillna(0).astype("int64")
            local = col.cumsum() + carried
            if len(col):
                carried = int(local.iloc[-1])
            batch = batch.assign(_pid=pid, _local=local)
            yield batch

    local = ranged.mapInPandas(slice_sums, out_schema)
    totals = local.groupBy("_pid").agg(F.max("_local").alias("_total"))
    offsets = _partition_offsets(totals, "_total").select("_pid", "_before")
    # one row per partition: a broadcast whose size is the partition count
    joined = local.join(F.broadcast(offsets), "_pid", "left")
    return joined.withColumn(out, F.col("_local") + F.coalesce(F.col("_before"), F.lit(0))) \
        .drop("_pid", "_local", "_before")


def number_rows(df: DataFrame, order_cols: list[str], out: str = "number",
                partitions: int | None = None) -> DataFrame:
    """1-based row numbers in a global order, computed slice by slice."""
    return running_sum(df.withColumn("_one", F.lit(1)), order_cols, "_one", out,
                       partitions).drop("_one")


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all task slots before CPU-heavy per-row work.

    A table stored as one file with one row group scans as a single task, so
    per-row parsing would use one core. When the scan has fewer partitions
    than the default parallelism, a round-robin repartition restores it; such
    an input is at most one file split per slot, so the shuffle is small.
    Large inputs scan as many partitions and, like streams, are returned
    unchanged.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
