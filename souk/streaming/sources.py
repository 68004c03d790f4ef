"""Streaming sources: topic tables read as append-only streams of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk import schemas
from souk.operators.records import RECORD_ID
from souk.sources.tables import DUPLICATE_KEYS, stream_path

def topic_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic table as a stream, from the earliest data.

    The table is one Parquet file or a folder of them; files that are added to
    the folder later arrive with the next micro-batch.
    """
    return record_stream(spark, stream_path(data_dir, table), max_files_per_trigger)


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records below any path or pattern of paths as a stream."""
    spark.conf.set(*DUPLICATE_KEYS)
    reader = spark.readStream.schema(schemas.RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_record_stream(records: DataFrame) -> DataFrame:
    """Drop copies of a record across micro-batches.

    A record counts however late it arrives, so the ids of all records stay in
    the query's state (with RocksDB as state store, on disk).
    """
    return records.dropDuplicates(RECORD_ID)
