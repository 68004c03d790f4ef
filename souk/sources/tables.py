"""Readers for the marketplace tables stored as Parquet in one data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from souk import schemas


# A JSON object may repeat a key; the last value counts.
DUPLICATE_KEYS = ("spark.sql.variant.allowDuplicateKeys", "true")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table as a pattern: a file stream takes a plain path for a folder, a pattern also for a single file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _same_shape(actual: StructType, declared: StructType) -> bool:
    def norm(s: StructType):
        return [(f.name, f.dataType.simpleString()) for f in s.fields]
    return norm(actual) == norm(declared)


def read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet with an explicit schema; a file of another shape is an error.

    Spark fills missing columns with nulls when a schema is forced, so the
    file's own schema (footer only, no data read) is compared first.
    """
    found = spark.read.parquet(path).schema
    if not _same_shape(found, declared):
        raise ValueError(f"{path}: schema {found.simpleString()} does not match "
                         f"declared {declared.simpleString()}")
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the marketplace tables, by name; a table of another shape is an error.

    An absent ban list is an empty one.
    """
    spark.conf.set(*DUPLICATE_KEYS)
    read = read_optional if name == "bans" else read_declared
    return read(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a job has written below ``path`` in folders named after partition values; nothing written is an empty table."""
    return _or_empty(spark, lambda: spark.read.schema(schema).parquet(path), schema)


def read_optional(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a table that may not exist yet: an absent path is an empty table.

    A path that exists but cannot be read as Parquet still raises.
    """
    return _or_empty(spark, lambda: read_declared(spark, path, declared), declared)


def _or_empty(spark: SparkSession, read: Callable[[], DataFrame], declared: StructType) -> DataFrame:
    try:
        return read()
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], declared)
        raise
