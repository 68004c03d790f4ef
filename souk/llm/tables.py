"""Reading text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from souk.session import run_folder, ship_package


# The folders of the tables that this process saved.
_folders: dict[DataFrame, str] = {}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a result as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its running tasks and nothing is computed twice.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def saved_tables() -> set[DataFrame]:
    """The tables that this process saved and has not discarded."""
    return set(_folders)


def discard(*tables: DataFrame) -> None:
    """Delete the files of saved tables that no later step reads; other tables are left alone."""
    for table in tables:
        if path := _folders.pop(table, None):
            jvm, conf = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """mapInArrow with this package available on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def partitions(spark: SparkSession) -> int:
    """The cluster's number of shuffle partitions, for packed rows dealt out by key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
