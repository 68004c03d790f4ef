"""Shared steps of the end-to-end jobs: loading tables and materialising outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def now_seconds() -> Column:
    return F.unix_micros(F.current_timestamp()) / F.lit(1_000_000.0)


def seconds_or_now(value: float | None) -> Column:
    return F.lit(float(value)) if value is not None else now_seconds()


def timestamp_or_now(value) -> Column:
    return F.lit(value).cast("timestamp") if value is not None else F.current_timestamp()


def write_and_reload(df: DataFrame, path: str, mode: str = "errorifexists",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write a job output as Parquet and return the written table.

    Reading the table back cuts the lineage, so callers never recompute the
    job to look at its result.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# DuckDB SQL prefix used by the reference queries of the record jobs: distinct
# records of a topic table with their value as JSON (NULL when not valid).
RECORDS_SQL = """
raw{suffix} AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM {table}),
rec{suffix} AS (SELECT partition, "offset", timestamp, key, value,
               CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(decode(value))
                    THEN decode(value)::JSON END AS j
        FROM raw{suffix})
"""


def records_sql(table: str, suffix: str = "") -> str:
    """The CTEs ``raw<suffix>`` and ``rec<suffix>`` over one topic table."""
    return RECORDS_SQL.format(table=table, suffix=suffix)

BAN_KEYS_SQL = """
ids AS (SELECT DISTINCT product_id AS k FROM bans WHERE product_id IS NOT NULL AND product_id <> ''),
skus AS (SELECT DISTINCT sku AS k FROM bans WHERE sku IS NOT NULL AND sku <> '')
"""

APPROVED_CATALOG_SQL = """
approved AS (SELECT * FROM catalog c
             WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.k = c.product_id)
               AND NOT EXISTS (SELECT 1 FROM skus WHERE skus.k = c.sku))
"""

NUMBER_TYPES_SQL = "('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'HUGEINT', 'UHUGEINT')"
