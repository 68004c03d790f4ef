"""Topic archives: one JSON envelope per record, written as JSON Lines.

An envelope holds the record's metadata (topic, partition, offset,
timestamp in epoch milliseconds, key text), the value parsed as JSON of any
type (NULL when it is not valid JSON) and the time it was written. Archives
are only ever appended to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import schemas
from souk.functions.fmt import iso_utc
from souk.functions.json import parse_value, to_json_keep_nulls


def envelope(topic: Column, partition: Column, offset: Column, timestamp: Column,
             key: Column, data: Column, written_at: Column) -> Column:
    """The envelope line of one record; ``data`` is a VARIANT (or NULL)."""
    meta = F.struct(topic.alias("topic"), partition.alias("partition"), offset.alias("offset"),
                    F.unix_millis(timestamp).alias("timestamp"), key.cast("string").alias("key"))
    return to_json_keep_nulls(F.struct(meta.alias("kafka_metadata"), data.alias("data"),
                                       iso_utc(written_at).alias("written_at")))


def envelope_lines(records: DataFrame, written_at: Column) -> DataFrame:
    """(topic, partition, offset, timestamp, line) for keyed topic records."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        envelope(F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp"),
                 F.col("key"), parse_value(F.col("value")), written_at).alias("line"))


def append_lines(lines: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append JSON Lines text files; earlier files in ``path`` are never touched."""
    writer = lines.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Scan an archive with the envelope schema (payload as VARIANT)."""
    return spark.read.schema(schemas.ENVELOPE_DDL).json(path)


def with_line_identity(lines: DataFrame) -> DataFrame:
    """(partition, offset, line) of archived text lines, identity read from the line."""
    meta = F.from_json("value", "kafka_metadata struct<topic:string,partition:int,offset:bigint>")
    return lines.select(meta["kafka_metadata"]["topic"].alias("topic"),
                        meta["kafka_metadata"]["partition"].alias("partition"),
                        meta["kafka_metadata"]["offset"].alias("offset"),
                        F.col("value").alias("line"))
