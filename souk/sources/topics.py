"""Topic tables: keyed records written and read in the broker's record shape.

A topic table holds ``key`` and ``value`` (UTF-8 bytes), ``topic``,
``partition``, ``offset`` and ``timestamp``. Offsets are derived from what a
record was made of, so a job that is repeated after a failure writes the same
records again and readers, which count a record once, lose and repeat nothing.
With ``kafka_options`` the same records go to a Kafka topic instead (the
connector must be on the classpath).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk import schemas

PRODUCTS = "shop-products"
APPROVED = "filtered-products"
REJECTED = "filtered-events"
SEARCHES = "client-searches"
REQUESTS = "client-recommendations"
REPLIES = "recommendations-results"


def key_partition(key: Column, partitions: int) -> Column:
    """The partition of a key: equal keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def topic_records(df: DataFrame, topic: str, key: Column, value: Column, partition: Column, offset: Column,
                  timestamp: Column) -> DataFrame:
    """Records of a topic from text keys and values; NULL keys stay NULL."""
    return df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic"),
                     partition.cast("int").alias("partition"), offset.cast("long").alias("offset"), timestamp.alias("timestamp"))


def write_topic(records: DataFrame, path: str | None = None, mode: str = "append",
                kafka_options: dict[str, str] | None = None) -> None:
    """Append records to a topic table at ``path`` or to Kafka (``kafka_options``)."""
    if kafka_options:
        (records.select("key", "value", "topic").write.format("kafka")
         .options(**kafka_options).save())
        return
    records.select(schemas.RECORD.names).write.mode(mode).parquet(path)


def write_ban_snapshot(entries: DataFrame, path: str) -> None:
    """Store a ban list as a new snapshot; an existing snapshot is never overwritten."""
    entries.write.mode("errorifexists").parquet(path)
