"""Declared schemas of the marketplace tables and topic records."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE = _struct(("amount", DoubleType()), ("currency", StringType()))
STOCK = _struct(("available", LongType()), ("reserved", LongType()))
IMAGE = _struct(("url", StringType()), ("alt", StringType()))

# The product fields of a catalog entry, in file-column order.
PRODUCT_FIELDS = _struct(
    ("product_id", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("price", PRICE),
    ("category", StringType()),
    ("brand", StringType()),
    ("stock", STOCK),
    ("sku", StringType()),
    ("tags", ArrayType(StringType())),
    ("images", ArrayType(IMAGE)),
    ("specifications", MapType(StringType(), StringType())),
    ("created_at", StringType()),
    ("updated_at", StringType()),
    ("index", StringType()),
    ("store_id", StringType()),
)

CATALOG = StructType([StructField("position", LongType(), True), *PRODUCT_FIELDS.fields])

BANS = _struct(
    ("position", LongType()),
    ("product_id", StringType()),
    ("sku", StringType()),
    ("name", StringType()),
    ("reason", StringType()),
    ("added_at", DoubleType()),
)

BAN_CHANGES = _struct(
    ("position", LongType()),
    ("action", StringType()),
    ("product_id", StringType()),
    ("sku", StringType()),
    ("name", StringType()),
    ("reason", StringType()),
    ("requested_at", DoubleType()),
)

# A keyed topic record as a message broker hands it out.
RECORD = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

# Records of the moderation's topics, told apart by the outcome.
MODERATED = StructType([*RECORD.fields, StructField("outcome", StringType())])

# Category and brand figures of the dashboard, one set per micro-batch.
FIGURES = _struct(
    ("figure", StringType()),
    ("name", StringType()),
    ("total_products", LongType()),
    ("avg_price", DoubleType()),
    ("brands_count", LongType()),
    ("batch_id", IntegerType()),
)

SAMPLES = _struct(
    ("metric", StringType()),
    ("labels", MapType(StringType(), StringType())),
    ("ts", TimestampType()),
    ("value", DoubleType()),
)

ALERT_RULES = _struct(
    ("rule_id", LongType()),
    ("rule_name", StringType()),
    ("kind", StringType()),
    ("metric", StringType()),
    ("other_metric", StringType()),
    ("job_pattern", StringType()),
    ("label_key", StringType()),
    ("label_value", StringType()),
    ("op", StringType()),
    ("threshold", DoubleType()),
    ("range_seconds", LongType()),
    ("hold_seconds", LongType()),
    ("severity", StringType()),
    ("service", StringType()),
    ("summary", StringType()),
    ("description", StringType()),
)

# Archive line: record metadata, the payload as parsed JSON, and the write time.
ENVELOPE_DDL = (
    "kafka_metadata struct<topic:string,partition:int,offset:bigint,timestamp:bigint,key:string>, "
    "data variant, written_at string"
)

TABLES = {
    "catalog": CATALOG,
    "bans": BANS,
    "ban_changes": BAN_CHANGES,
    "product_messages": RECORD,
    "search_messages": RECORD,
    "request_messages": RECORD,
    "reply_messages": RECORD,
    "approved_messages": RECORD,
    "metric_samples": SAMPLES,
    "alert_rules": ALERT_RULES,
}
