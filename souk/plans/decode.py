"""Decoding jobs: topic records into typed rows.

Each job emits one row per distinct record (topic, partition, offset);
repeated copies of a record count once. Values that are not valid JSON
objects decode to NULL fields instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.operators import records as R
from souk.plans.common import tables


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON type, top-level field count and product id text of every product record."""
    (records,) = tables(spark, data_dir, "product_messages")
    cols = {
        "field_count": F.when(F.col("kind") == "object", J.field_count(F.col("_json"))),
        "product_id_text": F.when(F.col("kind") == "object", J.text_as_written(
            F.col("value").cast("string"), F.col("_json"), "product_id")),
    }
    decoded = R.decoded_records(records, cols)
    return decoded.select("partition", "offset", "key_text", "kind",
                          F.col("field_count").cast("int"), "product_id_text")


def decode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics product fields of every product record; undecodable values give NULLs."""
    (records,) = tables(spark, data_dir, "product_messages")
    d = R.product_records(records)
    return d.select("partition", "offset", F.col("key_text").alias("product_key"), "product_id",
                    "name", "description", "category", "brand", "price_amount", "currency",
                    "tags", "store_id", "created_at", "filter_passed_at",
                    F.col("timestamp").alias("kafka_timestamp"))


def decode_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed search events: user, query, filters, event type and times."""
    (records,) = tables(spark, data_dir, "search_messages")
    d = R.decoded_records(records, R.search_columns())
    return d.select("partition", "offset", F.col("key_text").alias("user_key"), "user_id", "query",
                    "filters", "event_type", "timestamp_text",
                    R.zoneless_utc(F.col("timestamp_text")).alias("event_ts"),
                    F.col("timestamp").alias("kafka_timestamp"))


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation requests: user, request id, category, brand and numeric budget."""
    (records,) = tables(spark, data_dir, "request_messages")
    d = R.decoded_records(records, R.request_columns())
    return d.select("partition", "offset", F.col("key_text").alias("user_key"), "user_id",
                    "request_id", "category", "brand", "max_price",
                    R.zoneless_utc(F.col("timestamp_text")).alias("request_ts"),
                    F.col("timestamp").alias("kafka_timestamp"))


def topic_rows(records: DataFrame) -> DataFrame:
    return R.distinct_records(records.select(
        *R.RECORD_ID, R.key_text(F.col("key"), empty_as_null=False).alias("key_text"),
        F.col("value").cast("string").alias("value_text"), "timestamp"))


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed records of the product topic, decoded to text, one row per record."""
    (records,) = tables(spark, data_dir, "product_messages")
    return topic_rows(records).select("partition", "offset", "key_text", "value_text", "timestamp")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with its declared schema in file order, flattened for later jobs.

    A catalog file of another shape raises instead of yielding NULL columns.
    """
    from souk import schemas
    from souk.sources.tables import read_declared, table_path
    catalog = read_declared(spark, table_path(data_dir, "catalog"), schemas.CATALOG)
    iso_z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
    created = F.when(F.col("created_at").rlike(iso_z), F.col("created_at").try_cast("timestamp"))
    return catalog.select(
        "position", "product_id", "name", "category", "brand", "sku",
        F.col("price.amount").alias("price_amount"), F.col("price.currency").alias("currency"),
        F.coalesce(F.size("tags"), F.lit(0)).cast("int").alias("tag_count"),
        created.alias("created_ts"))


def _decode_products_sql() -> str:
    from souk.plans.common import NUMBER_TYPES_SQL, records_sql

    def number(path):
        return (f"CASE WHEN json_type(j, '{path}') IN {NUMBER_TYPES_SQL} "
                f"THEN json_extract_string(j, '{path}')::DOUBLE END")

    def text(field):
        return f"CASE WHEN json_type(j) = 'OBJECT' THEN j->>'{field}' END AS {field}"
    fields = ", ".join(text(f) for f in ("product_id", "name", "description", "category", "brand"))
    return ("WITH " + records_sql("product_messages") + """
SELECT partition, "offset", nullif(decode(key), '') AS product_key, """ + fields + """,
       CASE WHEN json_type(j) = 'OBJECT' THEN """ + number("$.price.amount") + """ END AS price_amount,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.price.currency') END AS currency,
       CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN from_json(j->'tags', '["VARCHAR"]') END AS tags,
       """ + text("store_id") + ", " + text("created_at") + """,
       CASE WHEN json_type(j) = 'OBJECT' THEN """ + number("$.filter_passed_at") + """ END
         AS filter_passed_at,
       timestamp AS kafka_timestamp
FROM rec
""")


# Reference SQL (DuckDB): product records decoded with DuckDB's JSON functions.
DECODE_PRODUCTS_SQL = _decode_products_sql()


def _object_text(field: str, alias: str | None = None) -> str:
    return f"CASE WHEN json_type(j) = 'OBJECT' THEN j->>'{field}' END AS {alias or field}"


def _decode_json_sql() -> str:
    from souk.plans.common import records_sql
    return "WITH " + records_sql("product_messages") + """
SELECT partition, "offset", nullif(decode(key), '') AS key_text,
       CASE WHEN j IS NULL THEN 'invalid'
            ELSE CASE json_type(j) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                                   WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                                   WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind,
       CASE WHEN json_type(j) = 'OBJECT' THEN len(json_keys(j)) END::INT AS field_count,
       """ + _object_text("product_id", "product_id_text") + """
FROM rec
"""


def _decode_searches_sql() -> str:
    from souk.plans.common import records_sql
    return "WITH " + records_sql("search_messages") + """
SELECT partition, "offset", nullif(decode(key), '') AS user_key,
       """ + ", ".join(_object_text(f) for f in ("user_id", "query")) + """,
       CASE WHEN json_type(j, '$.filters') = 'OBJECT'
            THEN CAST(j->'filters' AS MAP(VARCHAR, VARCHAR)) END AS filters,
       """ + _object_text("event_type") + ", " + _object_text("timestamp", "timestamp_text") + """,
       TRY_CAST(CASE WHEN json_type(j) = 'OBJECT' THEN j->>'timestamp' END AS TIMESTAMP) AS event_ts,
       timestamp AS kafka_timestamp
FROM rec
"""


def _decode_requests_sql() -> str:
    from souk.plans.common import NUMBER_TYPES_SQL, records_sql
    budget = "json_extract_string(j, '$.preferences.max_price')"
    return "WITH " + records_sql("request_messages") + """
SELECT partition, "offset", nullif(decode(key), '') AS user_key,
       """ + ", ".join(_object_text(f) for f in ("user_id", "request_id")) + """,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.preferences.category') END
         AS category,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.preferences.brand') END
         AS brand,
       CASE WHEN json_type(j) <> 'OBJECT' THEN NULL
            WHEN json_type(j, '$.preferences.max_price') IN """ + NUMBER_TYPES_SQL + """
              THEN """ + budget + """::DOUBLE
            WHEN json_type(j, '$.preferences.max_price') = 'VARCHAR'
                 AND regexp_full_match(trim(""" + budget + """),
                                       '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(""" + budget + """) AS DOUBLE) END AS max_price,
       TRY_CAST(CASE WHEN json_type(j) = 'OBJECT' THEN j->>'timestamp' END AS TIMESTAMP) AS request_ts,
       timestamp AS kafka_timestamp
FROM rec
"""


# Reference SQL (DuckDB) of the decoding jobs.
DECODE_JSON_SQL = _decode_json_sql()
DECODE_SEARCHES_SQL = _decode_searches_sql()
DECODE_REQUESTS_SQL = _decode_requests_sql()

READ_TOPIC_SQL = """
SELECT DISTINCT partition, "offset", decode(key) AS key_text, decode(value) AS value_text, timestamp
FROM product_messages
"""

READ_CATALOG_SQL = """
SELECT position, product_id, name, category, brand, sku, price.amount AS price_amount,
       price.currency AS currency, coalesce(len(tags), 0)::INT AS tag_count,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z')
            THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_ts
FROM catalog
"""
