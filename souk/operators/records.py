"""Topic records: identity, de-duplication and decoding of JSON values.

A record is identified by (topic, partition, offset); rows equal on these are
copies of one record. Values are decoded into narrow columns *before*
copies are dropped, so the de-duplicating shuffle carries only the decoded
fields, never whole payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.operators.joins import spread

RECORD_ID = ["topic", "partition", "offset"]


def key_text(key: Column, empty_as_null: bool = True) -> Column:
    text = key.cast("string")
    return F.nullif(text, F.lit("")) if empty_as_null else text


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record; copies of a record are identical, so any one is kept."""
    return df.dropDuplicates(RECORD_ID)


def with_parsed(records: DataFrame) -> DataFrame:
    """Add ``_json`` (VARIANT or NULL) and ``kind`` (JSON type or 'invalid')."""
    parsed = spread(records).withColumn("_json", J.parse_value(F.col("value")))
    return parsed.withColumn("kind", J.json_kind(F.col("value"), F.col("_json")))


def _obj(path: str, getter) -> Column:
    """Field of an object value; NULL for anything that is not an object."""
    return F.when(F.col("kind") == "object", getter(F.col("_json"), path))


def product_columns() -> dict[str, Column]:
    """Decoded product fields of a product-topic value."""
    return {
        "product_id": _obj("$.product_id", J.text_at),
        "name": _obj("$.name", J.text_at),
        "description": _obj("$.description", J.text_at),
        "category": _obj("$.category", J.text_at),
        "brand": _obj("$.brand", J.text_at),
        "sku": _obj("$.sku", J.text_at),
        "price_amount": _obj("$.price.amount", J.number_at),
        "currency": _obj("$.price.currency", J.text_at),
        "store_id": _obj("$.store_id", J.text_at),
        "created_at": _obj("$.created_at", J.text_at),
        "tags": _obj("$.tags", lambda v, p: J.typed_at(v, p, "array<string>")),
        "filter_passed_at": _obj("$.filter_passed_at", J.number_at),
    }


def decoded_records(records: DataFrame, columns: dict[str, Column],
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each record into ``columns``, then keep one row per record.

    Output: topic, partition, offset, timestamp, key_text, kind, the decoded
    columns and any raw columns named in ``keep`` (e.g. 'value').
    """
    parsed = with_parsed(records)
    out = parsed.select(
        *RECORD_ID, "timestamp",
        key_text(F.col("key")).alias("key_text"),
        "kind",
        *[c.alias(n) for n, c in columns.items()],
        *keep,
    )
    return distinct_records(out)


def product_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decoded_records(records, product_columns(), keep)


def search_columns() -> dict[str, Column]:
    return {
        "user_id": _obj("$.user_id", J.text_at),
        "query": _obj("$.query", J.text_at),
        "event_type": _obj("$.event_type", J.text_at),
        "timestamp_text": _obj("$.timestamp", J.text_at),
        "filters": _obj("$.filters", lambda v, p: J.typed_at(v, p, "map<string,string>")),
    }


def request_columns() -> dict[str, Column]:
    """User, request id and preferences; the budget is a JSON number or wholly numeric text."""
    budget_text = _obj("$.preferences.max_price", J.text_at)
    budget_number = _obj("$.preferences.max_price", J.number_at)
    budget = F.coalesce(
        budget_number,
        F.when(F.trim(budget_text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
               F.trim(budget_text).try_cast("double")),
    )
    return {
        "user_id": _obj("$.user_id", J.text_at),
        "request_id": _obj("$.request_id", J.text_at),
        "category": _obj("$.preferences.category", J.text_at),
        "brand": _obj("$.preferences.brand", J.text_at),
        "max_price": budget,
        "timestamp_text": _obj("$.timestamp", J.text_at),
    }


def reply_columns() -> dict[str, Column]:
    return {
        "user_id": _obj("$.user_id", J.text_at),
        "request_id": _obj("$.request_id", J.text_at),
        "recommendation_count": _obj("$.recommendations",
                                     lambda v, p: F.size(J.typed_at(v, p, "array<variant>"))),
    }


# Date and time without a zone, seconds and their fraction optional.
ZONELESS_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?$"


def zoneless_utc(text: Column) -> Column:
    """Zoneless ISO text read as a UTC time (session zone is UTC); NULL if unparsable."""
    return F.when(text.rlike(ZONELESS_TIME), F.try_to_timestamp(text))
