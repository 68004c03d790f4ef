"""JSON decoding of topic values without a fixed schema.

A value is parsed once into a VARIANT; fields are then read by path. A value
is valid only when its bytes are UTF-8 and the text parses as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type names reported by schema_of_variant for numbers.
_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def parse_value(value: Column) -> Column:
    """VARIANT of a binary UTF-8 JSON value; NULL when the bytes are not valid JSON."""
    return F.when(F.call_function("is_valid_utf8", value),
                  F.call_function("try_parse_json", value.cast("string")))


def json_kind(value: Column, parsed: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean', 'null' or 'invalid'."""
    first = F.regexp_extract(value.cast("string"), r"^[ \t\n\r]*(.)", 1)
    return (F.when(value.isNull() | parsed.isNull(), F.lit("invalid"))
            .when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(first == '"', F.lit("string"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .when(first == "n", F.lit("null"))
            .otherwise(F.lit("number")))


def text_at(parsed: Column, path: str) -> Column:
    """Field as text: strings as they are, numbers as their decimal text."""
    return F.try_variant_get(parsed, path, "string")


def text_as_written(text: Column, parsed: Column, name: str) -> Column:
    """A top-level field as text, with a number's digits as they stand in the JSON text.

    Parsing respells numbers (1.50 as 1.5), so the digits are those written
    last after the field's name that have the parsed value.
    """
    value = text_at(parsed, f"$.{name}")
    written = F.regexp_extract_all(text, F.lit(rf'"{name}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda digits: digits.try_cast("double") == number_at(parsed, f"$.{name}"))
    return F.coalesce(F.element_at(F.when(F.size(same) > 0, same), -1), value)


def number_at(parsed: Column, path: str) -> Column:
    """Field as a double, only when it is a JSON number (numeric text is not)."""
    json_type = F.schema_of_variant(F.variant_get(parsed, path, "variant"))
    return F.when(json_type.rlike(_NUMERIC_TYPES), F.try_variant_get(parsed, path, "double"))


def typed_at(parsed: Column, path: str, ddl: str) -> Column:
    return F.try_variant_get(parsed, path, ddl)


def field_count(parsed: Column) -> Column:
    return F.size(F.try_variant_get(parsed, "$", "map<string,variant>"))


def to_json_keep_nulls(col: Column) -> Column:
    """JSON text that writes null fields as JSON null instead of dropping them."""
    return F.to_json(col, {"ignoreNullFields": "false"})
