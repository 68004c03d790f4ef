"""Formatting of numbers and times for published records and alert texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso_utc(ts: Column) -> Column:
    """Zoneless UTC ISO text with six fractional digits (session zone is UTC)."""
    return F.date_format(ts, ISO_MICROS)


def micros_of_seconds(seconds: Column) -> Column:
    """Epoch seconds (double) rounded to whole microseconds."""
    return F.round(seconds * F.lit(1_000_000.0)).cast("bigint")


def plain_decimal(x: Column) -> Column:
    """Shortest round-trip digits of a double in plain notation, no trailing '.0'.

    Spark's double-to-text gives the shortest digits but may use an exponent;
    then the point is moved by that many places in the text.
    """
    shortest = (x.cast("double") + F.lit(0.0)).cast("string")
    sign, lead, rest, exponent = (F.regexp_extract(shortest, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits, places = F.regexp_replace(F.concat(lead, rest), "0+$", ""), exponent.try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), places + 1), places + 1, F.lit("0"))
    fraction = F.substring(digits, places + 2, F.length(digits))
    return F.when(places.isNull(), F.regexp_replace(shortest, r"\.0$", "")) \
        .when(places < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)) \
        .otherwise(F.concat(sign, whole, F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction))))
