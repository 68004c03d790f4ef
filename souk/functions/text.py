"""Text expressions used by search and recommendations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lowered(c: Column) -> Column:
    return F.lower(F.coalesce(c, F.lit("")))


def searchable_text(name: Column, description: Column, tags: Column,
                    brand: Column, category: Column) -> Column:
    """Lowercased name, description, tags, brand and category joined by single spaces.

    A missing field is empty text but keeps its separator, so a match can
    span two neighbouring fields exactly as in the joined text.
    """
    return F.concat_ws(" ", _lowered(name), _lowered(description),
                       _lowered(F.array_join(tags, " ")), _lowered(brand), _lowered(category))


def contains_literal(text: Column, query: Column) -> Column:
    """True when ``text`` contains ``lower(query)`` as one literal substring."""
    return F.contains(text, F.lower(query))


def equals_ignore_case(a: Column, b: Column) -> Column:
    """Unicode lowercase equality without trimming; NULL never matches."""
    return F.coalesce(F.lower(a) == F.lower(b), F.lit(False))
