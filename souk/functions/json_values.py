"""Comparison of JSON values: equal when they mean the same, however they are written."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(value):
    """The value without what does not count: member order, null members, the spelling of numbers."""
    if isinstance(value, dict):
        return {name: _plain(value[name]) for name in sorted(value) if value[name] is not None}
    if isinstance(value, list):
        return [_plain(item) for item in value]
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def member_digests(text: Column, members: list[str]) -> Column:
    """For a JSON object as text, a digest of each named member, null where it is null or absent.

    Digests are equal exactly when the members are equal as JSON values:
    numbers by value, text exactly, null members as absent ones, list items in
    order, object members in any order.
    """
    def digests(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[str | None] | None:
            if text is None:
                return None
            value = json.loads(text)
            return [None if value.get(name) is None else hashlib.md5(repr(_plain(value[name])).encode("utf-8", "surrogatepass")).hexdigest()
                    for name in members]
        return texts.map(one)
    return F.pandas_udf(digests, "array<string>")(text)
