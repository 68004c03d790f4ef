"""Identifiers for generated records.

Ids are derived from the identity of the record they belong to (an MD5 of
its topic, partition and offset), so a replayed or retried task produces the
same id instead of a new random one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*parts: Column) -> Column:
    """UUID-shaped text from the MD5 of the given parts."""
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def given_or_stable(given: Column, *parts: Column) -> Column:
    """The given id, or a stable one when it is absent or empty."""
    return F.coalesce(F.nullif(given, F.lit("")), stable_id(*parts))
