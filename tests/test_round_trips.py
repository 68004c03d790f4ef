"""Round trips and replays: archives, publishing, and moderation against the list in force."""

from __future__ import annotations

import json

import pytest

from souk.plans import bans as BP, decode
from tests.test_bans_replay import _blank


def _lists_over_time(bans, changes):
    """(from_time, banned ids, banned skus) after each change, in position order."""
    entries = [(b.product_id, b.sku) for b in bans]
    versions = []

    def keys():
        return ({e[0] for e in entries if e[0]}, {e[1] for e in entries if e[1]})
    versions.append((float("-inf"), *keys()))
    for c in sorted(changes, key=lambda c: c.position):
        action = (c.action or "").strip().lower()
        pid, sku = _blank(c.product_id), _blank(c.sku)
        if action == "add" and (pid is not None or sku is not None):
            entries.append((pid, sku))
        elif action == "remove":
            entries = [e for e in entries
                       if not ((pid is not None and e[0] == pid) or (sku is not None and e[1] == sku))]
        else:
            continue
        versions.append((c.requested_at, *keys()))
    return versions


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_moderate_as_of_matches_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bans = spark.read.parquet(f"{data_dir}/bans.parquet").collect()
    changes = spark.read.parquet(f"{data_dir}/ban_changes.parquet").collect()
    versions = _lists_over_time(bans, changes)
    for r in BP.moderate_as_of(spark, data_dir).collect():
        t = r.timestamp.timestamp()
        _, ids, skus = [v for v in versions if v[0] <= t + 1e-7][-1]
        assert r.is_banned == ((r.product_id in ids) or (r.sku in skus)), (r, t)
