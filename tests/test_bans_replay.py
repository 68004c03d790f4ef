"""Ban list jobs against a plain replay of the change requests, one at a time."""

from __future__ import annotations

import pytest

from souk.plans import bans as BP


def _blank(v):
    return None if v == "" else v


def _replay(bans, changes, with_adds=True):
    """Apply the changes in position order; returns final entries and per-removal counts."""
    entries = [("list", b.position, b.product_id, b.sku, b.name, b.reason, b.added_at)
               for b in sorted(bans, key=lambda b: b.position)]
    removed = {}
    for c in sorted(changes, key=lambda c: c.position):
        action = (c.action or "").strip().lower()
        pid, sku = _blank(c.product_id), _blank(c.sku)
        if action == "add" and with_adds:
            if pid is None and sku is None:
                continue
            entries.append(("change", c.position, pid, sku, _blank(c.name), _blank(c.reason),
                            c.requested_at))
        elif action == "remove":
            keep = [e for e in entries
                    if not ((pid is not None and e[2] == pid) or (sku is not None and e[3] == sku))]
            removed[c.position] = (len(entries) - len(keep), len(keep))
            entries = keep
    return entries, removed


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_apply_and_remove_match_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bans = spark.read.parquet(f"{data_dir}/bans.parquet").collect()
    changes = spark.read.parquet(f"{data_dir}/ban_changes.parquet").collect()
    final, _ = _replay(bans, changes)
    got = BP.apply_ban_changes(spark, data_dir).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(final, key=repr)

    _, removed = _replay(bans, changes, with_adds=False)
    report = {r.position: (r.removed, r.remaining) for r in BP.remove_bans(spark, data_dir).collect()}
    assert report == removed

    counts = {r.snapshot: (r.entries, r.banned_ids, r.banned_skus)
              for r in BP.refresh_bans(spark, data_dir).collect()}

    def key_counts(entries):
        ids = {e[2] for e in entries if e[2]}
        skus = {e[3] for e in entries if e[3]}
        return (len(entries), len(ids), len(skus))
    before = [("list", b.position, b.product_id, b.sku) for b in bans]
    assert counts["before"] == key_counts(before)
    assert counts["after"] == key_counts(final)


def test_list_bans_numbers_in_order(spark, sf001):
    rows = BP.list_bans(spark, sf001).orderBy("number").collect()
    bans = sorted(spark.read.parquet(f"{sf001}/bans.parquet").collect(), key=lambda b: b.position)
    assert [r.number for r in rows] == list(range(1, len(bans) + 1))
    assert {r.total for r in rows} == {len(bans)}
    assert [r.product_id_shown for r in rows] == [
        "N/A" if b.product_id is None else b.product_id for b in bans]
