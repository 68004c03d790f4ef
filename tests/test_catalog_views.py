"""Product cards, popularity, ban changes in force and ended alert streams, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from souk.operators import search as S
from souk.plans import alerts, bans, moderation, search
from souk.plans.common import tables
from souk.streaming import alerts as alert_streams
from tests.conftest import normalized


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_popularity_counts_every_search_that_finds_a_product(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records, entries, banned = tables(spark, data_dir, "search_messages", "catalog", "bans")
    asked = defaultdict(list)
    for row in search.search_events(records).select("query", "user_id", F.lower("query").alias("q")).collect():
        asked[row.q].append((row.query, row.user_id))
    got = {row.position: row for row in search.product_popularity(spark, data_dir).collect()}
    texts = S.with_text(moderation.approved_catalog(entries, banned)).select("position", "text").collect()
    assert len(got) == len(texts)
    for row in texts:
        found = [search for q, searches in asked.items() if q in row.text for search in searches]
        users = len({user for _, user in found} - {None})
        own = got[row.position]
        assert (own.searches, own.queries) == (len(found), len({query for query, _ in found}))
        assert abs(own.users - users) <= 0.1 * users
    total = search.search_hit_counts(spark, data_dir).agg(F.sum(F.col("searches") * F.col("hits"))).first()[0]
    assert sum(row.searches for row in got.values()) == total > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_remoderation_lists_changed_verdicts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    old = {(row.product_id, row.sku) for row in tables(spark, data_dir, "bans")[0].collect()}
    new = {(row.product_id, row.sku) for row in bans.apply_ban_changes(spark, data_dir).collect()}

    def hit(row, entries):
        return any(value and value in entries[i] for i, value in enumerate((row.product_id, row.sku)))
    keys = [[{entry[i] for entry in entries} for i in (0, 1)] for entries in (old, new)]
    expected = [(row.partition, row.offset, row.product_id, row.sku, "withdrawn" if hit(row, keys[1]) else "reinstated")
                for row in moderation.flag_banned(spark, data_dir).collect() if hit(row, keys[0]) != hit(row, keys[1])]
    assert normalized(bans.remoderate_products(spark, data_dir).collect()) == normalized(expected) and expected


def test_ended_alert_stream_closes_every_episode_once(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for _ in range(2):
        alert_streams.run_alert_stream(spark, sf001, folder)
        final = alert_streams.end_alert_stream(spark, folder)
    assert normalized(final.collect()) == normalized(alerts.evaluate_alerts(spark, sf001).collect())
    assert final.where("resolved_at is null").isEmpty() and not final.isEmpty()
