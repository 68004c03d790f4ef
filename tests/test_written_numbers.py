"""Numeric ids keep their digits; jobs without a test of their own elsewhere give what their inputs hold."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.plans import alerts, search, stats
from souk.sources.tables import read_table
from souk.streaming import jobs


@pytest.mark.parametrize("text,expected", [
    ('{"product_id": 1.50}', "1.50"), ('{"product_id":10.0,"x":1}', "10.0"), ('{"product_id":1e3}', "1e3"), ('{"product_id":-7}', "-7"),
    ('{"product_id":"1.50"}', "1.50"), ('{"a":{"product_id":2.0},"product_id":3.10}', "3.10"), ('{"product_id":3.10,"a":{"product_id":2.0}}', "3.10"),
    ('{"note":"\\"product_id\\":9","product_id":8.0}', "8.0"), ('{"product_id":null}', None), ('{}', None),
    ('{"product_id":12345678901234567890}', "12345678901234567890")])
def test_numeric_ids_as_written(spark, text, expected):
    parsed = spark.createDataFrame([(text,)], "t string").withColumn("j", J.parse_value(F.col("t").cast("binary")))
    assert parsed.select(J.text_as_written(F.col("t"), F.col("j"), "product_id").alias("v")).first().v == expected


def test_logged_searches_and_their_approximate_popularity(spark, odd):
    events = search.log_searches(spark, odd).collect()
    sent = {}
    for record in read_table(spark, odd, "search_messages").collect():
        try:
            value = json.loads(bytes(record.value).decode())
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            sent[record.partition, record.offset] = (value.get("user_id"), value.get("query"))
    assert {(e.partition, e.offset): (e.user_id, e.query) for e in events} == sent
    assert {e.event_type for e in events} == {"product_search"} and all(e.key == e.user_id and e.filters is not None for e in events)
    exact = {r.query: (r.search_count, r.unique_users) for r in stats.query_popularity(spark, odd).collect()}
    rough = {r[0]: tuple(r[1:3]) for r in stats.approx_query_popularity(spark, odd).collect()}
    assert rough.keys() == exact.keys()
    assert all(rough[q][0] == n and abs(rough[q][1] - users) <= max(1, 0.15 * users) for q, (n, users) in exact.items())


def test_annotations_fill_every_firing_tick(spark, sf001):
    rules = {r.rule_id: r for r in read_table(spark, sf001, "alert_rules").collect()}
    firing = {(s.rule_id, tuple(sorted(s.labels.items())), s.tick): s.value
              for s in alerts.alert_states(spark, sf001).where("state = 'firing'").collect()}
    notes = alerts.annotate_alerts(spark, sf001).collect()
    assert len(notes) == len(firing) > 0
    for note in notes:
        rule, value = rules[note.rule_id], firing[note.rule_id, tuple(sorted(note.labels.items())), note.tick]
        assert (note.severity, note.service) == (rule.severity, rule.service)
        text = re.escape(rule.summary).replace(r"\{instance\}", re.escape(note.labels.get("instance", ""))).replace(r"\{value\}", r"(-?[0-9.]+)")
        match = re.fullmatch(text, note.summary)
        assert match and all(float(shown) == value for shown in match.groups())
