"""The catalog against the product topic, compared in plain Python."""

from __future__ import annotations

import json

import pytest

from souk import schemas
from souk.functions.json_values import member_digests
from souk.plans.reconcile import reconcile_catalog
from souk.sources.tables import read_table
from tests.conftest import normalized
from pyspark.sql import functions as F


def _same(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return all(_same(a.get(k), b.get(k)) for k in a.keys() | b.keys())
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, bool) or isinstance(b, bool) or isinstance(a, str) or isinstance(b, str):
        return type(a) is type(b) and a == b
    return a == b


def _parsed(value):
    try:
        return json.loads(bytes(value).decode())
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconciliation_equals_a_plain_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fields = sorted(set(schemas.PRODUCT_FIELDS.names) - {"product_id"})
    listed = {e.product_id: e.asDict(recursive=True) for e in read_table(spark, data_dir, "catalog").orderBy("position").collect()}
    published = {}
    for r in sorted(read_table(spark, data_dir, "product_messages").collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        value = _parsed(r.value)
        if isinstance(value, dict) and value.get("product_id") is not None:
            published[str(value["product_id"])] = value
    expected = []
    for product in (listed.keys() | published.keys()) - {None, ""}:
        entry, value = listed.get(product), published.get(product)
        changed = [f for f in fields if not _same(entry.get(f), value.get(f))] if entry and value else []
        expected.append((product, "unpublished" if not value else "unlisted" if not entry else "changed" if changed else "same", changed))
    got = reconcile_catalog(spark, data_dir).collect()
    assert normalized(got) == normalized(expected)
    assert {"changed", "same"} <= {row.status for row in got}


@pytest.mark.parametrize("left,right,equal", [
    ('{"a":1.50}', '{"a":1.5}', True), ('{"a":1e3}', '{"a":1000}', True), ('{"a":"1"}', '{"a":1}', False), ('{"a":true}', '{"a":1}', False),
    ('{"a":{"x":1,"y":null}}', '{"a":{"x":1.0}}', True), ('{"a":{"x":1,"y":[2,3]}}', '{"a":{"y":[2,3],"x":1}}', True),
    ('{"a":[1,2]}', '{"a":[2,1]}', False), ('{"a":[1,null]}', '{"a":[1]}', False), ('{"a":null}', '{}', True), ('{"a":{}}', '{}', False),
    ('{"a":"é"}', '{"a":"é"}', False), ('{"a":"\\u00e9"}', '{"a":"é"}', True), ('{"a":12345678901234567}', '{"a":12345678901234568}', False)])
def test_members_compare_as_json_values(spark, left, right, equal):
    row = spark.createDataFrame([(left, right)], "l string, r string").select(
        member_digests(F.col("l"), ["a"]).alias("l"), member_digests(F.col("r"), ["a"]).alias("r")).first()
    assert (row.l == row.r) is equal
