"""Hand-built cases: five products, a ban list and edge-case values."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from souk import schemas
from souk.functions.fmt import plain_decimal
from souk.operators import bans as B
from souk.operators import moderation as M
from souk.operators import records as R
from souk.plans import moderation
from souk.plans.bans import read_bans, save_ban_list

# Made-up catalog for the tests: (position, product_id, category, brand, price, sku).
PRODUCTS = [
    (0, "810", "Посуда", "Берег", 1250.0, "P-1"),
    (1, "811", "Лампы", "Сова", 740.5, "L-1"),
    (2, "812", "Посуда", "Сова", 2100.0, "P-2"),
    (3, "813", "Ковры", "Тропа", 9300.0, "K-1"),
    (4, "814", "Лампы", "Луч", 740.5, "L-2"),
    (5, "815", "Садовый инвентарь", "Тропа", 12_000_000.0, "S-1"),
]


def _jitter(product_id: str) -> int:
    return int(hashlib.md5(product_id.encode()).hexdigest()[:8], 16) % 20


def _expected(c, b, m, banned=()):
    """Best five scores above 30, by plain Python: 50 for the category, 30 for the brand, 20 for the price."""
    scores = [(-(50 * (c is not None and p[2].lower() == c.lower()) + 30 * (b is not None and p[3].lower() == b.lower())
                 + 20 * (m is not None and p[4] <= m) + _jitter(p[1])), p[0], p[1]) for p in PRODUCTS if p[1] not in banned]
    return [(pid, -s) for s, _, pid in sorted(scores) if -s > 30][:5]


def _catalog(spark):
    rows = [(p, pid, c, b, {"amount": a, "currency": "RUB"}, sku) for p, pid, c, b, a, sku in PRODUCTS]
    return spark.createDataFrame(
        rows, "position bigint, product_id string, category string, brand string, "
              "price struct<amount:double,currency:string>, sku string")


def test_ban_keys_are_exact_and_skip_empty(spark):
    # Made-up ban list: duplicates, an empty id, a leading space, a case variant.
    bans = spark.createDataFrame(
        [("1", None), ("1", None), ("", "S1"), (" 2", None), (None, "s1"), (None, None)],
        "product_id string, sku string")
    products = spark.createDataFrame(
        [(0, "1", None), (1, "2", "S1"), (2, " 2", "x"), (3, "", ""), (4, None, None), (5, "3", "S1 ")],
        "position bigint, product_id string, sku string")
    flagged = M.flag_banned(products, M.ban_keys(bans)).orderBy("position").collect()
    assert [(r.by_id, r.by_sku) for r in flagged] == [
        (True, False), (False, True), (True, False), (False, False), (False, False), (False, False)]
    kept = sorted(r.position for r in M.drop_banned(products, M.ban_keys(bans)).collect())
    assert kept == [3, 4, 5]


def test_value_kinds_and_decoding(spark):
    # Made-up topic values, including a truncated object and invalid UTF-8 bytes.
    values = [b'{"product_id": 123, "price": {"amount": "5"}}', b'{"product_id": "7", "price": {"amount": 5}}',
              b'[1, 2]', b'"text"', b'12.5', b'true', b'null', b'{"product_id": "9", "na',
              b'{"a": "\xff"}', None]
    rows = [(b"k", v, "t", 0, i, None) for i, v in enumerate(values)]
    rec = spark.createDataFrame(rows, schemas.RECORD)
    out = R.product_records(rec).orderBy("offset").collect()
    assert [r.kind for r in out] == ["object", "object", "array", "string", "number", "boolean",
                                     "null", "invalid", "invalid", "invalid"]
    assert out[0].product_id == "123" and out[0].price_amount is None
    assert out[1].price_amount == 5.0


def test_approved_value_keeps_fields_and_replaces_stamp(spark):
    rec = spark.createDataFrame(
        [(b"1", b'{"product_id": "1", "promo": {"x": [1, null]}, "filter_status": "old"}', "t", 0, 0, None)],
        schemas.RECORD)
    parsed = R.with_parsed(rec)
    value = parsed.select(M.approved_value(F.col("_json"), F.lit(12.5)).alias("v")).first().v
    assert json.loads(value) == {"product_id": "1", "promo": {"x": [1, None]},
                                 "filter_status": "approved", "filter_passed_at": 12.5}


def test_plain_decimal(spark):
    df = spark.createDataFrame([(3.0,), (0.9125,), (1e11,), (1.5e-7,), (-2.25,), (1e-25,), (1e40,), (-123456789.125,),
                                (3.3333333333333335e-05,), (0.0,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()] == [
        "3", "0.9125", "100000000000", "0.00000015", "-2.25", "0." + "0" * 24 + "1", "1" + "0" * 40, "-123456789.125",
        "0.000033333333333333335", "0", "NaN"]


def test_many_query_search_matches_plain_containment(spark):
    from souk.operators import search as S
    # Made-up product texts and queries, with wildcard characters, Cyrillic and spacing.
    texts = ["abc xyz", "50% off_sale", "чайник электрический", "", "a  b", "xabcx", "ab bx"]
    queries = ["", "a", "ab", "abc", "abx", "%", "_s", "чайник", "ик э", "  ", "a  b",
               "abc xyz and more", "zzz", "x"]
    t = spark.createDataFrame(list(enumerate(texts)), "position bigint, text string")
    q = spark.createDataFrame([(x,) for x in queries], "q string")
    got = sorted((r.q, r.position) for r in S.query_matches(t, q).collect())
    want = sorted((x, i) for x in queries for i, text in enumerate(texts) if x in text)
    assert got == want


def test_malformed_times_are_null(spark):
    times = ["2026-03-01T12:30:00.5", "2026-03-01 12:30", "12:30:00", "2026-03-01T12:30:00+03:00", "2026-13-01T00:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(R.zoneless_utc(F.col("t")))
    assert [r[0] is None for r in df.collect()] == [False, False, True, True, True, True]


def test_moderation_of_an_empty_topic_and_a_wrong_ban_list(spark, sf0001, tmp_path):
    for name in ("product_messages", "bans", "catalog"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.limit(0 if name == "product_messages" else 50).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert moderation.moderate_products(spark, str(tmp_path)).collect() == []
    other = tmp_path / "other"
    spark.read.parquet(f"{sf0001}/bans.parquet").withColumnRenamed("product_id", "id").write.parquet(str(other / "bans.parquet"))
    spark.read.parquet(f"{sf0001}/catalog.parquet").write.parquet(str(other / "catalog.parquet"))
    with pytest.raises(ValueError):
        moderation.drop_banned(spark, str(other)).collect()


def test_moderation_reads_a_stored_ban_list(spark, tmp_path):
    # Made-up ban list and change requests.
    bans = spark.createDataFrame([(0, "810", None, None, None, 1.0), (1, "811", None, None, None, 2.0)], schemas.BANS)
    changes = spark.createDataFrame([(0, "add", "813", None, "new", None, 3.0), (1, "remove", "810", None, None, None, 4.0)],
                                    "position bigint, action string, product_id string, sku string, name string, reason string, "
                                    "requested_at double")
    save_ban_list(B.final_entries(bans, changes), str(tmp_path))
    stored = read_bans(spark, str(tmp_path)).orderBy("position").collect()
    assert [(r.position, r.product_id) for r in stored] == [(1, "811"), (2, "813")]
    keys = M.ban_keys(spark.read.parquet(str(tmp_path / "bans.parquet")))
    assert {r.product_id for r in M.keep_banned(_catalog(spark), keys).collect()} == {"811", "813"}
