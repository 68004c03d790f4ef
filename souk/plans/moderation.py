"""Moderation jobs over the catalog and the product topic.

Approved catalog and approved product records are those no non-empty ban
key hits. Each job reads the tables from ``data_dir`` and returns a
DataFrame; jobs with side outputs write them under a fresh run folder in
the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.json import to_json_keep_nulls
from souk.operators import moderation as M
from souk.operators import records as R
from souk.plans.common import (APPROVED_CATALOG_SQL, BAN_KEYS_SQL, records_sql, seconds_or_now,
                                tables, write_and_reload)
from souk.session import run_folder
from souk.sources import topics


def ban_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct banned ids and SKUs moderation matches against."""
    (bans,) = tables(spark, data_dir, "bans")
    return M.ban_keys(bans)


def approved_catalog(catalog: DataFrame, bans: DataFrame) -> DataFrame:
    return M.drop_banned(catalog, M.ban_keys(bans))


def drop_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries no ban hits; repeated entries of a product each survive."""
    catalog, bans = tables(spark, data_dir, "catalog", "bans")
    return approved_catalog(catalog, bans).select("position", "product_id", "sku")


def keep_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries the ban list hits, once each, with the kind of hit."""
    catalog, bans = tables(spark, data_dir, "catalog", "bans")
    hit = M.keep_banned(catalog.select("position", "product_id", "sku"), M.ban_keys(bans))
    return hit.select("position", "product_id", "sku", "by_id", "by_sku")


def approved_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: approved catalog entries, their average price and brand count."""
    catalog, bans = tables(spark, data_dir, "catalog", "bans")
    approved = approved_catalog(catalog.select("product_id", "sku", "category", "brand",
                                               F.col("price.amount").alias("amount")), bans)
    return approved.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.avg("amount").alias("avg_price"),
        F.count_distinct("brand").alias("brands_count"),
    )


APPROVED_CATEGORY_STATS_SQL = "WITH " + BAN_KEYS_SQL + ", " + APPROVED_CATALOG_SQL + """
SELECT category, count(*)::BIGINT AS total_products, avg(price.amount) AS avg_price,
       count(DISTINCT brand)::BIGINT AS brands_count
FROM approved GROUP BY category
"""

DROP_BANNED_SQL = "WITH " + BAN_KEYS_SQL + ", " + APPROVED_CATALOG_SQL + """
SELECT position, product_id, sku FROM approved
"""

MODERATION_COUNTS_SQL = "WITH " + records_sql("product_messages") + ", " + BAN_KEYS_SQL + """,
obj AS (SELECT coalesce(j->>'product_id' IN (SELECT k FROM ids), false)
               OR coalesce(j->>'sku' IN (SELECT k FROM skus), false) AS banned
        FROM rec WHERE json_type(j) = 'OBJECT')
SELECT count(*)::BIGINT AS processed,
       count(*) FILTER (WHERE banned)::BIGINT AS filtered,
       count(*) FILTER (WHERE NOT banned)::BIGINT AS passed,
       ((SELECT count(*) FROM rec) - count(*))::BIGINT AS invalid
FROM obj
"""


def flagged_products(records: DataFrame, bans: DataFrame, passed_at=None,
                     with_value: bool = False) -> DataFrame:
    """Distinct product records, decoded and flagged against the ban keys."""
    extra = {}
    if with_value:
        extra["approved_value"] = F.when(
            F.col("kind") == "object", M.approved_value(F.col("_json"), seconds_or_now(passed_at)))
    parsed = R.with_parsed(records)
    cols = {**R.product_columns(), **extra}
    decoded = R.distinct_records(parsed.select(
        *R.RECORD_ID, "timestamp", "key", "value", R.key_text(F.col("key")).alias("key_text"),
        "kind", *[c.alias(n) for n, c in cols.items()]))
    return M.flag_banned(decoded, M.ban_keys(bans))


def flag_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object product record marked banned by id, by SKU, or not at all."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    flagged = flagged_products(records, bans)
    return flagged.where(F.col("kind") == "object").select(
        "partition", "offset", "product_id", "sku", "by_id", "by_sku", "is_banned")


REJECTION_DDL = ("product_id string, product_name string, sku string, store_id string, "
                 "filtered_at double, reason string")


def moderation_table(flagged: DataFrame, filtered_at) -> DataFrame:
    """The record that each product record leads to, with its outcome.

    An approved product goes on under its own key, a rejected one as an event
    keyed by product id, and what cannot be moderated as it came. All keep the
    partition, offset and time of their product record.
    """
    outcome = (F.when(F.col("kind") != "object", F.lit("invalid"))
                .when(F.col("is_banned"), F.lit("rejected"))
                .otherwise(F.lit("approved")))
    key, *fields = M.rejection_event(seconds_or_now(filtered_at))
    event = to_json_keep_nulls(F.struct(*fields))

    def by_outcome(approved, rejected, otherwise):
        return F.when(F.col("outcome") == "approved", approved).when(F.col("outcome") == "rejected", rejected).otherwise(otherwise)
    return flagged.withColumn("outcome", outcome).select(
        by_outcome(F.col("key"), key.cast("binary"), F.col("key")).alias("key"),
        by_outcome(F.col("approved_value").cast("binary"), event.cast("binary"), F.col("value")).alias("value"),
        by_outcome(F.lit(topics.APPROVED), F.lit(topics.REJECTED), F.col("topic")).alias("topic"),
        "partition", "offset", "timestamp", "outcome")


def run_moderation(records: DataFrame, bans: DataFrame, out_dir: str,
                   passed_at=None, mode: str = "errorifexists") -> DataFrame:
    """Moderate records in one pass and write every outcome under ``out_dir``.

    The records are decoded, de-duplicated and flagged once; a single write
    partitioned by outcome gives the approved topic, the rejection events
    and the dead letters as separate topic tables (``outcome=approved`` and so on).
    """
    flagged = flagged_products(records, bans, passed_at, with_value=True)
    table = moderation_table(flagged, passed_at)
    return write_and_reload(table, out_dir, mode=mode, partition_by=["outcome"])


def approved_output(moderated: DataFrame) -> DataFrame:
    value = F.col("value").cast("string")
    return moderated.where(F.col("outcome") == "approved").select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        J.text_at(J.parse_value(F.col("value")), "$.product_id").alias("product_id"), value.alias("value"))


def rejected_output(moderated: DataFrame) -> DataFrame:
    event = F.from_json(F.col("value").cast("string"), REJECTION_DDL)
    return moderated.where(F.col("outcome") == "rejected").select(
        "partition", "offset", F.col("key").cast("string").alias("key"), event.alias("event")) \
        .select("partition", "offset", "key", "event.*")


def count_output(moderated: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return moderated.agg(
        F.count_if(o != "invalid").cast("bigint").alias("processed"),
        F.count_if(o == "rejected").cast("bigint").alias("filtered"),
        F.count_if(o == "approved").cast("bigint").alias("passed"),
        F.count_if(o == "invalid").cast("bigint").alias("invalid"),
    )


def moderate_products(spark: SparkSession, data_dir: str, passed_at=None) -> DataFrame:
    """Approved product records, stamped; rejections and dead letters written alongside."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    moderated = run_moderation(records, bans, run_folder(spark, "moderate_products"), passed_at)
    return approved_output(moderated)


def rejection_events(spark: SparkSession, data_dir: str, filtered_at=None) -> DataFrame:
    """Audit event for every product record the ban list rejects, written as a table."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    moderated = run_moderation(records, bans, run_folder(spark, "rejection_events"), filtered_at)
    return rejected_output(moderated)


def moderation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, filtered, passed and undecodable record totals."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    flagged = flagged_products(records, bans)
    return M.outcome_counts(flagged)


def dead_letter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is invalid JSON or JSON that is not an object, written as a table."""
    (records,) = tables(spark, data_dir, "product_messages")
    parsed = R.with_parsed(records)
    rows = R.distinct_records(parsed.where(F.col("kind") != "object").select(
        *R.RECORD_ID, "timestamp", "key", "value", "kind"))
    dead = M.dead_letters(rows)
    return write_and_reload(dead, run_folder(spark, "dead_letter_products"))


# Reference SQL (DuckDB) of the moderation jobs.
BAN_KEYS_RESULT_SQL = """
SELECT DISTINCT 'product_id' AS kind, product_id AS key_value FROM bans
WHERE product_id IS NOT NULL AND product_id <> ''
UNION
SELECT DISTINCT 'sku' AS kind, sku AS key_value FROM bans WHERE sku IS NOT NULL AND sku <> ''
"""

KEEP_BANNED_SQL = "WITH " + BAN_KEYS_SQL + """,
hit AS (SELECT position, product_id, sku,
               coalesce(product_id IN (SELECT k FROM ids), false) AS by_id,
               coalesce(sku IN (SELECT k FROM skus), false) AS by_sku
        FROM catalog)
SELECT * FROM hit WHERE by_id OR by_sku
"""

FLAG_BANNED_SQL = "WITH " + records_sql("product_messages") + ", " + BAN_KEYS_SQL + """,
obj AS (SELECT partition, "offset", j->>'product_id' AS product_id, j->>'sku' AS sku
        FROM rec WHERE json_type(j) = 'OBJECT'),
hit AS (SELECT *, coalesce(product_id IN (SELECT k FROM ids), false) AS by_id,
               coalesce(sku IN (SELECT k FROM skus), false) AS by_sku
        FROM obj)
SELECT partition, "offset", product_id, sku, by_id, by_sku, by_id OR by_sku AS is_banned FROM hit
"""

DEAD_LETTER_PRODUCTS_SQL = "WITH " + records_sql("product_messages") + """
SELECT partition, "offset", decode(key) AS key_text, decode(value) AS value_text,
       CASE WHEN j IS NULL THEN 'invalid_json' ELSE 'not_object' END AS problem, timestamp
FROM rec WHERE j IS NULL OR json_type(j) <> 'OBJECT'
"""
