"""Category, brand and query statistics.

Product figures count approved product records: distinct records whose value
is a JSON object and that no non-empty ban key hits; republished products
count each time. Prices are averaged over ``price.amount`` values that are
JSON numbers, whatever the currency. Groups are keyed exactly as given, and
NULL forms its own group. All aggregations are partial (map-side) first, so
a hot category, brand or query never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import records as R
from souk.plans.common import BAN_KEYS_SQL, NUMBER_TYPES_SQL, records_sql, tables
from souk.plans.moderation import flagged_products

# Sketch size for approximate distinct users: 2^14 registers, about 0.8%
# standard error; small groups stay in the sketch's exact list mode.
DISTINCT_SKETCH_LG_K = 14


def approved_records(records: DataFrame, bans: DataFrame) -> DataFrame:
    flagged = flagged_products(records, bans)
    return flagged.where((F.col("kind") == "object") & ~F.col("is_banned"))


def category_figures(approved: DataFrame) -> DataFrame:
    return approved.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.avg("price_amount").alias("avg_price"),
        F.count_distinct("brand").alias("brands_count"),
    )


def brand_figures(approved: DataFrame) -> DataFrame:
    return approved.groupBy("brand").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.avg("price_amount").alias("avg_price"),
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of approved records: count, average price, distinct brands."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    return category_figures(approved_records(records, bans))


def brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand of approved records: count and average price."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    return brand_figures(approved_records(records, bans))


def category_brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, brand) of approved records: count and price average, minimum, maximum."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    return approved_records(records, bans).groupBy("category", "brand").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("price_amount").alias("avg_price"),
        F.min("price_amount").alias("min_price"),
        F.max("price_amount").alias("max_price"),
    )


def search_events(records: DataFrame) -> DataFrame:
    """Distinct search records whose value is an object with a non-null query."""
    decoded = R.decoded_records(records, R.search_columns())
    return decoded.where((F.col("kind") == "object") & F.col("query").isNotNull())


def query_figures(searches: DataFrame) -> DataFrame:
    return searches.groupBy("query").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def query_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query as typed: searches and distinct users (exact)."""
    (records,) = tables(spark, data_dir, "search_messages")
    return query_figures(search_events(records))


def approx_query_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: exact search count and a mergeable-sketch estimate of distinct users.

    The sketch is fixed-size per query, so hot queries need no shuffle of
    (query, user) pairs; it is exact while a query has few users.
    """
    (records,) = tables(spark, data_dir, "search_messages")
    return search_events(records).groupBy("query").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_SKETCH_LG_K))
         .cast("double").alias("unique_users"),
    )


QUERY_POPULARITY_SQL = "WITH " + records_sql("search_messages") + """
SELECT j->>'query' AS query, count(*)::BIGINT AS search_count,
       count(DISTINCT j->>'user_id')::BIGINT AS unique_users
FROM rec WHERE json_type(j) = 'OBJECT' AND j->>'query' IS NOT NULL
GROUP BY 1
"""

APPROVED_RECORDS_SQL = "WITH " + records_sql("product_messages") + ", " + BAN_KEYS_SQL + """,
obj AS (SELECT j->>'product_id' AS pid, j->>'sku' AS sku, j->>'category' AS category,
               j->>'brand' AS brand,
               CASE WHEN json_type(j, '$.price.amount') IN """ + NUMBER_TYPES_SQL + """
                    THEN json_extract_string(j, '$.price.amount')::DOUBLE END AS amount
        FROM rec WHERE json_type(j) = 'OBJECT'),
approved AS (SELECT * FROM obj
             WHERE NOT coalesce(pid IN (SELECT k FROM ids), false)
               AND NOT coalesce(sku IN (SELECT k FROM skus), false))
"""

CATEGORY_STATS_SQL = APPROVED_RECORDS_SQL + """
SELECT category, count(*)::BIGINT AS total_products, avg(amount) AS avg_price,
       count(DISTINCT brand)::BIGINT AS brands_count
FROM approved GROUP BY category
"""

BRAND_STATS_SQL = APPROVED_RECORDS_SQL + """
SELECT brand, count(*)::BIGINT AS total_products, avg(amount) AS avg_price
FROM approved GROUP BY brand
"""

CATEGORY_BRAND_STATS_SQL = APPROVED_RECORDS_SQL + """
SELECT category, brand, count(*)::BIGINT AS product_count, avg(amount) AS avg_price,
       min(amount) AS min_price, max(amount) AS max_price
FROM approved GROUP BY category, brand
"""
