"""Jobs that follow records in order: late records, price changes, running totals.

Rows are range-partitioned on their order into slices of like size and written
once. Each slice is worked on by itself; what it needs from earlier ones (a
latest time, a last price, a total) comes from a summary of one row per slice
and key. So one busy partition or product is shared by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.operators import records as R
from souk.plans.common import BAN_KEYS_SQL, NUMBER_TYPES_SQL, records_sql, tables, write_and_reload
from souk.plans.moderation import flagged_products
from souk.session import run_folder

TOPIC_TABLES = ("product_messages", "search_messages", "request_messages", "reply_messages")
RECORD_ORDER = ["timestamp", "partition", "offset"]

# Processed records between two lines of the moderation's progress.
PROGRESS_STEP = 100


def in_slices(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write the rows in their order and return them with the number of their ``slice``."""
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_and_reload(df.repartitionByRange(slices, *order).withColumn("slice", F.spark_partition_id()), path)


def with_earlier(rows: DataFrame, keys: list[str], summary: Column, earlier, out: str) -> DataFrame:
    """Add what the earlier slices of the same key come to.

    summary: aggregates a slice; earlier: turns the column of these summaries
    into one value, as a window function over the slices before.
    """
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "slice").agg(summary.alias("_summary")) \
        .select(*keys, "slice", earlier(F.col("_summary")).over(before).alias(out))
    return rows.join(carried, [*keys, "slice"])


def _up_to_here(keys: list[str], order: list[str]):
    return Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all topics whose time is earlier than that of a lower offset of their partition."""
    topics = (t.select(*R.RECORD_ID, "timestamp") for t in tables(spark, data_dir, *TOPIC_TABLES))
    records = R.distinct_records(reduce(DataFrame.union, topics))
    rows = in_slices(records, R.RECORD_ID, run_folder(spark, "late_records"))
    keys = ["topic", "partition"]
    rows = with_earlier(rows, keys, F.max("timestamp"), F.max, "earlier")
    lower = Window.partitionBy(*keys, "slice").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    late = rows.withColumn("latest_before", F.greatest("earlier", F.max("timestamp").over(lower))).where("latest_before > timestamp")
    seconds = (F.unix_micros("latest_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return late.select(*R.RECORD_ID, "timestamp", "latest_before", seconds.alias("late_seconds"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product its first price and every change, in the order of record time, partition and offset."""
    (records,) = tables(spark, data_dir, "product_messages")
    priced = R.product_records(records).where("kind = 'object' and product_id <> '' and price_amount is not null") \
        .select("product_id", *RECORD_ORDER, F.struct("price_amount", "currency").alias("price"))
    key = ["product_id"]
    rows = in_slices(priced, [*key, *RECORD_ORDER], run_folder(spark, "price_history"))
    rows = with_earlier(rows, key, F.max_by("price", F.struct(*RECORD_ORDER)), F.last, "earlier")
    previous = F.coalesce(F.lag("price").over(Window.partitionBy(*key, "slice").orderBy(*RECORD_ORDER)), F.col("earlier"))
    changed = rows.withColumn("changed", (~previous.eqNullSafe(F.col("price"))).cast("int"))
    counted = with_earlier(changed, key, F.sum("changed"), F.sum, "changes_before") \
        .withColumn("change", F.coalesce("changes_before", F.lit(0)) + F.sum("changed").over(_up_to_here(key, RECORD_ORDER)))
    return counted.where("changed = 1").select("product_id", "change", F.col("timestamp").alias("changed_at"), "price.*")


def moderation_progress(spark: SparkSession, data_dir: str, step: int = PROGRESS_STEP) -> DataFrame:
    """Running moderation totals after every ``step`` processed records, and at the end."""
    records, bans = tables(spark, data_dir, "product_messages", "bans")
    judged = flagged_products(records, bans).where("kind = 'object'").select(*RECORD_ORDER, F.col("is_banned").cast("int").alias("banned"))
    rows = in_slices(judged, RECORD_ORDER, run_folder(spark, "moderation_progress"))
    totals = F.struct(F.count(F.lit(1)).alias("rows"), F.sum("banned").alias("banned"))
    # One row per slice.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("slice").agg(totals.alias("own")).select(
        "slice", *(F.coalesce(F.sum(f"own.{name}").over(before), F.lit(0)).alias(f"{name}_before") for name in ("rows", "banned")))
    here = _up_to_here([], RECORD_ORDER)
    counted = rows.join(carried, "slice").select(
        (F.col("rows_before") + F.count(F.lit(1)).over(here)).alias("processed"), F.col("timestamp").alias("reached_at"),
        (F.col("banned_before") + F.sum("banned").over(here)).alias("filtered"))
    return counted.where((F.col("processed") % step == 0) | (F.col("processed") == rows.count())) \
        .withColumn("passed", F.col("processed") - F.col("filtered"))


# Reference SQL (DuckDB): each figure from one window over all rows before.
LATE_RECORDS_SQL = """
WITH ids AS (""" + "\nUNION\n".join(f'SELECT topic, partition, "offset", timestamp FROM {table}' for table in TOPIC_TABLES) + """),
seen AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
         FROM ids)
SELECT topic, partition, "offset", timestamp, latest_before,
       (epoch_us(latest_before) - epoch_us(timestamp)) / 1e6 AS late_seconds
FROM seen WHERE latest_before > timestamp
"""

PRICE_HISTORY_SQL = "WITH " + records_sql("product_messages") + """,
priced AS (SELECT j->>'product_id' AS product_id, timestamp, partition, "offset",
                  json_extract_string(j, '$.price.amount')::DOUBLE AS price_amount,
                  json_extract_string(j, '$.price.currency') AS currency
           FROM rec WHERE json_type(j) = 'OBJECT' AND j->>'product_id' <> ''
                      AND json_type(j, '$.price.amount') IN """ + NUMBER_TYPES_SQL + """),
before AS (SELECT *, row_number() OVER w AS place, lag(price_amount) OVER w AS last_amount, lag(currency) OVER w AS last_currency
           FROM priced WINDOW w AS (PARTITION BY product_id ORDER BY timestamp, partition, "offset"))
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY place)::BIGINT AS change,
       timestamp AS changed_at, price_amount, currency
FROM before WHERE place = 1 OR price_amount <> last_amount OR currency IS DISTINCT FROM last_currency
"""

MODERATION_PROGRESS_SQL = "WITH " + records_sql("product_messages") + ", " + BAN_KEYS_SQL + """,
judged AS (SELECT timestamp, partition, "offset",
                  (coalesce(j->>'product_id' IN (SELECT k FROM ids), false)
                   OR coalesce(j->>'sku' IN (SELECT k FROM skus), false))::INT AS banned
           FROM rec WHERE json_type(j) = 'OBJECT'),
counted AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp, partition, "offset") AS processed,
                   sum(banned) OVER (ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS filtered
            FROM judged)
SELECT processed::BIGINT AS processed, timestamp AS reached_at, filtered::BIGINT AS filtered,
       (processed - filtered)::BIGINT AS passed
FROM counted WHERE processed % """ + str(PROGRESS_STEP) + """ = 0 OR processed = (SELECT count(*) FROM judged)
"""
