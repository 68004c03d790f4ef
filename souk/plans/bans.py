"""Ban list jobs: reading, numbering, additions, removals and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import schemas
from souk.operators import bans as B
from souk.operators import moderation as M
from souk.operators import records as R
from souk.operators.joins import number_rows, running_sum
from souk.plans.common import records_sql, tables, write_and_reload
from souk.session import run_folder
from souk.sources.tables import read_optional, table_path
from souk.sources.topics import write_ban_snapshot


def read_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ban list in insertion order; an absent list is empty, a corrupt one raises."""
    bans = read_optional(spark, table_path(data_dir, "bans"), schemas.BANS)
    return bans.select("position", "product_id", "sku", "name", "reason",
                       F.timestamp_micros(F.round(F.col("added_at") * 1_000_000).cast("bigint"))
                        .alias("added_ts"))


def list_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries numbered from 1 in insertion order, with the total; absent ids shown as N/A."""
    (bans,) = tables(spark, data_dir, "bans")
    numbered = number_rows(bans, ["position"], "number")
    shown = numbered.select(
        F.col("number").cast("bigint"),
        F.coalesce(F.col("product_id"), F.lit("N/A")).alias("product_id_shown"),
        "sku", "name", "reason")
    return shown.withColumn("total", F.lit(bans.count()).cast("bigint"))


def save_ban_list(entries: DataFrame, folder: str) -> None:
    """Store entries as the ban list of ``folder``, numbered anew: listed ones first, then added ones."""
    ordered = number_rows(entries.select((F.col("source") == "change").alias("later"), "position", *B.TEXT_FIELDS, "added_at"),
                          ["later", "position"], "number")
    write_ban_snapshot(ordered.select(F.col("number").cast("bigint").alias("position"), *B.TEXT_FIELDS, "added_at"),
                       table_path(folder, "bans"))


def add_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add requests with their outcome; accepted entries are appended to a new snapshot."""
    bans, changes = tables(spark, data_dir, "bans", "ban_changes")
    folder = run_folder(spark, "add_bans")
    save_ban_list(B.entries(bans, changes), folder)
    return write_and_reload(B.additions(changes), folder + "/requests")


def remove_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per removal request: entries it deleted and entries left; writes the shortened list."""
    bans, changes = tables(spark, data_dir, "bans", "ban_changes")
    folder = run_folder(spark, "remove_bans")
    left = B.lifetimes(bans, changes, include_adds=False).where(F.col("removed_by").isNull())
    save_ban_list(left, folder)
    report = B.removal_report(bans, changes)
    cumulative = running_sum(report, ["position"], "removed", "_removed_so_far")
    total = F.lit(bans.count())
    out = cumulative.select("position", "product_id", "sku", "removed",
                            (total - F.col("_removed_so_far")).cast("bigint").alias("remaining"))
    return write_and_reload(out, folder + "/report")


def apply_ban_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay change requests onto the list and store the result as a new ban list.

    Side outputs under the run folder: the list itself (``bans``), rejected
    additions and entries removed per removal request.
    """
    bans, changes = tables(spark, data_dir, "bans", "ban_changes")
    folder = run_folder(spark, "apply_ban_changes")
    B.additions(changes).where(~F.col("accepted")).write.parquet(folder + "/rejected_additions")
    life = B.lifetimes(bans, changes)
    (life.where(F.col("removed_by").isNotNull())
         .groupBy(F.col("removed_by").alias("position")).agg(F.count(F.lit(1)).alias("removed"))
         .write.parquet(folder + "/removed_per_request"))
    final = life.where(F.col("removed_by").isNull()).select(
        "source", "position", *B.TEXT_FIELDS, "added_at")
    entries = write_and_reload(final, folder + "/entries")
    save_ban_list(entries, folder)
    return entries


def remoderate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the requested ban changes into force and list every product record whose verdict changes.

    The changed list is saved as a ban list that later runs can read, and the
    records are judged by it as saved.
    """
    records, bans, changes = tables(spark, data_dir, "product_messages", "bans", "ban_changes")
    folder = run_folder(spark, "remoderate_products")
    left = B.lifetimes(bans, changes).where(F.col("removed_by").isNull())
    save_ban_list(left, folder)
    (saved,) = tables(spark, folder, "bans")
    judged = R.product_records(records).where("kind = 'object'").select("partition", "offset", "product_id", "sku")
    for name, entries in (("before", bans), ("after", saved)):
        judged = M.flag_banned(judged, M.ban_keys(entries)).withColumnRenamed("is_banned", name).drop("by_id", "by_sku")
    return judged.where("before <> after") \
        .select("partition", "offset", "product_id", "sku", F.when(F.col("after"), "withdrawn").otherwise("reinstated").alias("change"))


def refresh_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry, banned-id and banned-SKU counts before and after the change requests."""
    bans, changes = tables(spark, data_dir, "bans", "ban_changes")
    before = B.key_counts(bans).select(F.lit("before").alias("snapshot"), "*")
    after = B.key_counts(B.final_entries(bans, changes)).select(F.lit("after").alias("snapshot"), "*")
    return before.unionByName(after)


def moderate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object product record judged by the ban list in force at its record time."""
    records, bans, changes = tables(spark, data_dir, "product_messages", "bans", "ban_changes")
    products = R.product_records(records).where(F.col("kind") == "object")
    judged = B.banned_as_of(products, B.key_intervals(bans, changes))
    return judged.select("partition", "offset", "product_id", "sku", "timestamp", "is_banned")


# Reference SQL (DuckDB) of the ban list jobs.
READ_BANS_SQL = """
SELECT position, product_id, sku, name, reason,
       make_timestamp(round(added_at * 1000000)::BIGINT) AS added_ts
FROM bans
"""

LIST_BANS_SQL = """
SELECT row_number() OVER (ORDER BY position)::BIGINT AS number,
       coalesce(product_id, 'N/A') AS product_id_shown, sku, name, reason,
       count(*) OVER ()::BIGINT AS total
FROM bans
"""

ADD_BANS_SQL = """
WITH a AS (SELECT position, nullif(product_id, '') AS pid, nullif(sku, '') AS s,
                  nullif(name, '') AS n, nullif(reason, '') AS r, requested_at
           FROM ban_changes WHERE lower(trim(action)) = 'add'),
b AS (SELECT *, pid IS NOT NULL OR s IS NOT NULL AS accepted FROM a)
SELECT position, accepted,
       CASE WHEN accepted THEN pid END AS product_id, CASE WHEN accepted THEN s END AS sku,
       CASE WHEN accepted THEN n END AS name, CASE WHEN accepted THEN r END AS reason,
       CASE WHEN accepted THEN requested_at END AS added_at
FROM b
"""

# Change requests with their action normalized, and the entries that ever
# join the list: stored entries (pos NULL, in force from the start) and
# accepted additions (at least one non-empty key) from their request time.
_LIST_ENTRIES_SQL = """
ch AS (SELECT position, lower(trim(action)) AS act, product_id, sku, requested_at FROM ban_changes),
entries AS (SELECT NULL::BIGINT AS pos, NULL::DOUBLE AS at, product_id, sku FROM bans
            UNION ALL
            SELECT position, requested_at, product_id, sku FROM ch
            WHERE act = 'add' AND (coalesce(product_id, '') <> '' OR coalesce(sku, '') <> ''))
"""

# A removal request deletes entry e when it comes after e in replay order and
# names e's product id or SKU (an empty or NULL argument names nothing).
_REMOVES_ENTRY_SQL = """(r.act = 'remove' AND (e.pos IS NULL OR r.position > e.pos)
     AND ((r.product_id <> '' AND e.product_id = r.product_id) OR (r.sku <> '' AND e.sku = r.sku)))"""

REMOVE_BANS_SQL = """
WITH rm AS (SELECT position, product_id, sku FROM ban_changes WHERE lower(trim(action)) = 'remove'),
first_hit AS (SELECT b.position AS entry, min(rm.position) AS by_request
              FROM bans b JOIN rm ON (rm.product_id <> '' AND b.product_id = rm.product_id)
                                  OR (rm.sku <> '' AND b.sku = rm.sku)
              GROUP BY b.position),
per AS (SELECT rm.position, rm.product_id, rm.sku, count(first_hit.entry) AS removed
        FROM rm LEFT JOIN first_hit ON first_hit.by_request = rm.position
        GROUP BY rm.position, rm.product_id, rm.sku)
SELECT position, product_id, sku, removed::BIGINT AS removed,
       ((SELECT count(*) FROM bans) - sum(removed) OVER (ORDER BY position))::BIGINT AS remaining
FROM per
"""

REFRESH_BANS_SQL = "WITH " + _LIST_ENTRIES_SQL + """,
after AS (SELECT * FROM entries e WHERE NOT EXISTS (SELECT 1 FROM ch r WHERE """ + _REMOVES_ENTRY_SQL + """))
SELECT 'before' AS snapshot, count(*)::BIGINT AS entries,
       count(DISTINCT nullif(product_id, ''))::BIGINT AS banned_ids,
       count(DISTINCT nullif(sku, ''))::BIGINT AS banned_skus
FROM bans
UNION ALL
SELECT 'after', count(*)::BIGINT, count(DISTINCT nullif(product_id, ''))::BIGINT,
       count(DISTINCT nullif(sku, ''))::BIGINT
FROM after
"""

# At record time t, an entry is in force when it joined at or before t and no
# removal request at or before t deleted it.
MODERATE_AS_OF_SQL = "WITH " + records_sql("product_messages") + ", " + _LIST_ENTRIES_SQL + """,
obj AS (SELECT partition, "offset", j->>'product_id' AS product_id, j->>'sku' AS sku,
               timestamp, epoch(timestamp) AS t
        FROM rec WHERE json_type(j) = 'OBJECT')
SELECT partition, "offset", product_id, sku, timestamp,
       EXISTS (SELECT 1 FROM entries e
               WHERE (e.at IS NULL OR e.at <= o.t)
                 AND ((e.product_id <> '' AND e.product_id = o.product_id)
                      OR (e.sku <> '' AND e.sku = o.sku))
                 AND NOT EXISTS (SELECT 1 FROM ch r
                                 WHERE r.requested_at <= o.t AND """ + _REMOVES_ENTRY_SQL + """)) AS is_banned
FROM obj o
"""

APPLY_BAN_CHANGES_SQL = """
WITH ch AS (SELECT position, lower(trim(action)) AS act, nullif(product_id, '') AS product_id,
                   nullif(sku, '') AS sku, nullif(name, '') AS name, nullif(reason, '') AS reason,
                   requested_at FROM ban_changes),
entries AS (SELECT 'list' AS source, position, NULL::BIGINT AS pos, product_id, sku, name, reason,
                   added_at FROM bans
            UNION ALL
            SELECT 'change', position, position, product_id, sku, name, reason, requested_at FROM ch
            WHERE act = 'add' AND (product_id IS NOT NULL OR sku IS NOT NULL))
SELECT source, position, product_id, sku, name, reason, added_at FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM ch r WHERE """ + _REMOVES_ENTRY_SQL + """)
"""
