"""Ban list upkeep: additions, removals, replays and the list in force over time.

Change requests are replayed in position order (their request times rise
with position). Instead of looping over requests, every entry gets a
lifetime: it appears when added (list entries exist from the start) and
disappears at the first later removal that names its id or its SKU. Both
steps are equi-joins, so the replay scales with the number of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.fmt import micros_of_seconds
from souk.operators.joins import bounded_broadcast

ADD = "add"
REMOVE = "remove"
TEXT_FIELDS = ("product_id", "sku", "name", "reason")


def _blank_is_null(c: str) -> Column:
    return F.nullif(F.col(c), F.lit("")).alias(c)


def action_of(changes: DataFrame) -> Column:
    return F.lower(F.trim(F.col("action")))


def additions(changes: DataFrame) -> DataFrame:
    """Add requests: accepted when they carry a product id or a SKU (empty is absent).

    Columns: position, accepted, product_id, sku, name, reason, added_at;
    rejected rows carry NULL fields.
    """
    adds = changes.where(action_of(changes) == ADD).select(
        "position", *[_blank_is_null(c) for c in TEXT_FIELDS], "requested_at")
    accepted = F.col("product_id").isNotNull() | F.col("sku").isNotNull()
    return adds.select(
        "position", accepted.alias("accepted"),
        *[F.when(accepted, F.col(c)).alias(c) for c in TEXT_FIELDS],
        F.when(accepted, F.col("requested_at")).alias("added_at"))


def removals(changes: DataFrame) -> DataFrame:
    """Remove requests with empty arguments as NULL (they match nothing)."""
    return changes.where(action_of(changes) == REMOVE).select(
        "position", F.col("product_id").alias("given_product_id"), F.col("sku").alias("given_sku"),
        F.nullif(F.col("product_id"), F.lit("")).alias("r_product_id"),
        F.nullif(F.col("sku"), F.lit("")).alias("r_sku"),
        F.col("requested_at").alias("r_requested_at"))


def entries(bans: DataFrame, changes: DataFrame | None) -> DataFrame:
    """All entries that ever exist: the list, then accepted additions.

    ``since`` is the position of the adding request (NULL for list entries);
    ``since_at`` its request time.
    """
    listed = bans.select(F.lit("list").alias("source"), "position",
                         *TEXT_FIELDS, "added_at",
                         F.lit(None).cast("bigint").alias("since"),
                         F.lit(None).cast("double").alias("since_at"))
    if changes is None:
        return listed
    added = additions(changes).where("accepted").select(
        F.lit("change").alias("source"), "position", *TEXT_FIELDS, "added_at",
        F.col("position").alias("since"), F.col("added_at").alias("since_at"))
    return listed.unionByName(added)


def lifetimes(bans: DataFrame, changes: DataFrame, include_adds: bool = True) -> DataFrame:
    """Entries with the removal that ends them: removed_by (position) and removed_at.

    An entry is removed by the first removal after its addition whose id or
    SKU equals the entry's, exactly; NULL when it is never removed.
    """
    ents = entries(bans, changes if include_adds else None)
    rem = removals(changes)
    later = (F.col("since").isNull() | (F.col("r_position") > F.col("since")))
    rem_ids = rem.where(F.col("r_product_id").isNotNull()).select(
        F.col("position").alias("r_position"), F.col("r_product_id").alias("_k"), "r_requested_at")
    rem_skus = rem.where(F.col("r_sku").isNotNull()).select(
        F.col("position").alias("r_position"), F.col("r_sku").alias("_k"), "r_requested_at")
    keyed = ents.select("source", "position", "since", "product_id", "sku")
    by_id = keyed.join(rem_ids, keyed["product_id"] == rem_ids["_k"]).where(later)
    by_sku = keyed.join(rem_skus, keyed["sku"] == rem_skus["_k"]).where(later)
    first = (by_id.unionByName(by_sku)
             .groupBy("source", "position")
             .agg(F.min(F.struct("r_position", "r_requested_at")).alias("_first")))
    return (ents.join(first, ["source", "position"], "left")
            .withColumn("removed_by", F.col("_first.r_position"))
            .withColumn("removed_at", F.col("_first.r_requested_at"))
            .drop("_first"))


def final_entries(bans: DataFrame, changes: DataFrame) -> DataFrame:
    """The list after every change: entries never removed, list order then change order."""
    return lifetimes(bans, changes).where(F.col("removed_by").isNull())


def removal_report(bans: DataFrame, changes: DataFrame) -> DataFrame:
    """Per removal request (list entries only): entries it deleted."""
    ends = lifetimes(bans, changes, include_adds=False).where(F.col("removed_by").isNotNull())
    removed = ends.groupBy(F.col("removed_by").alias("position")).agg(
        F.count(F.lit(1)).alias("removed"))
    rem = removals(changes).select("position", F.col("given_product_id").alias("product_id"),
                                   F.col("given_sku").alias("sku"))
    return rem.join(removed, "position", "left").withColumn(
        "removed", F.coalesce(F.col("removed"), F.lit(0)).cast("bigint"))


def key_counts(ents: DataFrame) -> DataFrame:
    """entries, distinct non-empty ids and distinct non-empty SKUs of a list."""
    def usable(c):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))
    return ents.agg(F.count(F.lit(1)).alias("entries"),
                    F.count_distinct(usable("product_id")).alias("banned_ids"),
                    F.count_distinct(usable("sku")).alias("banned_skus"))


def key_intervals(bans: DataFrame, changes: DataFrame) -> DataFrame:
    """Per non-empty key, the time spans (in microseconds) in which some entry holds it.

    Columns: kind, key_value, spans array<struct<start:bigint,end:bigint>>;
    a NULL start means "from the beginning", a NULL end "still in force".
    """
    life = lifetimes(bans, changes).select(
        "product_id", "sku",
        micros_of_seconds(F.col("since_at")).alias("start"),
        micros_of_seconds(F.col("removed_at")).alias("end"))
    span = F.struct("start", "end")
    ids = life.where(F.col("product_id").isNotNull() & (F.col("product_id") != "")).select(
        F.lit("product_id").alias("kind"), F.col("product_id").alias("key_value"), span.alias("span"))
    skus = life.where(F.col("sku").isNotNull() & (F.col("sku") != "")).select(
        F.lit("sku").alias("kind"), F.col("sku").alias("key_value"), span.alias("span"))
    return ids.unionByName(skus).groupBy("kind", "key_value").agg(
        F.collect_list("span").alias("spans"))


def _in_force(spans: Column, t_us: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"].isNull() | (s["start"] <= t_us))
                    & (s["end"].isNull() | (s["end"] > t_us)))


def banned_as_of(df: DataFrame, intervals: DataFrame, time_col: str = "timestamp",
                 id_col: str = "product_id", sku_col: str = "sku") -> DataFrame:
    """Flag rows banned by the list in force at their own time.

    Intervals hold one row per key, so the joins never multiply rows; the
    key table is broadcast after a size check.
    """
    t_us = F.unix_micros(F.col(time_col))
    ids = bounded_broadcast(intervals.where(F.col("kind") == "product_id").select(
        F.col("key_value").alias("_id_key"), F.col("spans").alias("_id_spans")))
    skus = bounded_broadcast(intervals.where(F.col("kind") == "sku").select(
        F.col("key_value").alias("_sku_key"), F.col("spans").alias("_sku_spans")))
    out = (df.join(ids, F.col(id_col) == F.col("_id_key"), "left")
             .join(skus, F.col(sku_col) == F.col("_sku_key"), "left"))
    hit = (F.coalesce(_in_force(F.col("_id_spans"), t_us), F.lit(False))
           | F.coalesce(_in_force(F.col("_sku_spans"), t_us), F.lit(False)))
    return out.withColumn("is_banned", hit).drop("_id_key", "_id_spans", "_sku_key", "_sku_spans")
