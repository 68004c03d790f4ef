"""Moderation: split products by a ban list into approved and rejected.

A ban list entry may carry a product id, a SKU or both; each non-empty key
bans on its own. Keys compare exactly (case, white space and Unicode form
matter). The distinct keys are a dimension: they are joined to the product
side with a size-checked broadcast, so the (possibly huge, skewed) product
stream is never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.operators.joins import bounded_broadcast

APPROVED_STATUS = "approved"
REJECTION_REASON = "banned_product"
UNKNOWN = "Unknown"


def _usable(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def ban_keys(bans: DataFrame) -> DataFrame:
    """Distinct non-empty keys: (kind 'product_id' | 'sku', key_value)."""
    ids = bans.where(_usable(F.col("product_id"))).select(
        F.lit("product_id").alias("kind"), F.col("product_id").alias("key_value"))
    skus = bans.where(_usable(F.col("sku"))).select(
        F.lit("sku").alias("kind"), F.col("sku").alias("key_value"))
    return ids.unionByName(skus).distinct()


def _key_side(keys: DataFrame, kind: str, name: str) -> DataFrame:
    side = keys.where(F.col("kind") == kind).select(F.col("key_value").alias(name))
    return bounded_broadcast(side.withColumn(f"{name}_hit", F.lit(True)))


def flag_banned(df: DataFrame, keys: DataFrame, id_col: str = "product_id",
                sku_col: str = "sku") -> DataFrame:
    """Add by_id, by_sku and is_banned. Keys are distinct, so rows never multiply."""
    ids = _key_side(keys, "product_id", "_ban_id")
    skus = _key_side(keys, "sku", "_ban_sku")
    out = (df.join(ids, F.col(id_col) == F.col("_ban_id"), "left")
             .join(skus, F.col(sku_col) == F.col("_ban_sku"), "left"))
    return (out.withColumn("by_id", F.coalesce(F.col("_ban_id_hit"), F.lit(False)))
               .withColumn("by_sku", F.coalesce(F.col("_ban_sku_hit"), F.lit(False)))
               .withColumn("is_banned", F.col("by_id") | F.col("by_sku"))
               .drop("_ban_id", "_ban_id_hit", "_ban_sku", "_ban_sku_hit"))


def drop_banned(df: DataFrame, keys: DataFrame, id_col: str = "product_id",
                sku_col: str = "sku") -> DataFrame:
    """Rows no ban hits (anti joins); rows with NULL or empty keys are kept."""
    ids = bounded_broadcast(keys.where(F.col("kind") == "product_id")
                            .select(F.col("key_value").alias("_ban_id")))
    skus = bounded_broadcast(keys.where(F.col("kind") == "sku")
                             .select(F.col("key_value").alias("_ban_sku")))
    return (df.join(ids, F.col(id_col) == F.col("_ban_id"), "left_anti")
              .join(skus, F.col(sku_col) == F.col("_ban_sku"), "left_anti"))


def keep_banned(df: DataFrame, keys: DataFrame, id_col: str = "product_id",
                sku_col: str = "sku") -> DataFrame:
    """Rows some ban hits, each once, with by_id / by_sku telling which key matched."""
    return flag_banned(df, keys, id_col, sku_col).where("is_banned").drop("is_banned")


def approved_value(parsed: Column, passed_at: Column) -> Column:
    """The input object with every field kept, stamped approved at ``passed_at``.

    Earlier ``filter_status`` / ``filter_passed_at`` fields are replaced.
    """
    fields = J.typed_at(parsed, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: ~k.isin("filter_status", "filter_passed_at"))
    stamp = F.create_map(
        F.lit("filter_status"), F.lit(APPROVED_STATUS).cast("variant"),
        F.lit("filter_passed_at"), passed_at.cast("double").cast("variant"),
    )
    return F.to_json(F.map_concat(kept, stamp))


def rejection_event(filtered_at: Column) -> list[Column]:
    """Audit fields of a rejected product; the reason is fixed, not the ban's own."""
    pid = F.coalesce(F.col("product_id"), F.lit(UNKNOWN))
    return [
        pid.alias("key"),
        pid.alias("product_id"),
        F.coalesce(F.col("name"), F.lit(UNKNOWN)).alias("product_name"),
        F.col("sku"),
        F.col("store_id"),
        filtered_at.cast("double").alias("filtered_at"),
        F.lit(REJECTION_REASON).alias("reason"),
    ]


def outcome_counts(flagged: DataFrame) -> DataFrame:
    """processed = filtered + passed over object values; invalid = the rest."""
    is_obj = F.col("kind") == "object"
    return flagged.agg(
        F.count_if(is_obj).cast("bigint").alias("processed"),
        F.count_if(is_obj & F.col("is_banned")).cast("bigint").alias("filtered"),
        F.count_if(is_obj & ~F.col("is_banned")).cast("bigint").alias("passed"),
        F.count_if(~is_obj).cast("bigint").alias("invalid"),
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Records whose value cannot be moderated: invalid JSON or a non-object."""
    return (records.where(F.col("kind") != "object")
            .select("partition", "offset", F.col("key").cast("string").alias("key_text"),
                    F.col("value").cast("string").alias("value_text"),
                    F.when(F.col("kind") == "invalid", F.lit("invalid_json"))
                     .otherwise(F.lit("not_object")).alias("problem"),
                    "timestamp"))
