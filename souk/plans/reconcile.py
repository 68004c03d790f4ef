"""Compare the catalog with what was last published of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import schemas
from souk.functions import json as J
from souk.functions.json_values import member_digests
from souk.operators import records as R
from souk.plans.common import tables
from souk.session import ship_package


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product id, whether its latest catalog entry is what was last published, and the fields that differ.

    Only the latest entry and record of each product are compared; both are
    found by aggregation, so a product published again and again is reduced
    before anything is shuffled.
    """
    catalog, records = tables(spark, data_dir, "catalog", "product_messages")
    ship_package(spark)
    fields = sorted(set(schemas.PRODUCT_FIELDS.names) - {"product_id"})
    listed = catalog.where("product_id <> ''").groupBy("product_id") \
        .agg(F.max_by(F.struct(*fields), "position").alias("entry")) \
        .select("product_id", member_digests(J.to_json_keep_nulls(F.col("entry")), fields).alias("listed"))
    published = R.with_parsed(records).where("kind = 'object'") \
        .select(J.text_at(F.col("_json"), "$.product_id").alias("product_id"), "timestamp", "partition", "offset", "value") \
        .where("product_id <> ''").groupBy("product_id") \
        .agg(F.max_by("value", F.struct("timestamp", "partition", "offset")).alias("value")) \
        .select("product_id", member_digests(F.col("value").cast("string"), fields).alias("published"))
    both = listed.join(published, "product_id", "full")
    differing = F.filter(F.transform(F.arrays_zip("listed", "published", F.array(*map(F.lit, fields)).alias("name")),
                                     lambda f: F.when(~f["listed"].eqNullSafe(f["published"]), f["name"])), lambda name: name.isNotNull())
    changed = F.when(F.col("listed").isNotNull() & F.col("published").isNotNull(), differing).otherwise(F.array().cast("array<string>"))
    status = F.when(F.col("published").isNull(), "unpublished").when(F.col("listed").isNull(), "unlisted") \
        .when(F.size("changed_fields") > 0, "changed").otherwise("same")
    return both.select("product_id", changed.alias("changed_fields"), "listed", "published") \
        .select("product_id", status.alias("status"), "changed_fields")
