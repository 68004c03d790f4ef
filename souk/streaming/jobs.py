"""The jobs as Structured Streaming queries.

Every query reads its topic table as a stream from the earliest data,
checkpoints its progress and writes idempotent outputs: per-micro-batch
results go to a folder named after the batch id and are overwritten when a
batch is replayed after a failure. Dimension tables (bans, catalog) are
re-read in every micro-batch so changes apply from the next batch on.

Each function of (spark, data_dir) runs its query until the available data
is processed (``availableNow``), then returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import schemas
from souk.operators import records as R
from souk.functions import json as J
from souk.plans import moderation as MP
from souk.plans import stats as SP
from souk.plans.archive import publish
from souk.plans.common import tables, timestamp_or_now
from souk.plans.recommend import build_responses, published_responses, requests_of
from souk.session import run_folder
from souk.sources import archive as A
from souk.sources import topics
from souk.sources.tables import read_written
from souk.streaming.sources import distinct_record_stream, record_stream, topic_stream

DASHBOARD_TRIGGER = "30 seconds"


def _run(query_builder, checkpoint: str, available_now: bool = True, trigger: str | None = None):
    """Start a streaming write and wait for it when draining available data."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def run_read_topic(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> None:
    stream = distinct_record_stream(topic_stream(spark, data_dir, "product_messages"))
    rows = stream.select(
        "partition", "offset", R.key_text(F.col("key"), empty_as_null=False).alias("key_text"),
        F.col("value").cast("string").alias("value_text"), "timestamp")
    _run(rows.writeStream.format("parquet").option("path", out), checkpoint)


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product topic as keyed text records, streamed with a checkpoint."""
    folder = run_folder(spark, "read_topic")
    run_read_topic(spark, data_dir, folder + "/records", folder + "/checkpoint")
    return spark.read.parquet(folder + "/records")


def run_moderation(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                   passed_at=None, available_now: bool = True, topic_dir: str | None = None):
    """Moderate the product topic continuously; one output folder per micro-batch.

    Each batch re-reads the ban list, flags the batch's records once and
    writes them as topic records partitioned by outcome (approved, rejected,
    invalid). Replayed batches overwrite their own folder. topic_dir: the
    folder of the product topic, if not that of the ban list.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (bans,) = tables(spark, data_dir, "bans")
        flagged = MP.flagged_products(batch, bans, passed_at, with_value=True)
        table = MP.moderation_table(flagged, passed_at)
        table.write.mode("overwrite").partitionBy("outcome").parquet(
            _batch_path(out + "/moderated", batch_id))
    stream = distinct_record_stream(topic_stream(spark, topic_dir or data_dir, "product_messages"))
    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def _moderated(spark: SparkSession, data_dir: str, passed_at=None) -> DataFrame:
    folder = run_folder(spark, "moderation_stream")
    run_moderation(spark, data_dir, folder, folder + "/checkpoint", passed_at)
    return read_written(spark, folder + "/moderated", schemas.MODERATED)


def moderation_stream(spark: SparkSession, data_dir: str, passed_at=None) -> DataFrame:
    """Approved records of the streaming moderation (rejections and dead letters written too)."""
    return MP.approved_output(_moderated(spark, data_dir, passed_at))


def moderation_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running processed / filtered / passed / invalid totals of the streaming moderation."""
    return MP.count_output(_moderated(spark, data_dir))


def dashboard_stream(spark: SparkSession, data_dir: str, trigger: str = DASHBOARD_TRIGGER,
                     available_now: bool = True) -> DataFrame:
    """Category and brand figures over the approved records of each micro-batch only."""
    folder = run_folder(spark, "dashboard_stream")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (bans,) = tables(spark, data_dir, "bans")
        approved = SP.approved_records(batch, bans)
        cat = SP.category_figures(approved).select(
            F.lit("category").alias("figure"), F.col("category").alias("name"),
            "total_products", "avg_price", "brands_count")
        brand = SP.brand_figures(approved).select(
            F.lit("brand").alias("figure"), F.col("brand").alias("name"),
            "total_products", "avg_price", F.lit(None).cast("bigint").alias("brands_count"))
        cat.unionByName(brand).write.mode("overwrite").parquet(_batch_path(folder + "/figures", batch_id))
    stream = distinct_record_stream(topic_stream(spark, data_dir, "product_messages"))
    _run(stream.writeStream.foreachBatch(per_batch), folder + "/checkpoint", available_now, trigger)
    return read_written(spark, folder + "/figures", schemas.FIGURES)


def run_recommendations(spark: SparkSession, data_dir: str, out: str, checkpoint: str, generated_at=None, available_now: bool = True):
    """Answer requests continuously from a freshly read approved catalog; one folder of reply records per micro-batch."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        catalog, bans = tables(spark, data_dir, "catalog", "bans")
        responses = build_responses(requests_of(batch), MP.approved_catalog(catalog, bans), timestamp_or_now(generated_at))
        topics.write_topic(responses, _batch_path(out, batch_id), mode="overwrite")
    stream = distinct_record_stream(topic_stream(spark, data_dir, "request_messages"))
    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def recommendation_stream(spark: SparkSession, data_dir: str, generated_at=None) -> DataFrame:
    """The responses to all requests, published by the recommendation stream."""
    folder = run_folder(spark, "recommendation_stream")
    run_recommendations(spark, data_dir, folder + "/replies", folder + "/checkpoint", generated_at)
    return published_responses(read_written(spark, folder + "/replies", schemas.RECORD)).drop("timestamp")


def query_popularity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative per-query searches and distinct users over the search stream.

    Two update-mode streaming aggregations keep the totals: searches per
    query, and distinct (query, user) pairs counted per query. Each trigger
    appends only the groups it changed, tagged with the batch id, to a
    changelog; the current figures are the latest entry per query. Work per
    trigger follows the changed groups, not the whole state.
    """
    folder = run_folder(spark, "query_popularity_stream")
    stream = distinct_record_stream(topic_stream(spark, data_dir, "search_messages"))
    decoded = R.with_parsed(stream).select(
        "kind", *[c.alias(n) for n, c in R.search_columns().items() if n in ("user_id", "query")])
    searches = decoded.where((F.col("kind") == "object") & F.col("query").isNotNull())

    def changelog(name: str):
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                _batch_path(f"{folder}/{name}", batch_id))
        return per_batch

    counts = searches.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    users = (searches.where(F.col("user_id").isNotNull()).dropDuplicates(["query", "user_id"])
             .groupBy("query").agg(F.count(F.lit(1)).alias("n")))
    for name, agg in (("searches", counts), ("users", users)):
        _run(agg.writeStream.outputMode("update").foreachBatch(changelog(name)),
             f"{folder}/checkpoint_{name}")

    def latest(name: str, out: str) -> DataFrame:
        log = spark.read.parquet(f"{folder}/{name}")
        return log.groupBy("query").agg(F.max_by("n", "batch_id").cast("bigint").alias(out))
    return (latest("searches", "search_count")
            .join(latest("users", "unique_users"), "query", "left")
            .select("query", "search_count",
                    F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users")))


def run_archive(records: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append a stream of topic records to a JSON Lines archive, each record once."""
    lines = A.envelope_lines(distinct_record_stream(records), F.current_timestamp()).select(F.col("line").alias("value"))
    return _run(lines.writeStream.format("text").option("path", out), checkpoint, available_now)


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the product topic to a JSON Lines archive continuously, resuming from a checkpoint."""
    folder = run_folder(spark, "archive_stream")
    run_archive(topic_stream(spark, data_dir, "product_messages"), folder + "/archive", folder + "/checkpoint")
    return A.with_line_identity(spark.read.text(folder + "/archive")).select("partition", "offset", "line")


def run_full_cycle(spark: SparkSession, data_dir: str, folder: str, passed_at=None) -> None:
    """Take what is new in the catalog through publishing, moderation and the archive, all below ``folder``.

    Each stage reads the topic that the one before writes and keeps its own
    checkpoint, so a call goes on where each stage was stopped and takes up
    whatever has arrived since.
    """
    (catalog,) = tables(spark, data_dir, "catalog")
    publish(spark, catalog, folder)
    run_moderation(spark, data_dir, folder, folder + "/moderation", passed_at, topic_dir=folder)
    approved = record_stream(spark, folder + "/moderated/batch_id=*/outcome=approved")
    run_archive(approved, folder + "/archive", folder + "/archiving")


def archived_products(spark: SparkSession, folder: str) -> DataFrame:
    """The products of an archive written by ``run_full_cycle``, one row per line."""
    archive = A.read_archive(spark, folder + "/archive")
    fields = {name: J.text_at(F.col("data"), f"$.{name}") for name in ("product_id", "name", "sku", "category", "filter_status")}
    fields["price_amount"] = J.number_at(F.col("data"), "$.price.amount")
    return archive.select(F.col("kafka_metadata.key").alias("key"), *(fields[name].alias(name) for name in (
        "product_id", "name", "sku", "category", "price_amount", "filter_status")))


def full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog, moderate the product topic, archive the approved topic, and read the archive back."""
    folder = run_folder(spark, "full_cycle")
    run_full_cycle(spark, data_dir, folder)
    return archived_products(spark, folder)


def sink_values(spark: SparkSession, data_dir: str, passed_at=None) -> DataFrame:
    """Append each approved product value as a plain text line (no envelope).

    Each micro-batch writes its lines as text and an index of
    (partition, offset, line) next to them, both in the batch's folder.
    """
    folder = run_folder(spark, "sink_values")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (bans,) = tables(spark, data_dir, "bans")
        flagged = MP.flagged_products(batch, bans, passed_at, with_value=True)
        ok = flagged.where((F.col("kind") == "object") & ~F.col("is_banned")).select(
            "partition", "offset", F.col("approved_value").alias("line")).persist()
        ok.select("line").write.mode("overwrite").text(_batch_path(folder + "/lines", batch_id))
        ok.write.mode("overwrite").parquet(_batch_path(folder + "/index", batch_id))
        ok.unpersist()
    stream = distinct_record_stream(topic_stream(spark, data_dir, "product_messages"))
    _run(stream.writeStream.foreachBatch(per_batch), folder + "/checkpoint")
    return spark.read.parquet(folder + "/index").select("partition", "offset", "line")
