"""What jobs publish can be read as topics; chained streams resume; replies reach waiting users."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from souk.plans import moderation
from souk.plans.common import tables
from souk.sources.tables import read_declared, read_table
from souk import schemas
from souk.streaming import jobs
from souk.streaming.sources import record_stream
from tests.conftest import normalized


def _approved(spark, data_dir):
    catalog, bans = tables(spark, data_dir, "catalog", "bans")
    rows = moderation.approved_catalog(catalog, bans).select(
        F.col("product_id").alias("key"), "product_id", "name", "sku", "category", F.col("price.amount").alias("amount"), F.lit("approved"))
    return normalized(rows.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_full_cycle_gives_a_line_per_approved_entry(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert normalized(jobs.full_cycle(spark, data_dir).collect()) == _approved(spark, data_dir)


def test_moderation_outcomes_are_topics(spark, sf0001, tmp_path):
    records, bans = tables(spark, sf0001, "product_messages", "bans")
    moderated = moderation.run_moderation(records, bans, str(tmp_path / "out"), passed_at=3.0)
    counts = moderation.moderation_counts(spark, sf0001).first()
    for outcome, count in (("approved", counts.passed), ("rejected", counts.filtered), ("invalid", counts.invalid)):
        path = str(tmp_path / f"out/outcome={outcome}")
        topic = read_declared(spark, path, schemas.RECORD)
        assert topic.select("topic", "partition", "offset").distinct().count() == topic.count() == count
        query = record_stream(spark, path).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / outcome)) \
            .trigger(availableNow=True).start(str(tmp_path / f"copy-{outcome}"))
        query.awaitTermination()
        assert spark.read.parquet(str(tmp_path / f"copy-{outcome}")).count() == count
    banned = {(r.partition, r.offset) for r in moderation.flag_banned(spark, sf0001).where("is_banned").collect()}
    events = moderation.rejected_output(moderated).collect()
    assert {(e.partition, e.offset) for e in events} == banned
    assert {(e.reason, e.filtered_at) for e in events} == {("banned_product", 3.0)} and all(e.key == e.product_id for e in events)


def test_streams_over_empty_topics_give_empty_tables(spark, sf0001, tmp_path):
    for name in ("product_messages", "request_messages", "catalog", "bans"):
        read_table(spark, sf0001, name).limit(0 if "messages" in name else 10).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.moderation_stream, jobs.dashboard_stream, jobs.recommendation_stream):
        assert job(spark, str(tmp_path)).collect() == []
    assert tuple(jobs.moderation_counts_stream(spark, str(tmp_path)).first()) == (0, 0, 0, 0)


def test_dashboard_counts_every_approved_record(spark, sf0001):
    rows = jobs.dashboard_stream(spark, sf0001).where("figure = 'brand'").agg(F.sum("total_products").alias("n")).first()
    assert rows.n == moderation.moderation_counts(spark, sf0001).first().passed
