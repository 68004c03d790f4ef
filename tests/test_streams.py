"""Streams give the batch result and survive a restart from their checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.sources.tables import read_table
from souk.streaming.sources import distinct_record_stream, topic_stream

import json
import tempfile

from souk.plans import moderation
from souk.streaming import jobs


def _as_json(rows, key=("partition", "offset")):
    return sorted((tuple(getattr(r, k) for k in key), json.loads(r.value)) for r in rows)


def test_moderation_stream_equals_batch_and_restarts(spark, sf0001):
    batch = moderation.moderate_products(spark, sf0001, passed_at=1.0).collect()
    out = tempfile.mkdtemp(prefix="modstream-")
    jobs.run_moderation(spark, sf0001, out, out + "/cp", passed_at=1.0)
    jobs.run_moderation(spark, sf0001, out, out + "/cp", passed_at=1.0)  # restart: nothing new
    streamed = moderation.approved_output(spark.read.parquet(out + "/moderated")).collect()
    assert _as_json(streamed) == _as_json(batch)
    counts = moderation.count_output(spark.read.parquet(out + "/moderated")).first()
    assert counts == moderation.moderation_counts(spark, sf0001).first()


def test_alert_stream_equals_batch_alert_table(spark, sf001):
    from souk.plans import alerts
    from souk.streaming import alerts as alert_streams

    def rows(df):
        return sorted((r.rule_id, tuple(sorted(r.labels.items())), r.pending_since, r.firing_since,
                       r.resolved_at, r.summary) for r in df.collect())
    assert rows(alert_streams.alert_stream(spark, sf001)) == rows(alerts.evaluate_alerts(spark, sf001))


def test_alerts_count_samples_that_come_hours_late(spark, sf001, tmp_path):
    """The latest samples arrive first, each part in a file of its own; the last part comes in a later call."""
    from souk.plans import alerts
    from souk.streaming import alerts as alert_streams

    read_table(spark, sf001, "alert_rules").write.parquet(str(tmp_path / "alert_rules.parquet"))
    samples = read_table(spark, sf001, "metric_samples")
    low, high = samples.select(F.unix_seconds(F.min("ts")), F.unix_seconds(F.max("ts"))).first()
    part = F.least(F.lit(2), F.floor((F.unix_seconds("ts") - low) * 3 / (high - low)))
    for parts in ((2, 0), (1,)):
        for p in parts:
            samples.where(part == p).coalesce(1).write.mode("append").parquet(str(tmp_path / "metric_samples.parquet"))
        alert_streams.run_alert_stream(spark, str(tmp_path), str(tmp_path / "run"), max_files_per_trigger=1)
    got, want = (sorted((r.rule_id, sorted(r.labels.items()), r.pending_since, r.firing_since, r.resolved_at, r.summary)
                        for r in table.collect())
                 for table in (alert_streams.current_alerts(spark, str(tmp_path / "run")), alerts.evaluate_alerts(spark, sf001)))
    assert got == want and got


def test_topic_in_late_files_loses_nothing(spark, sf0001, tmp_path):
    """A lagging partition arrives in a file of its own, days after the others."""
    records = read_table(spark, sf0001, "product_messages")
    folder = str(tmp_path / "product_messages.parquet")
    for part in (5, 3, 4, 0, 1, 2):
        records.where(F.col("partition") == part).coalesce(1).write.mode("append").parquet(folder)
    stream = distinct_record_stream(topic_stream(spark, str(tmp_path), "product_messages", max_files_per_trigger=1))
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")) \
        .trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    ids = ["topic", "partition", "offset"]
    got = spark.read.parquet(str(tmp_path / "out")).select(ids)
    assert sorted(got.collect()) == sorted(records.select(ids).distinct().collect())
