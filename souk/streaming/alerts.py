"""Continuous alert evaluation over a growing table of samples.

A stream appends the samples that have arrived to a table of its own. Then
every series with new samples is evaluated over all it has, by the same
operators as a batch, and its alerts replace its earlier ones. So samples count
however late they come, and the alerts are at any time those of all samples
received so far.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from souk import schemas
from souk.operators import alerts as AL
from souk.plans.alerts import fired_alerts
from souk.plans.common import tables
from souk.session import run_folder
from souk.sources.tables import read_optional, stream_path

RECEIVED = StructType([StructField("received", TimestampType())])
ENDED = StructType([StructField("alerts", StringType())])


def receive_samples(spark: SparkSession, data_dir: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new samples to ``folder``/samples with the time of their arrival; returns all received so far."""
    reader = spark.readStream.schema(schemas.SAMPLES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    samples = reader.parquet(stream_path(data_dir, "metric_samples")).withColumn("received", F.current_timestamp())
    samples.writeStream.format("parquet").option("path", folder + "/samples") \
        .option("checkpointLocation", folder + "/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(StructType([*schemas.SAMPLES, *RECEIVED])).parquet(folder + "/samples")


def run_alert_stream(spark: SparkSession, data_dir: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Take in the samples that have arrived since the last call and renew the alerts of their series.

    ``folder`` keeps the samples, the alerts and the stream's checkpoint. What
    is evaluated is noted last, so a call that was broken off is made up for
    by the next.
    """
    (rules,) = tables(spark, data_dir, "alert_rules")
    samples = receive_samples(spark, data_dir, folder, max_files_per_trigger).withColumn("lk", AL.label_key(F.col("labels")))
    done = read_optional(spark, folder + "/evaluated", RECEIVED).agg(F.max("received")).first()[0]
    new = samples if done is None else samples.where(F.col("received") > F.lit(done))
    upto = new.agg(F.max("received")).first()[0]
    if upto is None and done is not None:
        return
    touched = new.select("lk").distinct()
    own = samples.join(touched, "lk", "left_semi").select(*schemas.SAMPLES.names)
    alerts = fired_alerts(AL.states(AL.conditions(own, rules), rules), rules).withColumn("lk", AL.label_key(F.col("labels")))
    # A series without alerts keeps a row, which replaces those it had.
    touched.join(alerts, "lk", "left").withColumn("evaluation", F.lit(time.time_ns())) \
        .write.mode("append").parquet(folder + "/alerts")
    spark.createDataFrame([(upto,)], RECEIVED).write.mode("append").parquet(folder + "/evaluated")


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table after the latest evaluation of every series."""
    alerts = spark.read.parquet(folder + "/alerts")
    latest = alerts.groupBy("lk").agg(F.max("evaluation").alias("evaluation"))
    return alerts.join(latest, ["lk", "evaluation"]).where("rule_id is not null").drop("lk", "evaluation")


def end_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Note that no more samples will come, and return the alert table as it stays.

    Episodes that were open are closed where their last samples run out.
    Hearing of the end again, or of samples after it, changes nothing.
    """
    ended = read_optional(spark, folder + "/ended", ENDED)
    if ended.isEmpty():
        final = f"{folder}/final-{uuid.uuid4().hex}"
        current_alerts(spark, folder).write.parquet(final)
        # Noted last, so an end that was broken off is made up for by the next call.
        spark.createDataFrame([(final,)], ENDED).write.mode("append").parquet(folder + "/ended")
        ended = read_optional(spark, folder + "/ended", ENDED)
    return spark.read.parquet(ended.agg(F.min("alerts")).first()[0])


def alert_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table of a sample stream that has ended."""
    folder = run_folder(spark, "alert_stream_final")
    run_alert_stream(spark, data_dir, folder)
    return end_alert_stream(spark, folder)


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table of the rules evaluated continuously over the sample stream."""
    folder = run_folder(spark, "alert_stream")
    run_alert_stream(spark, data_dir, folder)
    return current_alerts(spark, folder)
