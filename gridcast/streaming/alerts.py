"""Alerts on unusual use, kept current from the reading feed.

A reading is judged by the forecast issued last before it arrived, and by the test
error of the model that was newest then. Each micro-batch is merged into the clean
readings first; the days it touches are judged anew from there, so a correction
revises, raises or withdraws its alert, and a repeated batch changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import normalize_channel
from gridcast.operators.advice import labelled_forecasts
from gridcast.operators.asof import with_known
from gridcast.session import shared_dir
from gridcast.sources import cleaning
from gridcast.streaming import upserts

KEY = cleaning.READING_KEY
MODEL = ["site_id", "channel", "horizon"]
ALERT_COLUMNS = [*KEY, "wh", "forecast_wh", "usual_error", "excess_wh"]
#: A day is unusual when it strays from its forecast by more than so many usual errors.
TOLERANCE = 3


def expectations(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Issued forecasts that have a value, each with the usual error of its model: the
    newest one of its series and horizon when it was issued."""
    forecasts = labelled_forecasts(stored).where("wh is not null")
    models = cleaning.keyed_model_runs(runs).select(*MODEL, "trained_at", "run_id", "entry_id", "rmse")
    known = with_known(forecasts, models, MODEL, "issued_at", "trained_at", ("run_id", "entry_id"))
    return known.select(*KEY, "issued_at", "forecast_id", F.col("wh").alias("forecast_wh"), F.col("known.rmse").alias("usual_error"))


def judge(readings: DataFrame, expected: DataFrame) -> DataFrame:
    """Readings whose day has any forecast, one per key. ``excess_wh`` is how far a reading
    strays from the forecast, or null where that is nothing unusual or can't be told.

    A key has one reading and few forecasts, so they are joined and summed up in place."""
    asked = readings.select(*KEY, F.struct("wh", "received_at").alias("read")).join(expected, KEY)
    # A forecast without a time of issue counts as the oldest.
    in_time = F.coalesce(F.col("issued_at") < F.col("read.received_at"), F.col("issued_at").isNull() & F.col("read.received_at").isNotNull())
    known = F.max(F.when(in_time, F.struct("issued_at", "forecast_id", "forecast_wh", "usual_error")))
    judged = asked.groupBy(*KEY).agg(F.first("read").alias("read"), known.alias("known"))
    excess = F.col("read.wh") - F.col("known.forecast_wh")
    unusual = F.abs(excess) > TOLERANCE * F.col("known.usual_error")
    return judged.select(*KEY, "read.wh", "known.forecast_wh", "known.usual_error", F.when(unusual, excess).alias("excess_wh"))


class UsageAlerts:
    """foreachBatch handler that keeps clean readings and their alerts."""

    def __init__(self, spark: SparkSession, table_dir: str, expected: DataFrame, n_buckets: int = 4, grain: str = "month"):
        self.spark = spark
        self.readings_path = os.path.join(table_dir, "clean_readings")
        self.alerts_path = os.path.join(table_dir, "judged_readings")
        self.expected = expected
        self.place = upserts.by_site_day(grain, n_buckets)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # Stored readings know their batch. One that is older than what is stored changes
        # no verdict; one that is repeated after a stop has its number again.
        rows = upserts.batch_readings(batch).withColumn("batch", F.lit(epoch_id).cast("long"))
        merged = upserts.merge_batch(self.spark, rows, self.readings_path, KEY, self.place, ["received_at", "raw_channel", "batch"])
        if merged is not None:
            judged = judge(merged.where(F.col("batch") == epoch_id), self.expected).checkpoint()
            upserts.merge_batch(self.spark, judged, self.alerts_path, KEY, self.place)


def usage_alerts_stream(
    spark: SparkSession, source: str, stored: DataFrame, runs: DataFrame, table_dir: str, checkpoint: str, max_files: int | None = None
):
    """Drain the reading feed at ``source`` into the alert table under ``table_dir``;
    resumes from ``checkpoint`` after a stop."""
    shared_dir(spark)
    handler = UsageAlerts(spark, table_dir, expectations(stored, runs).checkpoint())
    return upserts.run_stream(upserts.feed(spark, source, "meter_readings", max_files), handler, checkpoint)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alerts that stand. Days judged as usual stay in the table as marks, which
    withdraw earlier alerts."""
    path = os.path.join(table_dir, "judged_readings")
    if not upserts.finished_manifests(spark, path):
        return spark.createDataFrame([], "site_id long, channel string, day date, wh double, forecast_wh double, usual_error double, excess_wh double")
    return upserts.read_table(spark, path).where("excess_wh is not null").select(*ALERT_COLUMNS)
