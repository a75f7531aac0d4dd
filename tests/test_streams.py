"""Streaming upserts: split a feed into files, stream part of it, stop,
land the rest, resume, and compare with the batch job over the whole feed."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from gridcast.sources import schemas, tables
from gridcast.streaming import alerts


def split_feed(spark, df, pieces: int) -> list[str]:
    """Write ``df`` as ``pieces`` files in random row order; return their paths."""
    staging = tempfile.mkdtemp(prefix="feed-stage-", dir="/tmp")
    df.orderBy(F.rand(7)).repartition(pieces).write.mode("overwrite").parquet(os.path.join(staging, "all"))
    return sorted(glob.glob(os.path.join(staging, "all", "part-*.parquet")))


def land(files: list[str], feed_dir: str) -> None:
    for f in files:
        shutil.copy(f, os.path.join(feed_dir, os.path.basename(f)))


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def resumed_run(spark, raw, start):
    """Stream the first files, stop, land the rest and resume."""
    files = split_feed(spark, raw, 4)
    feed_dir = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    progress = os.path.join(work, "_progress")
    land(files[:2], feed_dir)
    start(feed_dir, work, progress)
    land(files[2:], feed_dir)
    start(feed_dir, work, progress)
    return work


def test_alerts_are_revised_and_withdrawn(spark):
    # made-up meter: the forecast is 100 Wh, its usual error 10 Wh
    def moment(day, hour=0):
        return dt.datetime(2023, 5, day, hour)

    day = dt.date(2023, 5, 10)
    forecasts = [(1, 1, "Oven", moment(9), 1, day, 100.0), (2, 1, "oven", moment(12), 1, day, 500.0), (3, 1, "oven", moment(9), 1, dt.date(2023, 5, 11), 100.0)]
    stored = spark.createDataFrame(forecasts, "forecast_id long, site_id long, channel string, issued_at timestamp, horizon int, day date, wh double")
    models = [(1, "oven", "1", moment(1), 1, 1, 10.0), (1, "oven", "1", moment(10), 2, 2, 999.0)]
    runs = spark.createDataFrame(models, "site_id long, channel string, horizon string, trained_at timestamp, run_id long, entry_id long, rmse double")
    feed_dir, work = (tempfile.mkdtemp(prefix="alerts-", dir="/tmp") for _ in range(2))

    def alerts_after(*readings):
        rows = spark.createDataFrame([(1, "Oven", *r, "gateway") for r in readings], schemas.METER_READINGS).coalesce(1)
        land(split_feed(spark, rows, 1), feed_dir)
        alerts.usage_alerts_stream(spark, feed_dir, stored, runs, work, os.path.join(work, "_progress"))
        return {r.day.day: (r.wh, r.forecast_wh, r.usual_error, r.excess_wh) for r in alerts.read_alerts(spark, work).collect()}

    next_day = dt.date(2023, 5, 11)
    assert alerts_after((day, 120.0, moment(11)), (dt.date(2023, 5, 20), 9000.0, moment(21))) == {}
    raised = alerts_after((day, 140.0, moment(11, 5)), (next_day, 60.0, moment(12)))
    assert raised == {10: (140.0, 100.0, 10.0, 40.0), 11: (60.0, 100.0, 10.0, -40.0)}
    assert alerts_after((day, 100.0, moment(11, 2))) == raised  # older than the reading that counts
    assert alerts_after((day, 150.0, moment(11, 6)), (next_day, None, moment(13))) == {10: (150.0, 100.0, 10.0, 50.0)}
    assert alerts_after((day, 130.0, moment(11, 7))) == {}  # three usual errors, not more
