"""How jobs deal their work over tasks, read from their plans on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridcast.operators import  shared_models
from gridcast.plans import ingest
from gridcast.sources import cleaning, schemas
from gridcast.sources.tables import table_path
from gridcast.streaming import alerts

D0 = dt.date(2023, 1, 1)


def made_up_feed(spark, days=40):
    """Made-up readings of a site's two meters, and its weather."""
    stamp = dt.datetime(2023, 6, 1)
    readings = [(1, c, D0 + dt.timedelta(d), float(d % 7), stamp, "gateway") for c in ("Aggregate", "Fridge") for d in range(days)]
    weather = [(1, D0 + dt.timedelta(d), float(d)) for d in range(days)]
    return spark.createDataFrame(readings, schemas.METER_READINGS), spark.createDataFrame(weather, schemas.SITE_WEATHER)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_shared_examples_are_not_shuffled(spark, capsys):
    raw, weather = made_up_feed(spark)
    wide = shared_models.shared_examples(cleaning.clean_readings(raw, cleaning.SITE_DAY), weather)
    assert "Window" in (above := plan(wide, capsys).split("Exchange")[0]) and "Join" not in above


def test_readings_are_dealt_by_their_number(spark, tmp_path, monkeypatch):
    made_up_feed(spark, days=300)[0].withColumn("site_id", F.col("site_id") + F.dayofyear("day") % 50).write.parquet(table_path(str(tmp_path), "meter_readings"))
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 30)
    for rows in (ingest.clean_readings(spark, str(tmp_path)), ingest.series_gaps(spark, str(tmp_path))):
        assert rows.select(F.spark_partition_id()).distinct().count() > 8


def test_readings_are_judged_where_they_meet_their_forecasts(spark, capsys):
    # Made-up readings and forecasts; the last one was issued too late.
    at = [dt.datetime(2023, 1, 1, hour) for hour in range(4)]
    readings = spark.createDataFrame([(1, "fridge", D0, 9.0, at[2]), (1, "oven", D0, 9.0, at[0]), (1, "lamp", D0, 9.0, at[2])], "site_id long, channel string, day date, wh double, received_at timestamp")
    told = [("fridge", at[0], 1, 8.0), ("fridge", at[1], 2, 4.0), ("fridge", at[1], 3, 5.0), ("fridge", at[3], 4, 0.0), ("oven", at[0], 5, 0.0)]
    expected = spark.createDataFrame([(1, c, D0, t, i, wh, 1.0) for c, t, i, wh in told], "site_id long, channel string, day date, issued_at timestamp, forecast_id long, forecast_wh double, usual_error double")
    judged = alerts.judge(readings, expected)
    assert plan(judged, capsys).count("Exchange") == 2
    assert {r.channel: tuple(r)[3:] for r in judged.collect()} == {"fridge": (9.0, 5.0, 1.0, 4.0), "oven": (9.0, None, None, None)}
