"""Ingest and data-quality jobs over the raw feeds of a dataset folder.

Each job takes a Spark session and the folder holding the raw tables and
returns a DataFrame. Jobs that must leave a table behind write it under a
new folder of the shared folder (``spark.checkpoint.dir``) and return the
table as read back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import quality, windows
from gridcast.session import new_work_dir, shared_dir
from gridcast.sources import cleaning, sinks, tables, wide


#: Raw readings that one task cleans, and keeps for the windows over their series.
ROWS_PER_TASK = 1_000_000


def reading_tasks(raw: DataFrame) -> int:
    """Over how many tasks to deal stored readings. Their rows repeat each other so much
    that their compressed size says little of the memory they take."""
    return max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // ROWS_PER_TASK))


def clean_readings(spark: SparkSession, data_dir: str, by: list[str] = cleaning.SERIES_KEY) -> DataFrame:
    """Clean readings of a dataset folder, clustered by series."""
    raw = tables.read_readings(spark, data_dir)
    return cleaning.clean_readings(raw, by, reading_tasks(raw))


def clean_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings clustered by site and day."""
    return clean_readings(spark, data_dir, cleaning.SITE_DAY)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_weather(tables.read_weather(spark, data_dir))


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.hourly_prices(tables.read_payloads(spark, data_dir))


READINGS = "readings"


def ingest_readings_to(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Sort out the raw readings in one pass and publish them under ``root``, where this
    run replaces the last one for readers (see ``stored_readings``). Returns the clean
    readings of this run."""
    raw = tables.read_readings(spark, data_dir)
    rows = cleaning.sorted_out_readings(raw, reading_tasks(raw))
    folder = sinks.publish(spark, root, lambda folder: sinks.write_table(rows, sinks.sub(folder, READINGS), ["taken"]))
    return cleaning.taken_readings(spark.read.parquet(sinks.sub(folder, READINGS)))


def stored_readings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean readings and quarantined rows as last published under ``root``."""
    rows = sinks.published_table(spark, root, READINGS)
    return cleaning.taken_readings(rows), cleaning.quarantined_readings(rows)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean reading per site, channel and day, with rejected raw rows set aside.
    The table stands under one name in the shared folder; a new run replaces it."""
    return ingest_readings_to(spark, data_dir, sinks.sub(shared_dir(spark), "ingested-readings"))


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reading rows not taken as they are, each with one reason."""
    raw = tables.read_readings(spark, data_dir)
    return cleaning.quarantine_readings(raw, reading_tasks(raw))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: rows received, rows received late and the worst delay."""
    return quality.late_arrival_report(tables.read_readings(spark, data_dir))


def ingest_weather_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    weather = clean_weather(spark, data_dir)
    path = sinks.sub(out_dir, "clean_weather")
    sinks.write_table(weather, path)
    return sinks.read_back(spark, path, weather)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily mean temperature row per site and day."""
    return ingest_weather_to(spark, data_dir, new_work_dir(spark, "ingest-weather"))


def ingest_prices_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    prices = hourly_prices(spark, data_dir)
    path = sinks.sub(out_dir, "hourly_prices")
    sinks.write_table(prices, path)
    return sinks.read_back(spark, path, prices)


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per indicator and UTC hour, the latest fetch winning."""
    return ingest_prices_to(spark, data_dir, new_work_dir(spark, "ingest-prices"))


def channel_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, rows, missing values, gaps and label spellings of every series."""
    raw = tables.read_readings(spark, data_dir)
    return quality.channel_inventory(cleaning.clustered_readings(raw, tasks=reading_tasks(raw)))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing calendar days inside each series."""
    return quality.series_gaps(clean_readings(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every site-day with readings."""
    return quality.calendar_features(tables.read_readings(spark, data_dir))


def cap_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of site-days whose whole-site energy is present and within the cap."""
    return quality.cap_total(clean_site_days(spark, data_dir))


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily-energy percentiles per channel across all sites."""
    return quality.approx_usage_percentiles(clean_readings(spark, data_dir))


def wide_daily_export_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    days = quality.wide_daily(clean_site_days(spark, data_dir), clean_weather(spark, data_dir))
    path = sinks.sub(out_dir, "wide_daily")
    sinks.write_table(days, path)
    stored = sinks.read_back(spark, path, days)
    sinks.write_delimited(stored, sinks.sub(out_dir, "wide_daily_csv"))
    return stored


def wide_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-per-row history per site, also exported as delimited text."""
    return wide_daily_export_to(spark, data_dir, new_work_dir(spark, "wide-export"))


def import_site_files_to(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the rows of all sites' history files as one long readings table."""
    rows = wide.read_site_files(spark, folder)
    path = sinks.sub(out_dir, "readings")
    sinks.write_table(rows, path)
    return sinks.read_back(spark, path, rows)


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 30-row mean temperature of every site-day with weather."""
    return windows.rolling_temperature(clean_weather(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-row mean of every series' daily energy."""
    return windows.with_rolling_mean(clean_readings(spark, data_dir))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-row sample standard deviation of every series."""
    return windows.with_rolling_std(clean_readings(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous 30 row values of every series at every row."""
    return windows.with_lags(clean_readings(spark, data_dir))


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values 1..7 rows ahead of every series row."""
    return windows.horizon_targets(clean_readings(spark, data_dir))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the recent statistics and tail values forecasts start from."""
    return windows.latest_state(clean_readings(spark, data_dir))
