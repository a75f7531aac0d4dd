"""Jobs behind the advice given to users, and the check of a site's wiring records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import advice, meters
from gridcast.plans.ingest import clean_readings, clean_site_days, hourly_prices
from gridcast.sources import cleaning, tables


def channel_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's monthly share of whole-site energy and its change."""
    return advice.channel_share_trend(clean_site_days(spark, data_dir))


def load_shift_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each appliance would have cost less in every day's cheapest hour."""
    return advice.load_shift_savings(clean_readings(spark, data_dir), hourly_prices(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the issued forecasts per series and horizon."""
    return advice.forecast_backtest(tables.read_forecasts(spark, data_dir), clean_readings(spark, data_dir))


def forecast_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every forecast day at the price known when it was issued."""
    elements = cleaning.payload_elements(tables.read_payloads(spark, data_dir))
    return advice.forecast_cost(tables.read_forecasts(spark, data_dir), elements)


def reconcile_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream meters against the end meters below them, day by day."""
    return meters.reconcile_meters(tables.read_meter_links(spark, data_dir), clean_readings(spark, data_dir))
