"""Reading the raw tables of a dataset folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import apply_session_options
from gridcast.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Parquet location of table ``name`` inside a dataset folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filter
    pushdown reach the Parquet scan)."""
    apply_session_options(spark)
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_weather")


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_payloads")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tool_requests")


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_forecasts")


def read_meter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_links")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")
