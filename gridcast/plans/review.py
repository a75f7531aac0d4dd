"""Jobs that compare meters with their peers and models with newer readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import review
from gridcast.plans.ingest import clean_readings
from gridcast.plans.registry import current_models
from gridcast.sources import tables


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly use of every meter against the same appliance at similar sites."""
    return review.peer_comparison(clean_readings(spark, data_dir), tables.read_sites(spark, data_dir))


def retraining_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which current models have gone stale."""
    return review.retraining_review(current_models(spark, data_dir), clean_readings(spark, data_dir), tables.read_forecasts(spark, data_dir))
