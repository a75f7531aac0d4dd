"""Forecasting jobs: serving inputs, filled inputs and forecasts for the
days after each site's last reading or for requested days.

The per-series state (last values and recent statistics, one row per
series) is computed once and checkpointed to the shared folder. Jobs that answer
requests first keep the readings of the sites asked about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import forecast, requests, shared_models, windows
from gridcast.plans.ingest import clean_readings, clean_site_days, clean_weather
from gridcast.plans.registry import current_models
from gridcast.plans.requests import validated_requests
from gridcast.session import new_work_dir, shared_dir
from gridcast.sources import cleaning, sinks, tables


def series_state(spark: SparkSession, data_dir: str, models: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """State of every series, or of those of the sites in ``asked``, as far back as the
    models look."""
    shared_dir(spark)
    raw = tables.read_readings(spark, data_dir)
    if asked is not None:
        raw = raw.join(asked.select("site_id").distinct(), "site_id", "left_semi")
    return windows.series_state(cleaning.clean_readings(raw), lags=forecast.deepest_lag(models)).checkpoint()


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid forecast requests, stored since both the state and the answer need them."""
    shared_dir(spark)
    return requests.valid_requests(validated_requests(spark, data_dir), requests.FORECAST_TOOL).checkpoint()


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every series for each of the next seven days."""
    models = current_models(spark, data_dir)
    return forecast.serving_features(clean_weather(spark, data_dir), models, series_state(spark, data_dir, models))


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of model inputs the serving rules do not define."""
    state = windows.series_state(clean_readings(spark, data_dir))
    return forecast.fill_missing_features(current_models(spark, data_dir), state)


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-model forecasts 1..7 days past each site's last reading."""
    models = current_models(spark, data_dir)
    return forecast.score_models(clean_weather(spark, data_dir), models, series_state(spark, data_dir, models))


def forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid forecast request, each target day's forecast per channel."""
    valid, models = forecast_requests(spark, data_dir), current_models(spark, data_dir)
    state = series_state(spark, data_dir, models, valid)
    return forecast.forecast_range(requests.request_days(valid), clean_weather(spark, data_dir), models, state)


def forecast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested single-day forecast answers."""
    valid, models = forecast_requests(spark, data_dir), current_models(spark, data_dir)
    single = valid.where(F.col("init_date") == F.col("end_date")).select(
        "request_id", "site_id", "last_day", F.col("init_date").alias("day")
    )
    return forecast.forecast_date(single, clean_weather(spark, data_dir), models, series_state(spark, data_dir, models, single))


def forecast_new_series_to(spark: SparkSession, data_dir: str, out_dir: str, alignment: str = "serving") -> DataFrame:
    """Train the models that meters of one name share, write them with their inputs,
    intercept and coefficients into the new folder ``out_dir``, and forecast with them
    as read back. ``alignment`` says which day's inputs they take."""
    shared_dir(spark)
    weather = clean_weather(spark, data_dir)
    shared = shared_models.fit_shared(shared_models.shared_examples(clean_site_days(spark, data_dir), weather))
    path = sinks.sub(out_dir, "shared_models")
    sinks.write_table(shared, path)
    own = cleaning.keyed_model_runs(tables.read_model_runs(spark, data_dir))
    state = windows.series_state(clean_readings(spark, data_dir)).checkpoint()
    return shared_models.forecast_new_series(sinks.read_back(spark, path, shared), own, weather, state, alignment=alignment)


def forecast_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next seven days of every series too new to have its own model."""
    return forecast_new_series_to(spark, data_dir, new_work_dir(spark, "shared-models"))
