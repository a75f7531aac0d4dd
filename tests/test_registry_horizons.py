"""A model for a day further ahead than forecasts reach stays in the registry's tables and reports."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast.operators import forecast
from gridcast.plans import registry as jobs
from gridcast.sources import cleaning, schemas
from gridcast.sources.tables import table_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One tree model eight days ahead, one with an unreadable horizon."""
    at, day = dt.datetime(2023, 5, 1), dt.date(2023, 4, 1)
    shown = [("tree", "lag_1", 0.75), ("tree", "month", 0.25), ("shap", "lag_1", 40.0)]
    row = dict(
        run_id=1, site_id=1, channel=" Fridge", model_name="XGBoost", feature_names=["lag_1", "month"], intercept=None, coef=None,
        mae=1.0, rmse=2.0, r2=0.5, cv_score=1.5, trained_at=at, data_start=day, data_end=day, n_train=8, n_test=2, importances=shown,
    )
    rows = [row | dict(entry_id=1, horizon="8"), row | dict(entry_id=2, horizon="soon")]
    schema = schemas.BY_NAME["model_runs"]
    path = str(tmp_path_factory.mktemp("registry"))
    spark.createDataFrame([tuple(r[name] for name in schema.names) for r in rows], schema).write.parquet(table_path(path, "model_runs"))
    return path


@pytest.mark.parametrize("job,rows", [("model_catalog", 1), ("top_features", 2), ("tree_importance", 2), ("shap_importance", 1)])
def test_tables_and_reports_keep_every_integer_horizon(spark, folder, job, rows):
    assert [row.horizon for row in getattr(jobs, job)(spark, folder).collect()] == [8] * rows


@pytest.mark.parametrize("job", ["load_models", "metrics_by_channel", "metric_pivot", "best_by_horizon"])
def test_forecast_tables_hold_served_horizons_only(spark, folder, job):
    assert getattr(jobs, job)(spark, folder).count() == 0


def test_missing_inputs_are_filled_at_every_horizon(spark):
    models = spark.createDataFrame([(1, "fridge", 8, ["quarter"])], "site_id long, channel string, horizon int, feature_names array<string>")
    state = spark.createDataFrame([(1, "fridge", dt.date(2023, 4, 1))], "site_id long, channel string, last_day date")
    assert [tuple(row) for row in forecast.fill_missing_features(models, state).collect()] == [(1, "fridge", 8, "quarter", 2.0)]
