"""Model-registry jobs: current models, stored tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEFAULTS
from gridcast.operators import registry
from gridcast.session import new_work_dir, shared_dir
from gridcast.sources import cleaning, tables


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_models(tables.read_model_runs(spark, data_dir))


def served_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current models of the horizons that forecasts are made for."""
    return current_models(spark, data_dir).where(F.col("horizon").between(1, DEFAULTS.max_horizon))


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current model of every series and horizon, flagged when it lacks parameters."""
    return registry.load_models(served_models(spark, data_dir))


def metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and cross-validation errors of every current model."""
    return registry.metrics_by_channel(served_models(spark, data_dir))


def metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, horizon-by-channel maps of MAE, RMSE and R²."""
    return registry.metric_pivot(served_models(spark, data_dir))


def best_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best channel by MAE and by R² per site and horizon."""
    return registry.best_by_horizon(served_models(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important features of each current tree model."""
    return registry.top_features(current_models(spark, data_dir), 10)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog of the current models."""
    return registry.model_catalog(current_models(spark, data_dir))


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised split importances of the current tree models."""
    return registry.tree_importance(current_models(spark, data_dir))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute SHAP value per feature of every current model."""
    return registry.shap_importance(current_models(spark, data_dir))
