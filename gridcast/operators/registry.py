"""Reports over the model registry: current models, their errors, feature
importances and catalog, and the tables a training run stores.

The current-model table holds one row per (site, channel, horizon); all
reports here are projections, grouped aggregates or bounded per-model
rankings over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import TREE_MODELS
from gridcast.functions.columns import normalize_channel, parse_horizon

MODEL_KEY = ["site_id", "channel", "horizon"]


def has_params_col() -> F.Column:
    return F.col("coef").isNotNull() & (F.size("coef") == F.size("feature_names"))


def load_models(current: DataFrame) -> DataFrame:
    return current.select(
        *MODEL_KEY,
        "run_id",
        "model_name",
        "feature_names",
        "intercept",
        "coef",
        "trained_at",
        has_params_col().alias("has_params"),
    )


MODEL_TABLE_COLUMNS = [
    *MODEL_KEY,
    "run_id",
    "model_name",
    "feature_names",
    "intercept",
    "coef",
    "trained_at",
    "mae",
    "rmse",
    "r2",
    "cv_score",
]


def models_table(current: DataFrame) -> DataFrame:
    return current.select(*MODEL_TABLE_COLUMNS)


def metrics_by_channel(current: DataFrame) -> DataFrame:
    return current.select(*MODEL_KEY, "model_name", "mae", "rmse", "r2", "cv_score")


def metric_pivot(current: DataFrame) -> DataFrame:
    """Per site, metric and horizon: a map from channel to the metric value.
    A map holds one entry per channel of one site."""
    long = current.select(
        "site_id",
        "horizon",
        "channel",
        F.inline(
            F.array(
                F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
                F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
            )
        ),
    )
    return long.groupBy("site_id", "metric", "horizon").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", "value"))).alias("by_channel")
    )


def best_by_horizon(current: DataFrame) -> DataFrame:
    """Channel of least MAE and of greatest R² per site and horizon, ties to
    the alphabetically first channel (min_by over a struct, no sort)."""
    best = current.groupBy("site_id", "horizon").agg(
        F.min_by(F.struct("channel", "mae"), F.struct("mae", "channel")).alias("m"),
        F.min_by(F.struct("channel", "r2"), F.struct((-F.col("r2")).alias("neg_r2"), "channel")).alias("r"),
    )
    return best.select(
        "site_id",
        "horizon",
        F.col("m.channel").alias("best_mae_channel"),
        F.round("m.mae", 3).alias("best_mae"),
        F.col("r.channel").alias("best_r2_channel"),
        F.round("r.r2", 3).alias("best_r2"),
    )


def importance_entries(current: DataFrame, kind: str) -> DataFrame:
    """Importances of one kind with a value, summed per feature of a model."""
    return (
        current.select(*MODEL_KEY, "model_name", "feature_names", F.explode("importances").alias("i"))
        .where((F.col("i.kind") == kind) & F.col("i.value").isNotNull())
        .groupBy(*MODEL_KEY, "model_name", "feature_names", F.col("i.feature").alias("feature"))
        .agg(F.sum("i.value").alias("value"))
    )


def tree_importance(current: DataFrame) -> DataFrame:
    """Split importances of current tree models, normalised to sum 1."""
    entries = importance_entries(current.where(F.col("model_name").isin(list(TREE_MODELS))), "tree")
    total = F.sum("value").over(Window.partitionBy(*MODEL_KEY))
    return (
        entries.withColumn("total", total)
        .where(F.col("total") != 0)
        .select(*MODEL_KEY, "feature", (F.col("value") / F.col("total")).alias("importance"))
    )


def shap_importance(current: DataFrame) -> DataFrame:
    return importance_entries(current, "shap").select(*MODEL_KEY, "feature", F.col("value").alias("shap_value"))


def top_features(current: DataFrame, n: int = 10) -> DataFrame:
    """The n most important features of each model with tree importances;
    ties go to the feature listed earlier in the model's inputs, then to the
    alphabetically first. The rank filter lets Spark keep only n rows per
    model while sorting."""
    entries = importance_entries(current, "tree")
    position = F.array_position("feature_names", F.col("feature"))
    order = Window.partitionBy(*MODEL_KEY).orderBy(
        F.col("value").desc(), F.when(position > 0, position).asc_nulls_last(), F.col("feature").asc()
    )
    return (
        entries.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(*MODEL_KEY, F.col("rank").cast("int").alias("rank"), "feature", F.col("value").alias("importance"))
    )


def model_catalog(current: DataFrame) -> DataFrame:
    return current.select(
        *MODEL_KEY,
        "model_name",
        "feature_names",
        F.size("feature_names").cast("int").alias("n_features"),
        F.round("mae", 2).alias("mae"),
        F.round("rmse", 2).alias("rmse"),
        F.round("r2", 3).alias("r2"),
        "trained_at",
        "data_start",
        "data_end",
        "n_train",
        "n_test",
    )


def importance_table(runs: DataFrame) -> DataFrame:
    """Every stored importance entry of every registry row, with its
    1-based position in the row's list. Copies of a row count once."""
    rows = runs.dropDuplicates(["entry_id"])
    return rows.select(
        "entry_id",
        "run_id",
        "site_id",
        normalize_channel("channel").alias("channel"),
        parse_horizon("horizon").alias("horizon"),
        F.posexplode("importances").alias("p", "i"),
    ).select(
        "entry_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        "run_id",
        "site_id",
        "channel",
        "horizon",
        F.col("i.kind").alias("kind"),
        F.col("i.feature").alias("feature"),
        F.col("i.value").alias("value"),
    )


def run_metadata(current: DataFrame) -> DataFrame:
    """Per training run represented among the current models: training
    time, data range and train/test row counts."""
    return current.groupBy("run_id").agg(
        F.max("trained_at").alias("trained_at"),
        F.min("data_start").alias("data_start"),
        F.max("data_end").alias("data_end"),
        F.count(F.lit(1)).alias("models"),
        F.sum("n_train").alias("train_rows"),
        F.sum("n_test").alias("test_rows"),
    )
