"""Linear regressors fitted for every series and horizon at once.

One-feature fits (the model of a stable series, whose only input is its
trailing 7-row mean) have closed forms in the centred sums Sxx and Sxy, so
each is a single grouped aggregation with partial aggregation before the
shuffle: ordinary least squares, ridge (penalty on the slope) and lasso.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULTS, Settings
from gridcast.operators.splits import indexed_rows

SERIES = ["site_id", "channel"]


def stable_design(readings: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Training pairs (x, y) of the one-feature model: x[i] is the mean of
    present rows max(0, i-6)..i, y[i] the value h rows later; pairs with
    i < n_train and i + h < n, for h = 1..max_horizon."""
    rows = indexed_rows(readings, s)
    ordered = Window.partitionBy(*SERIES).orderBy("row_idx")
    x = F.avg("wh").over(ordered.rowsBetween(1 - s.mean_window, 0))
    targets = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.lead("wh", h).over(ordered).alias("y")) for h in range(1, s.max_horizon + 1)]
    )
    pairs = rows.select(*SERIES, "row_idx", "n", "n_train", x.alias("x"), targets.alias("t")).select(
        *SERIES, "row_idx", "n", "n_train", "x", F.inline("t")
    )
    return pairs.where((F.col("row_idx") < F.col("n_train")) & (F.col("y").isNotNull()))


def centred_sums(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """m, means and the centred sums Sxx, Sxy per group (numerically stable
    population moments, scaled by m)."""
    m = F.count(F.lit(1))
    return pairs.groupBy(*keys).agg(
        m.cast("int").alias("m"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        (F.var_pop("x") * m).alias("sxx"),
        (F.covar_pop("x", "y") * m).alias("sxy"),
    )


def ols_slope() -> Column:
    return F.when(F.col("sxx") == 0, 0.0).otherwise(F.col("sxy") / F.col("sxx"))


def ridge_slope(alpha: float) -> Column:
    return F.col("sxy") / (F.col("sxx") + F.lit(alpha))


def lasso_slope(alpha: float) -> Column:
    shrunk = F.greatest(F.abs(F.col("sxy")) - F.lit(alpha) * F.col("m"), F.lit(0.0))
    return F.when(F.col("sxx") == 0, 0.0).otherwise(F.signum("sxy") * shrunk / F.col("sxx"))


def fit_one_feature(readings: DataFrame, kind: str, s: Settings = DEFAULTS) -> DataFrame:
    slope = {
        "linear": ols_slope(),
        "ridge": ridge_slope(s.ridge_alpha),
        "lasso": lasso_slope(s.lasso_alpha),
    }[kind]
    sums = centred_sums(stable_design(readings, s), SERIES + ["horizon"])
    return sums.withColumn("slope", slope).select(
        *SERIES,
        "horizon",
        "m",
        (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"),
        "slope",
    )
