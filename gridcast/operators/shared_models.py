"""Forecasts for series too new to have a model of their own, from models that all
sites' meters of the same name share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import DEFAULTS, Settings
from gridcast.functions.columns import day_of_week
from gridcast.operators.fleet import GROUP, least_squares
from gridcast.operators.forecast import next_days, scored, serving_rows, site_last_days
from gridcast.operators.training import site_total
from gridcast.operators.windows import SERIES, rolling_mean_col, rolling_temperature, series_window

INPUTS = ["day_of_week", "month", "tavg", "tavg_rolling_7", "tavg_rolling_30", "rolling_7_mean"]
SHARED = ["channel", "horizon"]


def shared_examples(clean: DataFrame, weather: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Inputs and target ``y`` of every series row and horizon, both present, on the
    site-days within the cap on whole-site energy.

    What belongs to a site-day is added while rows are narrow. The examples so come out
    clustered by series, and sums over them are small before they are shuffled."""
    ahead = series_window()
    site_days = clean.withColumn("within_cap", site_total(s) <= s.total_cap_wh).join(rolling_temperature(weather, s), ["site_id", "day"], "left")
    rows = site_days.select(
        *SERIES,
        "within_cap",
        "tavg",
        "tavg_rolling_7",
        "tavg_rolling_30",
        day_of_week("day").alias("day_of_week"),
        F.month("day").alias("month"),
        rolling_mean_col("wh", s.mean_window).alias("rolling_7_mean"),
        F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("wh", h).over(ahead).alias("y")) for h in range(1, s.max_horizon + 1))).alias("targets"),
    )
    return rows.where("within_cap").dropna(subset=INPUTS).select(*SERIES, *(F.col(c).cast("double").alias(c) for c in INPUTS), F.inline("targets")).where("y is not null")


def fit_shared(examples: DataFrame) -> DataFrame:
    """Least-squares model of every channel name and horizon over all sites, with the
    coefficients of least norm where several fit alike.

    Spark adds up the covariances, first per site, so a name found at most sites is no
    burden to one task; the small systems left are solved in stacks."""
    columns = [*INPUTS, "y"]
    pairs = [F.covar_pop(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = examples.groupBy(*SHARED).agg(
        F.count("*").alias("train_rows"),
        F.count_distinct("site_id").alias("train_sites"),
        F.array(*(F.avg(c) for c in columns)).alias("means"),
        F.array(*pairs).alias("covariances"),
    )
    upper = np.triu_indices(len(columns))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                means = np.stack(batch.pop("means"))
                c = np.zeros((len(batch), len(columns), len(columns)))
                c[:, upper[0], upper[1]] = c[:, upper[1], upper[0]] = np.stack(batch.pop("covariances"))
                coef = least_squares(c[:, :-1, :-1], c[:, :-1, -1])
                yield batch.assign(intercept=means[:, -1] - (coef * means[:, :-1]).sum(axis=1), coef=coef.tolist())

    solved = sums.mapInPandas(solve, "channel string, horizon int, train_rows long, train_sites long, intercept double, coef array<double>")
    return solved.withColumn("feature_names", F.array(*map(F.lit, INPUTS)))


def forecast_new_series(
    shared: DataFrame, own: DataFrame, weather: DataFrame, state: DataFrame, s: Settings = DEFAULTS, alignment: str = "serving"
) -> DataFrame:
    """Forecasts by the ``shared`` models for each series and horizon without a row in
    ``own``. A name that no site has usable rows of gets null, learned from 0 rows.

    By default the temperature inputs are the site's mean of the target's month, so a
    site gets null while it has no weather of that month. With ``alignment='training'``
    the inputs are those of the series' last day, which new sites have too."""
    horizons = F.explode(F.sequence(F.lit(1), F.lit(s.max_horizon))).alias("horizon")
    new = state.select(*SERIES, horizons).join(own, GROUP, "left_anti")
    rows = serving_rows(next_days(site_last_days(state), s), new.join(shared, SHARED, "left"), state, weather, True, alignment, s)
    learned = (F.coalesce(c, F.lit(0)).alias(c) for c in ("train_rows", "train_sites"))
    return scored(rows).select(*GROUP, "day", "forecast", *learned)
