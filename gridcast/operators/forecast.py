"""Serving: model inputs for future days, filled inputs, and forecasts from
the current linear models.

Inputs for a target day D of a series: D's weekday (Monday 0) and month;
the site's mean temperature over its weather days in D's calendar month
(any year) for all three temperature inputs; the mean and sample deviation
(0 below two values) of the series' last 7 rows; lag_k = the k-th row from
the end. Any other input name takes 0.

Everything is keyed: targets are (site_id, day, horizon) rows, models are
joined on (site_id, horizon), the series state on (site_id, channel) and the
monthly temperature on (site_id, month). Distinct targets are scored once
and then joined back to the requests that asked for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import DEFAULTS, Settings
from gridcast.functions.columns import day_of_week
from gridcast.operators.windows import rolling_temperature

SERVED_NAMES = ["day_of_week", "month", "tavg", "tavg_rolling_7", "tavg_rolling_30", "rolling_7_mean", "rolling_7_std"]
LAG_PATTERN = r"^lag_([0-9]+)$"
# Inputs outside the serving rules that take the value of the series' last day.
LAST_DAY_CALENDAR = ["is_weekend", "day_of_month", "quarter"]


def lag_index(name: Column) -> Column:
    """k of an input named lag_k, null for other names."""
    return F.when(name.rlike(LAG_PATTERN), F.regexp_extract(name, LAG_PATTERN, 1).try_cast("int"))


def deepest_lag(models: DataFrame) -> int:
    """Greatest k of any input named lag_k, 0 without one."""
    names = models.select(F.explode("feature_names").alias("name"))
    return names.agg(F.max(lag_index(F.col("name")))).first()[0] or 0


def input_value(name: Column) -> Column:
    """Value of one named input, from the columns dow, target_month, t_avg,
    t_r7, t_r30, mean_7, std_7, tail and lag_offset of the joined row."""
    k = lag_index(name)
    return (
        F.when(name == "day_of_week", F.col("dow").cast("double"))
        .when(name == "month", F.col("target_month").cast("double"))
        .when(name == "tavg", F.col("t_avg"))
        .when(name == "tavg_rolling_7", F.col("t_r7"))
        .when(name == "tavg_rolling_30", F.col("t_r30"))
        .when(name == "rolling_7_mean", F.col("mean_7"))
        .when(name == "rolling_7_std", F.col("std_7"))
        .when(k.isNotNull(), F.when(k >= 1, F.try_element_at(F.col("tail"), k + F.col("lag_offset"))))
        .otherwise(F.lit(0.0))
    )


def site_last_days(state: DataFrame) -> DataFrame:
    """Each site's last clean day, from the per-series state (one row per series)."""
    return state.groupBy("site_id").agg(F.max("last_day").alias("site_last"))


def next_days(last_days: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Targets L + h, h = 1..max_horizon, of every site."""
    return last_days.select(
        "site_id", F.explode(F.sequence(F.lit(1), F.lit(s.max_horizon))).alias("horizon"), "site_last"
    ).withColumn("day", F.date_add("site_last", F.col("horizon")))


def monthly_means(weather: DataFrame) -> DataFrame:
    return weather.groupBy("site_id", F.month("day").alias("target_month")).agg(F.avg("tavg").alias("t_month"))


def serving_rows(
    targets: DataFrame,
    models: DataFrame,
    state: DataFrame,
    weather: DataFrame,
    series_required: bool,
    alignment: str = "serving",
    s: Settings = DEFAULTS,
) -> DataFrame:
    """Targets (site_id, day, horizon) joined to every model at that horizon
    and the series state; adds the inputs array.

    ``alignment='serving'`` (the default) uses the target day's weekday and
    month, the site's mean temperature for that calendar month for all three
    temperature inputs, and lag k = k-th row from the end. ``'training'``
    serves the series' last row as training saw it: its day's weekday and
    month, that day's temperature and trailing temperature means, and lag k
    = the value k rows before the last row."""
    if alignment == "serving":
        # Targets are a few per site, so they take up the temperature before they meet
        # the models.
        targets = targets.withColumn("target_month", F.month("day")).join(monthly_means(weather), ["site_id", "target_month"], "left")
    rows = targets.join(models, ["site_id", "horizon"]).join(
        state.select("site_id", "channel", "last_day", "mean_7", "std_7", "tail"),
        ["site_id", "channel"],
        "inner" if series_required else "left",
    )
    if alignment == "training":
        temps = rolling_temperature(weather, s).select(
            "site_id",
            F.col("day").alias("last_day"),
            F.col("tavg").alias("t_avg"),
            F.col("tavg_rolling_7").alias("t_r7"),
            F.col("tavg_rolling_30").alias("t_r30"),
        )
        rows = (
            rows.withColumn("dow", day_of_week("last_day"))
            .withColumn("target_month", F.month("last_day"))
            .withColumn("lag_offset", F.lit(1))
            .join(temps, ["site_id", "last_day"], "left")
        )
    else:
        rows = (
            rows.withColumn("dow", day_of_week("day"))
            .withColumn("lag_offset", F.lit(0))
            .withColumn("t_avg", F.col("t_month"))
            .withColumn("t_r7", F.col("t_month"))
            .withColumn("t_r30", F.col("t_month"))
        )
    return rows.withColumn("input_values", F.transform("feature_names", input_value))


def scored(rows: DataFrame) -> DataFrame:
    """Linear forecast max(0, intercept + coef · inputs) with a status."""
    usable = (
        F.col("coef").isNotNull()
        & F.col("intercept").isNotNull()
        & (F.size("coef") == F.size("feature_names"))
    )
    missing = F.exists("input_values", lambda v: v.isNull())
    dot = F.aggregate(
        F.zip_with("coef", "input_values", lambda c, v: c * v), F.lit(0.0), lambda acc, x: acc + x
    )
    status = F.when(~usable, "no_params").when(missing, "missing_input").otherwise("ok")
    return rows.withColumn("status", status).withColumn(
        "forecast", F.when(F.col("status") == "ok", F.greatest(F.lit(0.0), F.col("intercept") + dot))
    )


def serving_features(
    weather: DataFrame, models: DataFrame, state: DataFrame, s: Settings = DEFAULTS, alignment: str = "serving"
) -> DataFrame:
    targets = next_days(site_last_days(state), s)
    rows = serving_rows(targets, models, state, weather, True, alignment, s)
    return rows.select(
        "site_id", "channel", "horizon", "day", F.map_from_arrays("feature_names", "input_values").alias("inputs")
    )


def score_models(
    weather: DataFrame, models: DataFrame, state: DataFrame, s: Settings = DEFAULTS, alignment: str = "serving"
) -> DataFrame:
    targets = next_days(site_last_days(state), s)
    rows = scored(serving_rows(targets, models, state, weather, True, alignment, s))
    return rows.select("site_id", "channel", "horizon", "day", "forecast", "status")


def fill_missing_features(models: DataFrame, state: DataFrame) -> DataFrame:
    """Inputs the serving rules do not define: calendar fields of the
    series' last day, every other name 0."""
    names = models.select("site_id", "channel", "horizon", F.explode("feature_names").alias("feature")).where(
        ~F.col("feature").isin(SERVED_NAMES) & lag_index(F.col("feature")).isNull()
    )
    last = state.select("site_id", "channel", "last_day")
    f = F.col("feature")
    d = F.col("last_day")
    calendar = {
        "is_weekend": F.when(day_of_week(d) >= 5, 1.0).otherwise(0.0),
        "day_of_month": F.dayofmonth(d).cast("double"),
        "quarter": F.quarter(d).cast("double"),
    }
    value = F.lit(0.0)
    for name in reversed(LAST_DAY_CALENDAR):
        value = F.when(f == name, calendar[name]).otherwise(value)
    return names.join(last, ["site_id", "channel"], "left").select(
        "site_id", "channel", "horizon", "feature", value.alias("value")
    )


def forecast_targets(days: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Request days after the site's last day, with the horizon that serves them."""
    ahead = F.datediff("day", "last_day")
    return days.where(ahead >= 1).withColumn("horizon", F.least(ahead, F.lit(s.max_horizon)).cast("int"))


def forecast_range(
    days: DataFrame,
    weather: DataFrame,
    models: DataFrame,
    state: DataFrame,
    s: Settings = DEFAULTS,
    alignment: str = "serving",
) -> DataFrame:
    """Forecast of every channel with a model for each valid request day.

    ``days``: (request_id, site_id, last_day, day). Distinct (site_id, day,
    horizon) targets are scored once and joined back to the requests."""
    req = forecast_targets(days, s)
    targets = req.select("site_id", "day", "horizon").distinct()
    rows = scored(serving_rows(targets, models, state, weather, False, alignment, s))
    per_target = rows.select("site_id", "day", "horizon", "channel", "forecast", "status")
    return req.select("request_id", "site_id", "day", "horizon").join(
        per_target, ["site_id", "day", "horizon"], "inner"
    ).select("request_id", "site_id", "day", "horizon", "channel", "forecast", "status")


def forecast_date(
    single: DataFrame,
    weather: DataFrame,
    models: DataFrame,
    state: DataFrame,
    s: Settings = DEFAULTS,
    alignment: str = "serving",
) -> DataFrame:
    """One nested answer per single-day request: channel forecasts, the
    monthly temperature used and the whole-site channel's own forecast."""
    req = forecast_targets(single, s)
    targets = req.select("site_id", "day", "horizon").distinct()
    months = monthly_means(weather)
    rows = scored(serving_rows(targets, models, state, weather, False, alignment, s))
    per_target = rows.groupBy("site_id", "day", "horizon").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("forecast").isNotNull(), F.struct("channel", "forecast")))
        ).alias("by_channel"),
        F.max(F.when(F.col("channel") == s.total_channel, F.col("forecast"))).alias("total"),
    )
    temps = req.select("request_id", "site_id", "day", "horizon", F.month("day").alias("target_month")).join(
        months, ["site_id", "target_month"], "left"
    )
    return temps.join(per_target, ["site_id", "day", "horizon"], "left").select(
        "request_id",
        "site_id",
        "day",
        "horizon",
        F.coalesce(F.col("by_channel"), F.create_map().cast("map<string,double>")).alias("by_channel"),
        F.col("t_month").alias("temperature"),
        "total",
    )
