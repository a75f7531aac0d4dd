"""Electricity prices: ranges, daily summaries, estimates and the tiered
smart-price answer.

Hourly prices are summarised once per (indicator, UTC day); every request is
then answered by equi-joins on day, so requests never meet raw hourly rows
through a range condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import ACTUAL_PRICE_INDICATOR, DEFAULTS, FORECAST_PRICE_INDICATOR, Settings
from gridcast.functions.columns import day_of_week, parse_day_arg
from gridcast.operators.requests import SMART_PRICE_TOOL


def with_price_day(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("day", F.to_date("ts"))


def daily_price_summary(hourly: DataFrame) -> DataFrame:
    """Per indicator and UTC day: hours, non-null values, their mean, min, max."""
    return (
        with_price_day(hourly)
        .groupBy("indicator_id", "day")
        .agg(
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.count("value").cast("int").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def price_range(price_reqs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every hourly price of the requested indicator between two dates,
    whole UTC days inclusive. Requests are expanded to days and joined on
    (indicator_id, day)."""
    valid = price_reqs.where(
        F.col("init_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("init_date") <= F.col("end_date"))
    )
    days = valid.select(
        "request_id", "price_type", "indicator_id", F.explode(F.sequence("init_date", "end_date")).alias("day")
    )
    return days.join(with_price_day(hourly), ["indicator_id", "day"], "inner").select(
        "request_id", "price_type", "indicator_id", "ts", "value"
    )


def smart_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("tool") == SMART_PRICE_TOOL).select(
        "request_id",
        F.to_date("asked_at").alias("today"),
        parse_day_arg("args.target_date").alias("target_date"),
    )


def estimate_inputs(smart: DataFrame, hourly: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per request: count and mean of non-null, non-zero actual prices dated
    today-8 .. today-1, from per-day sums joined on day."""
    daily = (
        with_price_day(hourly)
        .where(
            (F.col("indicator_id") == ACTUAL_PRICE_INDICATOR) & F.col("value").isNotNull() & (F.col("value") != 0)
        )
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("value").alias("total"))
    )
    window_days = smart.select(
        "request_id",
        F.explode(
            F.sequence(F.date_sub("today", s.estimate_window_days), F.date_sub("today", 1))
        ).alias("day"),
    )
    sums = (
        window_days.join(daily, "day", "left")
        .groupBy("request_id")
        .agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("n_values"), F.sum("total").alias("total"))
    )
    factor = F.when(day_of_week("target_date") >= 5, F.lit(s.weekend_price_factor)).otherwise(F.lit(1.0))
    return (
        smart.join(sums, "request_id", "left")
        .withColumn("n_values", F.coalesce(F.col("n_values"), F.lit(0)).cast("int"))
        .withColumn("mean", F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values")))
        .withColumn("factor", factor)
    )


def price_estimate(smart: DataFrame, hourly: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    est = estimate_inputs(smart.where(F.col("target_date").isNotNull()), hourly, s)
    adjusted = F.col("mean") * F.col("factor")
    return est.select(
        "request_id",
        "target_date",
        "n_values",
        F.round(adjusted, 2).alias("eur_mwh"),
        F.round(adjusted / 1000.0, 4).alias("eur_kwh"),
        F.date_sub("today", s.estimate_window_days).alias("period_start"),
        F.date_sub("today", 1).alias("period_end"),
        (F.col("factor") == F.lit(s.weekend_price_factor)).alias("weekend_adjustment"),
    )


def price_fallback(smart: DataFrame, hourly: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Actual prices for a day that has passed, else a forecast, else an
    estimate from recent actual prices, else unavailable."""
    daily = daily_price_summary(hourly)
    actual = daily.where(F.col("indicator_id") == ACTUAL_PRICE_INDICATOR).select(
        F.col("day").alias("target_date"), F.col("mean_value").alias("actual_mean"), F.lit(True).alias("has_actual")
    )
    forecast = daily.where(F.col("indicator_id") == FORECAST_PRICE_INDICATOR).select(
        F.col("day").alias("target_date"),
        F.col("mean_value").alias("forecast_mean"),
        F.lit(True).alias("has_forecast"),
    )
    est = estimate_inputs(smart, hourly, s).join(actual, "target_date", "left").join(forecast, "target_date", "left")
    bad = F.col("target_date").isNull()
    real = (F.col("target_date") <= F.col("today")) & F.col("has_actual").isNotNull()
    fc = F.col("has_forecast").isNotNull()
    estimated = F.col("n_values") >= 1
    method = (
        F.when(bad, "bad_date")
        .when(real, "real_prices")
        .when(fc, "forecast")
        .when(estimated, "historical_estimation")
        .otherwise("unavailable")
    )
    confidence = F.when(bad, None).when(real, "high").when(fc, "medium").when(estimated, "low")
    price = (
        F.when(bad, None)
        .when(real, F.col("actual_mean"))
        .when(fc, F.col("forecast_mean"))
        .when(estimated, F.round(F.col("mean") * F.col("factor"), 2))
    )
    return est.select(
        "request_id",
        "target_date",
        method.alias("method"),
        confidence.cast("string").alias("confidence"),
        price.cast("double").alias("price_eur_mwh"),
    )


def daily_energy_cost(clean: DataFrame, hourly: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Whole-site daily energy priced at the day's mean actual price. The
    price side has one row per day, so it is broadcast by the planner."""
    price = (
        with_price_day(hourly)
        .where(F.col("indicator_id") == ACTUAL_PRICE_INDICATOR)
        .groupBy("day")
        .agg(F.avg("value").alias("price_eur_mwh"))
    )
    totals = clean.where((F.col("channel") == s.total_channel) & F.col("wh").isNotNull()).select("site_id", "day", "wh")
    return totals.join(price, "day", "left").select(
        "site_id",
        "day",
        "wh",
        "price_eur_mwh",
        (F.col("wh") / 1_000_000.0 * F.col("price_eur_mwh")).alias("cost_eur"),
    )
