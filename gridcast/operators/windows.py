"""Row-based series windows: rolling statistics, lags, targets and tail state.

A series is (site_id, channel); its rows are its clean days in day order.
Windows count rows, not calendar days, so missing days stretch them. Every
window is partitioned by the series key, which the clean readings are
already hash-partitioned by, so these add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULTS, Settings

SERIES = ["site_id", "channel"]


def series_window(keys=SERIES, order: str = "day") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(n: int, keys=SERIES, order: str = "day") -> Window:
    """This row and the n-1 rows before it."""
    return series_window(keys, order).rowsBetween(1 - n, 0)


def rolling_mean_col(value: str, n: int, keys=SERIES) -> Column:
    """Mean of the non-null values of a trailing n-row window; null only
    when all are null."""
    return F.avg(value).over(trailing(n, keys))


def rolling_std_col(value: str, n: int, keys=SERIES) -> Column:
    """Sample standard deviation over a trailing n-row window; null with
    fewer than two values."""
    return F.stddev_samp(value).over(trailing(n, keys))


def lag_array(value: str, k_max: int, keys=SERIES) -> Column:
    """Array of the values 1..k_max rows earlier (one-based by position)."""
    w = series_window(keys)
    return F.array(*[F.lag(value, k).over(w) for k in range(1, k_max + 1)])


def with_rolling_mean(readings: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    return readings.select(*SERIES, "day", "wh", rolling_mean_col("wh", s.mean_window).alias("rolling_7_mean"))


def with_rolling_std(readings: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    return readings.select(*SERIES, "day", rolling_std_col("wh", s.mean_window).alias("rolling_7_std"))


def with_lags(readings: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    return readings.select(*SERIES, "day", lag_array("wh", s.max_lags).alias("lags"))


def horizon_targets(readings: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """One row per series row and horizon h: the value and day h rows later."""
    w = series_window()
    targets = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon"),
                F.lead("wh", h).over(w).alias("target"),
                F.lead("day", h).over(w).alias("target_day"),
            )
            for h in range(1, s.max_horizon + 1)
        ]
    )
    return readings.select(*SERIES, "day", targets.alias("t")).select(*SERIES, "day", F.inline("t"))


def rolling_temperature(weather: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Trailing 7- and 30-row mean temperature per site over its weather rows.

    Partitioned by site: a site has at most one weather row per day, so a
    partition is bounded by the calendar span, however many channels the
    site has."""
    keys = ["site_id"]
    return weather.select(
        "site_id",
        "day",
        "tavg",
        F.avg("tavg").over(trailing(s.temp_short_window, keys)).alias("tavg_rolling_7"),
        F.avg("tavg").over(trailing(s.temp_long_window, keys)).alias("tavg_rolling_30"),
    )


def series_state(readings: DataFrame, s: Settings = DEFAULTS, lags: int = 0) -> DataFrame:
    """Per series: its first and last day, the last 30 values (k = 1 is the
    last row; up to ``lags`` where that is more), means of the last 7 and 14 rows and the sample deviation of
    the last 7 (0 with fewer than two values).

    Rows are numbered from the end with a window; the tail is then a plain
    grouped aggregate over rows with a small number, so only a bounded tail
    of each series takes part in the aggregation."""
    depth = max(s.max_lags, s.long_mean_window, s.mean_window, lags)
    rn = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("day").desc()))
    first = F.min("day").over(Window.partitionBy(*SERIES))
    tail_rows = readings.select(*SERIES, "day", "wh", rn.alias("rn"), first.alias("first_day")).where(
        F.col("rn") <= depth
    )
    agg = tail_rows.groupBy(*SERIES).agg(
        F.min("first_day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.map_from_entries(F.collect_list(F.struct("rn", "wh"))).alias("tail_map"),
        F.avg(F.when(F.col("rn") <= s.mean_window, F.col("wh"))).alias("mean_7"),
        F.avg(F.when(F.col("rn") <= s.long_mean_window, F.col("wh"))).alias("mean_14"),
        F.coalesce(F.stddev_samp(F.when(F.col("rn") <= s.mean_window, F.col("wh"))), F.lit(0.0)).alias("std_7"),
    )
    length = F.greatest(F.lit(s.max_lags), F.size("tail_map"))
    tail = F.transform(F.sequence(F.lit(1), length), lambda k: F.try_element_at(F.col("tail_map"), k))
    return agg.select(*SERIES, "first_day", "last_day", tail.alias("tail"), "mean_7", "mean_14", "std_7")


def latest_state(readings: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per series: last day, tail values and recent statistics."""
    return series_state(readings, s).select(*SERIES, "last_day", "tail", "mean_7", "mean_14", "std_7")
