"""Reports that advice to users rests on: how each appliance's share develops, what
shifting its use could save, what forecast energy will cost, and how good the
issued forecasts were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import ACTUAL_PRICE_INDICATOR, DEFAULTS, FORECAST_PRICE_INDICATOR, Settings
from gridcast.functions.columns import day_of_week, nan_to_null, normalize_channel
from gridcast.operators.asof import with_known
from gridcast.operators.prices import daily_price_summary

SERIES = ["site_id", "channel"]


def channel_share_trend(clean: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per channel and month, its share of the whole-site energy over the days that
    have both, and how it changed since the month before."""
    total = F.max(F.when(F.col("channel") == s.total_channel, F.col("wh"))).over(Window.partitionBy("site_id", "day"))
    counted = clean.select(*SERIES, "day", "wh", total.alias("total")).where(
        (F.col("channel") != s.total_channel) & F.col("wh").isNotNull() & F.col("total").isNotNull()
    )
    months = counted.groupBy(*SERIES, F.trunc("day", "month").alias("month")).agg(
        F.count("*").cast("int").alias("days"), F.sum("wh").alias("wh"), F.try_divide(F.sum("wh"), F.sum("total")).alias("share")
    )
    earlier = Window.partitionBy(*SERIES).orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return months.withColumn("share_change", F.when(follows, F.col("share") - F.lag("share").over(earlier)))


def load_shift_savings(clean: DataFrame, hourly: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per appliance, its cost at each day's mean price and at the day's lowest one.
    The price side has one row per calendar day, so it is broadcast."""
    priced = daily_price_summary(hourly).where((F.col("indicator_id") == ACTUAL_PRICE_INDICATOR) & (F.col("n_values") > 0))
    used = clean.where((F.col("channel") != s.total_channel) & F.col("wh").isNotNull())
    mwh = F.col("wh") / 1_000_000.0
    costs = (
        used.join(F.broadcast(priced.select("day", "mean_value", "min_value")), "day")
        .groupBy(*SERIES)
        .agg(
            F.count("*").cast("int").alias("days"),
            F.sum("wh").alias("wh"),
            F.sum(mwh * F.col("mean_value")).alias("cost_eur"),
            F.sum(mwh * F.col("min_value")).alias("cheapest_eur"),
        )
    )
    return costs.withColumn("saving_eur", F.greatest(F.lit(0.0), F.col("cost_eur") - F.col("cheapest_eur")))


def labelled_forecasts(stored: DataFrame) -> DataFrame:
    """Issued forecasts without exact repeats, their channel normalised."""
    return stored.select(
        "forecast_id", "site_id", normalize_channel("channel").alias("channel"), "issued_at", "horizon", "day", nan_to_null("wh").alias("wh")
    ).distinct()


def forecast_backtest(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Errors of the issued forecasts against readings received after them."""
    readings = clean.select(*SERIES, "day", F.col("wh").alias("read_wh"), "received_at")
    error = F.when(F.col("received_at") > F.col("issued_at"), F.col("wh") - F.col("read_wh"))
    compared = labelled_forecasts(stored).join(readings, [*SERIES, "day"], "left").select(*SERIES, "horizon", error.alias("e"), "read_wh")
    read = F.when(F.col("e").isNotNull(), F.col("read_wh"))
    sse = F.sum(F.col("e") * F.col("e"))
    r2 = F.when(F.min(read) == F.max(read), F.when(sse == 0, 1.0).otherwise(0.0)).otherwise(
        1 - F.try_divide(sse, F.var_pop(read) * F.count("e"))
    )
    return compared.groupBy(*SERIES, "horizon").agg(
        F.count("*").alias("forecasts"),
        F.count("e").alias("scored"),
        F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg("e").alias("bias"),
        r2.alias("r2"),
    )


#: What is added up of an indicator's day: its prices, how many they are, and how many
#: of them are not zero.
AMOUNTS = ["total", "prices", "nonzero"]
#: The forecasts of one day are dealt over so many tasks.
SPREAD = 64


def price_changes(elements: DataFrame) -> DataFrame:
    """By how much each fetch changed the amounts of an indicator's day. A price takes
    the place of the one fetched before it for the same hour."""
    fetches = Window.partitionBy("indicator_id", "ts").orderBy("fetched_at", "payload_id", "value")
    exact = F.col("value").try_cast("decimal(28,12)")  # adds up alike in any order
    amounts = [exact, exact.isNotNull().cast("int"), F.coalesce(exact != 0, F.lit(False)).cast("int")]
    hours = elements.where(F.col("ts").isNotNull()).select(
        "indicator_id", "ts", "fetched_at", "payload_id", "value", *(a.alias(name) for name, a in zip(AMOUNTS, amounts))
    )
    changes = (F.coalesce(a, F.lit(0)) - F.coalesce(F.lag(a).over(fetches), F.lit(0)) for a in AMOUNTS)
    each = hours.select("indicator_id", F.to_date("ts").alias("day"), "fetched_at", *(c.alias(a) for c, a in zip(changes, AMOUNTS)))
    return each.groupBy("indicator_id", "day", "fetched_at").agg(*(F.sum(a).alias(a) for a in AMOUNTS))


def known_prices(changes: DataFrame, key: str) -> DataFrame:
    """Mean price of each ``key`` as known from one fetch to the next, and the mean
    without zeros."""
    so_far = Window.partitionBy(key).orderBy("fetched_at")
    sums = changes.groupBy(key, "fetched_at").agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    total, prices, nonzero = (F.sum(a).over(so_far) for a in AMOUNTS)
    total = total.cast("double")
    return sums.select(key, "fetched_at", F.try_divide(total, prices).alias("mean"), F.try_divide(total, nonzero).alias("nonzero_mean"))


def forecast_cost(stored: DataFrame, elements: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Cost of each forecast day at the best price known when it was issued: the day's
    actual price, else its forecast price, else the mean of recent actual prices.

    Forecasts and fetches of a day are sorted together by time, so neither side is
    broadcast or paired with all of the other."""
    newest = F.max_by(F.struct("issued_at", "wh"), F.struct("issued_at", "forecast_id"))
    counted = labelled_forecasts(stored).groupBy(*SERIES, "day").agg(newest.alias("f"))
    rows = counted.select(*SERIES, "day", F.col("f.wh").alias("wh"), F.col("f.issued_at").alias("issued_at")).withColumn("today", F.to_date("issued_at"))

    changes = price_changes(elements)
    actual = changes.where(F.col("indicator_id") == ACTUAL_PRICE_INDICATOR)
    ahead = changes.where(F.col("indicator_id") == FORECAST_PRICE_INDICATOR)
    later_days = F.sequence(F.date_add("day", 1), F.date_add("day", s.estimate_window_days))
    recent = actual.select(F.explode(later_days).alias("today"), "fetched_at", *AMOUNTS)
    for name, table, key in (("actual", actual, "day"), ("ahead", ahead, "day"), ("recent", recent, "today")):
        rows = with_known(rows, known_prices(table, key), [key], "issued_at", "fetched_at", spread=SPREAD).withColumnRenamed("known", name)

    passed = (F.col("day") <= F.col("today")) & F.col("actual").isNotNull()
    ahead, recent = F.col("ahead").isNotNull(), F.col("recent.nonzero_mean").isNotNull()
    weekend = F.when(day_of_week("day") >= 5, s.weekend_price_factor).otherwise(1.0)
    method = F.when(passed, "real_prices").when(ahead, "forecast").when(recent, "historical_estimation").otherwise("unavailable")
    price = F.when(passed, F.col("actual.mean")).when(ahead, F.col("ahead.mean")).when(recent, F.col("recent.nonzero_mean") * weekend)
    return rows.select(*SERIES, "day", "wh", method.alias("method"), price.alias("price_eur_mwh")).withColumn(
        "cost_eur", F.col("wh") / 1_000_000.0 * F.col("price_eur_mwh")
    )
