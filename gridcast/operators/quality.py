"""Data-quality and export reports over the reading feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULTS, Settings
from gridcast.functions.columns import calendar_columns, clean_value, nan_to_null

SERIES = ["site_id", "channel"]


def late_arrival_report(raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per site: raw rows, rows arriving more than a day late, worst delay.
    A plain grouped aggregate, partially aggregated before the shuffle, so a
    site holding a large share of rows costs no more than any other."""
    delay = F.datediff(F.to_date("received_at"), F.col("day"))
    return (
        raw.select("site_id", delay.alias("delay"))
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay") > s.late_after_days, 1)).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def series_gaps(clean: DataFrame) -> DataFrame:
    """Every run of calendar days without a clean row inside each series."""
    prev = F.lag("day", 1).over(Window.partitionBy(*SERIES).orderBy("day"))
    steps = clean.select(*SERIES, "day", prev.alias("prev"))
    return steps.where(F.datediff("day", "prev") > 1).select(
        *SERIES,
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev") - 1).cast("int").alias("days"),
    )


def channel_inventory(labelled: DataFrame) -> DataFrame:
    """Span, rows, missing values, gaps and label spellings of every series.

    ``labelled`` is the raw readings with normalised channels, partitioned
    by series. One aggregate per (site_id, channel, day) picks the latest row
    and gathers that day's spellings, so the raw rows are shuffled once."""
    per_day = labelled.groupBy("site_id", "channel", "day").agg(
        F.max(F.struct("received_at", "raw_channel", nan_to_null("wh").alias("wh"))).alias("w"),
        F.collect_set("raw_channel").alias("day_labels"),
    )
    days = per_day.select("site_id", "channel", "day", clean_value(F.col("w.wh")).alias("wh"), "day_labels")
    prev = F.lag("day", 1).over(Window.partitionBy(*SERIES).orderBy("day"))
    stats = (
        days.select(*SERIES, "day", "wh", "day_labels", (F.datediff("day", prev) - 1).alias("gap"))
        .groupBy(*SERIES)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("rows"),
            F.count(F.when(F.col("wh").isNull(), 1)).cast("int").alias("missing"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("day_labels")))).alias("labels"),
        )
        .withColumn("gap_days", (F.datediff("last_day", "first_day") + 1 - F.col("rows")).cast("int"))
    )
    return stats.select(*SERIES, "first_day", "last_day", "rows", "missing", "gap_days", "longest_gap", "labels")


def calendar_features(raw: DataFrame) -> DataFrame:
    """Calendar fields of every site-day that has any reading row."""
    days = raw.select("site_id", "day").distinct()
    cal = calendar_columns("day")
    return days.select("site_id", "day", *[c.cast("int").alias(n) for n, c in cal.items()])


def approx_usage_percentiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily energy per
    channel across all sites. ``percentile_approx`` merges bounded quantile
    sketches, so a channel present at every site never gathers its rows in
    one task; rank error is at most n / accuracy (0.1% by default, ten times
    inside a 1% tolerance), and a sketch's size grows with accuracy, not n."""
    present = clean.where(F.col("wh").isNotNull())
    q = F.percentile_approx("wh", [0.5, 0.9, 0.99], accuracy)
    return (
        present.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def wide_daily(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Day-per-row history: temperature plus a map of every channel's energy, by name.
    A site-day map holds at most one entry per channel of the site."""
    per_day = clean.groupBy("site_id", "day").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("channel", "wh")))).alias("wh_by_channel")
    )
    return per_day.join(weather.select("site_id", "day", "tavg"), ["site_id", "day"], "full_outer").select(
        "site_id", "day", "tavg", F.coalesce("wh_by_channel", F.create_map().cast("map<string,double>")).alias("wh_by_channel")
    )


def cap_total(clean: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Readings of the site-days whose whole-site energy is present and at
    most the cap. A window over the site-day, by which the readings should
    already be clustered."""
    total = F.max(F.when(F.col("channel") == s.total_channel, F.col("wh"))).over(Window.partitionBy("site_id", "day"))
    return clean.select("site_id", "channel", "day", "wh", total.alias("total")).where(F.col("total") <= s.total_cap_wh).drop("total")
