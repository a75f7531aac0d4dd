"""Upstream meters against the sub-meters that hang from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import normalize_channel
from gridcast.session import shared_dir

KEY = ["site_id", "channel"]


def meters_below(links: DataFrame) -> DataFrame:
    """Every meter with every other one that a chain of links leads up to
    (``parent``). Each round doubles the length of the chains; a ring of wrong
    links ends when no new pair appears."""
    shared_dir(links.sparkSession)
    pairs = links.where("channel != parent").checkpoint()
    size, found = -1, pairs.count()
    while found != size:
        upper = pairs.select("site_id", F.col("channel").alias("parent"), F.col("parent").alias("above"))
        longer = pairs.join(upper, ["site_id", "parent"]).select(*KEY, F.col("above").alias("parent")).where("channel != parent")
        pairs = pairs.union(longer).distinct().checkpoint()
        size, found = found, pairs.count()
    return pairs


def reconcile_meters(raw_links: DataFrame, clean: DataFrame) -> DataFrame:
    """Per upstream meter and day its energy, that of the end meters below it, how
    many of those have no value, and the difference."""
    links = raw_links.select("site_id", normalize_channel("channel").alias("channel"), normalize_channel("parent").alias("parent")).distinct()
    parents = links.select("site_id", F.col("parent").alias("channel")).distinct()
    ends = meters_below(links).join(parents, KEY, "left_anti")
    expected = ends.groupBy("site_id", F.col("parent").alias("channel")).agg(F.count("*").alias("meters"))

    own = clean.join(parents, KEY, "left_semi").select(*KEY, "day", F.col("wh").alias("own"), F.lit(None).cast("double").alias("below"))
    below = clean.join(ends, KEY).select(
        "site_id", F.col("parent").alias("channel"), "day", F.lit(None).cast("double").alias("own"), F.col("wh").alias("below")
    )
    days = own.union(below).groupBy(*KEY, "day").agg(
        F.max("own").alias("wh"), F.sum("below").alias("below_wh"), F.count("below").alias("present")
    )
    return days.join(expected, KEY, "left").select(
        *KEY,
        "day",
        "wh",
        "below_wh",
        (F.coalesce("meters", F.lit(0)) - F.col("present")).cast("int").alias("missing_meters"),
        (F.col("wh") - F.col("below_wh")).alias("unmetered_wh"),
    )
