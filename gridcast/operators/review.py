"""Reviews of a fleet: meters against those of similar sites, and models against the
readings that arrived since they were trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.advice import labelled_forecasts
from gridcast.operators.windows import SERIES

PEERS = ["kind", "climate_zone", "channel", "month"]
MODEL = [*SERIES, "horizon"]
#: Peers are ranked within ranges of use; so many ranges make a doubling.
RANGES = 64


def monthly_use(clean: DataFrame) -> DataFrame:
    """Mean energy of each series over the days of a month that have a value."""
    month = F.trunc("day", "month").alias("month")
    days = F.count(F.lit(1)).cast("int").alias("days")
    return clean.where("wh is not null").groupBy(*SERIES, month).agg(days, F.round(F.avg("wh"), 6).alias("mean_wh"))


def peer_comparison(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Every meter's monthly use beside that of the same channel at all sites of its kind
    and climate zone: how many ``peers`` there are, their exact median, and the meter's
    rank (1 uses least; equal use shares a rank).

    A common appliance may have peers at a large part of all sites. They are dealt into
    narrow ranges of use, ranked there, and moved up by the number of peers in lower
    ranges, so no task holds all of them."""
    use = monthly_use(clean).join(sites.select("site_id", "kind", "climate_zone"), "site_id")
    use = use.withColumn("range", F.floor(RANGES * F.log2(1 + F.col("mean_wh"))))
    group = Window.partitionBy(*PEERS)
    below = F.sum("members").over(group.orderBy("range")) - F.col("members")
    ranges = use.groupBy(*PEERS, "range").agg(F.count("*").alias("members"))
    ranges = ranges.select(*PEERS, "range", below.alias("below"), F.sum("members").over(group).alias("peers"))
    inside = Window.partitionBy(*PEERS, "range").orderBy("mean_wh")
    ranked = use.join(ranges, [*PEERS, "range"]).select(
        *SERIES,
        "month",
        "days",
        "mean_wh",
        "kind",
        "climate_zone",
        "peers",
        (F.col("below") + F.rank().over(inside)).alias("use_rank"),
        (F.col("below") + F.row_number().over(inside)).alias("place"),
    )
    middle = F.col("place").isin(F.floor((F.col("peers") + 1) / 2), F.ceil((F.col("peers") + 1) / 2))
    medians = ranked.where(middle).groupBy(*PEERS).agg(F.avg("mean_wh").alias("peer_median"))
    return ranked.join(medians, PEERS).select(*SERIES, "month", "days", "mean_wh", "peers", "peer_median", "use_rank")


def retraining_review(current: DataFrame, clean: DataFrame, stored: DataFrame) -> DataFrame:
    """How far the world has moved on since each current model was trained: days with
    readings past its data, days of its data that were corrected later, and its error
    on forecasts issued since then against its test error."""
    models = current.select(*MODEL, "run_id", "trained_at", "data_start", "data_end", F.col("mae").alias("test_mae"))

    def days(condition: Column) -> Column:
        return F.sum(condition.cast("long"))

    inside = F.col("day").between(F.col("data_start"), F.col("data_end"))
    fresh = models.join(clean, SERIES).groupBy(*MODEL).agg(
        days((F.col("day") > F.col("data_end")) & F.col("wh").isNotNull()).alias("new_days"),
        days(inside & (F.col("received_at") > F.col("trained_at"))).alias("changed_days"),
    )
    readings = clean.where("wh is not null").select(*SERIES, "day", F.col("wh").alias("read_wh"), "received_at")
    since = labelled_forecasts(stored).join(models.select(*MODEL, "trained_at"), MODEL).where("issued_at >= trained_at and wh is not null")
    live = since.join(readings, [*SERIES, "day"]).where("received_at > issued_at").groupBy(*MODEL)
    live = live.agg(F.count("*").alias("scored"), F.avg(F.abs(F.col("wh") - F.col("read_wh"))).alias("live_mae"))
    counts = (F.coalesce(name, F.lit(0)).alias(name) for name in ("new_days", "changed_days", "scored"))
    new_days, changed_days, scored = counts
    ratio = F.try_divide("live_mae", "test_mae").alias("error_ratio")
    return models.join(fresh, MODEL, "left").join(live, MODEL, "left").select(*MODEL, "run_id", new_days, changed_days, "test_mae", scored, "live_mae", ratio)
