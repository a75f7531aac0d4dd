"""Clean tables derived from the raw feeds.

Every downstream job starts from these. Each cleaning step is an
aggregation keyed by the table's natural key, so the work is spread by that
key and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import clean_value, nan_to_null, normalize_channel, parse_horizon

SERIES_KEY = ["site_id", "channel"]
READING_KEY = ["site_id", "channel", "day"]
SITE_DAY = ["site_id", "day"]


def labelled_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with the normalised channel beside the label as sent."""
    return raw.select(
        "site_id",
        F.col("channel").alias("raw_channel"),
        normalize_channel("channel").alias("channel"),
        "day",
        "wh",
        "received_at",
        "source",
    )


def clustered_readings(raw: DataFrame, by: list[str] = SERIES_KEY, tasks: int | None = None) -> DataFrame:
    """Labelled raw readings hash-partitioned by (site_id, channel), or by SITE_DAY
    for jobs whose rules are about the channels of a day.

    The de-duplication, every series window and the per-series summaries
    share this single shuffle. A series holds at most one clean row per
    calendar day, so no partition holds more than whole series, and a site
    with thousands of channels spreads over many partitions. ``tasks`` fixes their
    number; without it, adaptive execution merges them by their compressed size."""
    return labelled_readings(raw).repartition(*([tasks] if tasks else []), *by)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The latest received row of every (site_id, channel, day); ties on
    received_at go to the greatest label as sent. Repeats change nothing."""
    latest = rows.groupBy(*READING_KEY).agg(
        F.max(F.struct("received_at", "raw_channel", nan_to_null("wh").alias("wh"), "source")).alias("w")
    )
    return latest.select(
        *READING_KEY,
        clean_value(F.col("w.wh")).alias("wh"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.source").alias("source"),
    )


def clean_readings(raw: DataFrame, by: list[str] = SERIES_KEY, tasks: int | None = None) -> DataFrame:
    """One reading per (site_id, channel, day): the latest received row wins.

    ``wh`` is null where the winning row's value is null, NaN or negative.
    The rows are first hash-partitioned by ``by`` (see ``clustered_readings``)."""
    return latest_per_key(clustered_readings(raw, by, tasks))


def sorted_out_readings(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every distinct raw row with how many ``copies`` it has, whether it is the one
    ``taken`` for its (site_id, channel, day), and the first ``reason``, if any, for
    which it is not taken as it is. One shuffle, by series."""
    rows = clustered_readings(raw, tasks=tasks).withColumn("wh", nan_to_null("wh"))
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    latest = Window.partitionBy(*READING_KEY).orderBy(*(F.desc_nulls_last(c) for c in ("received_at", "raw_channel", "wh", "source")))
    reason = (
        F.when(F.col("received_at") < F.first("received_at").over(latest), "superseded")
        .when(F.col("wh").isNull(), "missing_value")
        .when(F.col("wh") < 0, "negative_value")
        .when(F.col("copies") > 1, "repeated")
    )
    return counted.select("*", (F.row_number().over(latest) == 1).alias("taken"), reason.alias("reason"))


def taken_readings(sorted_out: DataFrame) -> DataFrame:
    """The clean readings among sorted out rows, as ``clean_readings`` gives them."""
    return sorted_out.where(F.col("taken").cast("boolean")).select(*READING_KEY, clean_value(F.col("wh")).alias("wh"), "received_at", "source")


def quarantined_readings(sorted_out: DataFrame) -> DataFrame:
    """The rows that the clean table does not take as they are, each with its reason."""
    return sorted_out.where("reason is not null").select("site_id", "raw_channel", "channel", "day", "received_at", "wh", "reason", "copies")


def quarantine_readings(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw rows the clean table does not take as they are, one per distinct
    raw row, with the first reason that applies and how many copies it has."""
    return quarantined_readings(sorted_out_readings(raw, tasks))


def clean_weather(raw: DataFrame) -> DataFrame:
    """One temperature row per (site_id, day); repeats are exact, so any
    copy's value is the day's value."""
    return raw.groupBy("site_id", "day").agg(F.max(nan_to_null("tavg")).alias("tavg"))


def parse_price_time(col: str) -> F.Column:
    """Local time with a UTC offset, e.g. 2022-03-27T03:00:00.000+02:00, as an instant."""
    c = F.col(col)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def payload_elements(payloads: DataFrame) -> DataFrame:
    """One row per hourly element of every landed payload."""
    return payloads.select(
        "indicator_id",
        "payload_id",
        "fetched_at",
        F.explode("indicator.values").alias("v"),
    ).select(
        "indicator_id",
        parse_price_time("v.datetime").alias("ts"),
        nan_to_null("v.value").alias("value"),
        "fetched_at",
        "payload_id",
    )


def latest_prices(elements: DataFrame) -> DataFrame:
    """One price per (indicator_id, ts): the element of the latest fetch,
    ties to the greater payload id."""
    best = elements.groupBy("indicator_id", "ts").agg(F.max(F.struct("fetched_at", "payload_id", "value")).alias("b"))
    return best.select(
        "indicator_id",
        "ts",
        F.col("b.value").alias("value"),
        F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.payload_id").alias("payload_id"),
    )


def hourly_prices(payloads: DataFrame) -> DataFrame:
    return latest_prices(payload_elements(payloads).where(F.col("ts").isNotNull()))


MODEL_FIELDS = [
    "entry_id",
    "run_id",
    "model_name",
    "feature_names",
    "intercept",
    "coef",
    "mae",
    "rmse",
    "r2",
    "cv_score",
    "trained_at",
    "data_start",
    "data_end",
    "n_train",
    "n_test",
    "importances",
]


def keyed_model_runs(runs: DataFrame) -> DataFrame:
    """Registry rows with the channel normalised and the horizon as an
    integer; rows whose horizon is not an integer are ignored."""
    return (
        runs.withColumn("channel", normalize_channel("channel"))
        .withColumn("horizon", parse_horizon("horizon"))
        .where("horizon is not null")
    )


def current_models(runs: DataFrame) -> DataFrame:
    """The latest registry row of every (site_id, channel, horizon): greatest
    trained_at, then run_id, then entry_id. Copies of a row change nothing."""
    keyed = keyed_model_runs(runs)
    order = F.struct("trained_at", "run_id", "entry_id")
    picked = keyed.groupBy("site_id", "channel", "horizon").agg(
        F.max_by(F.struct(*MODEL_FIELDS), order).alias("m")
    )
    return picked.select("site_id", "channel", "horizon", *[F.col(f"m.{c}").alias(c) for c in MODEL_FIELDS])
