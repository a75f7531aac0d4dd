"""Declared schemas of the raw tables, so no read depends on inference."""

from __future__ import annotations

from pyspark.sql import types as T

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("climate_zone", T.StringType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("contracted_kw", T.DoubleType()),
    ]
)

METER_READINGS = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("wh", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

SITE_WEATHER = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("tavg", T.DoubleType()),
    ]
)

PRICE_VALUE = T.StructType([T.StructField("datetime", T.StringType()), T.StructField("value", T.DoubleType())])

PRICE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("indicator_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_start", T.StringType()),
        T.StructField("request_end", T.StringType()),
        T.StructField(
            "indicator",
            T.StructType(
                [
                    T.StructField("id", T.IntegerType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("values", T.ArrayType(PRICE_VALUE)),
                ]
            ),
        ),
    ]
)

REQUEST_ARGS = T.StructType(
    [
        T.StructField("init_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("price_type", T.StringType()),
        T.StructField("target_date", T.StringType()),
        T.StructField("appliance", T.StringType()),
        T.StructField("horizon", T.StringType()),
    ]
)

TOOL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("tool", T.StringType()),
        T.StructField("args", REQUEST_ARGS),
    ]
)

IMPORTANCE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("horizon", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("cv_score", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("data_start", T.DateType()),
        T.StructField("data_end", T.DateType()),
        T.StructField("n_train", T.IntegerType()),
        T.StructField("n_test", T.IntegerType()),
        T.StructField("importances", T.ArrayType(IMPORTANCE)),
    ]
)

STORED_FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("wh", T.DoubleType()),
    ]
)

METER_LINKS = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("parent", T.StringType()),
    ]
)

BY_NAME = {
    "sites": SITES,
    "meter_readings": METER_READINGS,
    "site_weather": SITE_WEATHER,
    "price_payloads": PRICE_PAYLOADS,
    "tool_requests": TOOL_REQUESTS,
    "model_runs": MODEL_RUNS,
    "stored_forecasts": STORED_FORECASTS,
    "meter_links": METER_LINKS,
}
