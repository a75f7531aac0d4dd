"""Small made-up tables exercising the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import advice, forecast, meters, prices, quality, windows
from gridcast.sources import cleaning, schemas

D0 = dt.date(2023, 1, 1)
T0 = dt.datetime(2023, 1, 2, 8, 0, 0)


def raw_readings(spark, rows):
    """rows: (site, channel, day offset, wh[, received offset hours])"""
    data = []
    for r in rows:
        site, channel, day, wh = r[:4]
        late = r[4] if len(r) > 4 else 0
        data.append((site, channel, D0 + dt.timedelta(days=day), wh, T0 + dt.timedelta(days=day, hours=late), "gateway"))
    return spark.createDataFrame(data, schemas.METER_READINGS)


def series_of(spark, values, channel="fridge", site=1):
    return cleaning.clean_readings(raw_readings(spark, [(site, channel, i, v) for i, v in enumerate(values)]))


def test_latest_row_wins_and_bad_values_are_missing(spark):
    raw = raw_readings(
        spark,
        [
            (1, "Fridge", 0, 5.0, 0),
            (1, " fridge  ", 0, 7.0, 5),
            (1, "FRIDGE", 1, -3.0),
            (1, "fridge", 2, float("nan")),
            (1, "fridge", 3, 4.0),
            (1, "fridge", 3, 4.0),
        ],
    )
    got = {r.day: r.wh for r in cleaning.clean_readings(raw).collect()}
    assert got == {D0: 7.0, D0 + dt.timedelta(1): None, D0 + dt.timedelta(2): None, D0 + dt.timedelta(3): 4.0}
    reasons = {(r.raw_channel, r.day): (r.reason, r.copies) for r in cleaning.quarantine_readings(raw).collect()}
    assert reasons[("Fridge", D0)] == ("superseded", 1)
    assert reasons[("FRIDGE", D0 + dt.timedelta(1))] == ("negative_value", 1)
    assert reasons[("fridge", D0 + dt.timedelta(2))] == ("missing_value", 1)
    assert reasons[("fridge", D0 + dt.timedelta(3))] == ("repeated", 2)


def test_cleaning_is_idempotent_and_order_free(spark):
    raw = raw_readings(spark, [(1, "a", i % 5, float(i), i) for i in range(20)])
    once = cleaning.clean_readings(raw)
    again = cleaning.clean_readings(once.withColumn("channel", F.col("channel")).select(*raw.columns))
    assert once.exceptAll(again).count() == 0
    shuffled = cleaning.clean_readings(raw.orderBy(F.rand(3)).repartition(7))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_rolling_windows_count_rows(spark):
    clean = series_of(spark, [10.0, 20.0, None, 40.0])
    rows = sorted(windows.with_rolling_mean(clean).collect(), key=lambda r: r.day)
    assert [r.rolling_7_mean for r in rows] == pytest.approx([10.0, 15.0, 15.0, 70 / 3])
    std = sorted(windows.with_rolling_std(clean).collect(), key=lambda r: r.day)
    assert std[0].rolling_7_std is None and std[1].rolling_7_std is not None


def test_latest_state_tail(spark):
    state = windows.latest_state(series_of(spark, [7.0, 8.0, 9.0])).collect()[0]
    assert state.tail[:3] == [9.0, 8.0, 7.0] and state.tail[3] is None
    assert state.std_7 == pytest.approx(1.0)


def test_cap_keeps_boundary_and_drops_just_above(spark):
    raw = raw_readings(
        spark,
        [(1, "aggregate", 0, 20000.0), (1, "aggregate", 1, 20000.1), (1, "fridge", 0, 1.0), (1, "fridge", 1, 2.0)],
    )
    kept = quality.cap_total(cleaning.clean_readings(raw)).collect()
    assert sorted((r.channel, r.day) for r in kept) == [("aggregate", D0), ("fridge", D0)]


def test_price_estimate_drops_zero_keeps_negative_and_discounts_weekends(spark):
    hourly = spark.createDataFrame(
        [(1001, dt.datetime(2024, 1, 18, h), v, T0, 1) for h, v in [(0, 100.0), (1, 0.0), (2, None), (3, -20.0)]],
        "indicator_id int, ts timestamp, value double, fetched_at timestamp, payload_id long",
    )
    smart = spark.createDataFrame(
        [(1, dt.date(2024, 1, 20), dt.date(2024, 1, 27))], "request_id long, today date, target_date date"
    )
    est = prices.price_estimate(smart, hourly).collect()[0]
    assert est.n_values == 2 and est.eur_mwh == 38.0 and est.eur_kwh == 0.038 and est.weekend_adjustment


def test_serving_lag_is_last_row(spark):
    clean = series_of(spark, [7.0, 8.0, 9.0])
    models = spark.createDataFrame(
        [(1, "fridge", 1, ["lag_1", "rolling_7_mean", "unknown"], 0.0, [1.0, 0.0, 5.0])],
        "site_id long, channel string, horizon int, feature_names array<string>, intercept double, coef array<double>",
    )
    weather = spark.createDataFrame([(1, D0, 3.0)], schemas.SITE_WEATHER)
    rows = forecast.serving_features(weather, models, windows.series_state(clean)).collect()
    assert rows[0].inputs == {"lag_1": 9.0, "rolling_7_mean": 8.0, "unknown": 0.0}
    scored = forecast.score_models(weather, models, windows.series_state(clean)).collect()[0]
    assert scored.forecast == 9.0 and scored.status == "ok"


def test_unpivot_wide_day_rows(spark):
    from gridcast.sources.wide import unpivot_channels

    # made-up wide rows: channel names with spaces, dots and an odd label
    wide = spark.createDataFrame(
        [("2023-01-01", "5.5", "100", "3", None), ("2023-01-02", None, "90", "-1", "7")],
        "Date string, tavg string, Aggregate string, `Fridge.v2` string, `Washing Machine_lag_1` string",
    )
    long, weather = unpivot_channels(wide, site_id=3)
    got = {(r.channel, r.day.isoformat()): r.wh for r in long.collect()}
    assert got == {
        ("aggregate", "2023-01-01"): 100.0,
        ("aggregate", "2023-01-02"): 90.0,
        ("fridge.v2", "2023-01-01"): 3.0,
        ("fridge.v2", "2023-01-02"): None,
        ("washing machine_lag_1", "2023-01-01"): None,
        ("washing machine_lag_1", "2023-01-02"): 7.0,
    }
    assert {r.day.isoformat(): r.tavg for r in weather.collect()} == {"2023-01-01": 5.5, "2023-01-02": None}


def test_training_alignment_serves_the_last_row_one_lag_later(spark):
    clean = series_of(spark, [7.0, 8.0, 9.0])
    models = spark.createDataFrame(
        [(1, "fridge", 1, ["lag_1", "day_of_week", "tavg"], 0.0, [1.0, 0.0, 0.0])],
        "site_id long, channel string, horizon int, feature_names array<string>, intercept double, coef array<double>",
    )
    weather = spark.createDataFrame([(1, D0 + dt.timedelta(i), 3.0 + i) for i in range(3)], schemas.SITE_WEATHER)
    state = windows.series_state(clean)
    served = forecast.serving_features(weather, models, state).collect()[0].inputs
    trained = forecast.serving_features(weather, models, state, alignment="training").collect()[0].inputs
    last = D0 + dt.timedelta(2)
    assert served["lag_1"] == 9.0 and trained["lag_1"] == 8.0
    assert trained["day_of_week"] == float(last.weekday()) and trained["tavg"] == 5.0
    assert served["day_of_week"] == float((last + dt.timedelta(1)).weekday()) and served["tavg"] == 4.0


def test_fill_missing_features_uses_last_day_calendar_or_zero(spark):
    clean = series_of(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0])  # last day 2023-01-07, a Saturday
    models = spark.createDataFrame(
        [(1, "fridge", 2, ["lag_2", "is_weekend", "day_of_month", "quarter", "humidity", "month"])],
        "site_id long, channel string, horizon int, feature_names array<string>",
    )
    got = {r.feature: r.value for r in forecast.fill_missing_features(models, windows.series_state(clean)).collect()}
    assert got == {"is_weekend": 1.0, "day_of_month": 7.0, "quarter": 1.0, "humidity": 0.0}


def test_lags_beyond_thirty_are_served(spark):
    clean = series_of(spark, [float(i) for i in range(40)])
    models = spark.createDataFrame(
        [(1, "fridge", 1, ["lag_35", "lag_41"], 0.0, [1.0, 1.0])],
        "site_id long, channel string, horizon int, feature_names array<string>, intercept double, coef array<double>",
    )
    weather = spark.createDataFrame([(1, D0, 3.0)], schemas.SITE_WEATHER)
    state = windows.series_state(clean, lags=forecast.deepest_lag(models))
    assert forecast.serving_features(weather, models, state).collect()[0].inputs == {"lag_35": 5.0, "lag_41": None}


def test_share_of_the_month_counts_days_with_both_values(spark):
    rows = [(1, "aggregate", 0, 100.0), (1, "fridge", 0, 20.0), (1, "aggregate", 1, None), (1, "fridge", 1, 50.0)]
    rows += [(1, "aggregate", 31, 100.0), (1, "fridge", 31, 50.0), (1, "aggregate", 90, 10.0), (1, "fridge", 90, 5.0)]
    got = sorted(advice.channel_share_trend(cleaning.clean_readings(raw_readings(spark, rows))).collect(), key=lambda r: r.month)
    assert [(r.month.month, r.days, r.share) for r in got] == [(1, 1, 0.2), (2, 1, 0.5), (4, 1, 0.5)]
    assert [r.share_change for r in got] == [None, pytest.approx(0.3), None]


def test_forecasts_are_scored_against_later_readings_only(spark):
    clean = cleaning.clean_readings(raw_readings(spark, [(1, "fridge", i, 10.0 * i) for i in range(1, 4)]))
    early, late = T0, T0 + dt.timedelta(days=9)
    issued = [(1, 1, "Fridge ", early, 1, D0 + dt.timedelta(1), 12.0), (2, 1, "fridge", early, 1, D0 + dt.timedelta(3), 26.0)]
    issued += [issued[0], (3, 1, "fridge", late, 1, D0 + dt.timedelta(2), 99.0), (4, 1, "fridge", early, 1, D0 + dt.timedelta(8), 1.0)]
    row = advice.forecast_backtest(spark.createDataFrame(issued, schemas.STORED_FORECASTS), clean).collect()[0]
    assert (row.forecasts, row.scored, row.mae, row.bias) == (4, 2, 3.0, -1.0)
    assert row.rmse == pytest.approx(10**0.5) and row.r2 == pytest.approx(1 - 20 / 200)


def test_forecast_cost_uses_the_price_known_when_issued(spark):
    day = D0 + dt.timedelta(1)  # a Monday
    noon = dt.datetime(2023, 1, 2, 12)
    # A price of 100 fetched before the forecast was issued, revised to 300 after it.
    prices_of_day = [(1001, noon, 100.0, T0, 1), (1001, noon, 300.0, T0 + dt.timedelta(hours=2), 2)]
    elements = spark.createDataFrame(prices_of_day, "indicator_id int, ts timestamp, value double, fetched_at timestamp, payload_id long")
    issued = T0 + dt.timedelta(hours=1)
    rows = [(1, 1, "a", issued, 1, day, 1e6), (2, 1, "b", issued + dt.timedelta(days=1), 1, day + dt.timedelta(5), 1e6)]
    rows.append((3, 1, "c", T0 - dt.timedelta(days=1), 1, day, 1e6))
    got = {r.channel: (r.method, r.cost_eur) for r in advice.forecast_cost(spark.createDataFrame(rows, schemas.STORED_FORECASTS), elements).collect()}
    assert got == {"a": ("real_prices", 100.0), "b": ("historical_estimation", 285.0), "c": ("unavailable", None)}


def test_meters_are_reconciled_through_panels_and_rings(spark):
    links = [(1, 1, "Panel", "Aggregate"), (2, 1, "oven", "panel "), (3, 1, "lamp", "panel"), (4, 1, "lamp", "aggregate")]
    links += [(5, 2, "x", "y"), (6, 2, "y", "x"), (7, 2, "z", "x")]  # a ring of wrong links
    rows = [(1, "aggregate", 0, 100.0), (1, "oven", 0, 30.0), (1, "lamp", 0, 20.0), (1, "oven", 1, None), (2, "z", 0, 4.0)]
    found = meters.reconcile_meters(spark.createDataFrame(links, schemas.METER_LINKS), cleaning.clean_readings(raw_readings(spark, rows)))
    got = {(r.site_id, r.channel, (r.day - D0).days): (r.wh, r.below_wh, r.missing_meters, r.unmetered_wh) for r in found.collect()}
    assert got == {
        (1, "aggregate", 0): (100.0, 50.0, 0, 50.0),
        (1, "panel", 0): (None, 50.0, 0, None),
        (1, "aggregate", 1): (None, None, 2, None),
        (1, "panel", 1): (None, None, 2, None),
        (2, "x", 0): (None, 4.0, 0, None),
        (2, "y", 0): (None, 4.0, 0, None),
    }


def test_savings_compare_the_mean_with_the_cheapest_hour(spark):
    clean = cleaning.clean_readings(raw_readings(spark, [(1, "oven", 0, 1e6), (1, "oven", 1, 1e6), (1, "aggregate", 0, 9e6)]))
    hourly = spark.createDataFrame(
        [(1001, dt.datetime(2023, 1, 1, h), v, T0, 1) for h, v in enumerate([30.0, -10.0, None])],
        "indicator_id int, ts timestamp, value double, fetched_at timestamp, payload_id long",
    )
    row = advice.load_shift_savings(clean, hourly).collect()[0]
    assert (row.channel, row.days, row.cost_eur, row.cheapest_eur, row.saving_eur) == ("oven", 1, 10.0, -10.0, 20.0)
