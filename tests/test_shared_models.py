"""Forecasts by shared models against plain NumPy on a small made-up fleet."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.config import DEFAULTS
from gridcast.operators import shared_models, windows
from gridcast.sources import cleaning, schemas

D0 = dt.date(2022, 1, 20)
HORIZONS = range(1, DEFAULTS.max_horizon + 1)


def made_up_fleet():
    """Made-up readings of three sites of different age, with missing values, days
    over the cap and a meter without any value."""
    rng = np.random.default_rng(11)
    readings, weather = {}, {}
    for site, days in ((1, 70), (2, 55), (3, 12)):
        for d in range(days):
            day = D0 + dt.timedelta(d)
            weather[site, day] = float(rng.normal(12, 4)) if d % 17 != 5 else None
            readings[site, "aggregate", day] = 30000.0 if d % 13 == 3 else float(rng.normal(9000, 800))
            readings[site, "fridge", day] = None if d % 11 == 7 else float(rng.normal(400, 40) + 20 * (day.weekday() >= 5))
            if site == 3:
                readings[site, "new lamp", day] = None
    return readings, weather


def mean(values):
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def expected(readings, weather, own, alignment):
    series, temperatures = defaultdict(list), defaultdict(list)
    for (site, channel, day), wh in sorted(readings.items()):
        series[site, channel].append((day, wh))
    for (site, day), t in sorted(weather.items()):
        temperatures[site].append((day, t))
    inputs = {}
    for site, rows in temperatures.items():
        for i, (day, t) in enumerate(rows):
            inputs[site, day] = [t, *(mean([v for _, v in rows[max(0, i - n + 1) : i + 1]]) for n in (7, 30))]
    examples = defaultdict(list)
    for (site, channel), rows in series.items():
        for i, (day, _) in enumerate(rows):
            total = readings[site, "aggregate", day]
            x = [day.weekday(), day.month, *inputs[site, day], mean([v for _, v in rows[max(0, i - 6) : i + 1]])]
            if total is None or total > DEFAULTS.total_cap_wh or None in x:
                continue
            for h in HORIZONS:
                if i + h < len(rows) and rows[i + h][1] is not None:
                    examples[channel, h].append((site, x, rows[i + h][1]))
    result = {}
    for (site, channel), rows in series.items():
        last = max(day for s, _, day in readings if s == site)
        for h in HORIZONS:
            if (site, channel, h) in own:
                continue
            day, learned = last + dt.timedelta(h), examples[channel, h]
            month = mean([t for d, t in temperatures[site] if d.month == day.month])
            x = [day.weekday(), day.month, month, month, month]
            if alignment == "training":
                x = [last.weekday(), last.month, *inputs[site, last]]
            x.append(mean([v for _, v in rows[-7:]]))
            value = None
            if learned and None not in x:
                a, y = np.array([e[1] for e in learned], float), np.array([e[2] for e in learned])
                coef = np.linalg.lstsq(a - a.mean(axis=0), y - y.mean(), rcond=None)[0]
                value = max(0.0, float(y.mean() + (np.array(x) - a.mean(axis=0)) @ coef))
            result[site, channel, h] = (day, value, len(learned), len({e[0] for e in learned}))
    return result


@pytest.mark.parametrize("alignment", ["serving", "training"])
def test_new_series_are_forecast_by_models_of_their_name(spark, alignment):
    readings, weather = made_up_fleet()
    stamp = dt.datetime(2022, 6, 1)
    raw = spark.createDataFrame([(*k, wh, stamp, "gateway") for k, wh in readings.items()], schemas.METER_READINGS)
    temperatures = spark.createDataFrame([(*k, t) for k, t in weather.items()], schemas.SITE_WEATHER)
    own = [(1, "fridge", h) for h in HORIZONS] + [(2, "fridge", 3), (2, "fridge", 3)]
    known = spark.createDataFrame(own, "site_id long, channel string, horizon int").withColumn("coef", F.lit(1))
    clean = cleaning.clean_readings(raw)
    shared = shared_models.fit_shared(shared_models.shared_examples(clean, temperatures))
    rows = shared_models.forecast_new_series(shared, known, temperatures, windows.series_state(clean), alignment=alignment).collect()
    want = expected(readings, weather, set(own), alignment)
    assert len(rows) == len(want)
    for r in rows:
        day, value, train_rows, train_sites = want[r.site_id, r.channel, r.horizon]
        assert (r.day, r.train_rows, r.train_sites) == (day, train_rows, train_sites)
        assert (r.forecast is None) == (value is None)
        if value is not None:
            assert np.isclose(r.forecast, value, rtol=1e-6)
    # The youngest site has no weather yet of the month that is forecast.
    assert any(r.site_id == 3 and r.forecast is not None for r in rows) == (alignment == "training")
