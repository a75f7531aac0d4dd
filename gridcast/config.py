"""Constants of the forecasting service, gathered in one frozen object.

Every operator takes a ``Settings`` (default ``DEFAULTS``) instead of
hard-coding numbers, so a deployment can change a cap or a threshold
without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # name of the whole-site meter after label normalisation
    total_channel: str = "aggregate"
    # number of autocorrelation lags examined, and the significance cut
    max_lags: int = 30
    acf_threshold: float = 0.10
    # series with 1..sporadic_max_lags significant lags are "sporadic"
    sporadic_max_lags: int = 5
    # regular / aggregate series keep only significant lags up to this one
    short_lag_limit: int = 7
    # forecast horizons 1..max_horizon, one direct model per horizon
    max_horizon: int = 7
    # trailing row windows
    mean_window: int = 7
    long_mean_window: int = 14
    temp_short_window: int = 7
    temp_long_window: int = 30
    # site-days whose whole-site energy exceeds this are dropped from training
    total_cap_wh: float = 20000.0
    # fraction of each series' rows that goes to the test split
    test_fraction: float = 0.2
    # expanding time-ordered cross-validation folds
    cv_folds: int = 5
    # weekend discount applied to estimated prices
    weekend_price_factor: float = 0.95
    # days of actual prices averaged by the price estimate: today-8 .. today-1
    estimate_window_days: int = 8
    # a reading is late when it arrives more than this many days after its day
    late_after_days: int = 1
    # linear candidates
    ridge_alpha: float = 1.0
    lasso_alpha: float = 0.1


DEFAULTS = Settings()

# Price types a request may name and the indicator each reads; any other
# text (and a missing type, read as "actual") reads the regulated price 1001.
PRICE_INDICATORS = {
    "actual": 1001,
    "pvpc": 1001,
    "market": 600,
    "forecast": 10209,
    "marginal": 805,
}
ACTUAL_PRICE_INDICATOR = 1001
FORECAST_PRICE_INDICATOR = 10209
TREE_MODELS = ("RandomForest", "GradientBoosting", "XGBoost")
LINEAR_MODELS = ("LinearRegression", "Ridge", "Lasso")
