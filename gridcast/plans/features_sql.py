"""Reference SQL (DuckDB dialect) for the feature, profiling and split jobs."""

from gridcast.plans.ingest_sql import CLEAN_READINGS_CTE, CLEAN_WEATHER_CTE

_SERIES = "PARTITION BY site_id, channel"

FEATURE_SNAPSHOT_SQL = f"""WITH {CLEAN_READINGS_CTE}, {CLEAN_WEATHER_CTE},
temps AS (
  SELECT site_id, day, tavg,
         avg(tavg) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7,
         avg(tavg) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30
  FROM weather
),
feats AS (
  SELECT site_id, channel, day, wh,
         CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, CAST(month(day) AS INTEGER) AS month,
         avg(wh) OVER ({_SERIES} ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7_mean,
         stddev_samp(wh) OVER ({_SERIES} ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7_std,
         [{", ".join(f"lag(wh, {k}) OVER ({_SERIES} ORDER BY day)" for k in range(1, 31))}] AS lags
  FROM clean
)
SELECT f.site_id, f.channel, f.day, f.wh, f.day_of_week, f.month, t.tavg, t.r7 AS tavg_rolling_7,
       t.r30 AS tavg_rolling_30, f.rolling_7_mean, f.rolling_7_std, f.lags
FROM feats f LEFT JOIN temps t ON t.site_id = f.site_id AND t.day = f.day"""

# Autocorrelation over present values, gaps closed up.
ACF_CTE = f"""{CLEAN_READINGS_CTE},
centred AS (
  SELECT site_id, channel, day, wh, wh - avg(wh) OVER ({_SERIES}) AS z
  FROM clean WHERE wh IS NOT NULL
),
products AS (
  SELECT site_id, channel, wh, z,
         {", ".join(f"z * lag(z, {k}) OVER ({_SERIES} ORDER BY day) AS p{k}" for k in range(1, 31))}
  FROM centred
),
sums AS (
  SELECT site_id, channel, count(*) AS n, sum(z * z) AS ss, max(wh) = min(wh) AS constant,
         {", ".join(f"sum(p{k}) AS s{k}" for k in range(1, 31))}
  FROM products GROUP BY site_id, channel
),
acf AS (
  SELECT site_id, channel, CAST(n AS INTEGER) AS n_values,
         [{", ".join(f"CASE WHEN {k} < n AND NOT constant AND ss <> 0 THEN s{k} / ss END" for k in range(1, 31))}]
           AS acf
  FROM sums
),
sig AS (
  SELECT site_id, channel, acf,
         list_filter(range(1, 31), lambda k: coalesce(abs(acf[k]) > 0.10, false)) AS significant_lags
  FROM acf
),
profiles AS (
  SELECT site_id, channel, significant_lags,
         CASE WHEN len(significant_lags) = 0 THEN 'stable'
              WHEN len(significant_lags) <= 5 THEN 'sporadic'
              WHEN channel = 'aggregate' THEN 'aggregate'
              ELSE 'regular' END AS category
  FROM sig
),
plan AS (
  SELECT site_id, channel, category,
         CASE WHEN category = 'stable' THEN CAST([] AS INTEGER[])
              WHEN category = 'sporadic' THEN significant_lags
              ELSE list_filter(significant_lags, lambda k: k <= 7) END AS kept_lags
  FROM profiles
)"""

AUTOCORRELATION_SQL = f"WITH {ACF_CTE}\nSELECT site_id, channel, n_values, acf FROM acf"

SIGNIFICANT_LAGS_SQL = f"WITH {ACF_CTE}\nSELECT site_id, channel, CAST(significant_lags AS INTEGER[]) AS significant_lags FROM sig"

CLASSIFY_SERIES_SQL = f"""WITH {ACF_CTE}
SELECT site_id, channel, CAST(significant_lags AS INTEGER[]) AS significant_lags, category FROM profiles"""

FEATURE_PLAN_SQL = f"""WITH {ACF_CTE}
SELECT site_id, channel, category, CAST(kept_lags AS INTEGER[]) AS kept_lags,
       list_concat(CASE WHEN category = 'aggregate' THEN ['rolling_7_mean', 'rolling_7_std'] ELSE ['rolling_7_mean'] END,
                   list_transform(kept_lags, lambda k: 'lag_' || k)) AS features
FROM plan"""

SELECT_FEATURES_SQL = f"""WITH {ACF_CTE}
SELECT site_id, channel, CAST(h AS INTEGER) AS horizon, category,
  CASE
    WHEN channel = 'aggregate' THEN list_concat(['day_of_week', 'month', 'tavg_rolling_7', 'rolling_7_mean'],
           CASE WHEN category = 'aggregate' THEN ['rolling_7_std'] ELSE [] END,
           CASE WHEN list_contains(kept_lags, h) THEN ['lag_' || h] ELSE [] END)
    WHEN category = 'stable' THEN ['rolling_7_mean']
    WHEN category = 'sporadic' THEN list_concat(
           ['day_of_week', 'month', 'tavg', 'tavg_rolling_7', 'tavg_rolling_30', 'rolling_7_mean'],
           list_transform(kept_lags, lambda k: 'lag_' || k))
    ELSE list_concat(['day_of_week', 'month', 'tavg', 'tavg_rolling_7', 'tavg_rolling_30', 'rolling_7_mean'],
           CASE WHEN list_contains(kept_lags, h) THEN ['lag_' || h] ELSE [] END)
  END AS features
FROM plan, range(1, 8) AS hs(h)"""

# Present rows indexed in day order, with the train/test split.
INDEXED_CTE = f"""{CLEAN_READINGS_CTE},
indexed AS (
  SELECT site_id, channel, day, wh,
         CAST(row_number() OVER ({_SERIES} ORDER BY day) - 1 AS INTEGER) AS row_idx,
         count(*) OVER ({_SERIES}) AS n,
         CAST(floor(CAST(count(*) OVER ({_SERIES}) AS DOUBLE) * 0.8) AS INTEGER) AS n_train
  FROM clean WHERE wh IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN row_idx < n_train THEN 'train' ELSE 'test' END AS split FROM indexed
)"""

TEMPORAL_SPLIT_SQL = f"WITH {INDEXED_CTE}\nSELECT site_id, channel, day, row_idx, split FROM split"

CV_FOLDS_SQL = f"""WITH {INDEXED_CTE},
train AS (
  SELECT *, n_train // 6 AS t FROM split WHERE split = 'train' AND n_train >= 6
),
folds AS (
  SELECT t.site_id, t.channel, CAST(f AS INTEGER) AS fold,
         count(*) FILTER (WHERE row_idx < n_train - (6 - f) * t) AS train_rows,
         count(*) FILTER (WHERE row_idx >= n_train - (6 - f) * t AND row_idx < n_train - (5 - f) * t) AS valid_rows,
         min(day) FILTER (WHERE row_idx < n_train - (6 - f) * t) AS train_first_day,
         max(day) FILTER (WHERE row_idx < n_train - (6 - f) * t) AS train_last_day,
         min(day) FILTER (WHERE row_idx >= n_train - (6 - f) * t AND row_idx < n_train - (5 - f) * t) AS valid_first_day,
         max(day) FILTER (WHERE row_idx >= n_train - (6 - f) * t AND row_idx < n_train - (5 - f) * t) AS valid_last_day
  FROM train t, range(1, 6) AS fs(f)
  GROUP BY t.site_id, t.channel, f
)
SELECT site_id, channel, fold, CAST(train_rows AS INTEGER) AS train_rows, CAST(valid_rows AS INTEGER) AS valid_rows,
       train_first_day, train_last_day, valid_first_day, valid_last_day
FROM folds"""

DATASET_SUMMARY_SQL = f"""WITH {INDEXED_CTE}
SELECT site_id, channel, part, CAST(count(*) AS INTEGER) AS rows, min(day) AS first_day, max(day) AS last_day
FROM (SELECT site_id, channel, day, 'all' AS part FROM split
      UNION ALL SELECT site_id, channel, day, split AS part FROM split)
GROUP BY site_id, channel, part"""

MONTHLY_TEMPERATURE_SQL = f"""WITH {CLEAN_WEATHER_CTE}
SELECT site_id, CAST(month(day) AS INTEGER) AS month, avg(tavg) AS tavg_mean FROM weather GROUP BY ALL"""

NAIVE_FORECAST_METRICS_SQL = f"""WITH {INDEXED_CTE},
pairs AS (
  SELECT a.site_id, a.channel, CAST(h AS INTEGER) AS horizon, a.wh AS actual, b.wh AS predicted
  FROM split a, range(1, 8) AS hs(h), split b
  WHERE a.split = 'test' AND a.row_idx >= h
    AND b.site_id = a.site_id AND b.channel = a.channel AND b.row_idx = a.row_idx - h
),
agg AS (
  SELECT site_id, channel, horizon, count(*) AS scored, avg(abs(predicted - actual)) AS mae,
         sqrt(avg((predicted - actual) ^ 2)) AS rmse, sum((predicted - actual) ^ 2) AS sse,
         sum((actual - m) ^ 2) AS sst
  FROM (SELECT *, avg(actual) OVER (PARTITION BY site_id, channel, horizon) AS m FROM pairs)
  GROUP BY site_id, channel, horizon
)
SELECT site_id, channel, horizon, CAST(scored AS INTEGER) AS scored, mae, rmse,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM agg"""

STABLE_SUMS_CTE = f"""{INDEXED_CTE},
xs AS (
  SELECT *, avg(wh) OVER ({_SERIES} ORDER BY row_idx ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS x FROM split
),
pairs AS (
  SELECT a.site_id, a.channel, CAST(h AS INTEGER) AS horizon, a.x, b.wh AS y
  FROM xs a, range(1, 8) AS hs(h), xs b
  WHERE a.row_idx < a.n_train AND b.site_id = a.site_id AND b.channel = a.channel AND b.row_idx = a.row_idx + h
),
sums AS (
  SELECT site_id, channel, horizon, count(*) AS m, avg(x) AS mx, avg(y) AS my,
         sum((x - mx2) * (x - mx2)) AS sxx, sum((x - mx2) * (y - my2)) AS sxy
  FROM (SELECT *, avg(x) OVER (PARTITION BY site_id, channel, horizon) AS mx2,
               avg(y) OVER (PARTITION BY site_id, channel, horizon) AS my2 FROM pairs)
  GROUP BY site_id, channel, horizon
)"""


def _fit_sql(slope: str) -> str:
    return f"""WITH {STABLE_SUMS_CTE}
SELECT site_id, channel, horizon, CAST(m AS INTEGER) AS m, my - ({slope}) * mx AS intercept, {slope} AS slope
FROM sums"""


FIT_LINEAR_SQL = _fit_sql("CASE WHEN sxx = 0 THEN 0.0 ELSE sxy / sxx END")
FIT_RIDGE_SQL = _fit_sql("sxy / (sxx + 1.0)")
FIT_LASSO_SQL = _fit_sql("CASE WHEN sxx = 0 THEN 0.0 ELSE sign(sxy) * greatest(abs(sxy) - 0.1 * m, 0) / sxx END")
