"""Reference SQL (DuckDB dialect) for the forecasting jobs."""

from gridcast.plans.ingest_sql import CLEAN_READINGS_CTE, CLEAN_WEATHER_CTE
from gridcast.plans.requests_sql import CURRENT_MODELS_CTE, VALIDATED_CTE

STATE_CTE = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, channel ORDER BY day DESC) AS r FROM clean
),
state AS (
  SELECT site_id, channel, max(day) AS last_day,
         [""" + ", ".join(f"max(wh) FILTER (WHERE r = {k})" for k in range(1, 31)) + """] AS tail,
         avg(wh) FILTER (WHERE r <= 7) AS mean_7,
         coalesce(stddev_samp(wh) FILTER (WHERE r <= 7), 0) AS std_7
  FROM numbered GROUP BY site_id, channel
),
months AS (SELECT site_id, month(day) AS m, avg(tavg) AS t_month FROM weather GROUP BY ALL)"""

_VALUES = """list_transform(feature_names, lambda f:
    CASE WHEN f = 'day_of_week' THEN CAST(isodow(day) - 1 AS DOUBLE)
         WHEN f = 'month' THEN CAST(month(day) AS DOUBLE)
         WHEN f IN ('tavg', 'tavg_rolling_7', 'tavg_rolling_30') THEN t_month
         WHEN f = 'rolling_7_mean' THEN mean_7
         WHEN f = 'rolling_7_std' THEN std_7
         WHEN regexp_full_match(f, 'lag_[0-9]+') THEN
              CASE WHEN CAST(substr(f, 5) AS INTEGER) BETWEEN 1 AND 30 THEN tail[CAST(substr(f, 5) AS INTEGER)] END
         ELSE 0.0 END)"""

_SCORE = """
  CASE WHEN coef IS NULL OR intercept IS NULL OR len(coef) <> len(feature_names) THEN 'no_params'
       WHEN list_bool_or(list_transform(vals, lambda v: v IS NULL)) THEN 'missing_input'
       ELSE 'ok' END AS status,
  CASE WHEN coef IS NOT NULL AND intercept IS NOT NULL AND len(coef) = len(feature_names)
        AND NOT list_bool_or(list_transform(vals, lambda v: v IS NULL))
       THEN greatest(0.0, intercept + list_reduce(list_concat([0.0],
            list_transform(list_zip(coef, vals), lambda p: p[1] * p[2])), lambda a, b: a + b)) END AS forecast"""

NEXT_DAYS_CTE = f"""{CLEAN_READINGS_CTE}, {CLEAN_WEATHER_CTE}, {CURRENT_MODELS_CTE}, {STATE_CTE},
site_last AS (SELECT site_id, max(day) AS site_last FROM clean GROUP BY site_id),
targets AS (
  SELECT site_id, CAST(h AS INTEGER) AS horizon, CAST(site_last + CAST(h AS INTEGER) AS DATE) AS day
  FROM site_last, range(1, 8) AS hs(h)
),
rows AS (
  SELECT t.site_id, c.channel, t.horizon, t.day, c.feature_names, c.intercept, c.coef,
         st.mean_7, st.std_7, st.tail, mo.t_month
  FROM targets t JOIN current c ON c.site_id = t.site_id AND c.horizon = t.horizon
  JOIN state st ON st.site_id = c.site_id AND st.channel = c.channel
  LEFT JOIN months mo ON mo.site_id = t.site_id AND mo.m = month(t.day)
),
valued AS (SELECT *, {_VALUES} AS vals FROM rows)"""

SERVING_FEATURES_SQL = f"""WITH {NEXT_DAYS_CTE}
SELECT site_id, channel, horizon, day, map_from_entries(list_zip(feature_names, vals)) AS inputs FROM valued"""

SCORE_MODELS_SQL = f"""WITH {NEXT_DAYS_CTE}
SELECT site_id, channel, horizon, day, forecast, status FROM (SELECT *, {_SCORE} FROM valued)"""

FILL_MISSING_FEATURES_SQL = f"""WITH {CLEAN_READINGS_CTE}, {CURRENT_MODELS_CTE},
last AS (SELECT site_id, channel, max(day) AS last_day FROM clean GROUP BY ALL),
names AS (
  SELECT site_id, channel, horizon, unnest(feature_names) AS feature FROM current
)
SELECT n.site_id, n.channel, n.horizon, n.feature,
  CASE WHEN feature = 'is_weekend' THEN CASE WHEN isodow(last_day) >= 6 THEN 1.0 ELSE 0.0 END
       WHEN feature = 'day_of_month' THEN CAST(dayofmonth(last_day) AS DOUBLE)
       WHEN feature = 'quarter' THEN CAST(quarter(last_day) AS DOUBLE)
       ELSE 0.0 END AS value
FROM names n LEFT JOIN last l USING (site_id, channel)
WHERE feature NOT IN ('day_of_week', 'month', 'tavg', 'tavg_rolling_7', 'tavg_rolling_30', 'rolling_7_mean',
                      'rolling_7_std')
  AND NOT regexp_full_match(feature, 'lag_[0-9]+')"""

REQUEST_ROWS_CTE = f"""{VALIDATED_CTE}, {CLEAN_WEATHER_CTE}, {CURRENT_MODELS_CTE}, {STATE_CTE},
req_days AS (
  SELECT request_id, site_id, last_day, init_date, end_date,
         CAST(unnest(range(init_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM validated WHERE tool = 'predict_consumption' AND status = 'ok'
),
req AS (
  SELECT *, CAST(least(day - last_day, 7) AS INTEGER) AS horizon FROM req_days WHERE day > last_day
),
rows AS (
  SELECT r.request_id, r.site_id, r.day, r.horizon, r.init_date, r.end_date, c.channel, c.feature_names,
         c.intercept, c.coef, st.mean_7, st.std_7, st.tail, mo.t_month
  FROM req r JOIN current c ON c.site_id = r.site_id AND c.horizon = r.horizon
  LEFT JOIN state st ON st.site_id = c.site_id AND st.channel = c.channel
  LEFT JOIN months mo ON mo.site_id = r.site_id AND mo.m = month(r.day)
),
scored AS (SELECT *, {_SCORE} FROM (SELECT *, {_VALUES} AS vals FROM rows))"""

FORECAST_RANGE_SQL = f"""WITH {REQUEST_ROWS_CTE}
SELECT request_id, site_id, day, horizon, channel, forecast, status FROM scored"""

FORECAST_DATE_SQL = f"""WITH {REQUEST_ROWS_CTE},
answers AS (
  SELECT request_id,
         map_from_entries(coalesce(list({{'k': channel, 'v': forecast}}) FILTER (WHERE forecast IS NOT NULL), []))
           AS by_channel,
         max(forecast) FILTER (WHERE channel = 'aggregate') AS total
  FROM scored WHERE init_date = end_date GROUP BY request_id
)
SELECT r.request_id, r.site_id, r.day, r.horizon, coalesce(a.by_channel, MAP {{}}) AS by_channel,
       mo.t_month AS temperature, a.total
FROM req r LEFT JOIN answers a USING (request_id)
LEFT JOIN months mo ON mo.site_id = r.site_id AND mo.m = month(r.day)
WHERE r.init_date = r.end_date"""
