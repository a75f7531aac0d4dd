"""Reference SQL (DuckDB dialect) for the request-answering and price jobs."""

from gridcast.plans.ingest_sql import CLEAN_READINGS_CTE, CLEAN_WEATHER_CTE, HOURLY_PRICES_CTE


def _day(arg: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({arg}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(trim({arg}), '%Y-%m-%d') AS DATE) END"
    )


VALIDATED_CTE = f"""{CLEAN_READINGS_CTE},
spans AS (SELECT site_id, min(day) AS first_day, max(day) AS last_day FROM clean GROUP BY site_id),
parsed AS (
  SELECT request_id, site_id, tool, asked_at, {_day("args.init_date")} AS init_date, {_day("args.end_date")} AS end_date
  FROM tool_requests WHERE tool IN ('get_consumption_analysis', 'predict_consumption')
),
validated AS (
  SELECT p.*, s.first_day, s.last_day,
    CASE WHEN s.last_day IS NULL THEN 'unknown_site'
         WHEN init_date IS NULL OR end_date IS NULL THEN 'bad_date'
         WHEN init_date > end_date THEN 'reversed'
         WHEN tool = 'get_consumption_analysis' AND (init_date < first_day OR end_date > last_day) THEN 'out_of_range'
         WHEN tool = 'predict_consumption' AND init_date < last_day THEN 'not_future'
         ELSE 'ok' END AS status
  FROM parsed p LEFT JOIN spans s USING (site_id)
)"""

VALIDATE_REQUESTS_SQL = f"""WITH {VALIDATED_CTE}
SELECT request_id, site_id, tool, init_date, end_date, status FROM validated"""

HISTORY_CTE = f"""{VALIDATED_CTE}, {CLEAN_WEATHER_CTE},
history AS (
  SELECT v.request_id, v.site_id, c.channel, c.day, c.wh, w.tavg
  FROM validated v JOIN clean c ON c.site_id = v.site_id AND c.day BETWEEN v.init_date AND v.end_date
  LEFT JOIN weather w ON w.site_id = c.site_id AND w.day = c.day
  WHERE v.tool = 'get_consumption_analysis' AND v.status = 'ok'
)"""

HISTORY_RANGE_SQL = f"WITH {HISTORY_CTE}\nSELECT request_id, site_id, channel, day, wh, tavg FROM history"

CONSUMPTION_BREAKDOWN_SQL = f"""WITH {HISTORY_CTE},
per AS (
  SELECT request_id, site_id, channel, sum(wh) AS wh_total, CAST(count(wh) AS INTEGER) AS days_with_value
  FROM history GROUP BY ALL
)
SELECT p.request_id, p.site_id, p.channel, p.wh_total, p.days_with_value,
       CASE WHEN t.wh_total <> 0 THEN p.wh_total / t.wh_total END AS share_of_total
FROM per p LEFT JOIN per t ON t.request_id = p.request_id AND t.channel = 'aggregate'"""

SPINE_CTE = f"""{VALIDATED_CTE},
spine AS (
  SELECT request_id, site_id, last_day, CAST(unnest(range(init_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM validated WHERE tool = 'predict_consumption' AND status = 'ok'
)"""

DATE_SPINE_SQL = f"WITH {SPINE_CTE}\nSELECT request_id, site_id, day FROM spine"

RESOLVE_HORIZON_SQL = f"""WITH {SPINE_CTE}
SELECT request_id, site_id, day, last_day, CAST(day - last_day AS INTEGER) AS days_ahead,
       CASE WHEN day - last_day >= 1 THEN CAST(least(day - last_day, 7) AS INTEGER) END AS horizon,
       CASE WHEN day - last_day >= 1 THEN 'ok' ELSE 'invalid' END AS status
FROM spine"""

PRICE_REQUESTS_CTE = f"""price_reqs AS (
  SELECT request_id, coalesce(args.price_type, 'actual') AS price_type,
         CAST(CASE coalesce(args.price_type, 'actual') WHEN 'actual' THEN 1001 WHEN 'pvpc' THEN 1001
              WHEN 'market' THEN 600 WHEN 'forecast' THEN 10209 WHEN 'marginal' THEN 805 ELSE 1001 END AS INTEGER)
           AS indicator_id,
         {_day("args.init_date")} AS init_date, {_day("args.end_date")} AS end_date
  FROM tool_requests WHERE tool = 'get_precio'
)"""

PRICE_INDICATOR_SQL = f"WITH {PRICE_REQUESTS_CTE}\nSELECT request_id, price_type, indicator_id FROM price_reqs"

PRICE_RANGE_SQL = f"""WITH {HOURLY_PRICES_CTE}, {PRICE_REQUESTS_CTE}
SELECT r.request_id, r.price_type, r.indicator_id, h.ts, h.value
FROM price_reqs r JOIN hourly h ON h.indicator_id = r.indicator_id
  AND h.ts >= CAST(r.init_date AS TIMESTAMPTZ) AND h.ts < CAST(r.end_date + 1 AS TIMESTAMPTZ)
WHERE r.init_date IS NOT NULL AND r.end_date IS NOT NULL AND r.init_date <= r.end_date"""

SMART_CTE = f"""{HOURLY_PRICES_CTE},
smart AS (
  SELECT request_id, CAST(timezone('UTC', asked_at) AS DATE) AS today, {_day("args.target_date")} AS target_date
  FROM tool_requests WHERE tool = 'get_precio_inteligente'
),
pday AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM hourly),
est AS (
  SELECT s.request_id, s.today, s.target_date,
         CAST(count(p.value) AS INTEGER) AS n_values, avg(p.value) AS mean,
         CASE WHEN isodow(s.target_date) >= 6 THEN 0.95 ELSE 1.0 END AS factor
  FROM smart s LEFT JOIN pday p ON p.indicator_id = 1001 AND p.value IS NOT NULL AND p.value <> 0
       AND p.day BETWEEN s.today - 8 AND s.today - 1
  GROUP BY s.request_id, s.today, s.target_date
)"""

PRICE_ESTIMATE_SQL = f"""WITH {SMART_CTE}
SELECT request_id, target_date, n_values, round(mean * factor, 2) AS eur_mwh, round(mean * factor / 1000, 4) AS eur_kwh,
       today - 8 AS period_start, today - 1 AS period_end, factor = 0.95 AS weekend_adjustment
FROM est WHERE target_date IS NOT NULL"""

PRICE_FALLBACK_SQL = f"""WITH {SMART_CTE},
daily AS (SELECT indicator_id, day, avg(value) AS mean_value FROM pday GROUP BY ALL),
tiers AS (
  SELECT e.*, a.mean_value AS actual_mean, a.day IS NOT NULL AS has_actual,
         f.mean_value AS forecast_mean, f.day IS NOT NULL AS has_forecast
  FROM est e
  LEFT JOIN daily a ON a.indicator_id = 1001 AND a.day = e.target_date
  LEFT JOIN daily f ON f.indicator_id = 10209 AND f.day = e.target_date
)
SELECT request_id, target_date,
  CASE WHEN target_date IS NULL THEN 'bad_date'
       WHEN target_date <= today AND has_actual THEN 'real_prices'
       WHEN has_forecast THEN 'forecast'
       WHEN n_values >= 1 THEN 'historical_estimation'
       ELSE 'unavailable' END AS method,
  CASE WHEN target_date IS NULL THEN NULL
       WHEN target_date <= today AND has_actual THEN 'high'
       WHEN has_forecast THEN 'medium'
       WHEN n_values >= 1 THEN 'low' END AS confidence,
  CASE WHEN target_date IS NULL THEN NULL
       WHEN target_date <= today AND has_actual THEN actual_mean
       WHEN has_forecast THEN forecast_mean
       WHEN n_values >= 1 THEN round(mean * factor, 2) END AS price_eur_mwh
FROM tiers"""

DAILY_PRICE_SUMMARY_SQL = f"""WITH {HOURLY_PRICES_CTE}
SELECT indicator_id, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours,
       CAST(count(value) AS INTEGER) AS n_values, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM hourly GROUP BY ALL"""

DAILY_ENERGY_COST_SQL = f"""WITH {CLEAN_READINGS_CTE}, {HOURLY_PRICES_CTE},
price AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, avg(value) AS price_eur_mwh FROM hourly
  WHERE indicator_id = 1001 GROUP BY ALL
)
SELECT c.site_id, c.day, c.wh, p.price_eur_mwh, c.wh / 1000000.0 * p.price_eur_mwh AS cost_eur
FROM clean c LEFT JOIN price p USING (day)
WHERE c.channel = 'aggregate' AND c.wh IS NOT NULL"""

# Current model per (site_id, channel, horizon): latest trained_at, then
# run_id, then entry_id; channel trimmed and lower-cased, integer horizon.
CURRENT_MODELS_CTE = r"""
keyed AS (
  SELECT * REPLACE (lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
                    CASE WHEN regexp_full_match(trim(horizon), '[+-]?[0-9]{1,9}') THEN CAST(trim(horizon) AS INTEGER) END
                      AS horizon)
  FROM model_runs
),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, channel, horizon
                                 ORDER BY trained_at DESC, run_id DESC, entry_id DESC) AS rn
    FROM keyed WHERE horizon IS NOT NULL
  ) WHERE rn = 1
)"""

EXPLAIN_LOOKUP_SQL = f"""WITH {CURRENT_MODELS_CTE},
asked AS (
  SELECT request_id, site_id, lower(regexp_replace(args.appliance, '^\\s+|\\s+$', '', 'g')) AS channel,
         CASE WHEN args.horizon IS NULL THEN 7
              WHEN regexp_full_match(trim(args.horizon), '[+-]?[0-9]{{1,9}}')
                   AND CAST(trim(args.horizon) AS INTEGER) BETWEEN 1 AND 7 THEN CAST(trim(args.horizon) AS INTEGER)
         END AS horizon
  FROM tool_requests WHERE tool = 'explain_predictions'
),
shap AS (
  SELECT site_id, channel, horizon, map_from_entries(list({{'k': feature, 'v': value}})) AS shap_map FROM (
    SELECT site_id, channel, horizon, i.feature AS feature, sum(i.value) AS value
    FROM (SELECT site_id, channel, horizon, unnest(importances) AS i FROM current)
    WHERE i.kind = 'shap' AND i.value IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
),
j AS (
  SELECT a.*, a.site_id IN (SELECT site_id FROM model_runs) AS site_known,
         EXISTS (SELECT 1 FROM current c WHERE c.site_id = a.site_id AND c.channel = a.channel) AS channel_known,
         s.shap_map
  FROM asked a LEFT JOIN shap s ON s.site_id = a.site_id AND s.channel = a.channel AND s.horizon = a.horizon
)
SELECT request_id, site_id, channel, CAST(horizon AS INTEGER) AS horizon,
  CASE WHEN NOT site_known THEN 'unknown_site' WHEN NOT channel_known THEN 'unknown_appliance'
       WHEN horizon IS NULL THEN 'bad_horizon' WHEN shap_map IS NULL THEN 'no_explanation' ELSE 'ok' END AS status,
  CASE WHEN site_known AND channel_known AND horizon IS NOT NULL THEN shap_map END AS shap
FROM j"""
