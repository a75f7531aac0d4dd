"""Reference SQL (DuckDB dialect) for the advice and wiring jobs."""

from gridcast.plans.ingest_sql import CLEAN_READINGS_CTE, HOURLY_PRICES_CTE

CHANNEL_SHARE_TREND_SQL = f"""WITH {CLEAN_READINGS_CTE},
days AS (
  SELECT c.site_id, c.channel, c.day, c.wh, a.wh AS total
  FROM clean c JOIN clean a ON a.site_id = c.site_id AND a.day = c.day AND a.channel = 'aggregate'
  WHERE c.channel <> 'aggregate' AND c.wh IS NOT NULL AND a.wh IS NOT NULL
),
months AS (
  SELECT site_id, channel, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
         sum(wh) AS wh, CASE WHEN sum(total) <> 0 THEN sum(wh) / sum(total) END AS share
  FROM days GROUP BY ALL
)
SELECT m.*, m.share - p.share AS share_change
FROM months m LEFT JOIN months p
  ON p.site_id = m.site_id AND p.channel = m.channel AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

LOAD_SHIFT_SAVINGS_SQL = f"""WITH {CLEAN_READINGS_CTE}, {HOURLY_PRICES_CTE},
price AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, avg(value) AS mean, min(value) AS low
  FROM hourly WHERE indicator_id = 1001 AND value IS NOT NULL GROUP BY 1
),
costs AS (
  SELECT site_id, channel, CAST(count(*) AS INTEGER) AS days, sum(wh) AS wh,
         sum(wh / 1e6 * mean) AS cost_eur, sum(wh / 1e6 * low) AS cheapest_eur
  FROM clean JOIN price USING (day) WHERE channel <> 'aggregate' AND wh IS NOT NULL GROUP BY ALL
)
SELECT *, greatest(0.0, cost_eur - cheapest_eur) AS saving_eur FROM costs"""

ISSUED_FORECASTS_CTE = r"""
issued AS (
  SELECT DISTINCT forecast_id, site_id, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
         issued_at, horizon, day, CASE WHEN isnan(wh) THEN NULL ELSE wh END AS wh
  FROM stored_forecasts
)"""

FORECAST_BACKTEST_SQL = f"""WITH {CLEAN_READINGS_CTE}, {ISSUED_FORECASTS_CTE},
compared AS (
  SELECT f.site_id, f.channel, f.horizon, CASE WHEN c.received_at > f.issued_at THEN f.wh - c.wh END AS e, c.wh AS y
  FROM issued f LEFT JOIN clean c ON c.site_id = f.site_id AND c.channel = f.channel AND c.day = f.day
)
SELECT site_id, channel, horizon, count(*) AS forecasts, count(e) AS scored,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
       CASE WHEN count(e) = 0 THEN NULL
            WHEN min(y) FILTER (WHERE e IS NOT NULL) = max(y) FILTER (WHERE e IS NOT NULL)
              THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(e * e) / (var_pop(y) FILTER (WHERE e IS NOT NULL) * count(e)) END AS r2
FROM compared GROUP BY site_id, channel, horizon"""

FORECAST_COST_SQL = f"""WITH {HOURLY_PRICES_CTE}, {ISSUED_FORECASTS_CTE},
counted AS (
  SELECT site_id, channel, day, wh, issued_at, CAST(timezone('UTC', issued_at) AS DATE) AS today FROM issued
  QUALIFY row_number() OVER (PARTITION BY site_id, channel, day ORDER BY issued_at DESC, forecast_id DESC) = 1
),
priced AS (
  SELECT indicator_id, CAST(v.datetime AS TIMESTAMPTZ) AS ts, fetched_at, payload_id,
         CAST(timezone('UTC', CAST(v.datetime AS TIMESTAMPTZ)) AS DATE) AS price_day,
         CASE WHEN isnan(v.value) THEN NULL ELSE v.value END AS value
  FROM elements
),
asked AS (
  SELECT issued_at, today, day AS price_day FROM counted
  UNION
  SELECT issued_at, today, CAST(today - CAST(k AS INTEGER) AS DATE) FROM counted, range(1, 9) AS r(k)
),
known AS (
  SELECT a.issued_at, a.today, a.price_day, p.indicator_id, p.value
  FROM asked a JOIN priced p ON p.price_day = a.price_day AND p.fetched_at <= a.issued_at
  QUALIFY row_number() OVER (PARTITION BY a.issued_at, a.price_day, p.indicator_id, p.ts
                             ORDER BY p.fetched_at DESC, p.payload_id DESC) = 1
),
daily AS (
  SELECT issued_at, price_day, indicator_id, avg(value) AS mean FROM known GROUP BY ALL
),
recent AS (
  SELECT issued_at, avg(value) AS mean FROM known
  WHERE indicator_id = 1001 AND value <> 0 AND price_day BETWEEN today - 8 AND today - 1 GROUP BY ALL
),
chosen AS (
  SELECT c.site_id, c.channel, c.day, c.wh,
         CASE WHEN c.day <= c.today AND a.price_day IS NOT NULL THEN 'real_prices'
              WHEN f.price_day IS NOT NULL THEN 'forecast'
              WHEN r.mean IS NOT NULL THEN 'historical_estimation' ELSE 'unavailable' END AS method,
         a.mean AS actual, f.mean AS ahead, r.mean * CASE WHEN isodow(c.day) >= 6 THEN 0.95 ELSE 1.0 END AS estimate
  FROM counted c
  LEFT JOIN daily a ON a.issued_at = c.issued_at AND a.price_day = c.day AND a.indicator_id = 1001
  LEFT JOIN daily f ON f.issued_at = c.issued_at AND f.price_day = c.day AND f.indicator_id = 10209
  LEFT JOIN recent r ON r.issued_at = c.issued_at
)
SELECT site_id, channel, day, wh, method, price AS price_eur_mwh, wh / 1e6 * price AS cost_eur
FROM (SELECT *, CASE method WHEN 'real_prices' THEN actual WHEN 'forecast' THEN ahead
                            WHEN 'historical_estimation' THEN estimate END AS price FROM chosen)"""

RECONCILE_METERS_SQL = rf"""WITH RECURSIVE {CLEAN_READINGS_CTE},
links AS (
  SELECT DISTINCT site_id, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
         lower(regexp_replace(parent, '^\s+|\s+$', '', 'g')) AS parent
  FROM meter_links
),
up AS (
  SELECT site_id, channel, parent FROM links
  UNION
  SELECT u.site_id, u.channel, l.parent FROM up u JOIN links l ON l.site_id = u.site_id AND l.channel = u.parent
),
ends AS (
  SELECT * FROM up u WHERE u.channel <> u.parent
  AND NOT EXISTS (SELECT 1 FROM links l WHERE l.site_id = u.site_id AND l.parent = u.channel)
),
expected AS (SELECT site_id, parent AS channel, count(*) AS meters FROM ends GROUP BY ALL),
found AS (
  SELECT c.site_id, c.channel, c.day, c.wh AS own, CAST(NULL AS DOUBLE) AS below
  FROM clean c JOIN (SELECT DISTINCT site_id, parent FROM links) p ON p.site_id = c.site_id AND p.parent = c.channel
  UNION ALL
  SELECT e.site_id, e.parent, c.day, NULL, c.wh
  FROM ends e JOIN clean c ON c.site_id = e.site_id AND c.channel = e.channel
)
SELECT f.site_id, f.channel, f.day, max(own) AS wh, sum(below) AS below_wh,
       CAST(coalesce(max(meters), 0) - count(below) AS INTEGER) AS missing_meters,
       max(own) - sum(below) AS unmetered_wh
FROM found f LEFT JOIN expected x ON x.site_id = f.site_id AND x.channel = f.channel
GROUP BY f.site_id, f.channel, f.day"""
