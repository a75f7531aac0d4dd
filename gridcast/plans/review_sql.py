"""Reference SQL (DuckDB dialect) for the reviews of meters and models."""

from gridcast.plans.advice_sql import ISSUED_FORECASTS_CTE
from gridcast.plans.ingest_sql import CLEAN_READINGS_CTE
from gridcast.plans.requests_sql import CURRENT_MODELS_CTE

PEER_COMPARISON_SQL = f"""WITH {CLEAN_READINGS_CTE},
months AS (
  SELECT site_id, channel, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days, round(avg(wh), 6) AS mean_wh
  FROM clean WHERE wh IS NOT NULL GROUP BY ALL
)
SELECT site_id, channel, month, days, mean_wh, count(*) OVER peers AS peers, median(mean_wh) OVER peers AS peer_median,
       rank() OVER (PARTITION BY kind, climate_zone, channel, month ORDER BY mean_wh) AS use_rank
FROM months JOIN sites USING (site_id)
WINDOW peers AS (PARTITION BY kind, climate_zone, channel, month)"""

RETRAINING_REVIEW_SQL = f"""WITH {CLEAN_READINGS_CTE}, {ISSUED_FORECASTS_CTE}, {CURRENT_MODELS_CTE},
fresh AS (
  SELECT m.site_id, m.channel, m.horizon,
         count(*) FILTER (WHERE c.day > m.data_end AND c.wh IS NOT NULL) AS new_days,
         count(*) FILTER (WHERE c.day BETWEEN m.data_start AND m.data_end AND c.received_at > m.trained_at) AS changed_days
  FROM current m JOIN clean c ON c.site_id = m.site_id AND c.channel = m.channel GROUP BY ALL
),
live AS (
  SELECT m.site_id, m.channel, m.horizon, count(*) AS scored, avg(abs(f.wh - c.wh)) AS live_mae
  FROM current m
  JOIN issued f ON f.site_id = m.site_id AND f.channel = m.channel AND f.horizon = m.horizon AND f.issued_at >= m.trained_at AND f.wh IS NOT NULL
  JOIN clean c ON c.site_id = f.site_id AND c.channel = f.channel AND c.day = f.day AND c.wh IS NOT NULL AND c.received_at > f.issued_at
  GROUP BY ALL
)
SELECT m.site_id, m.channel, m.horizon, m.run_id, coalesce(new_days, 0) AS new_days, coalesce(changed_days, 0) AS changed_days,
       m.mae AS test_mae, coalesce(scored, 0) AS scored, live_mae, CASE WHEN m.mae <> 0 THEN live_mae / m.mae END AS error_ratio
FROM current m
LEFT JOIN fresh a ON a.site_id = m.site_id AND a.channel = m.channel AND a.horizon = m.horizon
LEFT JOIN live b ON b.site_id = m.site_id AND b.channel = m.channel AND b.horizon = m.horizon"""
