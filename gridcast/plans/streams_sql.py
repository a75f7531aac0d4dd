"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs:
after the whole feed is read they equal the batch results over it."""

from gridcast.plans.ingest_sql import CLEAN_READINGS_CTE, INGEST_PRICES_SQL, INGEST_READINGS_SQL
from gridcast.plans.requests_sql import CURRENT_MODELS_CTE

STREAM_READINGS_UPSERT_SQL = INGEST_READINGS_SQL

STREAM_PRICES_UPSERT_SQL = INGEST_PRICES_SQL

STREAM_DAILY_SITE_USAGE_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT site_id, day,
       max(wh) FILTER (WHERE channel = 'aggregate') AS total_wh,
       sum(wh) FILTER (WHERE channel <> 'aggregate') AS appliance_wh,
       CAST(count(*) AS INTEGER) AS channels,
       CAST(count(*) FILTER (WHERE wh IS NULL) AS INTEGER) AS missing_channels
FROM clean GROUP BY site_id, day"""

MERGE_MODEL_REGISTRY_SQL = f"""WITH {CURRENT_MODELS_CTE}
SELECT site_id, channel, horizon, run_id, entry_id, model_name, trained_at FROM current"""

STREAM_USAGE_ALERTS_SQL = rf"""WITH {CLEAN_READINGS_CTE},
issued AS (
  SELECT DISTINCT forecast_id, site_id, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, issued_at, horizon, day, wh
  FROM stored_forecasts WHERE wh IS NOT NULL AND NOT isnan(wh)
),
runs AS (
  SELECT site_id, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, try_cast(trim(horizon) AS INTEGER) AS horizon,
         trained_at, run_id, entry_id, rmse
  FROM model_runs
),
judged AS (
  SELECT c.site_id, c.channel, c.day, c.wh, f.wh AS forecast_wh, f.horizon, f.issued_at
  FROM clean c JOIN issued f ON f.site_id = c.site_id AND f.channel = c.channel AND f.day = c.day AND f.issued_at < c.received_at
  WHERE c.wh IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.site_id, c.channel, c.day ORDER BY f.issued_at DESC, f.forecast_id DESC) = 1
),
expected AS (
  SELECT j.*, r.rmse AS usual_error
  FROM judged j JOIN runs r ON r.site_id = j.site_id AND r.channel = j.channel AND r.horizon = j.horizon AND r.trained_at <= j.issued_at
  QUALIFY row_number() OVER (PARTITION BY j.site_id, j.channel, j.day ORDER BY r.trained_at DESC, r.run_id DESC, r.entry_id DESC) = 1
)
SELECT site_id, channel, day, wh, forecast_wh, usual_error, wh - forecast_wh AS excess_wh
FROM expected WHERE abs(wh - forecast_wh) > 3 * usual_error"""
