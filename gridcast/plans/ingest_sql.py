"""Reference SQL (DuckDB dialect) for the ingest and quality jobs.

Each statement reads the raw tables as views under their own names and
states what the matching Spark job returns; tests compare the two.
"""

# Clean readings: label trimmed and lower-cased, the latest received row per
# (site_id, channel, day), null / NaN / negative energy read as missing.
CLEAN_READINGS_CTE = r"""
lab AS (
  SELECT site_id, channel AS raw_channel,
         lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
         day, CASE WHEN isnan(wh) THEN NULL ELSE wh END AS wh, received_at, source
  FROM meter_readings
),
clean AS (
  SELECT site_id, channel, day, CASE WHEN wh < 0 THEN NULL ELSE wh END AS wh, received_at, source
  FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, channel, day
                                 ORDER BY received_at DESC, raw_channel DESC, wh DESC NULLS LAST, source DESC) AS rn
    FROM lab
  ) WHERE rn = 1
)"""

CLEAN_WEATHER_CTE = r"""
weather AS (
  SELECT site_id, day, max(CASE WHEN isnan(tavg) THEN NULL ELSE tavg END) AS tavg
  FROM site_weather GROUP BY site_id, day
)"""

HOURLY_PRICES_CTE = r"""
elements AS (
  SELECT indicator_id, payload_id, fetched_at, unnest(indicator."values") AS v FROM price_payloads
),
hourly AS (
  SELECT indicator_id, ts, value, fetched_at, payload_id FROM (
    SELECT indicator_id, CAST(v.datetime AS TIMESTAMPTZ) AS ts,
           CASE WHEN isnan(v.value) THEN NULL ELSE v.value END AS value, fetched_at, payload_id,
           row_number() OVER (PARTITION BY indicator_id, CAST(v.datetime AS TIMESTAMPTZ)
                              ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM elements
  ) WHERE rn = 1
)"""

INGEST_READINGS_SQL = f"WITH {CLEAN_READINGS_CTE}\nSELECT site_id, channel, day, wh, received_at, source FROM clean"

READINGS_QUARANTINE_SQL = r"""
WITH grouped AS (
  SELECT site_id, channel AS raw_channel, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
         day, wh, received_at, source, count(*) AS copies
  FROM meter_readings GROUP BY ALL
),
flagged AS (
  SELECT *, max(received_at) OVER (PARTITION BY site_id, channel, day) AS latest_at FROM grouped
)
SELECT site_id, raw_channel, channel, day, received_at, CASE WHEN isnan(wh) THEN NULL ELSE wh END AS wh,
       CASE WHEN received_at < latest_at THEN 'superseded'
            WHEN wh IS NULL OR isnan(wh) THEN 'missing_value'
            WHEN wh < 0 THEN 'negative_value'
            WHEN copies > 1 THEN 'repeated' END AS reason,
       CAST(copies AS BIGINT) AS copies
FROM flagged
WHERE received_at < latest_at OR wh IS NULL OR isnan(wh) OR wh < 0 OR copies > 1"""

LATE_ARRIVAL_REPORT_SQL = r"""
SELECT site_id, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - day > 1) AS late_rows,
       CAST(max(CAST(timezone('UTC', received_at) AS DATE) - day) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - day > 1) / count(*) AS late_share
FROM meter_readings GROUP BY site_id"""

INGEST_WEATHER_SQL = f"WITH {CLEAN_WEATHER_CTE}\nSELECT site_id, day, tavg FROM weather"

INGEST_PRICES_SQL = f"WITH {HOURLY_PRICES_CTE}\nSELECT indicator_id, ts, value, fetched_at, payload_id FROM hourly"

CHANNEL_INVENTORY_SQL = f"""WITH {CLEAN_READINGS_CTE},
steps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY site_id, channel ORDER BY day) - 1 AS gap FROM clean
),
stats AS (
  SELECT site_id, channel, min(day) AS first_day, max(day) AS last_day,
         CAST(count(*) AS INTEGER) AS rows, CAST(count(*) FILTER (WHERE wh IS NULL) AS INTEGER) AS missing,
         CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
  FROM steps GROUP BY site_id, channel
),
labels AS (
  SELECT site_id, channel, list_sort(list(DISTINCT raw_channel)) AS labels FROM lab GROUP BY site_id, channel
)
SELECT s.site_id, s.channel, first_day, last_day, rows, missing,
       CAST(last_day - first_day + 1 - rows AS INTEGER) AS gap_days, longest_gap, labels
FROM stats s JOIN labels l USING (site_id, channel)"""

SERIES_GAPS_SQL = f"""WITH {CLEAN_READINGS_CTE},
steps AS (
  SELECT site_id, channel, day, lag(day) OVER (PARTITION BY site_id, channel ORDER BY day) AS prev FROM clean
)
SELECT site_id, channel, prev + 1 AS gap_start, day - 1 AS gap_end, CAST(day - prev - 1 AS INTEGER) AS days
FROM steps WHERE day - prev > 1"""

CALENDAR_FEATURES_SQL = r"""
SELECT site_id, day,
       CAST(isodow(day) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(day) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(month(day) AS INTEGER) AS month, CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
       CAST(quarter(day) AS INTEGER) AS quarter
FROM (SELECT DISTINCT site_id, day FROM meter_readings)"""

CAP_TOTAL_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT c.site_id, c.channel, c.day, c.wh FROM clean c
WHERE EXISTS (SELECT 1 FROM clean a WHERE a.site_id = c.site_id AND a.day = c.day
              AND a.channel = 'aggregate' AND a.wh IS NOT NULL AND a.wh <= 20000)"""

ROLLING_TEMPERATURE_SQL = f"""WITH {CLEAN_WEATHER_CTE}
SELECT site_id, day, tavg,
       avg(tavg) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tavg_rolling_7,
       avg(tavg) OVER (PARTITION BY site_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS tavg_rolling_30
FROM weather"""

ROLLING_MEAN_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT site_id, channel, day, wh,
       avg(wh) OVER (PARTITION BY site_id, channel ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7_mean
FROM clean"""

ROLLING_STD_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT site_id, channel, day,
       stddev_samp(wh) OVER (PARTITION BY site_id, channel ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7_std
FROM clean"""

_SERIES_ROWS = "OVER (PARTITION BY site_id, channel ORDER BY day)"
LAG_FEATURES_SQL = (
    f"WITH {CLEAN_READINGS_CTE}\nSELECT site_id, channel, day, ["
    + ", ".join(f"lag(wh, {k}) {_SERIES_ROWS}" for k in range(1, 31))
    + "] AS lags FROM clean"
)

HORIZON_TARGETS_SQL = f"""WITH {CLEAN_READINGS_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, channel ORDER BY day) AS i FROM clean
)
SELECT a.site_id, a.channel, a.day, CAST(h.h AS INTEGER) AS horizon, b.wh AS target, b.day AS target_day
FROM numbered a
CROSS JOIN range(1, 8) AS h(h)
LEFT JOIN numbered b ON b.site_id = a.site_id AND b.channel = a.channel AND b.i = a.i + h.h"""

LATEST_STATE_SQL = f"""WITH {CLEAN_READINGS_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, channel ORDER BY day DESC) AS r FROM clean
),
tails AS (
  SELECT s.site_id, s.channel, list(n.wh ORDER BY k.k) AS tail
  FROM (SELECT DISTINCT site_id, channel FROM clean) s
  CROSS JOIN range(1, 31) AS k(k)
  LEFT JOIN numbered n ON n.site_id = s.site_id AND n.channel = s.channel AND n.r = k.k
  GROUP BY s.site_id, s.channel
)
SELECT t.site_id, t.channel, st.last_day, t.tail, st.mean_7, st.mean_14, st.std_7
FROM tails t JOIN (
  SELECT site_id, channel, max(day) AS last_day,
         avg(wh) FILTER (WHERE r <= 7) AS mean_7,
         avg(wh) FILTER (WHERE r <= 14) AS mean_14,
         coalesce(stddev_samp(wh) FILTER (WHERE r <= 7), 0) AS std_7
  FROM numbered GROUP BY site_id, channel
) st USING (site_id, channel)"""

WIDE_DAILY_EXPORT_SQL = f"""WITH {CLEAN_READINGS_CTE}, {CLEAN_WEATHER_CTE},
per_day AS (
  SELECT site_id, day, map_from_entries(list({{'k': channel, 'v': wh}})) AS wh_by_channel FROM clean GROUP BY ALL
)
SELECT coalesce(p.site_id, w.site_id) AS site_id, coalesce(p.day, w.day) AS day, w.tavg,
       coalesce(p.wh_by_channel, MAP {{}}) AS wh_by_channel
FROM per_day p FULL OUTER JOIN weather w ON w.site_id = p.site_id AND w.day = p.day"""

# Present clean values per channel with their 1-based ascending rank; an
# approximate percentile is right when its value's rank range comes within
# 0.01 n of ceil(q n).
USAGE_RANKS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT channel, wh, count(*) OVER (PARTITION BY channel) AS n,
       rank() OVER (PARTITION BY channel ORDER BY wh) AS first_rank,
       count(*) OVER (PARTITION BY channel ORDER BY wh RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_rank
FROM clean WHERE wh IS NOT NULL"""
