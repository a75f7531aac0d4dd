"""Reference SQL (DuckDB dialect) for the model-registry jobs."""

from gridcast.plans.requests_sql import CURRENT_MODELS_CTE


def _round(expr: str, places: int) -> str:
    """Half away from zero on the value's decimal form (as Spark's round)."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {places}) AS DOUBLE)"


LOAD_MODELS_SQL = f"""WITH {CURRENT_MODELS_CTE}
SELECT site_id, channel, horizon, run_id, model_name, feature_names, intercept, coef, trained_at,
       coalesce(coef IS NOT NULL AND len(coef) = len(feature_names), false) AS has_params
FROM current WHERE horizon BETWEEN 1 AND 7"""

SAVE_MODELS_SQL = f"""WITH {CURRENT_MODELS_CTE}
SELECT site_id, channel, horizon, run_id, model_name, feature_names, intercept, coef, trained_at,
       mae, rmse, r2, cv_score
FROM current"""

METRICS_BY_CHANNEL_SQL = f"""WITH {CURRENT_MODELS_CTE}
SELECT site_id, channel, horizon, model_name, mae, rmse, r2, cv_score FROM current WHERE horizon BETWEEN 1 AND 7"""

METRIC_PIVOT_SQL = f"""WITH {CURRENT_MODELS_CTE},
long AS (
  SELECT site_id, horizon, channel, 'mae' AS metric, mae AS value FROM current
  UNION ALL SELECT site_id, horizon, channel, 'rmse', rmse FROM current
  UNION ALL SELECT site_id, horizon, channel, 'r2', r2 FROM current
)
SELECT site_id, metric, horizon, map_from_entries(list({{'k': channel, 'v': value}})) AS by_channel
FROM long WHERE horizon BETWEEN 1 AND 7 GROUP BY site_id, metric, horizon"""

BEST_BY_HORIZON_SQL = f"""WITH {CURRENT_MODELS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, horizon ORDER BY mae, channel) AS rm,
            row_number() OVER (PARTITION BY site_id, horizon ORDER BY r2 DESC, channel) AS rr
  FROM current WHERE horizon BETWEEN 1 AND 7
)
SELECT a.site_id, a.horizon, a.channel AS best_mae_channel, {_round('a.mae', 3)} AS best_mae,
       b.channel AS best_r2_channel, {_round('b.r2', 3)} AS best_r2
FROM ranked a JOIN ranked b ON b.site_id = a.site_id AND b.horizon = a.horizon AND b.rr = 1
WHERE a.rm = 1"""

ENTRIES_CTE = f"""{CURRENT_MODELS_CTE},
entries AS (
  SELECT site_id, channel, horizon, model_name, feature_names, i.kind AS kind, i.feature AS feature, sum(i.value) AS value
  FROM (SELECT *, unnest(importances) AS i FROM current)
  WHERE i.value IS NOT NULL
  GROUP BY site_id, channel, horizon, model_name, feature_names, i.kind, i.feature
)"""

TREE_IMPORTANCE_SQL = f"""WITH {ENTRIES_CTE}
SELECT site_id, channel, horizon, feature, value / total AS importance FROM (
  SELECT *, sum(value) OVER (PARTITION BY site_id, channel, horizon) AS total FROM entries
  WHERE kind = 'tree' AND model_name IN ('RandomForest', 'GradientBoosting', 'XGBoost')
) WHERE total <> 0"""

SHAP_IMPORTANCE_SQL = f"""WITH {ENTRIES_CTE}
SELECT site_id, channel, horizon, feature, value AS shap_value FROM entries WHERE kind = 'shap'"""

TOP_FEATURES_SQL = f"""WITH {ENTRIES_CTE}
SELECT site_id, channel, horizon, CAST(rank AS INTEGER) AS rank, feature, value AS importance FROM (
  SELECT *, row_number() OVER (
    PARTITION BY site_id, channel, horizon
    ORDER BY value DESC,
             CASE WHEN list_position(feature_names, feature) > 0 THEN list_position(feature_names, feature) END NULLS LAST,
             feature) AS rank
  FROM entries WHERE kind = 'tree'
) WHERE rank <= 10"""

MODEL_CATALOG_SQL = f"""WITH {CURRENT_MODELS_CTE}
SELECT site_id, channel, horizon, model_name, feature_names, CAST(len(feature_names) AS INTEGER) AS n_features,
       {_round('mae', 2)} AS mae, {_round('rmse', 2)} AS rmse, {_round('r2', 3)} AS r2, trained_at, data_start, data_end,
       n_train, n_test
FROM current"""

IMPORTANCE_TABLE_SQL = r"""
WITH rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM model_runs) WHERE rn = 1
)
SELECT entry_id, CAST(generate_subscripts(importances, 1) AS INTEGER) AS pos, run_id, site_id,
       lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
       CASE WHEN regexp_full_match(trim(horizon), '[+-]?[0-9]{1,9}') THEN CAST(trim(horizon) AS INTEGER) END AS horizon,
       unnest(importances).kind AS kind, unnest(importances).feature AS feature, unnest(importances).value AS value
FROM rows"""
