"""DuckDB SQL reference queries for the forecast log."""

_FORECASTS = """
WITH forecasts AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(ae_error) THEN ae_error END AS ae_error),
        pred_rul - true_rul AS residual
    FROM rul_forecasts WHERE isfinite(true_rul) AND isfinite(pred_rul)
), accuracy AS (
    SELECT experiment, count(*) AS n, avg(residual) AS mean_residual, avg(abs(residual)) AS mae,
        avg(residual ** 2) AS mse, sqrt(mse) AS rmse,
        if(count(DISTINCT true_rul) = 1, (mse = 0)::DOUBLE, 1 - mse / var_pop(true_rul)) AS r2,
        avg(if(abs(residual) <= 1, residual ** 2 / 2, abs(residual) - 0.5)) AS huber_loss
    FROM forecasts GROUP BY experiment
), decisions AS (
    SELECT forecast_id, experiment, tool_serial, coalesce(pred_rul <= 100 OR ae_error >= 1, false) AS replaced,
        CASE WHEN replaced AND true_rul <= 100 THEN 'timely' WHEN replaced THEN 'early'
             WHEN true_rul <= 100 THEN 'late' ELSE 'wait' END AS outcome
    FROM forecasts
), candidates AS (
    SELECT experiment, (k // 10)::INT AS rul_step, (k % 10)::INT AS error_step,
        round(life[1] + (life[2] - life[1]) * rul_step / 9, 6) AS rul_threshold,
        round(anomaly[1] + (anomaly[2] - anomaly[1]) * error_step / 9, 6) AS error_threshold
    FROM (
        SELECT experiment, quantile_cont(true_rul, [0.05, 0.40]) AS life,
            quantile_cont(ae_error, [0.60, 0.99]) AS anomaly, unnest(range(100)) AS k
        FROM forecasts WHERE ae_error IS NOT NULL GROUP BY experiment
    )
), grid AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY cost, rul_step, error_step) = 1 AS is_best
    FROM (
        SELECT experiment, rul_step, error_step, rul_threshold, error_threshold,
            sum(CASE WHEN pred_rul <= rul_threshold OR ae_error >= error_threshold
                     THEN 2 + (true_rul > rul_threshold)::INT
                     ELSE 8 * (true_rul <= rul_threshold)::INT END) / count(*) AS cost
        FROM candidates JOIN forecasts USING (experiment) WHERE ae_error IS NOT NULL GROUP BY ALL
    )
)
"""

REGRESSION_METRICS = f"{_FORECASTS} SELECT * FROM accuracy"

DECISIONS = f"{_FORECASTS} SELECT * FROM decisions"

THRESHOLD_GRID = f"{_FORECASTS} SELECT * FROM grid"

POLICY_COST = f"""{_FORECASTS}
SELECT experiment, count(*) AS n, count(*) FILTER (outcome = 'timely') AS n_timely,
    count(*) FILTER (outcome = 'early') AS n_early, count(*) FILTER (outcome = 'late') AS n_late,
    count(*) FILTER (outcome = 'wait') AS n_wait, (2 * n_timely + 3 * n_early + 8 * n_late) / n AS cost
FROM decisions GROUP BY experiment
"""

LEADERBOARD = f"""{_FORECASTS}
SELECT experiment, mae, rmse, r2, rul_threshold, error_threshold, cost AS best_cost,
    row_number() OVER (ORDER BY r2 DESC, experiment) = 1 AS is_best,
    coalesce(rul_threshold <> 0, false)
        AND row_number() OVER (PARTITION BY rul_threshold <> 0 ORDER BY r2 DESC, experiment) = 1 AS is_best_policy
FROM accuracy LEFT JOIN (SELECT * FROM grid WHERE is_best) USING (experiment)
"""

RANKED_PREDICTIONS = f"""{_FORECASTS}
SELECT forecast_id, experiment, row_number() OVER (PARTITION BY experiment ORDER BY true_rul, forecast_id) AS rank_no,
    true_rul, pred_rul, ae_error
FROM forecasts
"""

RESIDUAL_HISTOGRAM = f"""{_FORECASTS}, ranges AS (
    SELECT experiment, if(min(residual) = max(residual), 0.5, 0) AS slack,
        min(residual) - slack AS low, max(residual) + slack AS high
    FROM forecasts GROUP BY experiment
), counts AS (
    SELECT experiment, least(floor((residual - low) / (high - low) * 60), 59)::INT AS bin_no, count(*) AS n
    FROM forecasts JOIN ranges USING (experiment) GROUP BY ALL
)
SELECT experiment, bin_no, low + (high - low) * bin_no / 60 AS bin_start,
    low + (high - low) * (bin_no + 1) / 60 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(60))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (experiment, bin_no)
"""

ERROR_BY_LIFE_STAGE = f"""{_FORECASTS}, edges AS (
    SELECT experiment, list_sort(list(true_rul)) AS lives,
        list_distinct(list_transform([len(lives) - 1, 2 * (len(lives) - 1)], lambda thirds:
            lives[thirds // 3 + 1] + (lives[(thirds + 2) // 3 + 1] - lives[thirds // 3 + 1]) * (thirds % 3) / 3
        )) AS cuts
    FROM forecasts GROUP BY experiment
)
SELECT experiment, len(list_filter(cuts, lambda cut: smallest < cut AND cut < true_rul))::INT AS stage_no,
    count(*) AS n, min(true_rul) AS min_rul, max(true_rul) AS max_rul, avg(abs(residual)) AS mae,
    avg(ae_error) AS mean_ae_error
FROM forecasts JOIN (SELECT experiment, cuts, lives[1] AS smallest FROM edges) USING (experiment) GROUP BY 1, 2
"""

REPLACEMENT_ALERTS = """
SELECT experiment, tool_serial, forecast_id, issued_at,
    CASE WHEN worn AND anomalous THEN 'both' WHEN worn THEN 'life' ELSE 'anomaly' END AS cause,
    count(*) OVER (PARTITION BY experiment, tool_serial) AS n_triggers
FROM (
    SELECT DISTINCT *, isfinite(pred_rul) AND pred_rul <= 100 AS worn,
        isfinite(ae_error) AND ae_error >= 1 AS anomalous
    FROM rul_forecasts
) WHERE worn OR anomalous
QUALIFY row_number() OVER (PARTITION BY experiment, tool_serial ORDER BY issued_at, forecast_id) = 1
"""
