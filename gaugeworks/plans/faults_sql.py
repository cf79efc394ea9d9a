"""DuckDB SQL reference queries for logged fault scores and sensor vectors."""

_SCORES = """
WITH scores AS (
    SELECT DISTINCT *, (1 / (1 + exp(least(-logit, 700))) >= 0.92)::INT AS predicted
    FROM fault_scores WHERE isfinite(logit) AND label IN (0, 1)
), points AS (
    SELECT DISTINCT model, dense_rank() OVER descending AS point_no, logit + 0 AS threshold,
        (sum(label) OVER descending)::BIGINT AS tp, (sum(1 - label) OVER descending)::BIGINT AS fp,
        sum(label) OVER (PARTITION BY model) AS positives, sum(1 - label) OVER (PARTITION BY model) AS negatives
    FROM scores WINDOW descending AS (PARTITION BY model ORDER BY logit DESC)
), precisions AS (
    SELECT model, threshold, tp + fp AS n_flagged, tp, tp / (tp + fp) AS precision_score,
        if(positives > 0, tp / positives, 0) AS recall_score
    FROM points
)
"""

CLASSIFICATION_METRICS = f"""{_SCORES}
SELECT model, count(*) AS n, sum(predicted)::BIGINT AS n_predicted, avg((label = predicted)::INT) AS accuracy,
    coalesce(avg(label) FILTER (predicted = 1), 0) AS precision_score,
    coalesce(avg(predicted) FILTER (label = 1), 0) AS recall_score,
    if(precision_score > 0, 2 / (1 / precision_score + 1 / recall_score), 0) AS f1_score
FROM scores GROUP BY model
"""

CONFUSION_MATRIX = f"""{_SCORES}
SELECT model, label AS actual, predicted, count(score_id) AS n
FROM (SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted FROM scores GROUP BY model)
LEFT JOIN scores USING (model, label, predicted) GROUP BY ALL
"""

ROC_CURVE = f"""{_SCORES}
SELECT model, point_no, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM (SELECT * FROM points UNION SELECT model, 0, NULL, 0, 0, positives, negatives FROM points)
"""

PRECISION_RECALL_CURVE = f"{_SCORES} SELECT * FROM precisions"

BEST_F1_THRESHOLD = f"""{_SCORES}
SELECT model, threshold, precision_score, recall_score,
    2 * precision_score * recall_score / (precision_score + recall_score + 1e-8) AS best_f1
FROM precisions QUALIFY row_number() OVER (PARTITION BY model ORDER BY best_f1 DESC, threshold) = 1
"""

WEIGHTED_LOG_LOSS = f"""{_SCORES}
SELECT model, count(*) AS n, avg(weight * if(miss > 700, miss, ln(1 + exp(least(miss, 700))))) AS log_loss
FROM (SELECT model, if(label = 1, 0.8, 1) AS weight, if(label = 1, -logit, logit) AS miss FROM scores)
GROUP BY model
"""

HOURLY_CONFUSION = f"""{_SCORES}
SELECT model, to_timestamp(floor(epoch_us(scored_at) / 3600000000) * 3600) AS hour_start,
    count(*) FILTER (label = 1 AND predicted = 1) AS tp, count(*) FILTER (label < predicted) AS fp,
    count(*) FILTER (label > predicted) AS fn, count(*) FILTER (label = 0 AND predicted = 0) AS tn,
    if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1_score
FROM scores GROUP BY 1, 2
"""


def _rank_sum_auc_sql(group_by: str) -> str:
    """Build SQL for ROC AUC as the normalised Mann-Whitney U statistic, using the positives' mid-ranks."""
    return f"""{_SCORES}
SELECT {group_by}, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
    (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY logit)
        + (count(*) OVER (PARTITION BY {group_by}, logit) - 1) / 2 AS mid_rank
    FROM (SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS score_day FROM scores)
) GROUP BY {group_by}
"""


ROC_AUC = _rank_sum_auc_sql("model")

# Exact baseline for the approximate daily ROC AUC.
EXACT_DAILY_ROC_AUC = _rank_sum_auc_sql("model, score_day")

STANDARDIZED_VECTORS = """
WITH cells AS (
    SELECT sample_id, side, label, unnest(features) AS v, unnest(range(16)) AS sensor
    FROM (SELECT DISTINCT ON (sample_id) * FROM sensor_vectors)
    WHERE len(features) = 16 AND len(list_filter(features, lambda f: isfinite(f))) = 16
), fitted AS (
    SELECT sensor, avg(v) AS mean, if(count(DISTINCT v) = 1, 1, stddev_pop(v)) AS deviation
    FROM cells WHERE side = 'train' AND label IN (0, 1) GROUP BY sensor
)
SELECT sample_id, side, label, list((v - mean) / deviation ORDER BY sensor) AS z
FROM cells JOIN fitted USING (sensor) GROUP BY sample_id, side, label
"""
