"""DuckDB SQL reference queries that compute the streaming jobs' expected final output from the full tables."""

from scorewarden.jobs import common_sql as sql

_DAYS = f"(SELECT *, floor(time_s / 86400)::BIGINT AS day_no FROM {sql.PRODUCTION_PAYMENTS})"

STREAM_VALIDATE_AND_SCORE = f"""
SELECT batch, row_position, txn_id, 'scored' AS outcome, proba, (proba >= threshold)::INT AS pred
FROM {sql.linear_scores(sql.PRODUCTION_PAYMENTS)}
UNION ALL
SELECT batch, row_position, txn_id, 'quarantined', NULL, NULL
FROM batch_rows WHERE {sql.IS_PRODUCTION} AND NOT {sql.IS_VALID}"""

STREAM_WINDOW_DRIFT = f"SELECT * EXCLUDE (exact_psi) FROM {sql.population_stability_index(sql.HISTORY, _DAYS, 'day_no')}"

STREAM_SCORE_DRIFT = f"""
WITH windowed AS (
    SELECT *, (floor(time_s / 21600)::BIGINT - unnest(range(4))) * 21600 AS window_start_s
    FROM {sql.SCORES} WHERE {sql.IS_PRODUCTION} AND isfinite(time_s) AND time_s >= 0)
SELECT window_start_s, count(*) AS n_rows, count(*) FILTER (proba >= threshold) AS n_flagged, any_value(psi) AS psi
FROM windowed
LEFT JOIN {sql.population_stability_index(sql.CALIBRATION_SCORES, "windowed", "window_start_s", ["proba"])} USING (window_start_s)
GROUP BY window_start_s"""

STREAM_LATE_LABELS = """
SELECT DISTINCT batch, row_position, p.txn_id, if(e.is_fraud IS NULL, 'pending', 'available') AS label_status,
    e.is_fraud, (epoch_us(labeled_at) - epoch_us(scored_at)) // 1000000 AS delay_s
FROM predictions p LEFT JOIN label_events e
    ON p.txn_id = e.txn_id AND e.is_fraud IN (0, 1) AND labeled_at BETWEEN scored_at AND scored_at + INTERVAL 14 DAY
WHERE p.is_fraud IS NULL"""

STREAM_LABEL_UPSERTS = """
SELECT txn_id, first(e.is_fraud ORDER BY labeled_at DESC, e.is_fraud DESC) AS is_fraud, count(*) AS n_events,
    count(DISTINCT e.is_fraud) = 2 AS disputed
FROM (SELECT DISTINCT txn_id, is_fraud, labeled_at FROM label_events WHERE is_fraud IN (0, 1)) AS e
GROUP BY txn_id"""

STREAM_BATCH_COUNTERS = f"""
SELECT batch, count(*) AS n_rows, count(*) FILTER (proba >= threshold) AS n_flagged,
    n_rows - count(*) FILTER (is_fraud IN (0, 1)) AS n_unlabeled,
    count(*) FILTER (proba >= threshold AND is_fraud = 1) AS tp,
    count(*) FILTER (proba >= threshold AND is_fraud = 0) AS fp,
    count(*) FILTER (proba < threshold AND is_fraud = 1) AS fn,
    count(*) FILTER (proba < threshold AND is_fraud = 0) AS tn,
    if(n_unlabeled < n_rows, 100 * fn + fp, NULL)::DOUBLE AS business_cost
FROM (SELECT DISTINCT * FROM {sql.SCORES}) GROUP BY batch"""

_COMPLETE_DAYS = (
    f"(FROM {_DAYS} QUALIFY bool_and(is_fraud IS NOT NULL) OVER (PARTITION BY day_no))"
)

_DAY_SUMMARIES = f"""(
    SELECT *, if(recall IS NULL, 'pending', 'available') AS label_status,
        (SELECT baseline_pr_auc FROM model_versions WHERE model_id = 'card-risk:v3') AS baseline_pr_auc
    FROM (SELECT day_no, count(*) AS n_rows FROM {_DAYS} GROUP BY day_no)
    JOIN {sql.drift_summary(sql.HISTORY, _DAYS, "day_no")} USING (day_no)
    LEFT JOIN (SELECT day_no, pr_auc, recall FROM {sql.metrics(sql.linear_scores(_COMPLETE_DAYS), "day_no")})
        USING (day_no))"""

STREAM_WINDOW_DECISIONS = f"""
SELECT day_no, n_rows, label_status, pct_drifted_features, pr_auc, recall, status, reason_codes
FROM {sql.decisions(_DAY_SUMMARIES)}"""
