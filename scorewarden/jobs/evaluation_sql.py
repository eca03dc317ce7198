"""DuckDB reference queries for the evaluation jobs."""

from scorewarden.jobs import common_sql as sql

_EVALUATION_VIEWS = f"""(
    SELECT model_id AS promoted_model_id, proba, is_fraud, unnest([0.5, threshold]) AS threshold,
        unnest(['comparison_default_threshold', 'primary_operating_point']) AS evidence_role
    FROM {sql.linear_scores(sql.CALIBRATION_PAYMENTS)})"""

EVALUATE_MODEL_VIEWS = f"""
SELECT * EXCLUDE (n_rows) FROM {sql.metrics(_EVALUATION_VIEWS, "evidence_role, promoted_model_id, threshold")}"""

BATCH_PERFORMANCE = f"SELECT * FROM {sql.metrics(sql.LABELLED_SCORES, 'batch')}"

PR_CURVE = f"""
SELECT proba, tp, fp, tp / (tp + fp) AS precision_score, {sql.share("tp", "max(tp) OVER ()")} AS recall,
    {sql.share("fp", "max(fp) OVER ()")} AS false_positive_rate
FROM (
    SELECT DISTINCT proba, (sum(is_fraud) OVER (ORDER BY proba DESC))::BIGINT AS tp,
        (sum(1 - is_fraud) OVER (ORDER BY proba DESC))::BIGINT AS fp
    FROM {sql.LABELLED_SCORES})"""

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY batch ORDER BY business_cost, step_no) = 1 AS is_best
FROM {sql.threshold_sweep(sql.LABELLED_SCORES)}"""

THRESHOLD_BY_COST_RATIO = f"""
SELECT miss_cost, threshold, (miss_cost * fn + fp)::DOUBLE AS business_cost, fp, fn, tp + fp AS n_flagged, recall
FROM {sql.threshold_sweep(sql.LABELLED_SCORES)}, (SELECT unnest([1, 10, 50, 100, 200, 1000]) AS miss_cost)
WHERE batch = 'calibration'
QUALIFY row_number() OVER (PARTITION BY miss_cost ORDER BY miss_cost * fn + fp, step_no) = 1"""

THRESHOLD_TIME_FOLDS = f"""
WITH steps AS {sql.threshold_sweep(sql.LABELLED_SCORES)}
SELECT batch, max(tp + fp + fn + tn) AS n_rows,
    first(threshold ORDER BY elsewhere, step_no) AS held_out_threshold,
    first(business_cost ORDER BY elsewhere, step_no) AS held_out_cost,
    first(threshold ORDER BY business_cost, step_no) AS own_threshold,
    min(business_cost) AS own_cost, held_out_cost - own_cost AS regret
FROM (
    SELECT *, (SELECT sum(business_cost) FROM steps other
        WHERE other.step_no = own.step_no AND other.batch != own.batch) AS elsewhere
    FROM steps own)
WHERE elsewhere IS NOT NULL GROUP BY batch"""

# Max-min formula for isotonic regression: fit(i) = max over start <= i of min over end >= i of mean(start..end).
CALIBRATE_SCORES_ISOTONIC = f"""
WITH points AS (
    SELECT proba, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud,
        sum(count(*)) OVER (ORDER BY proba) AS rows_through, sum(sum(is_fraud)) OVER (ORDER BY proba) AS frauds_through
    FROM {sql.LABELLED_SCORES} WHERE batch = 'calibration' GROUP BY proba)
SELECT proba, n_rows, n_fraud, max(least_mean) AS calibrated
FROM (
    SELECT b.proba, b.n_rows, b.n_fraud,
        min((b.frauds_through - a.frauds_through + a.n_fraud) / (b.rows_through - a.rows_through + a.n_rows))
            OVER (PARTITION BY a.proba ORDER BY b.proba DESC) AS least_mean
    FROM points a JOIN points b ON a.proba <= b.proba)
GROUP BY ALL"""

PENDING_PERFORMANCE_ESTIMATE = f"""
WITH steps AS (
    SELECT if(proba = min(proba) OVER (), '-inf'::DOUBLE, proba) AS start, calibrated
    FROM ({CALIBRATE_SCORES_ISOTONIC}))
SELECT batch, count(*) AS n_rows, count(*) FILTER (proba >= threshold) AS n_flagged,
    sum(if(proba >= threshold, calibrated, 0)) AS expected_tp, sum(if(proba < threshold, calibrated, 0)) AS expected_fn,
    {sql.share("expected_tp", "n_flagged")} AS expected_precision,
    {sql.share("expected_tp", "expected_tp + expected_fn")} AS expected_recall,
    100 * expected_fn + n_flagged - expected_tp AS expected_cost
FROM {sql.SCORES} ASOF JOIN steps ON proba >= start
WHERE {sql.IS_PRODUCTION} AND is_fraud IS NULL GROUP BY batch"""
