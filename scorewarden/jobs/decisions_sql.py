"""DuckDB reference queries for the decision jobs."""

from scorewarden.jobs import common_sql as sql

_LATEST_SUMMARIES = "(FROM batch_summaries QUALIFY row_number() OVER (PARTITION BY run_id, batch_no ORDER BY revision DESC) = 1)"

_DECISIONS = sql.decisions(f"""(
    SELECT *, CASE WHEN registered_name IS NULL OR promoted_model_id != model_id THEN 'model'
        WHEN operating_threshold != threshold THEN 'threshold' END AS fault
    FROM {_LATEST_SUMMARIES} LEFT JOIN model_versions USING (model_id))""")

_ACCEPTED_DECISIONS = (
    f"(FROM {_DECISIONS} QUALIFY count(fault) OVER (PARTITION BY run_id) = 0)"
)

REVIEW_DECISIONS = f"""
SELECT run_id, batch_no, label_status, status, reason_codes,
    {sql.worst_status("OVER (PARTITION BY run_id)")} AS overall_status
FROM {_ACCEPTED_DECISIONS}"""

DECISION_LOG = f"""
SELECT run_id, batch_no, reasons, printf('| prod_%d | %s | %s | %s | %.1f%% | %s | %s | %s |', batch_no, label_status,
    if(isfinite(pr_auc), printf('%.3f', pr_auc), 'n/a'), if(isfinite(recall), printf('%.3f', recall), 'n/a'),
    pct_drifted_features, status, array_to_string(reason_codes, ', '), array_to_string(reasons, '; ')) AS log_line
FROM (
    SELECT *, list_transform(reason_codes, lambda code: CASE code
        WHEN 'LABELS_PENDING' THEN 'labels pending; performance rules were not evaluated'
        WHEN 'PERFORMANCE_METRICS_UNAVAILABLE'
            THEN 'available labels contain one class; performance rules were not evaluated'
        WHEN 'PR_AUC_DROP' THEN printf('PR-AUC drop %.1f%% exceeds 10%%', drop_pct)
        WHEN 'RECALL_BELOW_FLOOR' THEN printf('recall %.3f is below 0.75', recall)
        WHEN 'FEATURE_DRIFT_RETRAIN' THEN printf('%.1f%% feature drift exceeds 50%%', pct_drifted_features)
        WHEN 'FEATURE_DRIFT_WARNING' THEN printf('%.1f%% feature drift is in the warning band', pct_drifted_features)
        ELSE 'all available signals are within thresholds' END) AS reasons
    FROM {_ACCEPTED_DECISIONS})"""

RUN_STATUS_REPORT = f"""
SELECT run_id, count(*) AS n_batches,
    if(count(fault) = 0, count(*) FILTER (status = 'warning'), NULL) AS n_warning,
    if(count(fault) = 0, count(*) FILTER (status = 'retrain'), NULL) AS n_retrain,
    if(count(fault) = 0, {sql.worst_status()}, 'error') AS overall_status,
    CASE overall_status WHEN 'warning' THEN 'notice' WHEN 'retrain' THEN 'warning' END AS alert,
    min(batch_no) FILTER (fault IS NOT NULL) AS error_batch_no,
    first(fault ORDER BY batch_no) FILTER (fault IS NOT NULL) AS error_kind
FROM {_DECISIONS} GROUP BY run_id"""

UPSERT_BATCH_SUMMARIES = f"""
SELECT run_id, batch_no, revision, model_id, label_status, n_rows, pct_drifted_features,
    if(isfinite(pr_auc), pr_auc, NULL) AS pr_auc, if(isfinite(recall), recall, NULL) AS recall
FROM {_LATEST_SUMMARIES}"""

ROLLING_BASELINE_REVIEW = f"""
SELECT run_id, batch_no, pr_auc, (count(*) OVER recent)::INT AS n_history, avg(pr_auc) OVER recent AS rolling_baseline,
    round(100 * (rolling_baseline - pr_auc) / nullif(rolling_baseline, 0), 6) AS drop_pct,
    coalesce(drop_pct > 10, false) AS dropped
FROM {_LATEST_SUMMARIES} WHERE label_status = 'available' AND isfinite(pr_auc)
WINDOW recent AS (PARTITION BY run_id ORDER BY batch_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"""

NATURAL_DRIFT_LEVEL = f"""
SELECT model_id, count(*) AS n_healthy, median(pct_drifted_features) AS median_pct,
    quantile_cont(pct_drifted_features, 0.95) AS p95_pct, max(pct_drifted_features) AS max_pct,
    count(*) FILTER (status = 'warning') AS n_false_warnings, count(*) FILTER (status = 'retrain') AS n_false_retrains
FROM {_DECISIONS} WHERE measured AND drop_pct <= 10 AND recall >= 0.75 GROUP BY model_id"""
