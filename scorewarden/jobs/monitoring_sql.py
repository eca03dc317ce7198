"""DuckDB reference queries for the monitoring jobs."""

from scorewarden.jobs import common_sql as sql
from scorewarden.jobs.drift_sql import PREDICTION_PSI, TARGET_DRIFT
from scorewarden.jobs.evaluation_sql import BATCH_PERFORMANCE
from scorewarden.jobs.quality_sql import BATCH_CONTRACT_GATE, PREDICTION_CONTRACT_CHECK

MONITOR_BATCHES = f"""
SELECT batch, targets.n_rows, label_status, n_drifted, pct_drifted_features, amount_psi, psi AS prediction_psi,
    target_rate, baseline_target_rate, target_rate_delta, pr_auc, precision_score, recall, business_cost,
    promoted_model_id, operating_threshold, batch_data_fingerprint
FROM ({TARGET_DRIFT}) AS targets
JOIN (SELECT batch FROM ({BATCH_CONTRACT_GATE}) WHERE passed) USING (batch)
JOIN (SELECT batch FROM ({PREDICTION_CONTRACT_CHECK}) WHERE passed) USING (batch)
JOIN {sql.drift_summary(sql.HISTORY, sql.PRODUCTION_PAYMENTS)} USING (batch)
JOIN ({PREDICTION_PSI}) USING (batch)
JOIN (SELECT DISTINCT batch, promoted_model_id, operating_threshold, batch_data_fingerprint FROM predictions)
    USING (batch)
LEFT JOIN ({BATCH_PERFORMANCE}) USING (batch)"""

_WITH_BASELINE = (
    f"(FROM ({MONITOR_BATCHES}) JOIN model_versions ON model_id = promoted_model_id)"
)

SCHEDULED_BATCH_REVIEW = f"""
SELECT batch, coalesce(n, 0) AS n_rows, pct_drifted_features, pr_auc, recall,
    coalesce(status, if(n IS NULL, 'empty', 'refused')) AS status, coalesce(reason_codes, []) AS reason_codes,
    {sql.worst_status("OVER ()")} AS overall_status
FROM batches
LEFT JOIN (SELECT batch, count(*) AS n FROM batch_rows GROUP BY batch) USING (batch)
LEFT JOIN {sql.decisions(_WITH_BASELINE)} USING (batch)
WHERE {sql.IS_PRODUCTION}"""
