"""DuckDB SQL reference queries for the workflow jobs that use a registered model."""

from scorewarden.jobs import common_sql as sql
from scorewarden.jobs.history_sql import SLICES

_SUMMARIES = f"""(
    SELECT *, (SELECT pr_auc FROM {sql.metrics("calibration", "batch")}) AS baseline_pr_auc, 'available' AS label_status
    FROM {sql.metrics("production", "batch, threshold")}
    JOIN {sql.drift_summary("(FROM scored WHERE batch = 'train')", "production")} USING (batch)
    JOIN (SELECT batch, psi FROM {sql.population_stability_index("calibration", "production", columns=["proba"])}) USING (batch))"""


def _frozen_run(false_negative_cost: int) -> str:
    return f"""
    WITH scored AS MATERIALIZED (SELECT *, slice_name AS batch FROM {sql.linear_scores(SLICES)}),
    calibration AS (FROM scored WHERE batch = 'calibration'),
    production AS MATERIALIZED (
        SELECT * REPLACE ({sql.best_threshold("calibration", false_negative_cost)} AS threshold)
        FROM scored WHERE {sql.IS_PRODUCTION})
    SELECT batch, n_rows, threshold, baseline_pr_auc, tp + fp AS n_flagged, pct_drifted_features,
        psi AS prediction_psi, pr_auc, recall, status, reason_codes, {sql.worst_status("OVER ()")} AS overall_status
    FROM {sql.decisions(_SUMMARIES)}"""


FROZEN_MODEL_RUN = _frozen_run(100)

RERUN_CHANGED_STAGES = f"""
SELECT attempt, batch, threshold, n_flagged, recall, status, attempt > 1 AS slices_reused,
    attempt = 2 AS threshold_reused
FROM (SELECT *, unnest([1, 2]) AS attempt FROM ({FROZEN_MODEL_RUN}) UNION ALL SELECT *, 3 FROM ({_frozen_run(10)}))"""
