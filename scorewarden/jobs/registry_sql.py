"""DuckDB reference queries for the model registry jobs."""

from scorewarden.jobs import common_sql as sql

_CANDIDATES = """(
    SELECT *, count(pr_auc) OVER experiment = count(*) OVER experiment
        AND row_number() OVER (experiment ORDER BY pr_auc DESC, candidate_no) = 1 AS promoted
    FROM (
        SELECT DISTINCT *, if(isfinite(valid_metrics.pr_auc), valid_metrics.pr_auc, NULL) AS pr_auc,
            (100 * valid_metrics.fn + valid_metrics.fp)::DOUBLE AS business_cost
        FROM experiment_runs)
    WINDOW experiment AS (PARTITION BY experiment_id))"""

PROMOTE_CANDIDATES = f"""
SELECT experiment_id, candidate_no, run_key, model_name, pr_auc, business_cost, promoted,
    coalesce(business_cost < max(if(promoted, business_cost, NULL)) OVER (PARTITION BY experiment_id), false)
        AS cheaper_than_winner
FROM {_CANDIDATES}"""

REGISTER_MODEL_VERSIONS = f"""
SELECT coalesce(model_id, registered_name || ':v' || model_version) AS model_id, registered_name, model_version,
    experiment_id, run_key, model_version = max(model_version) OVER (PARTITION BY registered_name) AS is_champion
FROM (
    SELECT model_id, registered_name, model_version FROM model_versions
    UNION ALL BY NAME
    SELECT registered_name, experiment_id, run_key, coalesce(highest, 0)
        + row_number() OVER (PARTITION BY registered_name ORDER BY started_at, experiment_id) AS model_version
    FROM {_CANDIDATES}
    LEFT JOIN (SELECT registered_name, max(model_version) AS highest FROM model_versions GROUP BY ALL)
        USING (registered_name)
    WHERE promoted)"""

_HOLDOUT_PAYMENTS = (
    f"(FROM {sql.PAYMENTS} WHERE batch = 'model_valid' AND is_fraud IS NOT NULL)"
)
_HOLDOUT_SCORES = f"""(SELECT * REPLACE (0.5 AS threshold) FROM {sql.linear_scores(_HOLDOUT_PAYMENTS, "model_family = 'linear'")})"""

COMPARE_STORED_MODELS = f"""
SELECT model_id, n_rows, tp, fp, fn, tn, business_cost, pr_auc, roc_auc,
    (row_number() OVER (ORDER BY round(pr_auc, 9) DESC, model_id))::INT AS model_rank
FROM {sql.metrics(_HOLDOUT_SCORES, "model_id")}"""
