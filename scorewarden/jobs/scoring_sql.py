"""DuckDB SQL reference queries for the scoring jobs."""

from scorewarden.jobs import common_sql as sql

_ACCEPTED_BATCH_ROWS = f"""(
    FROM batch_rows WHERE {sql.IS_PRODUCTION}
    WINDOW whole AS (PARTITION BY batch)
    QUALIFY bool_and({sql.IS_VALID}) OVER whole AND count(is_fraud) OVER whole IN (0, count(*) OVER whole))"""

SCORE_PRODUCTION_BATCHES = f"""
SELECT batch, row_position, txn_id, time_s, amount, proba, (proba >= threshold)::INT AS pred,
    threshold AS operating_threshold, model_id AS promoted_model_id, data_fingerprint AS batch_data_fingerprint,
    is_fraud
FROM {sql.linear_scores(_ACCEPTED_BATCH_ROWS)} LEFT JOIN batches USING (batch)"""

SCORE_WITH_TREE_MODEL = f"""
WITH RECURSIVE nodes AS (FROM tree_nodes WHERE model_id = 'card-boost:v1'),
payments AS MATERIALIZED (
    SELECT row_number() OVER () AS id, batch, row_position, txn_id, intercept, threshold,
        [{", ".join(sql.MODEL_INPUTS)}] AS inputs
    FROM {sql.PRODUCTION_PAYMENTS}, model_versions WHERE model_id = 'card-boost:v1'),
visits AS (
    SELECT id, tree_no, node_no FROM payments, nodes WHERE node_no = 0
    UNION ALL
    SELECT id, tree_no, if(inputs[feature_no] < node_value, left_node, right_node)
    FROM visits JOIN nodes USING (tree_no, node_no) JOIN payments USING (id) WHERE feature_no > 0)
SELECT batch, row_position, txn_id, 1 / (1 + exp(-(intercept + leaves))) AS proba, (proba >= threshold)::INT AS pred
FROM payments JOIN (
    SELECT id, sum(node_value) AS leaves
    FROM visits JOIN nodes USING (tree_no, node_no) WHERE feature_no = 0 GROUP BY id
) USING (id)"""

SHADOW_MODEL_REVIEW = f"""
SELECT batch, count(*) AS n_rows, count(*) FILTER (old AND new) AS n_both,
    count(*) FILTER (old AND NOT new) AS n_champion_only, count(*) FILTER (new AND NOT old) AS n_challenger_only,
    count(*) FILTER (NOT old AND NOT new) AS n_neither,
    if(count(is_fraud) = count(*), 'available', 'pending') AS label_status,
    if(label_status = 'available', count(*) FILTER (new AND NOT old AND is_fraud = 1), NULL) AS frauds_gained,
    if(label_status = 'available', count(*) FILTER (old AND NOT new AND is_fraud = 1), NULL) AS frauds_lost,
    if(label_status = 'available', sum((new::INT - old::INT) * if(is_fraud = 1, -100, 1))::DOUBLE, NULL) AS cost_change
FROM (SELECT batch, row_position, is_fraud, proba >= threshold AS old FROM {sql.linear_scores(sql.PRODUCTION_PAYMENTS)})
JOIN (SELECT batch, row_position, pred = 1 AS new FROM ({SCORE_WITH_TREE_MODEL})) USING (batch, row_position)
GROUP BY batch"""

REVIEW_QUEUE = f"""
SELECT *, row_number() OVER (PARTITION BY batch ORDER BY proba DESC, txn_id) AS queue_rank,
    count(*) OVER (PARTITION BY batch) AS n_flagged
FROM (
    SELECT batch, txn_id, max(proba) AS proba FROM {sql.SCORES} AS logged
    WHERE {sql.IS_PRODUCTION} AND logged.proba >= threshold GROUP BY batch, txn_id)"""

_SCENARIOS = sql.simulate_drift(
    f"(SELECT *, unnest(['original', 'shifted']) AS scenario FROM {sql.PRODUCTION_PAYMENTS} WHERE is_fraud IS NOT NULL)",
    "scenario = 'shifted'",
)

SHIFT_STRESS_TEST = f"""
SELECT batch, scenario, n_rows, tp + fp AS n_flagged, mean_amount, recall, business_cost, pr_auc
FROM {sql.metrics(sql.linear_scores(_SCENARIOS), "batch, scenario")}
JOIN (SELECT batch, scenario, avg(amount) AS mean_amount FROM {_SCENARIOS} GROUP BY ALL) USING (batch, scenario)"""
