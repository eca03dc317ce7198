"""DuckDB reference queries for the late-arriving label jobs."""

from scorewarden.jobs import common_sql as sql

MERGE_LATE_LABELS = f"""
SELECT batch, row_position, txn_id, coalesce(final_label, r.is_fraud) AS is_fraud,
    CASE WHEN final_label IS NOT NULL AND r.is_fraud IS NULL THEN 'filled'
        WHEN final_label != r.is_fraud THEN 'corrected' ELSE 'kept' END AS change_kind
FROM batch_rows r LEFT JOIN {sql.FINAL_LABELS} USING (txn_id)"""

LATE_LABEL_PERFORMANCE = f"""
WITH relabelled AS (
    SELECT batch, proba, threshold, coalesce(final_label, if(is_fraud IN (0, 1), is_fraud, NULL)) AS is_fraud
    FROM {sql.SCORES} LEFT JOIN {sql.FINAL_LABELS} USING (txn_id) WHERE {sql.IS_PRODUCTION}),
complete AS (FROM relabelled QUALIFY bool_and(is_fraud IS NOT NULL) OVER (PARTITION BY batch))
SELECT coverage.*, pr_auc, precision_score, recall, business_cost
FROM (
    SELECT batch, count(*) AS n_rows, count(is_fraud) AS n_labeled,
        if(n_rows = n_labeled, 'available', 'pending') AS label_status,
        if(n_rows = n_labeled, avg(is_fraud), NULL) AS target_rate
    FROM relabelled GROUP BY batch) AS coverage
LEFT JOIN {sql.metrics("complete", "batch")} USING (batch)"""

LABEL_DELAY_PROFILE = """
SELECT batch, count(*) AS n_waiting, count(delay) AS n_labeled, count(*) FILTER (delay <= 7) AS n_within_week,
    median(delay) AS median_days, max(delay) AS max_days
FROM (
    SELECT batch, if(answered < asked, 0, epoch_us(answered) - epoch_us(asked)) / 86400e6 AS delay
    FROM (SELECT batch, txn_id, min(scored_at) AS asked FROM predictions WHERE is_fraud IS NULL GROUP BY ALL)
    LEFT JOIN (SELECT txn_id, min(labeled_at) AS answered FROM label_events WHERE is_fraud IN (0, 1) GROUP BY ALL)
        USING (txn_id))
GROUP BY batch"""
