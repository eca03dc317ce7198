"""DuckDB SQL reference queries for the training preparation jobs."""

from scorewarden.jobs import common_sql as sql

SCALE_AMOUNTS = f"""
SELECT batch, row_position, if(isfinite(amount), (amount - amount_mean) / amount_scale, NULL) AS scaled_amount,
    amount_mean, amount_scale
FROM batch_rows, (
    SELECT avg(amount) AS amount_mean, if(count(DISTINCT amount) = 1, 1, stddev_pop(amount)) AS amount_scale
    FROM {sql.HISTORY})"""

CLASS_WEIGHTS = f"""
SELECT is_fraud, n_rows, n_rows / nullif(sum(n_rows) OVER (), 0) AS class_share,
    sum(n_rows) OVER () / nullif(2 * n_rows, 0) AS balanced_weight,
    if(is_fraud = 0, 1, (sum(n_rows) OVER () - n_rows) / greatest(n_rows, 1)) AS boosting_weight
FROM (
    SELECT is_fraud, count(txn_id) AS n_rows
    FROM (SELECT unnest([0, 1]) AS is_fraud) LEFT JOIN {sql.HISTORY} USING (is_fraud) GROUP BY is_fraud)"""
