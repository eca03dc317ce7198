"""DuckDB reference queries for the transaction history jobs."""

from scorewarden.jobs import common_sql as sql


def _assign_time_slices(relation: str) -> str:
    return f"""(
    SELECT *, CASE
        WHEN place < n // 2 THEN 'train'
        WHEN place < n // 2 + n // 10 THEN 'model_valid'
        WHEN place < n - m THEN 'calibration'
        WHEN place < n - m + m // 3 THEN 'prod_1'
        WHEN place < n - m + 2 * m // 3 THEN 'prod_2'
        ELSE 'prod_3' END AS slice_name
    FROM (
        SELECT *, count(*) OVER () AS n, n - n // 2 - 2 * (n // 10) AS m,
            row_number() OVER (ORDER BY if(isnan(time_s), NULL, time_s) NULLS LAST, txn_id) - 1 AS place
        FROM {relation}))"""


def _validation_checks(relation: str) -> str:
    return f"""(
    SELECT dataset, count(txn_id) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
        count(*) FILTER ({sql.IS_VALID} AND is_fraud IS NOT NULL) = n_rows AS strict_schema,
        true AS complete_column_set,
        count(is_fraud) FILTER ({sql.ALL_FINITE}) = n_rows AS numeric_and_finite,
        count(is_fraud) FILTER (NOT {sql.ANY_MISSING}) = n_rows AS no_nulls,
        count(*) FILTER ({sql.NON_NEGATIVE}) = n_rows AS non_negative_time_and_amount,
        count(*) FILTER (is_fraud NOT IN (0, 1)) = 0 AS binary_target,
        count(DISTINCT is_fraud) = 2 AS both_target_classes,
        n_fraud > 0 AND n_fraud * 20 <= n_rows AS fraud_rate_in_range
    FROM (SELECT unnest(['raw', 'train', 'model_valid', 'calibration']) AS dataset)
    LEFT JOIN {_assign_time_slices(relation)} ON dataset IN ('raw', slice_name)
    GROUP BY dataset)"""


SLICES = f"""(
    SELECT *, row_number() OVER (PARTITION BY slice_name ORDER BY place) - 1 AS row_position
    FROM {sql.simulate_drift(_assign_time_slices(sql.HISTORY), "slice_name = 'prod_3'")}
    WHERE (SELECT bool_and(fraud_rate_in_range) FROM {_validation_checks(sql.HISTORY)}))"""

IMPORT_CANONICAL_DATASET = f"""
SELECT 'transactions' AS source_name, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
    round_even({sql.share("n_fraud", "n_rows")}, 6) AS fraud_rate
FROM transactions"""

VALIDATE_DATASET = f"""
SELECT dataset, check_name, passed, n_rows, n_fraud, if(bool_and(passed) OVER (), 'passed', 'failed') AS overall_status
FROM (UNPIVOT {_validation_checks("transactions")} ON COLUMNS(* EXCLUDE (dataset, n_rows, n_fraud))
    INTO NAME check_name VALUE passed)"""

INGEST_TIME_SLICES = f"""
SELECT txn_id, slice_name, row_position, time_s, {", ".join(sql.SIGNAL_FEATURES)}, amount, is_fraud FROM {SLICES}"""

PREVIEW_TIME_SLICES = f"""
SELECT slice_name, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud, min(time_s) AS first_time_s,
    max(time_s) AS last_time_s, avg(is_fraud) AS fraud_rate,
    n_fraud > 0 AND n_fraud * 20 <= n_rows AS fraud_rate_in_range
FROM {_assign_time_slices(sql.HISTORY)} GROUP BY slice_name"""
