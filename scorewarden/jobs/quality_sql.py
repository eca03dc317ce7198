"""DuckDB reference queries for the batch data quality jobs."""

from scorewarden.jobs import common_sql as sql
from scorewarden.schema import MEASURES, VALUE_COLUMNS

_VIOLATION_CONDITIONS = {
    "numeric_and_finite": f"NOT {sql.ALL_FINITE} OR labelled AND is_fraud IS NULL",
    "no_nulls": f"{sql.ANY_MISSING} OR labelled AND is_fraud IS NULL",
    "non_negative_time_and_amount": f"NOT {sql.NON_NEGATIVE}",
    "binary_target": "is_fraud NOT IN (0, 1)",
}
_HAS_VIOLATION = " OR ".join(_VIOLATION_CONDITIONS.values())

BATCH_CONTRACT_GATE = f"""
SELECT batch, if(labelled, 'labeled', 'inference') AS contract_name, count(*) AS n_rows,
    count(*) FILTER ({_HAS_VIOLATION}) AS n_bad_rows,
    {sql.matching_names(strict_schema=f"bool_or({_HAS_VIOLATION})", **{name: f"bool_or({condition})" for name, condition in _VIOLATION_CONDITIONS.items()})}
        AS failed_checks,
    n_bad_rows = 0 AS passed
FROM (SELECT *, count(is_fraud) OVER (PARTITION BY batch) > 0 AS labelled FROM batch_rows)
GROUP BY batch, labelled"""

_VIOLATIONS = ", ".join(
    f"""CASE WHEN {name} IS NULL OR isnan({name}) THEN '{name}:null' WHEN isinf({name}) THEN '{name}:infinite'
        WHEN {name} < 0 AND '{name}' IN ('time_s', 'amount') THEN '{name}:negative' END"""
    for name in MEASURES
)

QUARANTINE_INVALID_ROWS = f"""
SELECT batch, row_position, txn_id, list_filter(
    [{_VIOLATIONS}, CASE WHEN is_fraud NOT IN (0, 1) THEN 'is_fraud:not_binary' END],
    lambda entry: entry IS NOT NULL) AS violations
FROM batch_rows WHERE NOT {sql.IS_VALID}"""

_DATASETS = """(
    SELECT *, 'transactions' AS source_table, 'raw' AS dataset FROM transactions
    UNION ALL BY NAME SELECT *, 'batch_rows' AS source_table, batch AS dataset FROM batch_rows)"""

DATASET_PROFILE = f"""
SELECT source_table, dataset, feature AS column_name, count(*) AS n_rows,
    count(*) FILTER (x IS NULL OR isnan(x)) AS n_null, count(*) FILTER (isinf(x)) AS n_infinite,
    count(*) FILTER (isfinite(x) AND (feature IN ('time_s', 'amount') AND x < 0
        OR feature = 'is_fraud' AND x NOT IN (0, 1))) AS n_out_of_range,
    min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value
FROM {sql.by_feature(_DATASETS, "source_table, dataset", VALUE_COLUMNS)}
GROUP BY ALL"""

BATCH_ORDER_AUDIT = """
WITH places AS (SELECT batch, row_number() OVER (ORDER BY batch_no, batch) AS place FROM batches),
delivered AS (
    SELECT batch, place, txn_id, if(isfinite(time_s), time_s, NULL) AS t FROM places LEFT JOIN batch_rows USING (batch))
SELECT batch, count(txn_id) AS n_rows, n_rows - count(DISTINCT txn_id) AS n_repeated,
    count(DISTINCT txn_id) FILTER (first_place < place) AS n_seen_before, count(*) FILTER (t < reached) AS n_early,
    min(t) AS min_time, max(t) AS max_time, n_rows > 0 AND n_repeated + n_seen_before + n_early = 0 AS passed
FROM (
    SELECT *, min(place) OVER (PARTITION BY txn_id) AS first_place,
        max(t) OVER (ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM delivered)
GROUP BY batch"""

_MISMATCHED_COLUMNS = sql.matching_names(
    **{
        c: f"r.{c} IS DISTINCT FROM p.{c}"
        for c in ("txn_id", "time_s", "amount", "is_fraud")
    }
)

PREDICTION_MISMATCHES = f"""
SELECT batch, row_position, CASE WHEN NOT delivered THEN 'unexpected' WHEN n_predictions = 0 THEN 'missing'
        WHEN n_predictions > 1 THEN 'repeated' WHEN len(different) > 0 THEN 'different' END AS problem,
    n_predictions, if(problem = 'different', different, []) AS different_columns
FROM (
    SELECT batch, row_position, count(r.txn_id) > 0 AS delivered, count(p.txn_id) AS n_predictions,
        any_value({_MISMATCHED_COLUMNS}) AS different
    FROM batch_rows r FULL JOIN predictions p USING (batch, row_position) GROUP BY batch, row_position)
WHERE problem IS NOT NULL"""

PREDICTION_CONTRACT_CHECK = f"""
WITH source AS (SELECT batch, count(*) AS n, count(is_fraud) > 0 AS labelled FROM batch_rows GROUP BY batch),
logged AS (
    SELECT batch, count(*) AS n, count(is_fraud) > 0 AS labelled, CASE
        WHEN bool_or(operating_threshold IS DISTINCT FROM {sql.LIVE_THRESHOLD}) THEN 'threshold'
        WHEN bool_or(promoted_model_id IS DISTINCT FROM 'gateway:v4') THEN 'model'
        WHEN bool_or(coalesce(batch_data_fingerprint != data_fingerprint, true)) THEN 'fingerprint'
        WHEN bool_or(coalesce(NOT isfinite(proba), true)) THEN 'proba'
        WHEN bool_or(coalesce(pred NOT IN (0, 1), true)) THEN 'binary'
        WHEN bool_or((pred = 1) != (proba >= {sql.LIVE_THRESHOLD})) THEN 'decision' END AS own_failure
    FROM predictions LEFT JOIN batches USING (batch) GROUP BY batch),
mismatches AS (
    SELECT batch, bool_or(problem != 'different') AS in_positions, bool_or(different_columns != ['txn_id']) AS in_values
    FROM ({PREDICTION_MISMATCHES}) GROUP BY batch)
SELECT batch, coalesce(source.n, 0) AS n_rows, coalesce(logged.n, 0) AS n_predictions, CASE
        WHEN n_rows != n_predictions THEN 'row_count' WHEN in_positions THEN 'positions'
        WHEN source.labelled != logged.labelled THEN 'label_presence' WHEN in_values THEN 'values'
        ELSE own_failure END AS failure,
    failure IS NULL AS passed
FROM source FULL JOIN logged USING (batch) LEFT JOIN mismatches USING (batch)"""
