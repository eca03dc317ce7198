"""DuckDB reference queries for the drift jobs."""

from collections.abc import Sequence

from scorewarden.jobs import common_sql as sql
from scorewarden.schema import FEATURES

_REPORT_COLUMNS = (*FEATURES, "is_fraud")
_RAW_PRODUCTION_ROWS = f"(FROM batch_rows WHERE {sql.IS_PRODUCTION})"
_PRODUCTION_SCORES = f"(FROM {sql.SCORES} WHERE {sql.IS_PRODUCTION})"


def _distribution_distances(relation: str, columns: Sequence[str]) -> str:
    return f"""(
    WITH own AS (FROM {sql.by_feature(relation, "batch", columns)} WHERE isfinite(x)),
    pooled AS (
        SELECT batch, feature, x, 0 AS in_reference FROM own
        UNION ALL
        SELECT batch, feature, x, 1
        FROM {sql.by_feature(sql.HISTORY, columns=columns)}
        JOIN (SELECT DISTINCT batch, feature FROM own) USING (feature))
    SELECT batch, feature, n::BIGINT AS n_reference, m::BIGINT AS n_rows, max(gap) AS ks_stat
    FROM (
        SELECT batch, feature, sum(in_reference) OVER whole AS n, sum(1 - in_reference) OVER whole AS m,
            abs(sum(in_reference) OVER (whole ORDER BY x) / n
                - sum(1 - in_reference) OVER (whole ORDER BY x) / m) AS gap
        FROM pooled WINDOW whole AS (PARTITION BY batch, feature))
    WHERE n > 0 GROUP BY ALL)"""


REFERENCE_BINS = f"SELECT * FROM {sql.decile_bins(sql.HISTORY)}"

BATCH_HISTOGRAMS = (
    f"SELECT * FROM {sql.histograms(sql.HISTORY, sql.PRODUCTION_PAYMENTS)}"
)

FEATURE_PSI = f"""
SELECT batch, feature, psi, drifted,
    round(100 * sum(drifted::INT) OVER (PARTITION BY batch) / 29, 1) AS pct_drifted_features
FROM {sql.population_stability_index(sql.HISTORY, sql.PRODUCTION_PAYMENTS)}"""

# For t < 0.1 the tail probability is 1 to well beyond four decimals; otherwise 100 series terms are sufficient.
FEATURE_KS = f"""
SELECT * EXCLUDE (t), if(t < 0.1, 1, round(2 * list_sum(list_transform(
    range(1, 101), lambda j: pow(-1, j - 1) * exp(-2 * j * j * t * t))), 4)) AS ks_pvalue
FROM (
    SELECT *, ks_stat * sqrt(n_reference * n_rows / (n_reference + n_rows)) AS t
    FROM {_distribution_distances(sql.PRODUCTION_PAYMENTS, FEATURES)})"""

PREDICTION_PSI = f"""
SELECT batch, count(*) AS n_rows, any_value(psi) AS psi
FROM {_PRODUCTION_SCORES}
LEFT JOIN {sql.population_stability_index(sql.CALIBRATION_SCORES, _PRODUCTION_SCORES, columns=["proba"])} USING (batch)
GROUP BY batch"""

TARGET_DRIFT = f"""
SELECT *, target_rate - baseline_target_rate AS target_rate_delta
FROM (
    SELECT batch, count(*) AS n_rows, count(is_fraud) AS n_labeled,
        if(n_rows = n_labeled, 'available', 'pending') AS label_status,
        if(n_rows = n_labeled, avg(is_fraud), NULL) AS target_rate,
        if(n_rows = n_labeled, (SELECT avg(is_fraud) FROM {sql.HISTORY}), NULL) AS baseline_target_rate
    FROM {sql.PRODUCTION_PAYMENTS} GROUP BY batch)"""

COLUMN_DRIFT_REPORT = f"""
SELECT batch, feature AS column_name, * EXCLUDE (batch, feature)
FROM (
    SELECT batch, feature, count(y) AS n_finite, count(*) - count(y) AS n_missing, avg(y) AS batch_mean,
        stddev_pop(y) AS batch_std, min(y) AS batch_min, max(y) AS batch_max
    FROM (SELECT *, if(isfinite(x), x, NULL) AS y FROM {sql.by_feature(_RAW_PRODUCTION_ROWS, "batch", _REPORT_COLUMNS)}) GROUP BY ALL)
JOIN (
    SELECT feature, avg(x) AS ref_mean, stddev_pop(x) AS ref_std, min(x) AS ref_min, max(x) AS ref_max
    FROM {sql.by_feature(sql.HISTORY, columns=_REPORT_COLUMNS)} GROUP BY ALL) USING (feature)
LEFT JOIN (SELECT batch, feature, exact_psi AS psi FROM {sql.population_stability_index(sql.HISTORY, _RAW_PRODUCTION_ROWS, columns=_REPORT_COLUMNS)})
    USING (batch, feature)
LEFT JOIN (SELECT batch, feature, ks_stat FROM {_distribution_distances(_RAW_PRODUCTION_ROWS, _REPORT_COLUMNS)}) USING (batch, feature)
WHERE feature != 'is_fraud' OR n_finite > 0"""
