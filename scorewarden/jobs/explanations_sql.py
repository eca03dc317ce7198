"""DuckDB reference queries for the linear model explanation jobs."""

from scorewarden.jobs import common_sql as sql
from scorewarden.schema import FEATURES

_INPUTS = f"""(
    SELECT batch, row_position, txn_id, proba, threshold, unnest({list(FEATURES)}) AS feature,
        unnest(range({len(FEATURES)})) AS feature_no, unnest([{", ".join(sql.MODEL_INPUTS)}]) AS x,
        unnest(coefficients) AS coefficient
    FROM {sql.linear_scores(sql.PAYMENTS)})"""

ATTRIBUTION_BY_BATCH = f"""
SELECT * EXCLUDE (feature_no),
    (row_number() OVER (PARTITION BY batch ORDER BY round(mean_abs_attribution, 9) DESC, feature_no))::INT
        AS feature_rank,
    (row_number() OVER (PARTITION BY batch ORDER BY round(coefficient_importance, 9) DESC, feature_no))::INT
        AS coefficient_rank
FROM (
    SELECT batch, feature, feature_no, avg(abs(coefficient * (x - centre))) AS mean_abs_attribution,
        abs(any_value(coefficient)) * stddev_pop(x) AS coefficient_importance
    FROM (SELECT *, avg(x) OVER (PARTITION BY batch, feature) AS centre FROM {_INPUTS})
    GROUP BY batch, feature, feature_no)"""

ATTRIBUTION_DRIFT = f"""
WITH means AS (
    SELECT batch, feature, feature_no, count(*) AS n_rows, avg(coefficient * (x - centre)) AS attribution_shift,
        avg(abs(coefficient * (x - centre))) AS batch_mean_abs
    FROM {_INPUTS}
    JOIN (SELECT feature, avg(x) AS centre FROM {_INPUTS} WHERE batch = 'calibration' GROUP BY feature) USING (feature)
    GROUP BY ALL)
SELECT batch, feature, n_rows, attribution_shift, calibration_mean_abs, batch_mean_abs,
    (row_number() OVER (PARTITION BY batch ORDER BY round(abs(attribution_shift), 9) DESC, feature_no))::INT
        AS shift_rank,
    psi, drifted
FROM means
JOIN (SELECT feature, batch_mean_abs AS calibration_mean_abs FROM means WHERE batch = 'calibration') USING (feature)
LEFT JOIN (SELECT batch, feature, psi, drifted FROM {sql.population_stability_index(sql.HISTORY, sql.PRODUCTION_PAYMENTS)}) USING (batch, feature)
WHERE {sql.IS_PRODUCTION}"""

FLAG_REASONS = f"""
SELECT batch, row_position,
    (row_number() OVER (PARTITION BY batch, row_position
        ORDER BY abs(coefficient * (x - centre)) DESC, feature_no))::INT AS reason_rank,
    txn_id, feature, coefficient * (x - centre) AS contribution, proba
FROM {_INPUTS}
JOIN (SELECT feature, avg(x) AS centre FROM {_INPUTS} WHERE batch = 'calibration' GROUP BY feature) USING (feature)
WHERE {sql.IS_PRODUCTION} AND proba >= threshold
QUALIFY reason_rank <= 15"""
