"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected result in plain DuckDB SQL over the input tables, favouring clarity over
speed. They share no logic with the Spark code, and the tests compare the two. Every query here is a subquery.
"""

from collections.abc import Sequence

from scorewarden.schema import COMPONENTS, FEATURES, MEASURES

ALL_FINITE = (
    "coalesce(" + " AND ".join(f"isfinite({name})" for name in MEASURES) + ", false)"
)
ANY_MISSING = (
    "(" + " OR ".join(f"coalesce(isnan({name}), true)" for name in MEASURES) + ")"
)
NON_NEGATIVE = "coalesce(time_s >= 0 AND amount >= 0 AND NOT isnan(time_s) AND NOT isnan(amount), false)"
IS_VALID = f"({ALL_FINITE} AND {NON_NEGATIVE} AND coalesce(is_fraud IN (0, 1), true))"
IS_PRODUCTION = "starts_with(batch, 'prod_')"

HISTORY = f"(FROM transactions WHERE {IS_VALID} AND is_fraud IS NOT NULL)"
PAYMENTS = f"(FROM batch_rows WHERE {IS_VALID})"
PRODUCTION_PAYMENTS = f"(FROM {PAYMENTS} WHERE {IS_PRODUCTION})"
CALIBRATION_PAYMENTS = (
    f"(FROM {PAYMENTS} WHERE batch = 'calibration' AND is_fraud IS NOT NULL)"
)

LIVE_THRESHOLD = "(SELECT threshold FROM model_versions WHERE model_id = 'gateway:v4')"
SCORES = (
    f"(SELECT *, {LIVE_THRESHOLD} AS threshold FROM predictions WHERE isfinite(proba))"
)
LABELLED_SCORES = f"(FROM {SCORES} WHERE is_fraud IN (0, 1))"
CALIBRATION_SCORES = f"(FROM {SCORES} WHERE batch = 'calibration')"

FINAL_LABELS = """(
    SELECT txn_id, first(is_fraud ORDER BY labeled_at DESC, is_fraud DESC) AS final_label
    FROM label_events WHERE is_fraud IN (0, 1) GROUP BY txn_id)"""

MODEL_INPUTS = (*COMPONENTS, "((amount - amount_mean) / amount_scale)")
SIGNAL_FEATURES = ("v4", "v10", "v11", "v12", "v14", "v17")
SEVERITY = "list_position(['ok', 'warning', 'retrain'], status)"


def share(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def matching_names(**conditions: str) -> str:
    """Build a list expression containing the names whose condition is true."""
    entries = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{entries}], lambda name: name IS NOT NULL)"


def linear_scores(
    relation: str, model_filter: str = "model_id = 'card-risk:v3'"
) -> str:
    """Cross join the rows with the selected models, adding each model's registry columns and ``proba``."""
    terms = " + ".join(
        f"coefficients[{index}] * {value}"
        for index, value in enumerate(MODEL_INPUTS, start=1)
    )
    return f"(SELECT *, 1 / (1 + exp(-(intercept + ({terms})))) AS proba FROM {relation}, model_versions WHERE {model_filter})"


def simulate_drift(relation: str, where: str) -> str:
    features = ", ".join(
        f"if({where}, {v} + 2.5 + if(is_fraud = 1, 2.5, 0), {v}) AS {v}"
        for v in SIGNAL_FEATURES
    )
    amount = f"if({where}, round_even(least(amount * 3, 25691) * 100, 0) / 100, amount) AS amount"
    return f"(SELECT * REPLACE ({features}, {amount}) FROM {relation})"


def metrics(scores: str, keys: str) -> str:
    """Compute all classification metrics per group from ``proba``, ``threshold`` and ``is_fraud``."""
    return f"""(
    SELECT {keys}, count(*) AS n_rows,
        count(*) FILTER (proba >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (proba >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (proba < threshold AND is_fraud = 1) AS fn,
        count(*) FILTER (proba < threshold AND is_fraud = 0) AS tn,
        {share("tp", "tp + fp")} AS precision_score,
        {share("tp", "tp + fn")} AS recall,
        {share("2 * tp", "2 * tp + fp + fn")} AS f1,
        {share("fp", "fp + tn")} AS false_positive_rate,
        {share("fn", "fn + tp")} AS false_negative_rate,
        (100 * fn + fp)::DOUBLE AS business_cost,
        if(fp + tn > 0, avg(precision_here) FILTER (is_fraud = 1), NULL) AS pr_auc,
        avg(legit_beaten) FILTER (is_fraud = 1) / nullif(fp + tn, 0) AS roc_auc
    FROM (
        SELECT {keys}, proba, threshold, is_fraud,
            avg(is_fraud) OVER (PARTITION BY {keys} ORDER BY proba DESC) AS precision_here,
            sum(1 - is_fraud) OVER (PARTITION BY {keys} ORDER BY proba)
                - sum(1 - is_fraud) OVER (PARTITION BY {keys}, proba) / 2 AS legit_beaten
        FROM {scores})
    GROUP BY {keys})"""


def threshold_sweep(scores: str) -> str:
    """Compute confusion matrix counts and cost per batch and grid threshold."""
    return f"""(
    SELECT batch, step_no, threshold,
        count(*) FILTER (proba >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (proba >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (proba < threshold AND is_fraud = 1) AS fn,
        count(*) FILTER (proba < threshold AND is_fraud = 0) AS tn,
        (100 * fn + fp)::DOUBLE AS business_cost,
        {share("tp", "tp + fp")} AS precision_score,
        {share("tp", "tp + fn")} AS recall
    FROM (SELECT batch, proba, is_fraud FROM {scores}),
        (SELECT range::INT AS step_no, 0.01::DOUBLE + range * 0.01::DOUBLE AS threshold FROM range(99))
    GROUP BY batch, step_no, threshold)"""


def best_threshold(scores: str, miss_cost: int = 100) -> str:
    return f"(SELECT threshold FROM {threshold_sweep(scores)} ORDER BY {miss_cost} * fn + fp, threshold LIMIT 1)"


def by_feature(relation: str, key: str = "0", columns: Sequence[str] = FEATURES) -> str:
    """Unpivot the columns to long format: the key, ``feature`` and its value ``x``."""
    values = ", ".join(columns)
    return f"(SELECT {key}, unnest({list(columns)}) AS feature, unnest([{values}])::DOUBLE AS x FROM {relation})"


def decile_bins(reference: str, columns: Sequence[str] = FEATURES) -> str:
    return f"""(
    WITH ordered AS (
        SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS top
        FROM {by_feature(reference, columns=columns)} GROUP BY feature),
    cut AS (
        SELECT feature, xs, list_sort(list_distinct(list_transform(range(11), lambda k:
            xs[k * top // 10 + 1] + (xs[(k * top + 9) // 10 + 1] - xs[k * top // 10 + 1]) * (k * top % 10 / 10)
        )))[2:-2] AS edges
        FROM ordered)
    SELECT feature, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge,
        len(list_filter(xs, lambda x: coalesce(x >= edges[bin_no], true) AND coalesce(x < edges[bin_no + 1], true)))
            AS n_reference
    FROM (SELECT *, unnest(range(len(edges) + 1)) AS bin_no FROM cut))"""


def histograms(
    reference: str, current: str, key: str = "batch", columns: Sequence[str] = FEATURES
) -> str:
    return f"""(
    SELECT {key}, feature, bin_no,
        count(*) FILTER (coalesce(x >= lower_edge, true) AND coalesce(x < upper_edge, true)) AS n_rows,
        n_rows / count(*) AS batch_share, any_value(reference_share) AS reference_share
    FROM {by_feature(current, key, columns)}
    JOIN (SELECT *, n_reference / sum(n_reference) OVER (PARTITION BY feature) AS reference_share
        FROM {decile_bins(reference, columns)}) USING (feature)
    WHERE isfinite(x) GROUP BY {key}, feature, bin_no)"""


def population_stability_index(
    reference: str, current: str, key: str = "batch", columns: Sequence[str] = FEATURES
) -> str:
    """Compute ``n_rows``, ``exact_psi``, the rounded ``psi`` and the ``drifted`` flag per group and feature."""
    return f"""(
    SELECT {key}, feature, sum(n_rows)::BIGINT AS n_rows, sum((c - r) * ln(c / r)) AS exact_psi,
        round(exact_psi, 4) AS psi, exact_psi > 0.2 AS drifted
    FROM (SELECT *, greatest(batch_share, 1e-6) AS c, greatest(reference_share, 1e-6) AS r
        FROM {histograms(reference, current, key, columns)})
    GROUP BY {key}, feature)"""


def drift_summary(reference: str, current: str, key: str = "batch") -> str:
    return f"""(
    SELECT {key}, (count(*) FILTER (drifted))::INT AS n_drifted, round(100 * n_drifted / 29, 1) AS pct_drifted_features,
        max(psi) FILTER (feature = 'amount') AS amount_psi
    FROM {population_stability_index(reference, current, key)} GROUP BY {key})"""


def decisions(summaries: str) -> str:
    """Add ``drop_pct``, ``reason_codes`` and ``status`` to summaries that have a ``baseline_pr_auc`` column."""
    codes = matching_names(
        LABELS_PENDING="label_status != 'available'",
        PERFORMANCE_METRICS_UNAVAILABLE="label_status = 'available' AND NOT measured",
        PR_AUC_DROP="measured AND drop_pct > 10",
        RECALL_BELOW_FLOOR="measured AND recall < 0.75",
        FEATURE_DRIFT_RETRAIN="pct_drifted_features > 50",
        FEATURE_DRIFT_WARNING="pct_drifted_features BETWEEN 25 AND 50",
    )
    return f"""(
    SELECT *, if(len(codes) = 0, ['WITHIN_THRESHOLDS'], codes) AS reason_codes,
        CASE WHEN measured AND (drop_pct > 10 OR recall < 0.75) OR pct_drifted_features > 50 THEN 'retrain'
            WHEN pct_drifted_features >= 25 THEN 'warning' ELSE 'ok' END AS status
    FROM (SELECT *, {codes} AS codes FROM (
        SELECT *, (100 * (baseline_pr_auc - pr_auc)) / baseline_pr_auc AS drop_pct,
            coalesce(label_status = 'available' AND isfinite(pr_auc) AND isfinite(recall)
                AND isfinite(baseline_pr_auc) AND baseline_pr_auc != 0, false) AS measured
        FROM {summaries})))"""


def worst_status(window: str = "") -> str:
    return f"['ok', 'warning', 'retrain'][max({SEVERITY}) {window}]"
