"""Review rules that classify batch summaries as ``ok``, ``warning`` or ``retrain``. Decisions are advisory only."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame

from scorewarden.config import ReviewLimits
from scorewarden.functions.documents import (
    has_non_finite,
    to_json_with_nulls,
    sorted_struct,
)
from scorewarden.functions.expressions import (
    constant,
    double,
    fails,
    all_finite,
    finite_or_null,
    first_matching_name,
    format_fixed_point,
    aliased_columns,
    matching_names,
    text,
)
from scorewarden.operators.joins import first_per_key, lookup_join
from scorewarden.operators.ordering import with_rank
from scorewarden.operators.quantiles import (
    MEDIAN,
    exact_quantile,
    with_cumulative_counts,
    value_counts,
)
from scorewarden.session import materialize
from scorewarden.sources.archive import OBSERVED_FIELDS

STATUSES = ("ok", "warning", "retrain")
ALERT_LEVELS = {"warning": "notice", "retrain": "warning"}
SUMMARY_KEY = ["run_id", "batch_no"]
DOCUMENT_FIELDS = ("label_status", "status", "reason_codes", "reasons", "observed")
EXPORTED_FIELDS = (
    "batch_no",
    "n_rows",
    "label_status",
    "amount_psi",
    "prediction_psi",
    *OBSERVED_FIELDS,
)
ROLLING_BATCHES = 3

_STATUS_ARRAY = constant(STATUSES, "array<string>")
_LABELS_AVAILABLE = "label_status = 'available'"
_HAS_VALID_METRICS = f"({_LABELS_AVAILABLE} AND {all_finite('pr_auc', 'recall', 'baseline_pr_auc')} AND baseline_pr_auc != 0)"


def percent_drop(baseline: str) -> str:
    """Return SQL for the percentage drop in PR-AUC from ``baseline``.

    Defined in one place because the order of floating-point operations affects results right at the threshold.
    """
    return f"try_divide(100 * ({baseline} - pr_auc), {baseline})"


def severity(status: str) -> str:
    """Return SQL that maps known statuses to severity 1, 2 or 3, and unknown statuses to 0."""
    return f"int(array_position({_STATUS_ARRAY}, {status}))"


def status_from_severity(severity_level: str) -> str:
    """Return SQL that maps a severity level back to its status, or to null for 0."""
    return f"get({_STATUS_ARRAY}, {severity_level} - 1)"


def worst_status(statuses: Iterable[str]) -> str | None:
    """Return the most severe status, ignoring values not in ``STATUSES``, or None if there is none."""
    return max(
        (status for status in statuses if status in STATUSES),
        key=STATUSES.index,
        default=None,
    )


def _build_reason_conditions(limits: ReviewLimits) -> dict[str, str]:
    """Return the SQL condition for each reason code, in reporting order."""
    warning_threshold = double(limits.warning_drift_pct)
    retrain_threshold = double(limits.retrain_drift_pct)
    return {
        "LABELS_PENDING": fails(_LABELS_AVAILABLE),
        "PERFORMANCE_METRICS_UNAVAILABLE": f"{_LABELS_AVAILABLE} AND NOT {_HAS_VALID_METRICS}",
        "PR_AUC_DROP": f"{_HAS_VALID_METRICS} AND {percent_drop('baseline_pr_auc')} > {double(limits.pr_auc_drop_pct)}",
        "RECALL_BELOW_FLOOR": f"{_HAS_VALID_METRICS} AND recall < {double(limits.recall_floor)}",
        "FEATURE_DRIFT_RETRAIN": f"pct_drifted_features > {retrain_threshold}",
        "FEATURE_DRIFT_WARNING": f"pct_drifted_features >= {warning_threshold} AND pct_drifted_features <= {retrain_threshold}",
    }


def decide(summaries: DataFrame, limits: ReviewLimits) -> DataFrame:
    """Add ``status`` and ``reason_codes`` to summaries, which must include ``baseline_pr_auc``."""
    status_conditions = {
        "retrain": "arrays_overlap(_codes, array('PR_AUC_DROP', 'RECALL_BELOW_FLOOR', 'FEATURE_DRIFT_RETRAIN'))",
        "warning": "array_contains(_codes, 'FEATURE_DRIFT_WARNING')",
    }
    return summaries.select(
        "*",
        *aliased_columns(
            _codes=matching_names(_build_reason_conditions(limits)),
            status=first_matching_name(status_conditions, "ok"),
            reason_codes="IF(size(_codes) = 0, array('WITHIN_THRESHOLDS'), _codes)",
        ),
    ).drop("_codes")


def format_log_value(value: str, digits: int) -> str:
    """Return SQL that formats a number for the audit log, using ``n/a`` for null or non-finite values."""
    return f"IF({all_finite(value)}, {format_fixed_point(value, digits)}, 'n/a')"


def with_decision_details(
    decisions: DataFrame, batch_name: str, limits: ReviewLimits
) -> DataFrame:
    """Add the audit evidence columns for each decision.

    These are the ``observed`` and ``baseline`` structs, human-readable ``reasons``, and ``log_line``, a Markdown
    table row whose first cell is the expression ``batch_name``.
    """
    # Audit log message for each reason code.
    reason_messages = {
        "LABELS_PENDING": "'labels pending; performance rules were not evaluated'",
        "PERFORMANCE_METRICS_UNAVAILABLE": "'available labels contain one class; performance rules were not evaluated'",
        "PR_AUC_DROP": f"concat('PR-AUC drop ', _drop, '% exceeds {limits.pr_auc_drop_pct:g}%')",
        "RECALL_BELOW_FLOOR": f"concat('recall ', _recall, ' is below {limits.recall_floor:g}')",
        "FEATURE_DRIFT_RETRAIN": f"concat(_drift, ' feature drift exceeds {limits.retrain_drift_pct:g}%')",
        "FEATURE_DRIFT_WARNING": "concat(_drift, ' feature drift is in the warning band')",
        "WITHIN_THRESHOLDS": "'all available signals are within thresholds'",
    }
    formatted_metrics = {
        "_drop": format_fixed_point(percent_drop("baseline_pr_auc"), 1),
        "_pr_auc": format_log_value("pr_auc", 3),
        "_recall": format_log_value("recall", 3),
        "_drift": f"concat({format_fixed_point('pct_drifted_features', 1)}, '%')",
    }
    observed = {name: name for name in OBSERVED_FIELDS} | {
        name: finite_or_null(name) for name in ("pr_auc", "recall")
    }
    baseline = {name: name for name in ("promoted_model_id", "operating_threshold")}
    baseline["pr_auc"] = finite_or_null("baseline_pr_auc")
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {message}" for code, message in reason_messages.items()
    )
    cells = f"""{batch_name}, label_status, _pr_auc, _recall, _drift, status,
        array_join(reason_codes, ', '), array_join(reasons, '; ')"""
    return (
        decisions.select(
            "*",
            *aliased_columns(
                **formatted_metrics,
                observed=sorted_struct(observed),
                baseline=sorted_struct(baseline),
            ),
        )
        .select(
            "*",
            *aliased_columns(
                reasons=f"transform(reason_codes, code -> CASE code {when_clauses} END)"
            ),
        )
        .select(
            "*",
            *aliased_columns(log_line=f"concat('| ', concat_ws(' | ', {cells}), ' |')"),
        )
        .drop(*formatted_metrics)
    )


def log_header(title: str) -> str:
    """Return SQL for the audit log header, using ``promoted_model_id``, ``operating_threshold`` and ``baseline_pr_auc``."""
    template = (
        "# Review of %s\n\nModel %s flags from %s on. Its baseline PR-AUC is %s.\n\n"
        "| batch | labels | PR-AUC | recall | drifted features | status | codes | reasons |\n"
        + "| --- " * 8
        + "|"
    )
    formatted_values = f"{format_log_value('operating_threshold', 2)}, {format_log_value('baseline_pr_auc', 4)}"
    return f"format_string({text(template)}, {title}, promoted_model_id, {formatted_values})"


def log_footer(limits: ReviewLimits) -> str:
    """Return SQL for the audit log footer, using ``overall_status``."""
    explanation = (
        f". Retraining is recommended when PR-AUC drops by more than {limits.pr_auc_drop_pct:g}%, recall is below "
        f"{limits.recall_floor:g}, or more than {limits.retrain_drift_pct:g}% of the features drift; warnings start "
        f"at {limits.warning_drift_pct:g}%. A person decides whether to follow the recommendation.\n"
    )
    return f"concat('\\nOverall status: ', overall_status, {text(explanation)})"


def get_latest_summaries(summaries: DataFrame) -> DataFrame:
    """Deduplicate summaries, keeping the highest revision for each run and batch."""
    return first_per_key(summaries, SUMMARY_KEY, "revision DESC")


def with_baseline(summaries: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Add the model's ``baseline_pr_auc``, and ``error_kind`` where a summary doesn't match its operating point."""
    error_conditions = {
        "model": "threshold IS NULL OR promoted_model_id != model_id",
        "threshold": "operating_threshold != threshold",
    }
    joined = summaries.join(
        model_versions.select("model_id", "threshold", "baseline_pr_auc"),
        "model_id",
        "left",
    )
    return joined.select(
        "*", *aliased_columns(error_kind=first_matching_name(error_conditions))
    ).drop("threshold")


def aggregate_run_statuses(decisions: DataFrame) -> DataFrame:
    """Aggregate decisions to one status and alert per run. Any ``error_kind`` sets the run's status to ``error``."""
    run_stats = decisions.groupBy("run_id").agg(
        *aliased_columns(
            n_batches="count(*)",
            warnings="count_if(status = 'warning')",
            retrains="count_if(status = 'retrain')",
            worst=status_from_severity(f"max({severity('status')})"),
            error_batch_no="min(IF(error_kind IS NULL, NULL, batch_no))",
            first_model_error="min(IF(error_kind = 'model', batch_no, NULL))",
        )
    )
    is_valid = "error_batch_no IS NULL"
    error_conditions = {
        "model": "error_batch_no = first_model_error",
        "threshold": f"NOT {is_valid}",
    }
    return run_stats.select(
        "run_id",
        "n_batches",
        *aliased_columns(
            n_warning=f"IF({is_valid}, warnings, NULL)",
            n_retrain=f"IF({is_valid}, retrains, NULL)",
            overall_status=f"IF({is_valid}, worst, 'error')",
            alert=f"{constant(ALERT_LEVELS, 'map<string, string>')}[overall_status]",
            error_batch_no="error_batch_no",
            error_kind=first_matching_name(error_conditions),
        ),
    )


def export_documents(summaries: DataFrame) -> DataFrame:
    """Serialize each run's summaries to a JSON array in batch order, rejecting runs with NaN or infinite values.

    Each document is a single value, so one task must assemble it. Entries are serialized beforehand, and rejected
    runs are filtered out before ``collect_list``.
    """
    n_non_finite = " + ".join(
        f"int({has_non_finite(name, summaries.schema[name].dataType)})"
        for name in EXPORTED_FIELDS
    )
    entry = to_json_with_nulls(sorted_struct({name: name for name in EXPORTED_FIELDS}))
    entries = materialize(
        summaries.select(
            *SUMMARY_KEY, *aliased_columns(n_bad=n_non_finite, entry=entry)
        )
    )
    runs = entries.groupBy("run_id").agg(
        *aliased_columns(n_batches="count(*)", n_bad_values="sum(n_bad)")
    )
    sorted_entries = "sort_array(collect_list(struct(batch_no, entry))).entry"
    documents = (
        lookup_join(
            entries,
            runs.filter("n_bad_values > 0").select("run_id"),
            ["run_id"],
            "left_anti",
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                document=f"concat('[', array_join({sorted_entries}, ','), ']\\n')"
            )
        )
    )
    status = aliased_columns(status="IF(n_bad_values = 0, 'written', 'refused')")
    return runs.select("*", *status).join(documents, "run_id", "left")


def compare_to_rolling_baseline(
    summaries: DataFrame, limits: ReviewLimits
) -> DataFrame:
    """Compare each valid summary's PR-AUC with the rolling mean of the preceding valid summaries in its run.

    A summary is valid if it has labels and a finite PR-AUC. Each is exploded to its own rank and the next
    ``ROLLING_BATCHES`` ranks, which avoids shuffling a long run into a single partition.
    """
    valid_summaries = materialize(
        summaries.filter(f"{_LABELS_AVAILABLE} AND {all_finite('pr_auc')}").select(
            *SUMMARY_KEY, "pr_auc"
        )
    )
    rolling_sum = " + ".join(
        f"sum(IF(age = {lag}, pr_auc, 0))" for lag in range(ROLLING_BATCHES, 0, -1)
    )
    return (
        with_rank(valid_summaries, ["run_id"], ["batch_no"])
        .select("*", *aliased_columns(age=f"explode(sequence(0, {ROLLING_BATCHES}))"))
        .groupBy("run_id", *aliased_columns(place="rank + age"))
        .agg(
            *aliased_columns(
                batch_no="max(IF(age = 0, batch_no, NULL))",
                pr_auc="max(IF(age = 0, pr_auc, NULL))",
                n_history="int(count_if(age > 0))",
                rolling_baseline=f"try_divide({rolling_sum}, count_if(age > 0))",
            )
        )
        .filter("batch_no IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                drop_pct=f"bround({percent_drop('rolling_baseline')}, 6)",
                dropped=f"coalesce(drop_pct > {double(limits.pr_auc_drop_pct)}, false)",
            ),
        )
        .drop("place")
    )


def summarize_healthy_batch_drift(
    summaries: DataFrame, limits: ReviewLimits
) -> DataFrame:
    """Summarize feature drift and false alarms per model for batches that passed both performance rules."""
    rules = _build_reason_conditions(limits)
    healthy = summaries.filter(
        f"{_HAS_VALID_METRICS} AND NOT ({rules['PR_AUC_DROP']} OR {rules['RECALL_BELOW_FLOOR']})"
    )
    cumulative_counts = with_cumulative_counts(
        value_counts(healthy, ["model_id"], "pct_drifted_features"), ["model_id"]
    )
    return (
        cumulative_counts.select("*", *aliased_columns(pct_drifted_features="value"))
        .groupBy("model_id")
        .agg(
            *aliased_columns(
                n_healthy="sum(n)",
                median_pct=exact_quantile(MEDIAN),
                p95_pct=exact_quantile(Fraction(95, 100)),
                max_pct="max(value)",
                n_false_warnings=f"sum(IF({rules['FEATURE_DRIFT_WARNING']}, n, 0))",
                n_false_retrains=f"sum(IF({rules['FEATURE_DRIFT_RETRAIN']}, n, 0))",
            )
        )
    )
