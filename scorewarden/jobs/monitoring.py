"""Jobs that monitor the live model using the input batches and its prediction log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters, fingerprint
from scorewarden.functions.expressions import (
    EMPTY_STRING_ARRAY,
    double,
    aliased_columns,
    is_in,
    text,
)
from scorewarden.functions.hashing import content_fingerprint
from scorewarden.functions.payments import IS_CALIBRATION, IS_PRODUCTION
from scorewarden.jobs.catalogue import job
from scorewarden.models.store import OperatingPoint, load_registered_operating_point
from scorewarden.operators import psi
from scorewarden.operators.decisions import ALERT_LEVELS, decide, worst_status
from scorewarden.plans import monitoring
from scorewarden.session import run_concurrently, materialize
from scorewarden.sources.archive import DOCUMENT_NAMES
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


@job
def monitor_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Summarise feature, score, target and performance drift for each production batch with valid predictions."""
    inputs = InputReader(spark, data_dir)
    output_dir = Location.for_output(spark, output)
    operating_point = load_registered_operating_point(inputs, params.models.live)
    eligibility, feature_drift_df, summaries_df = _summarize_admitted(
        inputs,
        operating_point,
        params,
        lambda reference_df, current_df: monitoring.compute_feature_drift(
            reference_df, current_df, params.drift
        ),
    )
    run_concurrently(
        spark,
        lambda: Table(output_dir / "refused_batches", "json").replace(
            eligibility.refusals
        ),
        lambda: Table(output_dir / "drift_details", "json").replace(
            monitoring.with_feature_detail(summaries_df, feature_drift_df)
        ),
        lambda: Table(output_dir / "drift_summaries", "json").replace(
            summaries_df.withColumnsRenamed(DOCUMENT_NAMES)
        ),
    )
    return summaries_df


@job
def scheduled_batch_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Review every registered production batch, upsert the review history and alert on the most severe status.

    A batch without rows is ``empty``, and one that can't be monitored is ``refused``; neither affects other batches.
    """
    inputs = InputReader(spark, data_dir)
    output_dir = Location.for_output(spark, output)
    operating_point = load_registered_operating_point(inputs, params.models.live)

    def compute_feature_psi(
        reference_df: DataFrame, current_df: DataFrame
    ) -> DataFrame:
        bins = monitoring.resolve_feature_bins(reference_df, params.drift)
        return psi.feature_drift(current_df, ["batch"], bins, params.drift).filter(
            "psi IS NOT NULL"
        )

    eligibility, _, summaries_df = _summarize_admitted(
        inputs, operating_point, params, compute_feature_psi
    )
    decisions_df = decide(
        summaries_df.select(
            "*",
            *aliased_columns(baseline_pr_auc=double(operating_point.baseline_pr_auc)),
        ),
        params.limits,
    )
    review_df = materialize(_add_unmonitored_batches(decisions_df, eligibility, inputs))
    statuses, *_ = run_concurrently(
        spark,
        review_df.select("status").distinct().collect,
        lambda: Table(output_dir / "summary_history", keys=["batch"]).upsert(
            summaries_df
        ),
        lambda: Table(output_dir / "decision_history", keys=["batch"]).upsert(
            review_df
        ),
    )
    overall_status = worst_status(row.status for row in statuses)
    if overall_status in ALERT_LEVELS:
        _write_alert(overall_status, review_df, operating_point, output_dir)
    return review_df.select("*", *aliased_columns(overall_status=text(overall_status)))


def _add_unmonitored_batches(
    decisions_df: DataFrame,
    eligibility: monitoring.BatchEligibility,
    inputs: InputReader,
) -> DataFrame:
    """Return a review row for every registered production batch, including empty and rejected batches."""
    batch_sizes_df = eligibility.batches.select(
        "batch", *aliased_columns(size="n_rows")
    )
    registered_df = (
        inputs.table("batches", IS_PRODUCTION)
        .join(batch_sizes_df, "batch", "left")
        .join(decisions_df, "batch", "left")
    )
    status_columns = aliased_columns(
        status="coalesce(status, IF(size IS NULL, 'empty', 'refused'))",
        reason_codes=f"coalesce(reason_codes, {EMPTY_STRING_ARRAY})",
    )
    metric_columns = ("pct_drifted_features", "pr_auc", "recall")
    return registered_df.select(
        "batch",
        *aliased_columns(n_rows="coalesce(size, 0)"),
        *metric_columns,
        *status_columns,
    )


def _write_alert(
    overall_status: str,
    review_df: DataFrame,
    operating_point: OperatingPoint,
    output_dir: Location,
) -> None:
    """Write the alerting batches, then the alert. Both paths use content hashes, so reruns don't duplicate alerts."""
    findings_df = review_df.filter(is_in("status", ALERT_LEVELS)).select(
        "batch", "status", "reason_codes"
    )
    n_batches, findings_hash = findings_df.selectExpr(
        "count(*)", content_fingerprint(findings_df.columns)
    ).first()
    alert = {
        "level": ALERT_LEVELS[overall_status],
        "overall_status": overall_status,
        "promoted_model_id": operating_point.model_id,
        "n_batches": n_batches,
        "findings": f"alert_findings/{findings_hash[:16]}",
    }
    alert_file = output_dir / f"alerts/{fingerprint(alert)[:16]}.json"
    if not alert_file.exists():
        Table(output_dir / alert["findings"], "json").replace(findings_df)
        alert_file.create_json(alert)


def _summarize_admitted(
    inputs: InputReader,
    operating_point: OperatingPoint,
    params: Parameters,
    feature_drift_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> tuple[monitoring.BatchEligibility, DataFrame, DataFrame]:
    """Validate production batches and return their eligibility, plus feature drift and summaries for eligible ones."""
    batch_rows_df = inputs.table("batch_rows", IS_PRODUCTION)
    predictions_df = inputs.table("predictions", IS_PRODUCTION)
    eligibility = monitoring.BatchEligibility.check(
        batch_rows_df, predictions_df, inputs.table("batches"), operating_point
    )
    feature_drift_df, metrics_df = run_concurrently(
        inputs.spark,
        lambda: materialize(
            feature_drift_fn(inputs.history(), eligibility.admitted(batch_rows_df))
        ),
        lambda: monitoring.compute_prediction_metrics(
            eligibility.admitted(predictions_df),
            inputs.history(),
            inputs.scores(IS_CALIBRATION),
            operating_point.threshold,
            params.costs,
        ),
    )
    return (
        eligibility,
        feature_drift_df,
        materialize(
            monitoring.summarize_batches(
                feature_drift_df, metrics_df, eligibility, operating_point
            )
        ),
    )
