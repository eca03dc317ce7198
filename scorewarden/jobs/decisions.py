"""Jobs that process batch summaries across monitoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, ReviewLimits, Parameters
from scorewarden.functions.documents import sorted_struct
from scorewarden.functions.expressions import double, aliased_columns
from scorewarden.jobs.catalogue import job
from scorewarden.operators import decisions
from scorewarden.operators.decisions import SUMMARY_KEY
from scorewarden.operators.joins import lookup_join
from scorewarden.plans.merges import split_into_loads, merge_summaries, summary_table
from scorewarden.session import run_concurrently, materialize
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


@job
def review_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Classify each run's latest summaries as ok, warning or retrain, with reason codes.

    The whole run is rejected if any of its summaries doesn't match its model's operating point.
    """
    output_dir = Location.for_output(spark, output)
    limits = params.limits
    accepted_df, runs_df = _review_runs(InputReader(spark, data_dir), limits)
    rejected_df = runs_df.filter("error_kind IS NOT NULL").select(
        "run_id", "error_batch_no", "error_kind"
    )
    limit_cols = aliased_columns(
        limits=sorted_struct(
            {name: double(value) for name, value in limits.as_document().items()}
        )
    )
    documents_df = accepted_df.select(
        *SUMMARY_KEY,
        *decisions.DOCUMENT_FIELDS,
        "baseline",
        "overall_status",
        *limit_cols,
    )
    run_concurrently(
        spark,
        lambda: Table(output_dir / "refused_runs", "json").replace(rejected_df),
        lambda: Table(output_dir / "decisions", "json").replace(
            documents_df.orderBy(*SUMMARY_KEY)
        ),
        lambda: _write_decision_logs(accepted_df, limits, output_dir),
    )
    return accepted_df.select(
        *SUMMARY_KEY, "label_status", "status", "reason_codes", "overall_status"
    )


@job
def decision_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Write the audit log of every accepted run, and return its lines with human-readable reasons."""
    accepted_df, _ = _review_runs(InputReader(spark, data_dir), params.limits)
    _write_decision_logs(accepted_df, params.limits, Location.for_output(spark, output))
    return accepted_df.select(*SUMMARY_KEY, "reasons", "log_line")


@job
def run_status_report(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Aggregate each run to one status and alert, or report the first batch with an operating point mismatch."""
    return decisions.aggregate_run_statuses(
        decisions.decide(
            _latest_summaries_with_baseline(InputReader(spark, data_dir)), params.limits
        )
    )


@job
def upsert_batch_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the latest summary per run and batch, handling late, duplicate and out-of-order revisions."""
    table = summary_table(Location.for_output(spark, output))
    for load_df in split_into_loads(
        InputReader(spark, data_dir).table("batch_summaries"), n_loads
    ):
        merge_summaries(table, load_df)
    summary_cols = (
        "label_status",
        "n_rows",
        "pct_drifted_features",
        "pr_auc",
        "recall",
    )
    return table.read().select(*SUMMARY_KEY, "revision", "model_id", *summary_cols)


@job
def rolling_baseline_review(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Compare each batch's PR-AUC with the mean of the previous three batches instead of a fixed baseline."""
    latest_df = decisions.get_latest_summaries(
        InputReader(spark, data_dir).table("batch_summaries")
    )
    return decisions.compare_to_rolling_baseline(latest_df, params.limits)


@job
def natural_drift_level(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Summarize each model's feature drift on batches where it performs well, as a basis for the drift limits."""
    return decisions.summarize_healthy_batch_drift(
        _latest_summaries_with_baseline(InputReader(spark, data_dir)), params.limits
    )


@job
def export_strict_evidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each run's latest summaries as one strict JSON document, rejecting runs with NaN or infinite values."""
    output_dir = Location.for_output(spark, output)
    latest_df = decisions.get_latest_summaries(
        InputReader(spark, data_dir).table("batch_summaries")
    )
    runs_df = materialize(decisions.export_documents(latest_df))
    valid_df = runs_df.filter("n_bad_values = 0")
    rejected_df = runs_df.filter("n_bad_values > 0")
    run_concurrently(
        spark,
        lambda: Table(output_dir / "documents").replace(
            valid_df.select("run_id", "document").sortWithinPartitions("run_id")
        ),
        lambda: Table(output_dir / "refused_runs", "json").replace(
            rejected_df.select("run_id", "n_bad_values")
        ),
    )
    return runs_df


def _latest_summaries_with_baseline(inputs: InputReader) -> DataFrame:
    latest_df = decisions.get_latest_summaries(inputs.table("batch_summaries"))
    return decisions.with_baseline(latest_df, inputs.table("model_versions"))


def _review_runs(
    inputs: InputReader, limits: ReviewLimits
) -> tuple[DataFrame, DataFrame]:
    """Return the detailed decisions of the accepted runs and the status of every run."""
    decisions_df = materialize(
        decisions.decide(_latest_summaries_with_baseline(inputs), limits)
    )
    runs_df = decisions.aggregate_run_statuses(decisions_df)
    accepted_df = lookup_join(
        decisions_df,
        runs_df.filter("error_kind IS NULL").select("run_id", "overall_status"),
        ["run_id"],
    )
    return (
        decisions.with_decision_details(
            accepted_df, "concat('prod_', batch_no)", limits
        ),
        runs_df,
    )


def _write_decision_logs(
    accepted_df: DataFrame, limits: ReviewLimits, output_dir: Location
) -> None:
    """Write the logs in run order, sorting one row per line to avoid aggregating a long run into a single value."""
    header = decisions.log_header("concat('run ', run_id)")
    footer = decisions.log_footer(limits)
    stack_expr = f"stack(3, 0, 0, {header}, 1, batch_no, log_line, 2, 0, {footer}) AS (part, place, line)"
    lines_df = (
        accepted_df.selectExpr("run_id", stack_expr)
        .distinct()
        .orderBy("run_id", "part", "place")
    )
    Table(output_dir / "decision_logs", "text").replace(lines_df.select("line"))
