"""Jobs that audit and report on the archived JSON evidence of completed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.jobs.catalogue import all_passed, checked_job, job
from scorewarden.operators import audits
from scorewarden.session import run_concurrently
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


@job
def validation_gate(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Check whether each run's validation report allows ingestion: it must have passed for the same data and split."""
    return audits.check_validation_gate(
        _read_evidence_files(spark, data_dir), params.split
    )


@checked_job(all_passed)
def audit_model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each run's documents reference the same promoted model, dataset and parameter set."""
    return audits.audit_lineage(_read_evidence_files(spark, data_dir))


@checked_job(all_passed)
def audit_metric_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each run's metric views are consistent with its operating point and with their own counts."""
    return audits.audit_metrics(_read_evidence_files(spark, data_dir))


@checked_job(all_passed)
def audit_decision_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each run's decisions match its batch summaries and operating point."""
    return audits.audit_decisions(_read_evidence_files(spark, data_dir))


@job
def summary_detail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batch summaries whose detail document is missing, unreadable or stale."""
    return audits.check_details(_read_evidence_files(spark, data_dir))


@job
def archived_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by drift frequency across all archived runs."""
    return audits.rank_drifting_features(_read_evidence_files(spark, data_dir))


@job
def monitoring_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dashboard table of summaries joined with their decisions, for runs with consistent evidence."""
    output_dir = Location.for_output(spark, output)
    dashboard_df, unpublishable_df = audits.build_dashboard(
        _read_evidence_files(spark, data_dir)
    )
    table, _ = run_concurrently(
        spark,
        lambda: Table(output_dir / "board").replace(dashboard_df),
        lambda: Table(output_dir / "unpublishable_runs", "json").replace(
            unpublishable_df
        ),
    )
    return table.read()


def _read_evidence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputReader(spark, data_dir).table("evidence_files")
