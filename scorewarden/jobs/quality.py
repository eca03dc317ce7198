"""Data quality jobs that validate input batches and reconcile the prediction log against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.functions.expressions import aliased_columns
from scorewarden.jobs.catalogue import job
from scorewarden.models.store import load_registered_operating_point
from scorewarden.operators.reconciliation import (
    audit_order,
    check_predictions,
    compare_content,
    list_mismatches,
)
from scorewarden.operators.validation import (
    check_batches,
    profile_columns,
    require_columns,
    split_valid_invalid,
)
from scorewarden.schema import BATCH_COLUMNS
from scorewarden.session import run_concurrently
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


@job
def batch_contract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each input batch as a whole and list its failed data contract checks."""
    inputs = InputReader(spark, data_dir)
    require_columns(inputs.as_stored("batch_rows"), BATCH_COLUMNS)
    return check_batches(inputs.table("batch_rows"))


@job
def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid payments to the accepted table and quarantine invalid payments with their rule violations."""
    output_dir = Location.for_output(spark, output)
    valid_df, invalid_df = split_valid_invalid(
        InputReader(spark, data_dir).table("batch_rows")
    )
    _, quarantine_table = run_concurrently(
        spark,
        lambda: Table(output_dir / "accepted").replace(valid_df),
        lambda: Table(output_dir / "quarantine").replace(invalid_df),
    )
    return quarantine_table.read().select(
        "batch", "row_position", "txn_id", "violations"
    )


@job
def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the history and of each batch: missing and invalid value counts, and finite min/max."""
    inputs = InputReader(spark, data_dir)
    history_profile_df = profile_columns(inputs.table("transactions"), [])
    batch_profile_df = profile_columns(
        inputs.table("batch_rows"), ["batch"]
    ).withColumnRenamed("batch", "dataset")
    return history_profile_df.select(
        *aliased_columns(source_table="'transactions'", dataset="'raw'"), "*"
    ).unionByName(
        batch_profile_df.select(*aliased_columns(source_table="'batch_rows'"), "*")
    )


@job
def batch_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the registered batches are complete, disjoint and chronological, to detect data leakage."""
    inputs = InputReader(spark, data_dir)
    return audit_order(inputs.table("batch_rows"), inputs.table("batches"))


@job
def batch_content_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch with its copy in the prediction log using order-independent content fingerprints."""
    inputs = InputReader(spark, data_dir)
    return compare_content(inputs.table("batch_rows"), inputs.table("predictions"))


@job
def prediction_contract_check(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Validate logged predictions against their batch, model and threshold, reporting the first failed check."""
    inputs = InputReader(spark, data_dir)
    operating_point = load_registered_operating_point(inputs, params.models.live)
    batch_rows_df, predictions_df, batch_registry_df = map(
        inputs.table, ("batch_rows", "predictions", "batches")
    )
    return check_predictions(
        batch_rows_df,
        predictions_df,
        batch_registry_df,
        operating_point.model_id,
        operating_point.threshold,
    )


@job
def prediction_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row positions where the prediction log differs from the input batches, so they can be repaired."""
    inputs = InputReader(spark, data_dir)
    return list_mismatches(inputs.table("batch_rows"), inputs.table("predictions"))
