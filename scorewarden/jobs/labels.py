"""Jobs that process late-arriving labels for payments that have already been scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.functions.expressions import first_matching_name, aliased_columns
from scorewarden.functions.payments import IS_PRODUCTION
from scorewarden.jobs.catalogue import job
from scorewarden.models.store import load_registered_operating_point
from scorewarden.operators.labels import (
    compute_label_delays,
    compute_outcomes,
    with_late_labels,
)
from scorewarden.plans.merges import (
    split_into_loads,
    merge_labels,
    get_or_create_payments_table,
)
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location


@job
def merge_late_labels(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Incrementally merge late and corrected labels into the payments table and report each row's change type."""
    inputs = InputReader(spark, data_dir)
    output_dir = Location.for_output(spark, output)
    payments_table = get_or_create_payments_table(
        inputs.table("batch_rows"), output_dir
    )
    for events_df in split_into_loads(inputs.table("label_events"), n_loads):
        merge_labels(payments_table, events_df, output_dir)
    change_kind = first_matching_name(
        {"kept": "is_fraud <=> delivered_label", "filled": "delivered_label IS NULL"},
        "corrected",
    )
    return payments_table.read().select(
        "batch",
        "row_position",
        "txn_id",
        "is_fraud",
        *aliased_columns(change_kind=change_kind),
    )


@job
def late_label_performance(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Compute performance metrics per production batch using late labels. Batches stay pending until fully labelled."""
    inputs = InputReader(spark, data_dir)
    threshold = load_registered_operating_point(inputs, params.models.live).threshold
    scored_df = inputs.scores(IS_PRODUCTION).select(
        "batch", "txn_id", "row_position", "proba", "is_fraud"
    )
    labelled_df = with_late_labels(scored_df, inputs.table("label_events"))
    return compute_outcomes(labelled_df, "batch", threshold, params.costs)


@job
def label_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the label delay per batch, which determines the lag in performance monitoring."""
    inputs = InputReader(spark, data_dir)
    return compute_label_delays(
        inputs.table("predictions"), inputs.table("label_events")
    )
