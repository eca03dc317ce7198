"""End-to-end workflow jobs. If the historical data fails validation, the run stops and returns no rows."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.errors import DataValidationError
from scorewarden.jobs.catalogue import all_passed, checked_job, has_rows
from scorewarden.models.store import load_promoted_model
from scorewarden.operators.audits import audit_all
from scorewarden.plans import board
from scorewarden.plans.training import PROMOTION
from scorewarden.plans.workflow import OUTCOME_SCHEMA, Workflow
from scorewarden.session import create_local_df
from scorewarden.sources.archive import read_run_folder
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location


def open_workflow(
    inputs: InputReader, output_dir: Location, params: Parameters, frozen: bool
) -> Workflow:
    """Create a workflow over the historical data that uses the promoted model if ``frozen``, or else trains one."""
    if not frozen:
        return Workflow(
            inputs.table("transactions"), params, output_dir, inputs.provenance()
        )
    model, operating_point = load_promoted_model(inputs, params.models)
    return Workflow(
        inputs.table("transactions"),
        params,
        output_dir,
        inputs.provenance(),
        frozen=(model, operating_point.model_id),
    )


@checked_job(has_rows)
def full_model_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Validate, split, train, promote, set the threshold, evaluate, explain, score, monitor and decide."""
    workflow = open_workflow(
        InputReader(spark, data_dir),
        Location.for_output(spark, output),
        params,
        frozen=False,
    )
    schema = f"{OUTCOME_SCHEMA}, model_name string"
    try:
        workflow.run()
    except DataValidationError:
        return create_local_df(spark, [], schema)
    promoted_model = {
        "model_name": (workflow.out / PROMOTION).read_json()["model_name"]
    }
    return create_local_df(
        spark, [batch | promoted_model for batch in workflow.outcome()], schema
    )


@checked_job(all_passed)
def audit_run_evidence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Run the full workflow, then audit its artifacts for lineage, metrics, decisions and batch details.

    A run stopped by a validation failure is still audited, and fails the audit because artifacts are missing.
    """
    output_dir = Location.for_output(spark, output)
    with suppress(DataValidationError):
        open_workflow(
            InputReader(spark, data_dir), output_dir, params, frozen=False
        ).run()
    return audit_all(read_run_folder(output_dir)).drop("run_id")


def board_from_files(
    spark: SparkSession,
    input_path: str,
    provenance_path: str | None = None,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Run the full workflow on raw files and their provenance record, publish the board and return one row per batch."""
    empty_df = create_local_df(spark, [], board.SUMMARY_SCHEMA)
    provenance = Location(spark, provenance_path) if provenance_path else None
    try:
        workflow = board.run_on_files(
            Location(spark, input_path),
            provenance,
            params,
            Location.for_output(spark, output),
        )
    except DataValidationError:
        return empty_df
    return board.publish_board(workflow).select(*empty_df.columns)


@checked_job(has_rows)
def frozen_model_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Run the workflow with the registered model, skipping training and retuning only the threshold."""
    workflow = open_workflow(
        InputReader(spark, data_dir),
        Location.for_output(spark, output),
        params,
        frozen=True,
    )
    try:
        workflow.run()
    except DataValidationError:
        return create_local_df(spark, [], OUTCOME_SCHEMA)
    return create_local_df(spark, workflow.outcome(), OUTCOME_SCHEMA)


@checked_job(has_rows)
def rerun_changed_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
    revised_miss_cost: float = 10.0,
) -> DataFrame:
    """Run the frozen-model workflow twice, then again with a revised false negative cost, in one output directory.

    The result shows the effect of the revised cost and which cached stages each attempt reused.
    """
    inputs = InputReader(spark, data_dir)
    output_dir = Location.for_output(spark, output)
    rows = []
    revised_params = params.updated(costs={"false_negative": revised_miss_cost})
    for attempt, run_params in enumerate((params, params, revised_params), start=1):
        workflow = open_workflow(inputs, output_dir, run_params, frozen=True)
        try:
            executed_stages = workflow.run()
        except DataValidationError:
            break
        reuse_flags = {
            "slices_reused": "ingest" not in executed_stages,
            "threshold_reused": "threshold" not in executed_stages,
        }
        rows += [
            batch | reuse_flags | {"attempt": attempt} for batch in workflow.outcome()
        ]
    schema = """attempt int, batch string, threshold double, n_flagged bigint, recall double, status string,
        slices_reused boolean, threshold_reused boolean"""
    return create_local_df(spark, rows, schema)
