"""Run the workflow on raw files and publish a dashboard of the data, model and metrics behind each recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.config import Parameters
from scorewarden.errors import ContractError
from scorewarden.functions.expressions import aliased_columns
from scorewarden.functions.hashing import content_fingerprint
from scorewarden.operators.audits import build_dashboard
from scorewarden.operators.feeds import compute_file_digests
from scorewarden.operators.ordering import with_rank
from scorewarden.plans.evaluation import EXPLANATION
from scorewarden.plans.training import PROMOTION
from scorewarden.plans.workflow import (
    COLUMN_REPORT_STATUS,
    MANIFEST,
    Workflow,
    column_report_table,
)
from scorewarden.session import run_concurrently, create_local_df, materialize
from scorewarden.sources.archive import METRIC_FIELDS, VIEW_ROLES, read_run_folder
from scorewarden.sources.files import history_from_lines, read_lines
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

SUMMARY_SCHEMA = """
    batch string, source_name string, raw_rows bigint, raw_fraud bigint, raw_fraud_rate double, model_name string,
    explainer string, threshold double, default_cost double, operating_cost double, baseline_pr_auc double,
    n_rows bigint, pct_drifted_features double, pr_auc double, recall double, column_report_status string,
    status string, reason_codes array<string>, overall_status string"""

_DASHBOARD_SCHEMA = f"""{SUMMARY_SCHEMA}, reasons array<string>, promoted_model_id string, data_fingerprint string,
    metrics_default map<string, double>, metrics_operating map<string, double>"""


def run_on_files(
    input_path: Location,
    provenance_path: Location | None,
    params: Parameters,
    out: Location,
) -> Workflow:
    """Import raw files into the output folder and run the full workflow with their provenance metadata."""
    lines = read_lines(input_path)
    history, files_fingerprint = run_concurrently(
        out.spark,
        lambda: Table(out / "history").replace(history_from_lines(lines)),
        lambda: _fingerprint_files(lines),
    )
    provenance = (
        provenance_path.read_json()
        if provenance_path and provenance_path.exists()
        else {}
    )
    workflow = Workflow(
        history.read(), params, out, provenance | {"fingerprint": files_fingerprint}
    )
    workflow.run()
    return workflow


def publish_board(workflow: Workflow) -> DataFrame:
    """Publish a completed run's artifacts to its dashboard table. Raise if they are incomplete or inconsistent."""
    out = workflow.out
    if rejection := build_dashboard(read_run_folder(out))[1].first():
        raise ContractError(
            f"the run's evidence can't be published: {rejection.reason} {rejection.unreadable}"
        )
    statuses = (out / COLUMN_REPORT_STATUS).read_json()
    reports = column_report_table(out)
    for batch, report in statuses.items():
        if report["status"] == "generated" and not reports.has_partition(batch):
            raise ContractError(
                f"the column report of {batch} is marked as generated, but isn't there"
            )

    data = (out / MANIFEST).read_json()["data"]
    views = {name: (out / f"{name}.json").read_json() for name in VIEW_ROLES}
    run_fields = {
        "source_name": data["source"],
        "data_fingerprint": data["fingerprint_sha256"],
        **{f"raw_{name}": data[name] for name in ("rows", "fraud", "fraud_rate")},
        "model_name": (out / PROMOTION).read_json()["model_name"],
        "explainer": (out / EXPLANATION).read_json()["explainer"],
        "default_cost": views["metrics_default"]["estimated_business_cost"],
        "operating_cost": views["metrics_operating"]["estimated_business_cost"],
        **{
            name: {field: view[field] for field in METRIC_FIELDS}
            for name, view in views.items()
        },
    }
    rows = [
        row | run_fields | {"column_report_status": statuses[row["batch"]]["status"]}
        for row in workflow.outcome()
    ]
    return (
        Table(out / "board")
        .replace(create_local_df(out.spark, rows, _DASHBOARD_SCHEMA).coalesce(1))
        .read()
    )


def _fingerprint_files(lines: DataFrame) -> str:
    """Return the SHA-256 of a single file or, for multiple files, a fingerprint of their digests ordered by path."""
    digests = with_rank(
        materialize(compute_file_digests(lines, "file_path")), [], ["file_path"]
    )
    return digests.agg(
        *aliased_columns(
            all=f"IF(count(*) = 1, max(digest), {content_fingerprint(['rank', 'digest'])})"
        )
    ).first()[0]
