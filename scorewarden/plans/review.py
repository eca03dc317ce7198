"""Write a run's per-batch drift reports and the recommendations derived from them.

The number of batches is set by the run's parameters, so these rows are safe to collect to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewarden.config import ReviewLimits
from scorewarden.errors import ContractError, DataValidationError
from scorewarden.functions.expressions import double, aliased_columns, text
from scorewarden.models.store import OperatingPoint
from scorewarden.operators import decisions
from scorewarden.session import create_local_df
from scorewarden.sources.archive import DETAIL_PREFIX, ENTRY_FIELDS, OBSERVED_FIELDS
from scorewarden.sources.storage import Location

SUMMARY_FILE = "drift_summary.json"
DECISIONS_FILE = "trigger_decisions.json"
DECISION_LOG_FILE = "decision_log.md"


def detail_file(batch: str) -> str:
    return f"{DETAIL_PREFIX}{batch}.json"


def write_drift_reports(
    details: DataFrame, batches: Sequence[str], out: Location
) -> None:
    """Write a detailed report for each batch, then the list of their summaries in the order of ``batches``."""
    sorted_rows = sorted(details.collect(), key=lambda row: batches.index(row.batch))
    documents = [row.asDict(recursive=True) for row in sorted_rows]
    for document in documents:
        (out / detail_file(document["batch"])).write_json(document)
        del document["per_feature"]
    (out / SUMMARY_FILE).write_json(documents)


def write_decisions(
    operating_point: OperatingPoint, limits: ReviewLimits, out: Location
) -> None:
    """Write the decision report and Markdown log for the stored summaries, which must match ``operating_point``."""
    entries = (out / SUMMARY_FILE).read_json()
    if not entries:
        raise DataValidationError("no production batch has rows to decide on")
    stored_operating_points = {
        (entry["promoted_model_id"], entry["operating_threshold"]) for entry in entries
    }
    if stored_operating_points != {
        (operating_point.model_id, operating_point.threshold)
    }:
        raise ContractError(
            "the stored summaries were made for another operating point"
        )

    columns = ("batch", "label_status", *OBSERVED_FIELDS)
    summaries = create_local_df(
        out.spark,
        [
            (index, *(entry[name] for name in columns))
            for index, entry in enumerate(entries)
        ],
        "place int, " + ", ".join(f"{name} {ENTRY_FIELDS[name]}" for name in columns),
    )
    batch_decisions = decisions.decide(
        summaries.select(
            "*",
            *aliased_columns(baseline_pr_auc=double(operating_point.baseline_pr_auc)),
        ),
        limits,
    )
    rows = [
        row.asDict(recursive=True)
        for row in sorted(
            decisions.with_decision_details(batch_decisions, "batch", limits).collect()
        )
    ]
    overall_status = decisions.worst_status(row["status"] for row in rows)
    log_df = batch_decisions.select(
        "*", *aliased_columns(overall_status=text(overall_status))
    )
    header, footer = log_df.selectExpr(
        decisions.log_header("'this run'"), decisions.log_footer(limits)
    ).first()
    (out / DECISION_LOG_FILE).write_text(
        "\n".join([header, *(row["log_line"] for row in rows), footer])
    )
    report = {
        "overall_status": overall_status,
        "limits": limits.as_document(),
        "baseline": rows[0]["baseline"],
        "decisions": [
            {name: row[name] for name in ("batch", *decisions.DOCUMENT_FIELDS)}
            for row in rows
        ],
    }
    (out / DECISIONS_FILE).write_json(report)
