"""Validate the history and split it into slices once validation has passed."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import asdict, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation

from scorewarden.config import Parameters, SplitConfig, fingerprint
from scorewarden.errors import ContractError, DataValidationError
from scorewarden.functions.expressions import aliased_columns, text
from scorewarden.functions.hashing import content_fingerprint
from scorewarden.operators.splitting import (
    TimeRanges,
    apply_shift,
    split_by_time,
    with_slice_name,
)
from scorewarden.operators.validation import (
    DATASETS,
    RANGE_COLUMNS,
    DatasetStats,
    conform_history,
    split_valid_invalid,
    tally_datasets,
)
from scorewarden.schema import HISTORY_COLUMNS
from scorewarden.session import run_concurrently
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

REPORT = "validation_report.json"
QUARANTINE = "quarantine"
SLICES = "slices"
TIME_RANGES = "time_ranges.json"

# Spark error conditions for a table that is missing, corrupt, or has types that can't be read as numeric.
_READ_ERROR = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|CANNOT_READ_FILE|PARQUET_TYPE|DATATYPE_MISMATCH.CAST)"
)


def slice_table(out: Location) -> Table:
    """Return the table partitioned by slice. Its commit notes hold each slice's counts and fingerprint."""
    return Table(out / SLICES, partition_by="slice_name")


def validate_history(
    read_history: Callable[[], DataFrame],
    split: SplitConfig,
    out: Location,
    raw_fingerprint: str | None = None,
) -> dict:
    """Validate the history and its development slices, and write the report regardless of the outcome.

    The history is passed as a callable so that read errors are also captured in the report. Any other error is
    raised, and leaves a failed report in place of the previous one. ``raw_fingerprint`` identifies the raw data when
    only a subset of it is validated.
    """

    def write_report(
        datasets: dict[str, dict], rows_fingerprint: str | None = None
    ) -> dict:
        report = {
            "overall_status": _status(
                all(dataset["status"] == "passed" for dataset in datasets.values())
            ),
            "raw_data_fingerprint": raw_fingerprint or rows_fingerprint,
            "checked_rows_fingerprint": rows_fingerprint,
            "split_parameter_fingerprint": fingerprint(split),
            "datasets": datasets,
        }
        (out / REPORT).write_json(report)
        return report

    write_report(
        _build_failure_reports("completed", "the validation did not run to its end")
    )
    try:
        history = read_history()
        sliced, ranges = with_slice_name(conform_history(history), split)
        dataset_stats = tally_datasets(sliced)
    except (PySparkException, Py4JJavaError) as error:
        if not _READ_ERROR.search(str(error)):
            raise
        return write_report(_build_failure_reports("readable", str(error)))
    (out / TIME_RANGES).write_json(asdict(ranges), indent=None)
    return write_report(
        {
            name: _build_dataset_report(stats, history)
            for name, stats in dataset_stats.items()
        },
        dataset_stats["raw"].fingerprint,
    )


def quarantine_and_validate_history(
    history: DataFrame,
    split: SplitConfig,
    out: Location,
    raw_fingerprint: str | None = None,
) -> None:
    """Quarantine invalid rows and validate the rest. Validation failures are raised after both outputs are written."""
    valid, rejected = split_valid_invalid(history, label_required=True)
    report, _ = run_concurrently(
        out.spark,
        lambda: validate_history(lambda: valid, split, out, raw_fingerprint),
        lambda: Table(out / QUARANTINE).replace(rejected),
    )
    failed_checks = [
        f"{name}: {check['name']}"
        for name, dataset in report["datasets"].items()
        for check in dataset["checks"]
        if not check["passed"]
    ]
    if failed_checks:
        raise DataValidationError(
            f"the history failed validation ({', '.join(sorted(failed_checks))})"
        )


def write_slices(history: DataFrame, params: Parameters, out: Location) -> Table:
    """Write the valid rows as slices. Requires a passing validation report for the same rows and split config.

    The history is scanned once and fingerprinted during the write. The new files replace the previous slices only if
    that fingerprint matches the validated one and reading them back returns every row exactly once.
    """
    validated_fingerprint = _require_passed_report(out, params.split)
    valid, _ = split_valid_invalid(history, label_required=True)
    ids_fingerprint = content_fingerprint(["txn_id"])
    rows_fingerprint = content_fingerprint(HISTORY_COLUMNS)
    source_metrics = Observation()
    sliced = split_by_time(
        valid, params.split, TimeRanges(**(out / TIME_RANGES).read_json())
    )
    sliced = sliced.observe(
        source_metrics,
        *aliased_columns(ids=ids_fingerprint, fingerprint=rows_fingerprint),
    )
    if params.shift.enabled:
        sliced = apply_shift(
            sliced, params.shift, f"slice_name = {text(params.shift.batch)}"
        )
    table = slice_table(out)
    staged_commit = table.prepare(sliced)
    if (
        not staged_commit.folders
        or source_metrics.get["fingerprint"] != validated_fingerprint
    ):
        raise ContractError("the validation report doesn't permit ingest: data_changed")

    aggregations = aliased_columns(
        n_rows="count(*)",
        n_fraud="count_if(is_fraud = 1)",
        ids=ids_fingerprint,
        fingerprint=rows_fingerprint,
    )
    slice_stats = {
        row.slice_name: row
        for row in table.read(staged_commit)
        .rollup("slice_name")
        .agg(*aggregations)
        .collect()
    }
    if slice_stats.pop(None).ids != source_metrics.get["ids"]:
        raise ContractError(
            "the written slices don't hold every valid row exactly once"
        )
    notes = {
        name: {key: row[key] for key in ("n_rows", "n_fraud", "fingerprint")}
        for name, row in slice_stats.items()
    }
    return table.publish(replace(staged_commit, notes=notes))


def _require_passed_report(out: Location, split: SplitConfig) -> str:
    """Return the validated rows' fingerprint. Raise unless the stored report passed for this split config."""
    report = (out / REPORT).read_json()
    statuses = [
        report.get("datasets", {}).get(name, {}).get("status") for name in DATASETS
    ]
    if {report.get("overall_status"), *statuses} != {"passed"}:
        raise ContractError(
            "the validation report doesn't permit ingest: failed_or_incomplete"
        )
    if report.get("split_parameter_fingerprint") != fingerprint(split):
        raise ContractError(
            "the validation report doesn't permit ingest: split_changed"
        )
    return report.get("checked_rows_fingerprint")


def _build_failure_reports(check_name: str, details: str) -> dict[str, dict]:
    failure = {
        "status": "failed",
        "checks": [{"name": check_name, "passed": False}],
        "details": details,
    }
    return dict.fromkeys(DATASETS, failure)


def _status(passed: bool) -> str:
    return "passed" if passed else "failed"


def _build_dataset_report(stats: DatasetStats, history: DataFrame) -> dict:
    checks = stats.checks(history.schema)
    return {
        "contract": "labeled",
        "status": _status(all(checks.values())),
        "checks": [{"name": name, "passed": passed} for name, passed in checks.items()],
        "row_count": stats.total("n_rows"),
        "fraud_count": stats.n_fraud,
        "fraud_rate": stats.fraud_rate,
        "column_types": dict(history.dtypes),
        "null_counts": stats.null_counts,
        "ranges": {name: stats.finite_range(name) for name in RANGE_COLUMNS},
    }
