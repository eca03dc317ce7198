"""Validate the checksums, columns, values and slices of raw history files, in place and in bulk."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame

from scorewarden.config import SplitConfig, fingerprint
from scorewarden.functions.delimited import cell_is_missing
from scorewarden.functions.documents import to_json_with_nulls, sorted_struct
from scorewarden.functions.expressions import (
    constant,
    double,
    fails,
    first_matching_name,
    is_true,
    aliased_columns,
    matching_names,
    text,
)
from scorewarden.operators.feeds import (
    FILE_METADATA_EXPRS,
    LINE_ERROR_CONDITIONS,
    build_contract_checks,
    parse_file_headers,
    parse_lines,
)
from scorewarden.operators.ordering import with_rank
from scorewarden.operators.validation import DATASETS, MAX_FRAUD_RATE
from scorewarden.plans.feed_load import read_verified
from scorewarden.schema import DEVELOPMENT_SLICES, FILE_HEADER
from scorewarden.session import create_local_df, materialize
from scorewarden.sources.files import list_files
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

_RANGE_CHECK_COLUMNS = ("Time", "Amount", "Class")
_CHECKS = build_contract_checks(str(len(FILE_HEADER)), "n_lines > 0") | {
    "both_target_classes": "n_classes = 2",
    "fraud_rate_in_range": f"n_fraud > 0 AND try_divide(n_fraud, n_rows) <= {double(MAX_FRAUD_RATE)}",
}


def report_table(out: Location) -> Table:
    """Return the table of per-file validation reports. It uses the archive schema, with the file id as ``run_id``."""
    return Table(out / "validation_reports", keys=["run_id"])


def validate_folder(
    input_path: Location, expected_sha256: str | None, split: SplitConfig, out: Location
) -> DataFrame:
    """Run ``validate_files`` on all files at ``input_path`` and on any that already have a report in ``out``."""
    folder = (
        input_path
        if input_path.exists()
        else Location.for_output(out.spark, None).as_folder()
    )
    reports = report_table(out)
    file_ids = list_files(folder).select("file_id")
    file_ids = (
        file_ids.union(reports.read().select("run_id"))
        if reports.exists()
        else file_ids
    )
    if file_ids.isEmpty():
        file_ids = create_local_df(out.spark, [(0,)], "file_id bigint")
    manifest = file_ids.distinct().select(
        "*", *aliased_columns(expected_sha256=text(expected_sha256))
    )
    return validate_files(manifest, folder, split, out)


def validate_files(
    manifest: DataFrame, folder: Location, split: SplitConfig, out: Location
) -> DataFrame:
    """Validate each listed file and its development slices against the labelled contract, and write the reports.

    Returns one row per file and dataset. An unreadable file is reported as failed with the reason. Slices can't be
    validated for files that are unreadable or have no time column.
    """
    files, lines = read_verified(manifest, folder)
    exploded_datasets = aliased_columns(
        dataset=f"explode({constant(DATASETS, 'array<string>')})"
    )
    datasets = files.join(parse_file_headers(lines), "file_id", "left").select(
        "*", *aliased_columns(**FILE_METADATA_EXPRS), *exploded_datasets
    )
    datasets = datasets.join(
        _compute_dataset_stats(lines, split), ["file_id", "dataset"], "left"
    )
    datasets = datasets.fillna(0, ["n_rows", "n_fraud"]).fillna(
        False, list(LINE_ERROR_CONDITIONS)
    )

    file_window = "OVER (PARTITION BY file_id)"
    datasets = datasets.select(
        "*",
        *aliased_columns(n_lines=f"max(n_rows) {file_window}"),
        *aliased_columns(
            refusal=f"coalesce(status, IF(any(unreadable) {file_window}, 'unreadable', NULL))"
        ),
    )
    is_sliceable = "refusal IS NULL AND array_contains(header, 'Time')"
    blocking_error = (
        f"IF(dataset = 'raw', refusal, IF({is_sliceable}, NULL, 'slice_unavailable'))"
    )
    failed_checks = matching_names(
        {name: fails(check) for name, check in _CHECKS.items()}
    )
    checked = datasets.select(
        "*",
        *aliased_columns(
            obstacle=blocking_error,
            failed_checks=f"nvl2(obstacle, array(obstacle), {failed_checks})",
        ),
    )
    result_columns = aliased_columns(
        n_rows="IF(obstacle IS NULL, n_rows, NULL)",
        n_fraud="IF(obstacle IS NULL AND labelled, n_fraud, NULL)",
        failed_checks="failed_checks",
        overall_status=f"IF(max(size(failed_checks)) {file_window} = 0, 'passed', 'failed')",
        raw_data_fingerprint="digest",
    )
    detail_columns = aliased_columns(
        columns="header", profile="IF(obstacle IS NULL, profile, NULL)"
    )
    results = materialize(
        checked.select("file_id", "dataset", *result_columns, *detail_columns)
    )
    report_table(out).upsert(_build_reports(results, split))
    return results.drop("columns", "profile")


def _compute_dataset_stats(lines: DataFrame, split: SplitConfig) -> DataFrame:
    """Compute counts, error flags and a profile per file and non-empty dataset. Columns are pruned before ranking."""
    missing_cells = (
        f"transform(places, at -> {is_true(cell_is_missing('get(cells, at)'))})"
    )
    numeric_exprs = {
        name: f"numbers[{FILE_HEADER.index(name)}]" for name in _RANGE_CHECK_COLUMNS
    }
    projection = aliased_columns(
        **numeric_exprs,
        **LINE_ERROR_CONDITIONS,
        gaps=f"IF(has_gaps, {missing_cells}, NULL)",
    )
    rows = materialize(
        parse_lines(lines).filter("is_data").select("file_id", "line_no", *projection)
    )

    sort_keys = ["Time IS NULL", "Time", "line_no"]
    slice_ends = accumulate(
        (f"floor(group_size * {double(fraction)})" for fraction in split.fractions),
        "{} + {}".format,
    )
    slice_name = first_matching_name(
        {name: f"rank <= {end}" for name, end in zip(DEVELOPMENT_SLICES, slice_ends)}
    )
    ranked = with_rank(rows, ["file_id"], sort_keys, cut_by=["file_id", *sort_keys])
    profile = {
        "null_counts": sorted_struct(
            {name: f"count_if(gaps[{index}])" for index, name in enumerate(FILE_HEADER)}
        ),
        "ranges": sorted_struct(
            {
                n: sorted_struct({"min": f"min({n})", "max": f"max({n})"})
                for n in _RANGE_CHECK_COLUMNS
            }
        ),
    }
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_fraud="count_if(Class = 1)",
        n_classes="count(DISTINCT Class + 0D)",
        profile=sorted_struct(profile),
        **{name: f"any({name})" for name in LINE_ERROR_CONDITIONS},
    )
    datasets = ranked.select(
        "*",
        *aliased_columns(dataset=f"explode(array_compact(array('raw', {slice_name})))"),
    )
    return datasets.groupBy("file_id", "dataset").agg(*aggregations)


def _build_reports(results: DataFrame, split: SplitConfig) -> DataFrame:
    check_names = (
        f"IF(n_rows IS NULL, failed_checks, {constant(list(_CHECKS), 'array<string>')})"
    )
    dataset_fields = {
        "contract": "'labeled'",
        "status": "IF(size(failed_checks) = 0, 'passed', 'failed')",
        "checks": f"transform({check_names}, c -> named_struct('name', c, 'passed', NOT array_contains(failed_checks, c)))",
        "columns": "columns",
        "row_count": "n_rows",
        "fraud_count": "n_fraud",
        "null_counts": "profile.null_counts",
        "ranges": "profile.ranges",
    }
    report_fields = {
        "overall_status": "overall_status",
        "raw_data_fingerprint": "raw_data_fingerprint",
        "split_parameter_fingerprint": text(fingerprint(split)),
        "datasets": f"map_from_entries(sort_array(collect_list(struct(dataset, {sorted_struct(dataset_fields)}))))",
    }
    grouped_by_file = results.groupBy(
        "file_id", "overall_status", "raw_data_fingerprint"
    )
    archive_columns = aliased_columns(
        run_id="file_id",
        doc_name="'validation_report'",
        body="body",
        input_sha256="raw_data_fingerprint",
    )
    return grouped_by_file.agg(
        *aliased_columns(body=to_json_with_nulls(sorted_struct(report_fields)))
    ).select(*archive_columns)
