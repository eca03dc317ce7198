"""Parsing and validation of payment files, given as rows of ``file_id``, ``line_no`` and ``line_text``.

Each file's header metadata is joined to its lines, so one large file can be parsed by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from scorewarden.functions.delimited import (
    cell_is_missing,
    parse_numeric_cells,
    is_blank,
    split_cells,
    strip_trailing_cr,
)
from scorewarden.functions.expressions import (
    constant,
    fails,
    all_finite,
    finite_or_null,
    is_true,
    aliased_columns,
    matching_names,
)
from scorewarden.kernels.contents import iter_file_contents
from scorewarden.operators.joins import lookup_join
from scorewarden.schema import FILE_HEADER, MEASURES

TYPED_COLUMNS = (*MEASURES, "label_value")

_TIME, _AMOUNT, _CLASS = (
    FILE_HEADER.index(name) for name in ("Time", "Amount", "Class")
)
_SIGNS_VALID = is_true(f"numbers[{_TIME}] >= 0 AND numbers[{_AMOUNT}] >= 0")
_HAS_LABELS = f"places[{_CLASS}] >= 0"

# True if a parsed line is a valid payment record.
IS_VALID_LINE = is_true(
    f"""forall(slice(numbers, 1, {len(MEASURES)}), number -> number IS NOT NULL) AND {_SIGNS_VALID}
    AND (NOT {_HAS_LABELS} OR numbers[{_CLASS}] IN (0, 1))"""
)

_LABEL_CELL = f"get(cells, places[{_CLASS}])"
# SQL predicates for the validation errors of a parsed data line.
LINE_ERROR_CONDITIONS = {
    "unreadable": "malformed",
    "non_numeric": is_true(f"exists(cell_values, value -> NOT {all_finite('value')})"),
    "has_gaps": is_true(f"exists(cells, cell -> {cell_is_missing('cell')})"),
    "negative": f"NOT {_SIGNS_VALID}",
    "not_binary": is_true(
        f"NOT {cell_is_missing(_LABEL_CELL)} AND {fails(f'numbers[{_CLASS}] IN (0, 1)')}"
    ),
}
# File metadata derived from a row of ``parse_file_headers``.
FILE_METADATA_EXPRS = {
    "n_known": "size(filter(places, place -> place >= 0))",
    "labelled": _HAS_LABELS,
    "has_signed": f"places[{_TIME}] >= 0 AND places[{_AMOUNT}] >= 0",
}


def parse_file_headers(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Return ``header_no``, ``header``, ``n_names`` and ``places`` for each file.

    ``places`` holds the first index of each canonical column in the header, or -1 if it is missing.
    """
    first_lines = lines.groupBy(file_col).agg(
        *aliased_columns(
            header_no="min(line_no)", line_text="min_by(line_text, line_no)"
        )
    )
    positions = f"transform({constant(FILE_HEADER, 'array<string>')}, n -> int(coalesce(array_position(cells, n), 0)) - 1)"
    header_cols = aliased_columns(
        header="cells", n_names="array_size(cells)", places=positions
    )
    return _with_cells(first_lines).select(file_col, "header_no", *header_cols)


def parse_lines(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Parse each line against the header of its file, identified by ``file_col``, and add:

    - ``is_data``: whether the line is neither the header nor blank;
    - ``n_names`` and ``places`` from the file's header;
    - ``cells``, their ``cell_values``, and ``malformed``;
    - ``numbers``: the values in canonical order, null where missing or not finite. The array is null if malformed.
    """
    return _with_cells(
        lookup_join(
            lines, parse_file_headers(lines, file_col).drop("header"), [file_col]
        )
    ).select(
        "*",
        *aliased_columns(
            is_data=f"line_no > header_no AND NOT {is_blank('line_text')}",
            malformed=fails("array_size(cells) = n_names"),
            numbers=f"IF(malformed, NULL, transform(places, at -> {finite_or_null('get(cell_values, at)')}))",
        ),
    )


def parse_data_lines(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Parse lines with ``parse_lines``, dropping headers and blank lines."""
    return parse_lines(lines, file_col).filter("is_data")


def typed_rows(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, followed by the parsed values as canonical columns."""
    return parsed.select(
        *passthrough_cols,
        *aliased_columns(
            **{name: f"numbers[{index}]" for index, name in enumerate(TYPED_COLUMNS)}
        ),
    )


def build_contract_checks(n_required: str, has_lines: str) -> dict[str, str]:
    """Build the SQL predicates that a set of lines must satisfy, in report order.

    They reference the ``FILE_METADATA_EXPRS`` columns and one flag per entry of ``LINE_ERROR_CONDITIONS``.
    """
    checks = {
        "complete_column_set": f"n_names = {n_required} AND n_known = {n_required}",
        "numeric_and_finite": f"{has_lines} AND n_names = {n_required} AND NOT non_numeric",
        "no_nulls": "NOT has_gaps",
        "non_negative_time_and_amount": "has_signed AND NOT negative",
        "binary_target": "NOT not_binary",
    }
    strict_check = f"{checks['complete_column_set']} AND NOT (non_numeric OR negative OR not_binary)"
    return {"strict_schema": strict_check} | checks


def check_files(lines: DataFrame) -> DataFrame:
    """Validate each file against the labelled contract if it has a label column, otherwise the inference contract."""
    error_flags = {
        name: f"any(is_data AND {condition})"
        for name, condition in LINE_ERROR_CONDITIONS.items()
    }
    files = parse_lines(lines).groupBy(
        "file_id", "n_names", *aliased_columns(**FILE_METADATA_EXPRS)
    )
    files = files.agg(*aliased_columns(n_rows="count_if(is_data)", **error_flags))
    checks = build_contract_checks(f"({len(MEASURES)} + int(labelled))", "n_rows > 0")
    failed_checks = matching_names(
        {name: fails(check) for name, check in checks.items()}
    )
    return files.select(
        "file_id",
        *aliased_columns(
            contract_name="IF(labelled, 'labeled', 'inference')",
            n_rows="n_rows",
            failed_checks=f"IF(unreadable, array('unreadable'), {failed_checks})",
            passed="size(failed_checks) = 0",
        ),
    )


def with_file_stats(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``counted_rows``, ``counted_fraud`` and ``digest`` to ``files``, computed from each file's content."""
    count_aggs = aliased_columns(
        counted_rows="count(*)", counted_fraud=f"count_if(numbers[{_CLASS}] = 1)"
    )
    counts = parse_data_lines(lines).groupBy("file_id").agg(*count_aggs)
    file_stats = files.join(counts, "file_id", "left").join(
        compute_file_digests(lines), "file_id", "left"
    )
    return file_stats.fillna(0, ["counted_rows", "counted_fraud"])


def compute_file_digests(lines: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Compute each file's SHA-256 ``digest``. Lines end in ``line_end`` if that column exists, else in a line feed.

    SHA-256 is sequential by design, so each file must be hashed by a single task. Its bytes are read as a sorted,
    spillable stream of Arrow batches, so the whole file is never held in memory.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, chunks in iter_file_contents(batches, file_col):
            digest = hashlib.sha256()
            for chunk in chunks:
                digest.update(chunk)
            yield pa.record_batch({file_col: [file_id], "digest": [digest.hexdigest()]})

    sorted_lines = lines.repartition(file_col).sortWithinPartitions(file_col, "line_no")
    line_end = "line_end" if "line_end" in lines.columns else r"'\n'"
    content = sorted_lines.select(
        file_col,
        *aliased_columns(content=f"CAST(concat(line_text, {line_end}) AS binary)"),
    )
    return content.mapInArrow(
        hash_files, f"{file_col} {dict(lines.dtypes)[file_col]}, digest string"
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    cell_cols = aliased_columns(
        cells=split_cells("_line"), cell_values=parse_numeric_cells("_line", "cells")
    )
    return lines.select(
        "*", *aliased_columns(_line=strip_trailing_cr("line_text")), *cell_cols
    ).drop("_line")
