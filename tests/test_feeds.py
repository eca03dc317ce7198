"""Test feed file ingestion against a reference implementation using Python's CSV reader and SHA-256."""

import copy
import csv
import hashlib
import math
import re
from collections import defaultdict

import pytest

from scorewarden.jobs import feeds, streams
from scorewarden.operators.feeds import TYPED_COLUMNS
from scorewarden.plans import feed_load
from scorewarden.schema import FILE_HEADER
from scorewarden.sources import files
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from tests.support import (
    START_TIME,
    assert_same_rows,
    get_data_dir,
    index_by_key,
    read_table_rows,
    write_tables,
)

HEADER = ",".join(FILE_HEADER)
ONES = ",".join(["1"] * 30)

# Synthetic, deliberately corrupted files.
EDGE_CASE_CELLS = [
    '"1,5"',
    '" 2 "',
    "+.5e1",
    "1.",
    "1e999",
    "0x10",
    "1d",
    "١",
    "\t1",
    "",
    '""',
    "NaN",
    "-0",
    '"a""b"',
    "5'",
]
EDGE_CASE_FILES = {
    1: [
        HEADER,
        *(f"{cell},{ONES}" for cell in EDGE_CASE_CELLS),
        " \r",
        "",
        f"{ONES},1.0\r",
    ],
    2: [HEADER, f'{ONES},"1', f"{ONES},1,1", ONES, f'"{"x," * 30000}",{ONES}'],
    3: [HEADER],
    4: ["Amount,Amount,Time", "1,-2,3", "1,x,3"],
    5: ["", "1"],
    6: [HEADER.removesuffix(",Class"), ONES],
    7: [HEADER, f"{ONES}, NaN ", f"{ONES},"],
    8: ["\ufeffAmount,Time", "1,2"],
    9: [HEADER, *(f"{-i % 7 or ''},{ONES[2:]},{int(i % 30 == 1)}" for i in range(600))],
}
LISTED_IDS = (1, 2, 3, 4, 5, 8, 9, 99)


def number(cell):
    matches = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
    )
    return float(cell) if matches and math.isfinite(float(cell)) else None


def parse_csv_line(line):
    try:
        return next(csv.reader([line.removesuffix("\r")], strict=True)) or [""]
    except csv.Error:
        return None


class ParsedFile:
    def __init__(self, lines):
        self.digest = hashlib.sha256(
            "".join(f"{line}\n" for _, line in lines).encode()
        ).hexdigest()
        self.header = parse_csv_line(lines[0][1])
        self.cells = {
            line_no: parse_csv_line(line)
            for line_no, line in lines[1:]
            if line.strip(" \r")
        }
        self.malformed = {
            line_no
            for line_no, cells in self.cells.items()
            if len(cells or []) != len(self.header)
        }

    def cell(self, line_no, name):
        return (
            self.cells[line_no][self.header.index(name)]
            if name in self.header and line_no not in self.malformed
            else None
        )

    def values(self, line_no):
        return [number(self.cell(line_no, name)) for name in FILE_HEADER]

    def column(self, name):
        return [number(self.cell(line_no, name)) for line_no in self.cells]

    def failed_checks(self, label_required=False):
        required = (
            FILE_HEADER
            if label_required or "Class" in self.header
            else FILE_HEADER[:-1]
        )
        all_cells = [cell for cells in self.cells.values() for cell in cells]
        all_numeric = all(number(cell) is not None for cell in all_cells)
        labels = [self.cell(line_no, "Class") or "" for line_no in self.cells]
        checks = {
            "complete_column_set": sorted(self.header) == sorted(required),
            "numeric_and_finite": self.cells
            and len(self.header) == len(required)
            and all_numeric,
            "no_nulls": all(cell.strip(" ") not in ("", "NaN") for cell in all_cells),
            "non_negative_time_and_amount": {"Time", "Amount"} <= set(self.header)
            and all(
                value is not None and value >= 0
                for value in self.column("Time") + self.column("Amount")
            ),
            "binary_target": all(
                cell.strip(" ") in ("", "NaN") or number(cell) in (0, 1)
                for cell in labels
            ),
        }
        schema_checks = (
            "complete_column_set",
            "non_negative_time_and_amount",
            "binary_target",
        )
        checks = {
            "strict_schema": all_numeric and all(checks[name] for name in schema_checks)
        } | checks
        return [name for name, passed in checks.items() if not passed]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    lines = [
        {"file_id": file_id, "line_no": 10 * index - 5, "line_text": line}
        for file_id, content in EDGE_CASE_FILES.items()
        for index, line in enumerate(content)
    ]
    feed_files = [
        {"file_id": file_id, "file_name": "same.csv", "received_at": START_TIME}
        for file_id in LISTED_IDS
    ]
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        feed_lines=lines[::-1] + read_table_rows(get_data_dir("sf0.01"), "feed_lines"),
        feed_files=feed_files + read_table_rows(get_data_dir("sf0.01"), "feed_files"),
    )


@pytest.fixture(scope="module")
def parsed(data):
    lines_by_file = defaultdict(list)
    for row in read_table_rows(data, "feed_lines"):
        lines_by_file[row["file_id"]].append((row["line_no"], row["line_text"]))
    return {
        file_id: ParsedFile(sorted(content))
        for file_id, content in lines_by_file.items()
    }


def test_lines_are_parsed_using_their_file_header(spark, either_size, data, parsed):
    expected = [
        {"file_id": file_id, "line_no": line_no, "malformed": line_no in file.malformed}
        | dict(zip(TYPED_COLUMNS, file.values(line_no)))
        for file_id, file in parsed.items()
        for line_no in file.cells
    ]
    assert_same_rows(feeds.read_feed_files(spark, data), expected)


def test_files_are_checked_against_their_contract(spark, data, parsed):
    actual = index_by_key(feeds.feed_file_checks(spark, data), "file_id")
    assert actual.keys() == parsed.keys()
    for file_id, file in parsed.items():
        failed = ["unreadable"] if file.malformed else file.failed_checks()
        contract = "labeled" if "Class" in file.header else "inference"
        assert list(actual[file_id].values()) == [
            file_id,
            contract,
            len(file.cells),
            failed,
            not failed,
        ]


def test_manifest_and_identity_gate_use_file_content(spark, data, parsed):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        manifests = index_by_key(feeds.run_manifest(spark, data), "file_id")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    verdicts = index_by_key(feeds.dataset_identity_gate(spark, data), "file_id")
    feed_files = index_by_key(read_table_rows(data, "feed_files"), "file_id")
    assert manifests.keys() == verdicts.keys() == feed_files.keys()
    for file_id, metadata in feed_files.items():
        file, manifest = parsed.get(file_id), manifests[file_id]
        counts = [len(file.cells), file.column("Class").count(1)] if file else [0, 0]
        declared = [
            metadata["declared_rows"],
            metadata["declared_fraud"],
            metadata["declared_rate"],
        ]
        is_complete = all(
            value is not None and math.isfinite(value) for value in declared
        )
        stats = (
            declared
            if is_complete
            else [*counts, round(counts[1] / max(counts[0], 1), 6)]
        )
        assert [
            manifest[name] for name in ("n_rows", "n_fraud", "fraud_rate", "counted")
        ] == [*stats, not is_complete]
        assert manifest["data_fingerprint"] == (file and file.digest)
        rejections = {
            "missing": not file,
            "no_provenance": metadata["source_name"] is None,
            "wrong_source": metadata["source_name"] != "REAL settlement export",
            "wrong_counts": declared[:2] != counts,
            "wrong_fingerprint": file and metadata["expected_sha256"] != file.digest,
        }
        assert verdicts[file_id]["verdict"] == next(
            (name for name in rejections if rejections[name]), "accepted"
        )


def test_loads_only_verified_readable_files_exactly_once(spark, data, parsed):
    expected = []
    for metadata in read_table_rows(data, "feed_files"):
        file, status, amounts = parsed.get(metadata["file_id"]), "loaded", []
        if not file:
            status = "missing"
        elif metadata["expected_sha256"] not in (None, file.digest):
            status = "mismatch"
        elif file.malformed:
            status = "unreadable"
        else:
            amounts = file.column("Amount")
        non_null_amounts = [amount for amount in amounts if amount is not None]
        load_stats = {
            "n_loaded": len(amounts),
            "total_amount": sum(non_null_amounts) if non_null_amounts else None,
        }
        expected.append({"file_id": metadata["file_id"], "status": status} | load_stats)
    assert_same_rows(feeds.verified_feed_load(spark, data), expected)


def test_file_modified_during_read_is_deferred_to_next_load(
    spark, data, tmp_path, monkeypatch
):
    inputs = InputReader(spark, data)
    out = Location(spark, str(tmp_path))
    feed_files_df = inputs.table("feed_files", "file_id = 4")
    folder = out / "files"
    files.write_files_from_lines(inputs.table("feed_lines", "file_id = 4"), folder)

    def number_lines_then_append(lines_df):
        numbered_df = files.number_lines(lines_df)
        with next(tmp_path.glob("files/*/*.txt")).open("a") as file:
            file.write("7,8,9\n")
        next(tmp_path.glob("files/*/.*.crc")).unlink()
        return numbered_df

    target, ledger = feed_load.feed_tables(out)
    with monkeypatch.context() as patch:
        patch.setattr(feed_load, "number_lines", number_lines_then_append)
        feed_load.load_files(feed_files_df, folder, out)
    assert (ledger.read().first().status, target.read().count()) == ("changed", 0)
    feed_load.load_files(feed_files_df, folder, out)
    assert (ledger.read().first().status, target.read().count()) == ("loaded", 3)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "file_id=1").mkdir()
    (tmp_path / "file_id=1/big.csv").write_text("".join(f"{i}\n" for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines = files.number_lines(
            files.scan_text_lines(spark.read, Location(spark, str(tmp_path)))
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((line.line_no, line.line_text) for line in lines) == [
        (i, str(i)) for i in range(3000)
    ]


def test_stream_accepts_or_rejects_each_line(spark, data, parsed):
    expected = []
    for file_id, file in parsed.items():
        usable = [
            row
            for row in map(file.values, file.cells)
            if None not in row[:30] and min(row[0], row[29]) >= 0
        ]
        accepted = [
            row for row in usable if "Class" not in file.header or row[30] in (0, 1)
        ]
        if file.cells:
            expected.append(
                {
                    "file_id": file_id,
                    "n_accepted": len(accepted),
                    "n_rejected": len(file.cells) - len(accepted),
                    "n_fraud": sum(row[30] == 1 for row in accepted),
                    "total_amount": sum((row[29] for row in accepted), 0.0),
                }
            )
    assert_same_rows(streams.stream_feed_files(spark, data), expected)


def validate_datasets(file, expected_sha256):
    """Return the row count, fraud count and failed checks for a file and each of its three development slices."""
    unavailable = [(None, None, ["slice_unavailable"])] * 3
    rejections = {
        "missing": not file,
        "mismatch": file and expected_sha256 not in (None, file.digest),
        "unreadable": file and file.malformed,
    }
    if any(rejections.values()):
        return [(None, None, [next(filter(rejections.get, rejections))]), *unavailable]
    times = dict(zip(file.cells, file.column("Time")))
    n = len(file.cells)
    sorted_line_nos = sorted(
        times,
        key=lambda line_no: (times[line_no] is None, times[line_no] or 0, line_no),
    )
    datasets = []
    for start, size in (
        (0, n),
        (0, n // 2),
        (n // 2, n // 10),
        (n // 2 + n // 10, n // 10),
    ):
        file_slice = copy.copy(file)
        file_slice.cells = {
            line_no: file.cells[line_no]
            for line_no in sorted_line_nos[start : start + size]
        }
        labels = file_slice.column("Class")
        failed = file_slice.failed_checks(label_required=True)
        if n and not size and len(file.header) == len(FILE_HEADER):
            failed.remove("numeric_and_finite")
        failed += ["both_target_classes"] * (len(set(labels) - {None}) != 2)
        failed += ["fraud_rate_in_range"] * (
            not 0 < labels.count(1) / max(size, 1) <= 0.05
        )
        datasets.append(
            (size, labels.count(1) if "Class" in file.header else None, failed)
        )
    return datasets if "Time" in file.header else [datasets[0], *unavailable]


def test_raw_files_are_validated_with_their_slices(spark, either_size, data, parsed):
    expected = []
    for metadata in read_table_rows(data, "feed_files"):
        file = parsed.get(metadata["file_id"])
        datasets = validate_datasets(file, metadata["expected_sha256"])
        status = "failed" if any(failed for *_, failed in datasets) else "passed"
        for name, (n_rows, n_fraud, failed) in zip(
            ("raw", "train", "model_valid", "calibration"), datasets
        ):
            row = {
                "file_id": metadata["file_id"],
                "dataset": name,
                "n_rows": n_rows,
                "n_fraud": n_fraud,
            }
            row |= {
                "failed_checks": failed,
                "overall_status": status,
                "raw_data_fingerprint": file and file.digest,
            }
            expected.append(row)
    assert_same_rows(feeds.validate_raw_files(spark, data), expected)
