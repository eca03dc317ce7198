"""Tests for raw file ingestion and validation. All files are synthetic, and many are deliberately corrupted."""

import hashlib
import json

import pytest

from scorewarden import cli
from scorewarden.config import DEFAULTS
from scorewarden.errors import ContractError
from scorewarden.operators.audits import check_validation_gate
from scorewarden.operators.feeds import compute_file_digests
from scorewarden.operators.validation import split_valid_invalid
from scorewarden.plans.feed_load import read_verified
from scorewarden.plans.raw_validation import report_table
from scorewarden.schema import FILE_HEADER
from scorewarden.session import create_local_df
from scorewarden.sources import files
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table
from scorewarden.streaming.intake import FeedIngestion

HEADER = ",".join(FILE_HEADER)


def line(amount, label=0, time=1):
    return f"{time},{'0,' * 28}{amount},{label}"


def write(folder, contents):
    for name, lines in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            lines
            if isinstance(lines, bytes)
            else "".join(f"{x}\n" for x in lines).encode()
        )


def test_read_lines_preserves_file_bytes(spark, tmp_path):
    bodies = [
        b"a",
        b"a\n",
        b"\n\n",
        b"a\r\nb\r",
        b"\xff\xfe\n\x00",
        b"x" * 3000 + b"\n" * 3000 + b"y",
    ]
    bom_variants = [
        b"\xef\xbb\xbf" * n_boms + body for n_boms in range(3) for body in bodies
    ]
    contents = {f"{i}.csv": body for i, body in enumerate(bom_variants)}
    write(tmp_path, contents)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    digests = compute_file_digests(
        files.read_lines(Location(isolated_spark, str(tmp_path))), "file_path"
    ).collect()
    assert {path.rsplit("/", 1)[1]: digest for path, digest in digests} == {
        name: hashlib.sha256(body).hexdigest() for name, body in contents.items()
    }


def test_import_does_not_duplicate_or_misparse_rows(spark, tmp_path):
    contents = {
        "day=1/pay.csv": [HEADER, line(1), line("1,000"), ""],
        "day=2/pay.csv": ["\ufeff" + HEADER + "\r", line(2) + "\r", "1,2", line('"3')],
    }
    write(tmp_path / "raw [1]", contents)
    history_df = files.history_from_lines(
        files.read_lines(Location(spark, str(tmp_path / "raw [1]")))
    )
    valid_df, rejected_df = split_valid_invalid(history_df, label_required=True)
    assert sorted(valid_df.select("txn_id", "amount").collect()) == [
        (0, 1.0),
        (1 << 40, 2.0),
    ]
    assert sorted(row.txn_id for row in rejected_df.collect()) == [
        1,
        (1 << 40) + 1,
        (1 << 40) + 2,
    ]
    write(tmp_path / "raw [1]", {"other.csv": [HEADER.lower(), line(1)]})
    with pytest.raises(ContractError, match="other.csv"):
        files.history_from_lines(files.read_lines(Location(spark, str(tmp_path))))


def test_feed_ingestion_accounts_for_all_lines_in_any_directory_layout(spark, tmp_path):
    contents = {
        "pay.csv": [HEADER, line(1), line(2), line("oops")],
        "later/pay.csv": [HEADER, line(4), line("1,000")],
        "file_id=1/a.csv": [HEADER, line(8)],
        "file_id=1/b.csv": [
            ",".join(reversed(FILE_HEADER)),
            ",".join(reversed(line(16).split(","))),
        ],
        "file_id=2/marked.csv": ["\ufeff" + HEADER, line(32)],
    }
    write(tmp_path / "inbox/feed_lines", contents)
    out_dir = Location(spark, str(tmp_path))
    job = FeedIngestion(
        InputReader(spark, out_dir.uri), out_dir / "inbox", out_dir, DEFAULTS
    )
    job.run()
    actual = sorted(
        (row.total_amount, row.n_accepted, row.n_rejected)
        for row in job.result().collect()
    )
    assert actual == [(0, 0, 1), (3, 2, 1), (4, 1, 1), (24, 2, 0)]
    rejected_rows = Table(out_dir / "quarantine").read().collect()
    paths = {row.file_path.split("feed_lines/")[1] for row in rejected_rows}
    assert paths == {"pay.csv", "later/pay.csv", "file_id=2/marked.csv"}


def test_rejects_files_with_duplicate_file_id(spark, tmp_path):
    write(
        tmp_path,
        {
            name: [HEADER, line(1)]
            for name in ("file_id=1/a.csv", "file_id=1/b.csv", "file_id=2/a {*}.csv")
        },
    )
    manifest_df = create_local_df(
        spark, [(1, None), (2, None)], "file_id bigint, expected_sha256 string"
    )
    status_df, lines_df = read_verified(manifest_df, Location(spark, str(tmp_path)))
    assert dict(status_df.select("file_id", "status").collect()) == {
        1: "ambiguous",
        2: None,
    }
    assert [row.file_id for row in lines_df.collect()] == [2, 2]


def test_validation_gate_passes_until_file_is_modified_or_deleted(spark, tmp_path):
    lines = [HEADER, *(line(i, int(i % 40 == 10), 400 - i) for i in range(400))]
    write(tmp_path, {"history.csv": lines})
    csv_path = tmp_path / "history.csv"
    out_dir = Location(spark, str(tmp_path / "out"))
    digest = hashlib.sha256(csv_path.read_bytes()).hexdigest()
    command = [
        "validate-files",
        str(csv_path),
        "--sha256",
        digest,
        "--output",
        out_dir.uri,
    ]

    def run_validation():
        exit_code = cli.main(command)
        reports_df = report_table(out_dir).read()
        (report,), (gate,) = (
            reports_df.collect(),
            check_validation_gate(reports_df, DEFAULTS.split).collect(),
        )
        return exit_code, gate.verdict, json.loads(report.body)["datasets"]

    exit_code, verdict, datasets = run_validation()
    assert (exit_code, verdict, datasets["train"]["ranges"]["Amount"]) == (
        0,
        "open",
        {"min": 200, "max": 399},
    )
    assert datasets["raw"]["null_counts"] == dict.fromkeys(FILE_HEADER, 0)
    write(tmp_path, {"history.csv": lines[:-1]})
    for reason in ("mismatch", "missing"):
        exit_code, verdict, datasets = run_validation()
        assert (exit_code, verdict) == (1, "failed_or_incomplete")
        assert datasets["raw"]["checks"] == [{"name": reason, "passed": False}]
        csv_path.unlink(missing_ok=True)
