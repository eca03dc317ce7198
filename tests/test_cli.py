"""Tests for CLI parameters and exit codes."""

import pytest

from scorewarden.cli import load_parameters, main
from scorewarden.config import DEFAULTS, fingerprint
from scorewarden.schema import FILE_HEADER
from tests.support import get_data_dir, read_table_rows


def test_config_precedence_is_cli_then_file_then_defaults(tmp_path):
    (tmp_path / "params.toml").write_text(
        "[costs]\nfalse_negative = 5\nfalse_positive = 2\n"
    )
    params = load_parameters(
        str(tmp_path / "params.toml"),
        ["costs.false_negative=7", 'shift.features=["v1"]'],
    )
    assert (
        params.costs.false_negative,
        params.costs.false_positive,
        params.shift.features,
    ) == (7, 2, ("v1",))
    assert fingerprint(
        load_parameters(None, ["costs.false_negative=100"])
    ) == fingerprint(DEFAULTS)
    assert fingerprint(params) != fingerprint(DEFAULTS)


def test_failed_validation_writes_report_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(
            [
                "validate_dataset",
                "--data",
                get_data_dir("sf0.001"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    captured = capsys.readouterr()
    assert (
        "fraud_rate_in_range" in captured.out and "checks have failed" in captured.err
    )
    assert (tmp_path / "validation_report.json").exists()


def test_identity_gate_fails_only_for_required_files(spark, capsys):
    data_dir = get_data_dir("sf0.01")
    existing_file_id = min(
        file["file_id"] for file in read_table_rows(data_dir, "feed_files")
    )
    assert (
        main(
            [
                "dataset_identity_gate",
                "--data",
                data_dir,
                "--set",
                f"feeds.required_files=[{existing_file_id}]",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "dataset_identity_gate",
                "--data",
                data_dir,
                "--set",
                f"feeds.required_files=[{existing_file_id}, 5]",
            ]
        )
        == 1
    )
    assert "'file_id': 5, 'verdict': 'missing'" in capsys.readouterr().err


def test_import_history_preserves_csv_line_order(spark, tmp_path):
    # A small synthetic CSV with quoted headers and labels, and one deliberately malformed value.
    lines = [
        ",".join(f'"{name}"' for name in FILE_HEADER),
        "9," + "0," * 29 + '"1"',
        "oops," + "0," * 29 + '"0"',
    ]
    (tmp_path / "raw süd 100%.csv").write_text("\n".join(lines) + "\n")
    assert (
        main(
            [
                "import-history",
                str(tmp_path / "raw süd 100%.csv"),
                "--data",
                str(tmp_path),
            ]
        )
        == 0
    )
    imported = read_table_rows(str(tmp_path), "transactions")
    assert sorted(
        (row["txn_id"], row["time_s"], row["is_fraud"]) for row in imported
    ) == [(0, 9.0, 1), (1, None, 0)]
