"""Test publishing, validating and slicing the transaction history."""

import csv
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scorewarden.config import DEFAULTS, SplitConfig
from scorewarden.errors import ContractError
from scorewarden.jobs import history, quality, workflows
from scorewarden.operators.splitting import split_by_time, with_slice_name
from scorewarden.plans import ingestion
from scorewarden.schema import FILE_HEADER, VALUE_COLUMNS
from scorewarden.session import create_local_df
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from tests.support import index_by_key, payment, collect_rows, write_tables


def make_valid_history(n_rows=400):
    """Build transactions with a fraud rate of 1 in 40 so that every slice passes validation."""
    return [
        payment(txn_id, is_fraud=int(txn_id % 40 == 10)) for txn_id in range(n_rows)
    ]


def failed_checks(result_df, dataset="raw"):
    return {
        row["check_name"]
        for row in collect_rows(result_df)
        if row["dataset"] == dataset and not row["passed"]
    }


def test_published_files_preserve_values_and_row_order(spark, tmp_path):
    edge_values = [None, math.nan, math.inf, -math.inf, -0.0, 1e-320, 0.1 + 0.2, 1e300]
    rows = [
        payment(
            i, v1=edge_values[i % len(edge_values)], is_fraud=(0, 1, None, 2)[i % 4]
        )
        for i in range(50)
    ]
    data_dir = write_tables(
        tmp_path / "data", transactions=random.Random(0).sample(rows, 50)
    )
    out = tmp_path / "out"
    history.import_canonical_dataset(spark, data_dir, str(out))
    assert history.import_canonical_dataset(spark, data_dir, str(out)).collect() == [
        ("transactions", 50, 13, 0.26)
    ]

    lines = []
    for file in sorted(
        (out / json.loads((out / "provenance.json").read_text())["folder"]).glob(
            "*.csv"
        )
    ):
        header, *records = csv.reader(file.read_text().splitlines())
        assert tuple(header) == FILE_HEADER and b"\r" not in file.read_bytes()
        lines += [
            [repr(float(cell)) if cell else None for cell in record]
            for record in records
        ]
    assert lines == [
        [
            None if row[name] is None else repr(float(row[name]))
            for name in VALUE_COLUMNS
        ]
        for row in rows
    ]
    assert {
        row[1:] for row in history.verify_canonical_dataset(spark, data_dir).collect()
    } == {(50, 50, True)}


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({}, set()),
        ({"amount": -1.0}, {"strict_schema", "non_negative_time_and_amount"}),
        ({"v3": math.inf}, {"strict_schema", "numeric_and_finite"}),
        (
            {"time_s": math.nan},
            {
                "strict_schema",
                "numeric_and_finite",
                "no_nulls",
                "non_negative_time_and_amount",
            },
        ),
        ({"is_fraud": 2}, {"strict_schema", "binary_target", "both_target_classes"}),
    ],
)
def test_invalid_value_fails_only_expected_checks(spark, tmp_path, change, expected):
    rows = make_valid_history()
    rows[0].update(change)
    assert (
        failed_checks(
            history.validate_dataset(spark, write_tables(tmp_path, transactions=rows))
        )
        == expected
    )


def test_schema_mismatch_is_reported_for_history_and_raises_for_batches(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, transactions=make_valid_history(), batch_rows=make_valid_history()
    )
    for name in ("transactions", "batch_rows"):
        table = pq.read_table(tmp_path / f"{name}.parquet")
        pq.write_table(
            table.append_column("extra", pa.array([1] * len(table))),
            tmp_path / f"{name}.parquet",
        )
    assert failed_checks(history.validate_dataset(spark, data_dir)) == {
        "complete_column_set"
    }
    with pytest.raises(ContractError, match="extra"):
        quality.batch_contract_gate(spark, data_dir)


def test_unreadable_history_produces_failed_report(spark, tmp_path):
    (tmp_path / "transactions.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    assert failed_checks(
        history.validate_dataset(spark, str(tmp_path), str(tmp_path))
    ) == {"readable"}
    assert (
        json.loads((tmp_path / ingestion.REPORT).read_text())["overall_status"]
        == "failed"
    )


@pytest.mark.parametrize(
    ("n_rows", "n_batches", "sizes"),
    [
        (100, 3, [50, 10, 10, 10, 10, 10]),
        (103, 4, [51, 10, 10, 8, 8, 8, 8]),
        (3, 3, [1, 0, 0, 0, 1, 1]),
    ],
)
def test_slices_are_ordered_by_time_then_id(
    spark, either_size, n_rows, n_batches, sizes
):
    shuffled = random.Random(0).sample(
        [(txn_id, float(txn_id // 7)) for txn_id in range(n_rows)], n_rows
    )
    df = create_local_df(spark, shuffled, "txn_id bigint, time_s double")
    split = SplitConfig(n_prod_batches=n_batches)
    expected = [
        (name, position)
        for name, size in zip(split.names, sizes)
        for position in range(size)
    ]
    slice_assignments, ranges = with_slice_name(df, split)
    sliced, slice_assignments = index_by_key(
        split_by_time(df, split, ranges), "txn_id"
    ), index_by_key(slice_assignments, "txn_id")
    assert [
        (sliced[i]["slice_name"], sliced[i]["row_position"]) for i in range(n_rows)
    ] == expected
    assert [slice_assignments[i]["slice_name"] for i in range(n_rows)] == [
        name for name, _ in expected
    ]


def test_failed_validation_writes_report_and_quarantine_but_no_slices(spark, tmp_path):
    rows = [payment(txn_id, is_fraud=int(txn_id == 0)) for txn_id in range(100)] + [
        payment(100, v1=None)
    ]
    data_dir = write_tables(tmp_path / "data", transactions=rows)
    out = tmp_path / "out"
    assert history.ingest_time_slices(spark, data_dir, str(out)).isEmpty()
    assert sorted(path.name for path in out.iterdir()) == [
        "quarantine",
        "time_ranges.json",
        "validation_report.json",
    ]
    assert spark.read.parquet(str(out / "quarantine")).select(
        "txn_id", "violations"
    ).collect() == [(100, ["v1:null"])]


def test_slicing_requires_validation_report_for_same_data_and_split(spark, tmp_path):
    df = InputReader(
        spark, write_tables(tmp_path / "data", transactions=make_valid_history())
    ).table("transactions")
    out = Location(spark, str(tmp_path / "out"))
    with pytest.raises(ContractError, match="missing"):
        ingestion.write_slices(df, DEFAULTS, out)
    ingestion.quarantine_and_validate_history(df, DEFAULTS.split, out)
    with pytest.raises(ContractError, match="data_changed"):
        ingestion.write_slices(df.filter("txn_id > 0"), DEFAULTS, out)
    with pytest.raises(ContractError, match="split_changed"):
        ingestion.write_slices(df, DEFAULTS.updated(split={"n_prod_batches": 2}), out)
    assert not ingestion.slice_table(out).exists()


@pytest.mark.parametrize(
    ("labels", "two"),
    [("id", False), ("id % 3 * 5", False), ("id % 2 * 2147483647 - 9", True)],
)
def test_failed_report_overwrites_passed_report_for_any_label_cardinality(
    spark, tmp_path, labels, two
):
    valid_inputs = InputReader(
        spark, write_tables(tmp_path / "sound", transactions=make_valid_history())
    )
    out = str(tmp_path / "out")
    assert (
        history.validate_dataset(spark, valid_inputs.folder.uri, out)
        .first()
        .overall_status
        == "passed"
    )
    df = spark.range(200_000).join(valid_inputs.table("transactions").limit(1))
    df = df.withColumns(
        {"txn_id": F.col("id"), "is_fraud": F.expr(f"int({labels})")}
    ).drop("id")
    df.write.parquet(str(tmp_path / "transactions.parquet"))
    result_df = history.validate_dataset(spark, str(tmp_path), out)
    assert (
        result_df.count() == 32
        and ("both_target_classes" not in failed_checks(result_df)) == two
    )
    assert (
        json.loads((tmp_path / "out" / ingestion.REPORT).read_text())["overall_status"]
        == "failed"
    )


@pytest.mark.parametrize(
    "job",
    [
        history.ingest_time_slices,
        workflows.frozen_model_run,
        workflows.full_model_run,
        workflows.rerun_changed_stages,
    ],
)
def test_task_failure_propagates_and_produces_failed_report(
    spark, tmp_path, monkeypatch, job
):
    data_dir = write_tables(tmp_path / "data", transactions=make_valid_history())
    original_tally = ingestion.tally_datasets
    (tmp_path / ingestion.REPORT).write_text('{"overall_status": "passed"}')
    failing_predicate = "IF(txn_id = 7, raise_error('lost'), true)"
    monkeypatch.setattr(
        ingestion,
        "tally_datasets",
        lambda df: original_tally(df.filter(failing_predicate)),
    )
    with pytest.raises(PySparkException, match="lost"):
        job(spark, data_dir, str(tmp_path))
    assert (
        json.loads((tmp_path / ingestion.REPORT).read_text())["overall_status"]
        == "failed"
    )


def test_validation_and_slicing_scan_the_history_four_times(spark, tmp_path):
    df = InputReader(
        spark, write_tables(tmp_path / "data", transactions=make_valid_history())
    ).table("transactions")
    n_read = spark.sparkContext.accumulator(0)
    out = Location(spark, str(tmp_path / "out"))

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    instrumented_df = df.mapInArrow(count_rows, df.schema)
    ingestion.quarantine_and_validate_history(instrumented_df, DEFAULTS.split, out)
    assert ingestion.write_slices(instrumented_df, DEFAULTS, out).read().count() == 400
    assert n_read.value == 4 * 400
