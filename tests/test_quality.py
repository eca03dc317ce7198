"""Tests for reconciling the prediction log with the source batches."""

import math

from scorewarden.jobs import quality
from tests.support import index_by_key, payment, make_prediction, write_tables


def test_prediction_contract_check_reports_each_failure_type(spark, tmp_path):
    # Synthetic, deliberately corrupted log entries; each batch is named after its expected failure.
    edits = {
        "positions": {"row_position": 0},
        "values": {"amount": 2.0},
        "threshold": {"operating_threshold": None},
        "model": {"promoted_model_id": "gateway:V4"},
        "fingerprint": {"batch_data_fingerprint": None},
        "proba": {"proba": float("inf")},
        "binary": {"pred": 2},
        "decision": {"proba": 0.62},
        "none": {"txn_id": 77},
    }
    log = [
        make_prediction(i, 0.1, batch=batch) | (edit if i else {})
        for batch, edit in edits.items()
        for i in (0, 1)
    ]
    log += [make_prediction(0, 0.1, batch="row_count")]
    log += [
        make_prediction(i, 0.1, batch="label_presence", is_fraud=None) for i in (0, 1)
    ]
    batches = {row["batch"] for row in log}
    data_dir = write_tables(
        tmp_path,
        batch_rows=[payment(i, batch=batch) for batch in batches for i in (0, 1)],
        predictions=log,
        batches=[{"batch": batch, "data_fingerprint": "stamp"} for batch in batches],
    )
    actual = {
        row.batch: row.failure or "none"
        for row in quality.prediction_contract_check(spark, data_dir).collect()
    }
    assert actual == {batch: batch for batch in batches}


def test_content_fingerprints_match_only_for_equal_multisets(spark, tmp_path):
    source_rows = [{"amount": 0.0}, {"amount": math.nan}]
    logs = {
        "same": [{"amount": -0.0}, {"amount": math.nan}],
        "null for NaN": [{"amount": 0.0}, {"amount": None}],
        "swapped": source_rows[::-1],
        "thrice": source_rows * 3,
        "unlogged": [],
    }
    data_dir = write_tables(
        tmp_path,
        batch_rows=[
            payment(i, batch=name, **values)
            for name in logs
            for i, values in enumerate(source_rows)
        ],
        predictions=[
            make_prediction(i % 2, 0.1, batch=name, **row)
            for name in logs
            for i, row in enumerate(logs[name])
        ],
    )
    rows_by_batch = index_by_key(
        quality.batch_content_fingerprints(spark, data_dir), "batch"
    )
    assert [name for name in logs if rows_by_batch[name]["same_content"]] == ["same"]
    assert len({row["source_fingerprint"] for row in rows_by_batch.values()}) == 1
    assert (
        rows_by_batch["unlogged"]["n_logged"],
        rows_by_batch["unlogged"]["logged_fingerprint"],
    ) == (0, None)
