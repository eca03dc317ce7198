"""Tests for review rule boundaries, the decision log, and summary exports."""

import json
import math
from collections import defaultdict

from scorewarden.config import ReviewLimits
from scorewarden.jobs import decisions, monitoring
from scorewarden.operators.decisions import EXPORTED_FIELDS, decide
from scorewarden.plans.merges import merge_summaries, summary_table
from scorewarden.session import create_local_df
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table
from tests.support import get_data_dir, index_by_key, read_table_rows, write_tables

# Maps (label status, PR-AUC, recall, percentage of drifted features, baseline PR-AUC) to the expected decision.
DECISION_CASES = {
    ("available", 0.9, 0.9, 24.9, 0.9): ("ok", ["WITHIN_THRESHOLDS"]),
    ("available", 0.9, 0.9, 25.0, 0.9): ("warning", ["FEATURE_DRIFT_WARNING"]),
    ("available", 0.9, 0.9, 50.0, 0.9): ("warning", ["FEATURE_DRIFT_WARNING"]),
    ("available", 0.9, 0.9, 50.1, 0.9): ("retrain", ["FEATURE_DRIFT_RETRAIN"]),
    ("available", 0.81, 0.75, 0.0, 0.9): ("ok", ["WITHIN_THRESHOLDS"]),
    ("available", 0.809, 0.75, 0.0, 0.9): ("retrain", ["PR_AUC_DROP"]),
    ("available", 0.9, 0.749, 30.0, 0.9): (
        "retrain",
        ["RECALL_BELOW_FLOOR", "FEATURE_DRIFT_WARNING"],
    ),
    ("available", None, 0.0, 0.0, 0.9): ("ok", ["PERFORMANCE_METRICS_UNAVAILABLE"]),
    ("available", 0.1, math.inf, 0.0, 0.9): ("ok", ["PERFORMANCE_METRICS_UNAVAILABLE"]),
    ("available", 0.1, 0.1, 0.0, 0.0): ("ok", ["PERFORMANCE_METRICS_UNAVAILABLE"]),
    ("pending", 0.1, 0.1, 60.0, 0.9): (
        "retrain",
        ["LABELS_PENDING", "FEATURE_DRIFT_RETRAIN"],
    ),
}


def make_batch_summary(batch_no, **overrides):
    metadata = {
        "model_id": "m:v1",
        "promoted_model_id": "m:v1",
        "operating_threshold": 0.98,
    }
    return {
        "run_id": 1,
        "batch_no": batch_no,
        "revision": 1,
        "label_status": "available",
        **metadata,
        **overrides,
    }


def test_review_rules_at_boundary_values(spark):
    schema = "label_status string, pr_auc double, recall double, pct_drifted_features double, baseline_pr_auc double"
    assert {
        row[:5]: row[5:]
        for row in decide(
            create_local_df(spark, DECISION_CASES, schema), ReviewLimits()
        ).collect()
    } == DECISION_CASES


def test_logs_drifted_and_degraded_batches_in_order(spark, tmp_path):
    summaries = [
        make_batch_summary(3, pr_auc=0.08812, recall=6 / 11, pct_drifted_features=58.6),
        make_batch_summary(1, pr_auc=0.80993, recall=9 / 11, pct_drifted_features=37.9),
        make_batch_summary(
            1, run_id=2, operating_threshold=0.5, pct_drifted_features=0.0
        ),
    ]
    versions = [{"model_id": "m:v1", "threshold": 0.98, "baseline_pr_auc": 0.60331}]
    data_dir = write_tables(
        tmp_path / "data", batch_summaries=summaries, model_versions=versions
    )
    output_dir = tmp_path / "out"
    decisions.review_decisions(spark, data_dir, str(output_dir))
    log = "".join(
        file.read_text() for file in sorted(output_dir.glob("decision_logs/*/*.txt"))
    )
    assert [line for line in log.splitlines() if line.startswith("| prod_")] == [
        "| prod_1 | available | 0.810 | 0.818 | 37.9% | warning | FEATURE_DRIFT_WARNING | "
        "37.9% feature drift is in the warning band |",
        "| prod_3 | available | 0.088 | 0.545 | 58.6% | retrain | PR_AUC_DROP, RECALL_BELOW_FLOOR, "
        "FEATURE_DRIFT_RETRAIN | PR-AUC drop 85.4% exceeds 10%; recall 0.545 is below 0.75; "
        "58.6% feature drift exceeds 50% |",
    ]
    assert (
        log.count("# Review of run") == 1
        and "0.6033" in log
        and "Overall status: retrain." in log
    )
    assert Table(
        Location(spark, str(output_dir / "refused_runs")), "json"
    ).read().collect() == [(2, 1, "threshold")]


def test_upsert_replaces_summary_only_with_higher_revision(spark, tmp_path):
    rows = [
        make_batch_summary(1, revision=1, pr_auc=0.5),
        make_batch_summary(1, revision=2, pr_auc=math.nan),
    ]
    inputs = InputReader(spark, write_tables(tmp_path, batch_summaries=rows))
    table = summary_table(Location(spark, str(tmp_path)))
    for revision in (1, 2, 2, 1):
        merge_summaries(
            table, inputs.table("batch_summaries", f"revision = {revision}")
        )
    assert table.read().select("revision", "pr_auc").collect() == [(2, None)]


def test_exported_json_round_trips(spark):
    data_dir = get_data_dir("sf0.01")
    runs = defaultdict(dict)
    for row in sorted(
        read_table_rows(data_dir, "batch_summaries"),
        key=lambda row: (row["batch_no"], row["revision"]),
    ):
        runs[row["run_id"]][row["batch_no"]] = [
            (name, row[name]) for name in sorted(EXPORTED_FIELDS)
        ]
    actual = index_by_key(decisions.export_strict_evidence(spark, data_dir), "run_id")
    assert actual.keys() == runs.keys() and {
        row["status"] for row in actual.values()
    } == {"written", "refused"}
    for run_id, batches in runs.items():
        row, values = actual[run_id], [
            value for entry in batches.values() for _, value in entry
        ]
        n_non_finite = sum(
            isinstance(value, float) and not math.isfinite(value) for value in values
        )
        assert (row["n_batches"], row["n_bad_values"]) == (len(batches), n_non_finite)
        if n_non_finite:
            assert (row["status"], row["document"]) == ("refused", None)
        else:
            assert json.loads(row["document"], object_pairs_hook=list) == list(
                batches.values()
            )
            assert row["document"].endswith("]\n")


def test_review_rerun_does_not_duplicate_rows_or_alerts(spark, tmp_path):
    for _ in range(2):
        review = monitoring.scheduled_batch_review(
            spark, get_data_dir("sf0.001"), str(tmp_path)
        ).collect()
    history = Table(Location(spark, str(tmp_path / "decision_history")), keys=["batch"])
    assert history.read().count() == len(review)
    (alert,) = (tmp_path / "alerts").iterdir()
    assert json.loads(alert.read_text())["overall_status"] == review[0].overall_status
