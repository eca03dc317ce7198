"""Tests that compare the archived-evidence audits with a plain Python reference implementation over parsed JSON."""

import hashlib
import json
import random
import re
import statistics
from collections import defaultdict

import pytest

from scorewarden.jobs import audits
from scorewarden.sources.archive import ENTRY_FIELDS, METRIC_FIELDS, OBSERVED_FIELDS
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    index_by_key,
    read_table_rows,
    write_tables,
)

SPLIT_CONFIG_JSON = b'{"calibration_frac":0.1,"model_valid_frac":0.1,"n_prod_batches":3,"train_frac":0.5}'
DATASETS = ("raw", "train", "model_valid", "calibration")
STATUSES = ["ok", "warning", "retrain"]
METRIC_VIEWS = ("metrics_default", "metrics_operating")


def at(value, path):
    for name in path.split("."):
        value = (value or {}).get(name)
    return value


def values_match(*values):
    return values[0] is not None and len(set(values)) == 1


def digests_match(*values):
    return values_match(*values) and bool(re.fullmatch("[0-9a-f]{64}", values[0]))


def corrupt_document(node, rng):
    """Drop, null, double or alter one randomly chosen part of a document. The results are made up for the tests."""
    key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
    child = node[key]
    if child and isinstance(child, dict | list) and rng.random() < 0.8:
        corrupt_document(child, rng)
    elif rng.random() < 0.3:
        del node[key]
    elif isinstance(node, list):
        node.append(child)
    elif isinstance(child, str):
        node[key] = rng.choice([None, child.upper(), "prod_2"])
    else:
        node[key] = (
            rng.choice([None, float(child), child + 1])
            if type(child) in (int, float)
            else None
        )


def try_parse_json(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rng, rows = random.Random(3), []
    for copy_index in range(25):
        for row in read_table_rows(get_data_dir("sf0.01"), "evidence_files"):
            row["run_id"] += 1000 * copy_index
            if (
                copy_index
                and (document := try_parse_json(row["body"]))
                and rng.random() < 0.2
            ):
                corrupt_document(document, rng)
                row["body"] = json.dumps(document)
            rows.append(row)
    return write_tables(tmp_path_factory.mktemp("archive"), evidence_files=rows)


@pytest.fixture(scope="module")
def runs(data):
    """Return parsed documents keyed by run ID and document name, with None for unparseable documents."""
    documents_by_run = defaultdict(dict)
    for row in read_table_rows(data, "evidence_files"):
        documents_by_run[row["run_id"]][row["doc_name"]] = try_parse_json(row["body"])
    return documents_by_run


def findings(runs, required_docs, evaluate_rules):
    expected = []
    for run_id, run in runs.items():
        readable = all(run.get(name) is not None for name in required_docs)
        failed = (
            [name for name, passed in evaluate_rules(run).items() if not passed]
            if readable
            else ["documents"]
        )
        expected.append(
            {"run_id": run_id, "failed_rules": failed, "passed": not failed}
        )
    return expected


def get_expected_detail_status(run, entry):
    name = f"drift/{entry.get('batch')}"
    if run.get(name) is None:
        return "unreadable" if name in run else "missing", []
    mismatched_fields = [
        field
        for field in sorted(ENTRY_FIELDS)
        if entry.get(field) != run[name].get(field)
    ]
    return "stale" if mismatched_fields else "ok", mismatched_fields


def test_validation_gate(spark, data, runs):
    input_hashes = {
        r["run_id"]: r["input_sha256"]
        for r in read_table_rows(data, "evidence_files")
        if r["doc_name"][0] == "v"
    }
    status_paths = ["overall_status", *(f"datasets.{name}.status" for name in DATASETS)]
    expected = []
    for run_id, run in runs.items():
        report = run.get("validation_report")
        failure_conditions = {
            "missing": "validation_report" not in run,
            "unreadable": report is None,
            "failed_or_incomplete": any(
                at(report, path) != "passed" for path in status_paths
            ),
            "data_changed": not values_match(
                at(report, "raw_data_fingerprint"), input_hashes.get(run_id)
            ),
            "split_changed": at(report, "split_parameter_fingerprint")
            != hashlib.sha256(SPLIT_CONFIG_JSON).hexdigest(),
        }
        verdict = next(
            (name for name in failure_conditions if failure_conditions[name]), "open"
        )
        expected.append(
            {"run_id": run_id, "verdict": verdict, "may_ingest": verdict == "open"}
        )
    assert_same_rows(audits.validation_gate(spark, data), expected)


def test_model_lineage(spark, data, runs):
    calibration_docs = ("operating_point", *METRIC_VIEWS)

    def evaluate_rules(run):
        record = run["promotion_record"]
        comparison = run["experiment_comparison"]
        promoted = [
            candidate
            for candidate in comparison.get("candidates") or []
            if candidate.get("promoted")
        ]
        expected_model_id = f"{record.get('registered_model_name')}:v{record.get('registered_model_version')}"
        model_ids = [
            run[name].get("promoted_model_id")
            for name in ("promotion_record", *calibration_docs)
        ]
        fingerprint_paths = (
            "validation_report.raw_data_fingerprint",
            "run_manifest.data.fingerprint_sha256",
        )
        return {
            "promotion": len(promoted) == 1
            and values_match(promoted[0].get("model_name"), record.get("model_name"))
            and values_match(
                promoted[0].get("run_id"),
                record.get("run_id"),
                comparison.get("promoted_run_id"),
            ),
            "model_id": values_match(expected_model_id, *model_ids),
            "data": digests_match(
                record.get("data_fingerprint"),
                *(at(run, path) for path in fingerprint_paths),
            ),
            "parameters": digests_match(
                record.get("parameter_fingerprint"),
                at(run, "run_manifest.parameters.fingerprint_sha256"),
            ),
            "calibration": digests_match(
                *(
                    run[name].get("calibration_data_fingerprint")
                    for name in calibration_docs
                )
            ),
        }

    required_docs = (
        "validation_report",
        "experiment_comparison",
        "promotion_record",
        "run_manifest",
        *calibration_docs,
    )
    assert_same_rows(
        audits.audit_model_lineage(spark, data),
        findings(runs, required_docs, evaluate_rules),
    )


def test_metric_evidence(spark, data, runs):
    def evaluate_rules(run):
        point, (default, operating) = run["operating_point"], (
            run[name] for name in METRIC_VIEWS
        )
        calibration_metrics = point.get("calibration_metrics") or {}
        cost_field = "estimated_business_cost"

        def has_consistent_cost(view):
            factors = view.get("fn"), at(point, "cost_assumptions.false_negative")
            factors += view.get("fp"), at(point, "cost_assumptions.false_positive")
            return (
                None not in factors
                and view.get(cost_field)
                == factors[0] * factors[1] + factors[2] * factors[3]
            )

        confusion_matrices = [
            [view.get(name) for name in ("tp", "fp", "fn", "tn")]
            for view in (default, operating)
        ]
        return {
            "thresholds": default.get("threshold") == 0.5
            and values_match(operating.get("threshold"), point.get("threshold")),
            "roles": default.get("evidence_role") == "comparison_default_threshold"
            and operating.get("evidence_role") == "primary_operating_point",
            "metrics": all(
                operating.get(name) == calibration_metrics.get(name)
                for name in METRIC_FIELDS
            ),
            "cost": has_consistent_cost(default)
            and has_consistent_cost(operating)
            and values_match(
                *(
                    doc.get(cost_field)
                    for doc in (point, calibration_metrics, operating)
                )
            ),
            "counts": all(
                None not in counts and sum(counts) > 0 for counts in confusion_matrices
            ),
        }

    assert_same_rows(
        audits.audit_metric_evidence(spark, data),
        findings(runs, ("operating_point", *METRIC_VIEWS), evaluate_rules),
    )


def test_decision_evidence(spark, data, runs):
    def evaluate_rules(run):
        point = run["operating_point"]
        entries = run["drift_summary"]
        report = run["trigger_decisions"]
        decisions = report.get("decisions") or []
        statuses = {decision.get("status") for decision in decisions}
        model_metadata = [point.get("promoted_model_id"), point.get("threshold")]
        baseline = [
            at(report, f"baseline.{name}")
            for name in ("promoted_model_id", "operating_threshold", "pr_auc")
        ]
        return {
            "batches": [entry.get("batch") for entry in entries]
            == [decision.get("batch") for decision in decisions],
            "overall": set() < statuses <= set(STATUSES)
            and report.get("overall_status") == max(statuses, key=STATUSES.index),
            "baseline": baseline
            == [*model_metadata, at(point, "calibration_metrics.pr_auc")],
            "binding": all(
                [e.get("promoted_model_id"), e.get("operating_threshold")]
                == model_metadata
                for e in entries
            ),
            "fingerprint": all(
                digests_match(entry.get("batch_data_fingerprint")) for entry in entries
            ),
            "mirror": all(
                decision.get("label_status") == entry.get("label_status")
                and all(
                    at(decision, f"observed.{name}") == entry.get(name)
                    for name in OBSERVED_FIELDS
                )
                for decision in decisions
                for entry in entries
                if decision.get("batch") == entry.get("batch")
            ),
            "codes": all(decision.get("reason_codes") for decision in decisions),
        }

    required_docs = ("operating_point", "drift_summary", "trigger_decisions")
    assert_same_rows(
        audits.audit_decision_evidence(spark, data),
        findings(runs, required_docs, evaluate_rules),
    )


def test_summary_detail_check(spark, data, runs):
    expected = [
        {"run_id": run_id, "entry_no": entry_no, "batch": entry.get("batch")}
        | dict(
            zip(("verdict", "different_fields"), get_expected_detail_status(run, entry))
        )
        for run_id, run in runs.items()
        for entry_no, entry in enumerate(run.get("drift_summary") or [], start=1)
    ]
    assert_same_rows(audits.summary_detail_check(spark, data), expected)


def test_monitoring_board(spark, data, runs, tmp_path):
    required_docs = (
        "promotion_record",
        "operating_point",
        *METRIC_VIEWS,
        "drift_summary",
        "trigger_decisions",
        "run_manifest",
    )
    passthrough_fields = (
        "pr_auc",
        "recall",
        "pct_drifted_features",
        "amount_psi",
        "prediction_psi",
    )
    expected = []
    for run_id, run in runs.items():
        entries = run.get("drift_summary") or []
        decisions = {
            decision.get("batch"): decision
            for decision in at(run, "trigger_decisions.decisions") or []
        }
        if any(run.get(name) is None for name in required_docs) or decisions.keys() != {
            e.get("batch") for e in entries
        }:
            continue
        if any(get_expected_detail_status(run, entry)[0] != "ok" for entry in entries):
            continue
        for entry_no, entry in enumerate(entries, start=1):
            decision, n_rows = decisions[entry["batch"]], entry.get("n_rows")
            codes = decision.get("reason_codes")
            expected.append(
                {
                    "run_id": run_id,
                    "entry_no": entry_no,
                    "batch": entry["batch"],
                    "n_rows": n_rows and int(n_rows),
                }
                | {name: entry.get(name) for name in passthrough_fields}
                | {name: decision.get(name) for name in ("label_status", "status")}
                | {
                    "reason_codes": None if codes is None else ", ".join(codes),
                    "overall_status": at(run, "trigger_decisions.overall_status"),
                    "promoted_model_id": at(run, "promotion_record.promoted_model_id"),
                    "threshold": at(run, "operating_point.threshold"),
                    "source_name": at(run, "run_manifest.data.source"),
                }
            )
    assert_same_rows(audits.monitoring_board(spark, data, str(tmp_path)), expected)
    rejected_runs = index_by_key(
        Table(Location(spark, str(tmp_path / "unpublishable_runs")), "json").read(),
        "run_id",
    )
    runs_with_entries = {
        run_id for run_id, run in runs.items() if at(run, "drift_summary")
    }
    assert runs_with_entries - rejected_runs.keys() == {
        row["run_id"] for row in expected
    }
    reasons = {"unreadable_documents", "batch_sets_differ", "detail_missing_or_stale"}
    assert {row["reason"] for row in rejected_runs.values()} == reasons


def test_feature_drift_ranking(spark, either_size, data, runs):
    observations_by_feature = defaultdict(list)
    for run_id, run in runs.items():
        for name in (name for name in run if name.startswith("drift/")):
            for feature, stats in (at(run[name], "per_feature") or {}).items():
                if at(stats, "psi") is not None:
                    observations_by_feature[feature].append(
                        (run_id, stats["psi"], stats.get("drifted") is True)
                    )
    rows = [
        {
            "feature": feature,
            "n_batches": len(observations),
            "n_drifted": sum(drifted for _, _, drifted in observations),
            "n_runs_drifted": len(
                {run_id for run_id, _, drifted in observations if drifted}
            ),
            "median_psi": statistics.median(psi for _, psi, _ in observations),
            "max_psi": max(psi for _, psi, _ in observations),
        }
        for feature, observations in observations_by_feature.items()
    ]
    rows.sort(key=lambda row: (-row["n_drifted"], row["feature"]))
    expected = [row | {"feature_rank": rank} for rank, row in enumerate(rows, start=1)]
    assert_same_rows(audits.archived_feature_drift(spark, data), expected)
