"""End-to-end workflow tests for run artifacts, stage reuse on restart and tamper detection."""

import json

import pytest

from scorewarden import cli
from scorewarden.config import DEFAULTS
from scorewarden.errors import ContractError
from scorewarden.jobs import history, scoring, workflows
from scorewarden.plans import board
from scorewarden.plans import workflow as workflow_plan
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from tests.support import get_data_dir, index_by_key, read_table_rows


def test_full_run_detects_injected_drift_passes_audit_and_reruns_only_stale_stages(
    spark, tmp_path
):
    data_dir = get_data_dir("sf0.1")
    params = DEFAULTS.updated(training={"n_trees": 10})
    results = index_by_key(
        workflows.full_model_run(spark, data_dir, str(tmp_path), params), "batch"
    )
    assert sorted(results) == ["prod_1", "prod_2", "prod_3"]
    assert (
        results["prod_3"]["status"] == results["prod_1"]["overall_status"] == "retrain"
    )
    assert results["prod_1"]["baseline_pr_auc"] >= 0.7
    assert cli.main(["audit-run", str(tmp_path)]) == 0
    n_raw = len(read_table_rows(data_dir, "transactions"))
    expected_audits = [
        (name, "run", n_raw) for name in ("decision", "lineage", "metric")
    ]
    expected_audits += [
        ("detail", batch, row["n_rows"]) for batch, row in results.items()
    ]
    findings = workflows.audit_run_evidence(
        spark, data_dir, str(tmp_path), params
    ).collect()
    assert sorted(findings) == sorted(
        (*audit, "card-risk:v1", [], True) for audit in expected_audits
    )

    promoted_params = params.updated(models={"promoted_run": str(tmp_path)})
    scored = scoring.score_production_batches(
        spark, get_data_dir("sf0.001"), params=promoted_params
    ).first()
    assert (scored.promoted_model_id, scored.operating_threshold) == (
        "card-risk:v1",
        results["prod_1"]["threshold"],
    )

    def make_workflow(run_params):
        return workflows.open_workflow(
            InputReader(spark, data_dir),
            Location(spark, str(tmp_path)),
            run_params,
            frozen=False,
        )

    lenient_params = params.updated(limits={"recall_floor": 0.1})
    assert make_workflow(params).run() == set()
    assert make_workflow(lenient_params).run() == {"promote", "decide", "manifest"}
    assert json.loads((tmp_path / "champion.json").read_text()) == {
        "promoted_model_id": "card-risk:v1"
    }

    # Simulate corruption by editing the drift summary and deleting a data file.
    summary_path = tmp_path / "drift_summary.json"
    summary_path.write_text(
        summary_path.read_text().replace("card-risk:v1", "card-risk:v9")
    )
    next(tmp_path.glob("pr_curve/*/*.parquet")).unlink()
    assert cli.main(["audit-run", str(tmp_path)]) == 1
    with pytest.raises(ContractError, match="another operating point"):
        make_workflow(lenient_params).run_stage("decide")
    assert (
        {"evaluate", "monitor"}
        <= make_workflow(lenient_params).run()
        <= {"evaluate", "monitor", "decide", "manifest"}
    )


def test_publishes_board_from_raw_files_only_with_complete_artifacts(
    spark, tmp_path, monkeypatch
):
    data_dir = get_data_dir("sf0.01")
    raw_dir = Location(spark, str(tmp_path / "raw"))
    out_dir = Location(spark, str(tmp_path / "run"))
    import_summary = history.import_canonical_dataset(
        spark, data_dir, raw_dir.uri
    ).first()
    files_dir = raw_dir / (raw_dir / "provenance.json").read_json()["folder"]
    metadata_path = raw_dir / "source.json"
    metadata_path.write_json({"source_name": "made up for the test"})
    params = DEFAULTS.updated(training={"candidates": ["boosted_trees"], "n_trees": 3})
    run = board.run_on_files(files_dir, metadata_path, params, out_dir)
    board_row = index_by_key(board.publish_board(run), "batch")["prod_1"]
    assert tuple(board_row.values())[1:7] == (
        "made up for the test",
        *import_summary[1:],
        "boosted_trees",
        "tree",
    )
    assert (
        board_row["operating_cost"]
        == board_row["metrics_operating"][-1][1]
        <= board_row["default_cost"]
    )
    assert board_row["column_report_status"] == "generated" and board_row["reasons"]
    assert (out_dir / "promotion_record.json").read_json()["data"] == (
        out_dir / "run_manifest.json"
    ).read_json()["data"]
    assert (out_dir / "explanation.json").read_json()[
        "evidence_role"
    ] == "model_explainability"
    assert (
        workflow_plan.column_report_table(out_dir).read().filter("ks_stat >= 0").count()
        == 3 * 30
    )

    # Simulate a missing column report, a report generation failure and a missing drift detail file.
    for path in tmp_path.glob("run/column_reports/*/partition=prod_2/*"):
        path.unlink()
    with pytest.raises(ContractError, match="prod_2"):
        board.publish_board(run)
    monkeypatch.setattr(
        workflow_plan, "describe_measured", lambda *_: spark.table("no_such_table")
    )
    run.run_stage("columns")
    assert {row.column_report_status for row in board.publish_board(run).collect()} == {
        "failed"
    }
    (tmp_path / "run/drift/prod_1.json").unlink()
    with pytest.raises(ContractError, match="detail_missing_or_stale"):
        board.publish_board(run)
