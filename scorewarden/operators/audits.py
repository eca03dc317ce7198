"""Consistency checks across the documents of each archived run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from scorewarden.config import SplitConfig, fingerprint
from scorewarden.functions.confusion import DEFAULT_THRESHOLD
from scorewarden.functions.documents import parse_json_document
from scorewarden.functions.expressions import (
    EMPTY_STRING_ARRAY,
    all_of,
    double,
    fails,
    all_finite,
    first_matching_name,
    is_true,
    aliased_columns,
    matching_names,
    text,
)
from scorewarden.functions.hashing import is_hex_digest
from scorewarden.operators.decisions import severity, status_from_severity
from scorewarden.operators.joins import first_per_key
from scorewarden.operators.ordering import with_rank
from scorewarden.operators.quantiles import (
    MEDIAN,
    exact_quantile,
    with_cumulative_counts,
    value_counts,
)
from scorewarden.operators.validation import DATASETS
from scorewarden.session import materialize
from scorewarden.sources import archive

_VIEWS = tuple(archive.VIEW_ROLES)
_LIST_EXPRS = {
    "entries": "coalesce(drift_summary, array())",
    "decisions": "coalesce(trigger_decisions.decisions, array())",
}


def check_validation_gate(evidence: DataFrame, split_config: SplitConfig) -> DataFrame:
    """Check that each run's validation report exists, passed, and matches the current data and split config."""
    statuses = [
        "report.overall_status",
        *(f"report.datasets['{name}'].status" for name in DATASETS),
    ]
    failure_conditions = {
        "unreadable": f"NOT {archive.IS_READABLE}",
        "failed_or_incomplete": fails(
            all_of(f"{status} = 'passed'" for status in statuses)
        ),
        "data_changed": fails("report.raw_data_fingerprint = input_sha256"),
        "split_changed": fails(
            f"report.split_parameter_fingerprint = '{fingerprint(split_config)}'"
        ),
    }
    is_report = "doc_name = 'validation_report'"
    report = parse_json_document("body", archive.DOCUMENT_TYPES["validation_report"])
    return (
        evidence.select(
            "*", *aliased_columns(report=f"IF({is_report}, {report}, NULL)")
        )
        .select(
            "run_id",
            *aliased_columns(
                verdict=f"IF({is_report}, {first_matching_name(failure_conditions, 'open')}, NULL)"
            ),
        )
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                verdict="coalesce(max(verdict), 'missing')",
                may_ingest=is_true("max(verdict) = 'open'"),
            )
        )
    )


def audit_lineage(evidence: DataFrame) -> DataFrame:
    """Check that a run's documents reference the same promoted model, dataset, parameters and calibration data."""
    calibration_docs = ("operating_point", *_VIEWS)
    required_docs = (
        "validation_report",
        "experiment_comparison",
        "promotion_record",
        "run_manifest",
        *calibration_docs,
    )
    promotion_columns = aliased_columns(
        record="promotion_record",
        promoted="filter(experiment_comparison.candidates, c -> c.promoted)",
    )
    runs = archive.parse_run_documents(evidence, *required_docs).select(
        "*", *promotion_columns
    )
    rules = {
        "promotion": f"""size(promoted) = 1 AND get(promoted, 0).model_name = record.model_name
            AND {_all_equal("record.run_id", "get(promoted, 0).run_id", "experiment_comparison.promoted_run_id")}""",
        "model_id": _all_equal(
            "record.promoted_model_id",
            "concat(record.registered_model_name, ':v', record.registered_model_version)",
            *(f"{name}.promoted_model_id" for name in calibration_docs),
        ),
        "data": _same_digest(
            "record.data_fingerprint",
            "validation_report.raw_data_fingerprint",
            "run_manifest.data.fingerprint_sha256",
        ),
        "parameters": _same_digest(
            "record.parameter_fingerprint", "run_manifest.parameters.fingerprint_sha256"
        ),
        "calibration": _same_digest(
            *(f"{name}.calibration_data_fingerprint" for name in calibration_docs)
        ),
    }
    return _find_violations(runs, rules)


def audit_metrics(evidence: DataFrame) -> DataFrame:
    """Check that a run's two metric views are consistent with its operating point and their own confusion counts."""
    runs = archive.parse_run_documents(evidence, "operating_point", *_VIEWS).select(
        "*",
        *aliased_columns(
            chosen="operating_point.calibration_metrics",
            price="operating_point.cost_assumptions",
        ),
    )
    cost_field = "estimated_business_cost"
    cost_checks = [
        f"{view}.{cost_field} = {view}.fn * price.false_negative + {view}.fp * price.false_positive"
        for view in _VIEWS
    ]
    rules = {
        "thresholds": f"""metrics_default.threshold = {double(DEFAULT_THRESHOLD)}
            AND metrics_operating.threshold = operating_point.threshold""",
        "roles": all_of(
            f"{view}.evidence_role = '{role}'"
            for view, role in archive.VIEW_ROLES.items()
        ),
        "metrics": all_of(
            f"metrics_operating.{name} <=> chosen.{name}"
            for name in archive.METRIC_FIELDS
        ),
        "cost": all_of(
            [
                *cost_checks,
                _all_equal(
                    f"operating_point.{cost_field}",
                    f"chosen.{cost_field}",
                    f"metrics_operating.{cost_field}",
                ),
            ]
        ),
        "counts": all_of(
            f"{view}.tp + {view}.fp + {view}.fn + {view}.tn > 0" for view in _VIEWS
        ),
    }
    return _find_violations(runs, rules)


def audit_decisions(evidence: DataFrame) -> DataFrame:
    """Check that a run's decisions are consistent with its batch summaries and operating point."""
    runs = archive.parse_run_documents(
        evidence, "operating_point", "drift_summary", "trigger_decisions"
    ).select(
        "*",
        *aliased_columns(
            point="operating_point",
            baseline="trigger_decisions.baseline",
            **_LIST_EXPRS,
        ),
    )
    severity_levels = f"transform(decisions, d -> coalesce({severity('d.status')}, 0))"
    # Sort entries and decisions together by batch. For a batch present in both, differing records are a conflict.
    entry_fields = ", ".join(f"e.{name}" for name in archive.OBSERVED_FIELDS)
    decision_fields = ", ".join(
        f"d.observed.{name}" for name in archive.OBSERVED_FIELDS
    )
    sorted_records = f"""sort_array(concat(
        transform(entries, e -> struct(e.batch, e.label_status, {entry_fields})),
        transform(decisions, d -> struct(d.batch, d.label_status, {decision_fields}))))"""
    conflicts = "filter(versions, (v, at) -> at > 0 AND v.batch <=> versions[at - 1].batch AND v != versions[at - 1])"
    rules = {
        "batches": "entries.batch <=> decisions.batch",
        "overall": f"array_min(levels) > 0 AND trigger_decisions.overall_status = {status_from_severity('array_max(levels)')}",
        "baseline": """baseline.promoted_model_id <=> point.promoted_model_id
            AND baseline.operating_threshold <=> point.threshold
            AND baseline.pr_auc <=> point.calibration_metrics.pr_auc""",
        "binding": """forall(entries, e ->
            e.promoted_model_id <=> point.promoted_model_id AND e.operating_threshold <=> point.threshold)""",
        "fingerprint": f"forall(entries, e -> {is_hex_digest('e.batch_data_fingerprint')})",
        "mirror": f"size(array_intersect({conflicts}.batch, array_intersect(entries.batch, decisions.batch))) = 0",
        "codes": "forall(decisions, d -> array_size(d.reason_codes) > 0)",
    }
    return _find_violations(
        runs.select(
            "*", *aliased_columns(versions=sorted_records, levels=severity_levels)
        ),
        rules,
    )


def check_details(evidence: DataFrame, *extra_columns: str) -> DataFrame:
    """Classify each summary entry's batch detail document as ``ok``, ``missing``, ``unreadable`` or ``stale``."""
    mismatched_fields = matching_names(
        {
            name: f"NOT entry.{name} <=> detail.{name}"
            for name in sorted(archive.ENTRY_FIELDS)
        }
    )
    failure_conditions = {
        "missing": "readable IS NULL",
        "unreadable": "NOT readable",
        "stale": "size(different_fields) > 0",
    }
    return (
        archive.parse_summary_entries(evidence)
        .join(
            archive.parse_batch_details(evidence, archive.ENTRY_TYPE),
            ["run_id", "batch"],
            "left",
        )
        .select(
            "*",
            *aliased_columns(
                different_fields=f"IF(readable, {mismatched_fields}, {EMPTY_STRING_ARRAY})"
            ),
        )
        .select(
            "run_id",
            "entry_no",
            "batch",
            *aliased_columns(verdict=first_matching_name(failure_conditions, "ok")),
            "different_fields",
            *extra_columns,
        )
    )


def audit_all(evidence: DataFrame) -> DataFrame:
    """Run all audits and return findings by run, ``audit_name`` and ``subject`` (the run or one of its batches)."""
    audits = {
        "lineage": audit_lineage,
        "metric": audit_metrics,
        "decision": audit_decisions,
    }
    findings = [
        audits[name](evidence).select(
            "*", *aliased_columns(audit_name=text(name), subject="'run'")
        )
        for name in audits
    ]
    result_columns = aliased_columns(
        failed_rules="array_remove(array(verdict), 'ok')", passed="verdict = 'ok'"
    )
    details = check_details(evidence, "entry.n_rows")
    findings.append(
        details.select(
            "*",
            *result_columns,
            *aliased_columns(audit_name="'detail'", subject="batch"),
        )
    )
    runs = archive.parse_run_documents(evidence, "run_manifest", "promotion_record")
    n_rows = (
        "try_cast(IF(audit_name = 'detail', n_rows, run_manifest.data.rows) AS bigint)"
    )
    enriched = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), findings
    ).join(runs, "run_id")
    metadata_columns = (
        "run_id",
        "audit_name",
        "subject",
        *aliased_columns(n_rows=n_rows),
        "promotion_record.promoted_model_id",
    )
    return enriched.select(*metadata_columns, "failed_rules", "passed")


def build_dashboard(evidence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join summaries to their decisions for runs with complete, consistent evidence.

    Return the dashboard rows and the excluded runs, each with its exclusion ``reason``.
    """
    required_docs = (
        "promotion_record",
        "operating_point",
        *_VIEWS,
        "drift_summary",
        "trigger_decisions",
        "run_manifest",
    )
    detail_flags = (
        check_details(evidence)
        .groupBy("run_id")
        .agg(*aliased_columns(has_bad_detail="any(verdict != 'ok')"))
    )
    exclusion_conditions = {
        "unreadable_documents": "size(unreadable) > 0",
        "batch_sets_differ": "sort_array(array_distinct(entries.batch)) != sort_array(array_distinct(decisions.batch))",
        "detail_missing_or_stale": "has_bad_detail",
    }
    run_fields = {
        "overall_status": "trigger_decisions.overall_status",
        "promoted_model_id": "promotion_record.promoted_model_id",
        "threshold": "operating_point.threshold",
        "source_name": "run_manifest.data.source",
    }
    runs = materialize(
        archive.parse_run_documents(evidence, *required_docs)
        .join(detail_flags, "run_id", "left")
        .select(
            "run_id",
            "unreadable",
            *aliased_columns(
                **_LIST_EXPRS,
                **run_fields,
                reason=first_matching_name(exclusion_conditions),
            ),
        )
    )
    valid_runs = runs.filter("reason IS NULL")
    decisions = valid_runs.selectExpr(
        "run_id", "posexplode(decisions) AS (turn, decision)"
    )
    latest_decisions = first_per_key(
        decisions.select("*", "decision.batch"), ["run_id", "batch"], "turn DESC"
    )
    dashboard = (
        valid_runs.selectExpr("*", "posexplode(entries) AS (place, entry)")
        .select("*", "entry.batch")
        .join(latest_decisions, ["run_id", "batch"])
        .select(
            "run_id",
            *aliased_columns(
                entry_no="place + 1",
                batch="entry.batch",
                n_rows="try_cast(entry.n_rows AS bigint)",
            ),
            *(
                f"entry.{name}"
                for name in (
                    "pr_auc",
                    "recall",
                    "pct_drifted_features",
                    "amount_psi",
                    "prediction_psi",
                )
            ),
            "decision.label_status",
            "decision.status",
            *aliased_columns(reason_codes="array_join(decision.reason_codes, ', ')"),
            *run_fields,
        )
    )
    return dashboard, runs.filter("reason IS NOT NULL").select(
        "run_id", "reason", "unreadable"
    )


def rank_drifting_features(evidence: DataFrame) -> DataFrame:
    """Rank the features in the batch details by drifted batch count, with affected run count and median and max PSI."""
    observations = materialize(
        archive.parse_batch_details(evidence, archive.PER_FEATURE_TYPE)
        .selectExpr("run_id", "explode(detail.per_feature) AS (feature, found)")
        .select("run_id", "feature", "found.psi", "found.drifted")
        .filter(all_finite("psi"))
    )
    drift_counts = materialize(
        observations.groupBy("feature").agg(
            *aliased_columns(
                n_batches="count(*)",
                n_drifted="count_if(drifted)",
                n_runs_drifted="count(DISTINCT IF(drifted, run_id, NULL))",
            )
        )
    )
    psi_stats = (
        with_cumulative_counts(
            value_counts(observations, ["feature"], "psi"), ["feature"]
        )
        .groupBy("feature")
        .agg(*aliased_columns(median_psi=exact_quantile(MEDIAN), max_psi="max(value)"))
    )
    ranked = with_rank(drift_counts, [], ["-n_drifted", "feature"]).join(
        psi_stats, "feature"
    )
    return ranked.select(
        *drift_counts.columns,
        "median_psi",
        "max_psi",
        *aliased_columns(feature_rank="int(rank)"),
    )


def _all_equal(first: str, *others: str) -> str:
    return all_of(f"{first} = {other}" for other in others)


def _same_digest(first: str, *others: str) -> str:
    return f"{is_hex_digest(first)} AND {_all_equal(first, *others)}"


def _find_violations(runs: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """List each run's failed rules in order. A run with unreadable documents reports only ``documents``."""
    failed_rules = matching_names({name: fails(rule) for name, rule in rules.items()})
    return runs.select(
        "run_id",
        *aliased_columns(
            failed_rules=f"IF(size(unreadable) > 0, array('documents'), {failed_rules})",
            passed="size(failed_rules) = 0",
        ),
    )
