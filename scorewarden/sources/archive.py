"""Read and parse the JSON evidence of completed runs, as rows of ``run_id``, ``doc_name`` and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.functions.documents import is_valid_json, parse_json_document
from scorewarden.functions.expressions import aliased_columns, text
from scorewarden.session import create_local_df
from scorewarden.sources.storage import Location

DETAIL_PREFIX = "drift/"
VIEW_ROLES = {
    "metrics_default": "comparison_default_threshold",
    "metrics_operating": "primary_operating_point",
}

# Column name to JSON field name, for the two metrics where they differ.
DOCUMENT_NAMES = {
    "precision_score": "precision",
    "business_cost": "estimated_business_cost",
}

# Every number is read as a double, so that 8, 8.0 and 0.8e1 compare equal.
METRIC_FIELDS = (
    "pr_auc",
    "roc_auc",
    "precision",
    "recall",
    "f1",
    "false_positive_rate",
    "false_negative_rate",
    "tp",
    "fp",
    "fn",
    "tn",
    "threshold",
    "estimated_business_cost",
)
ENTRY_FIELDS = {
    "batch": "string",
    "n_rows": "double",
    "label_status": "string",
    "promoted_model_id": "string",
    "operating_threshold": "double",
    "batch_data_fingerprint": "string",
    "n_drifted": "double",
    "pct_drifted_features": "double",
    "amount_psi": "double",
    "prediction_psi": "double",
    "pr_auc": "double",
    "precision": "double",
    "recall": "double",
}
OBSERVED_FIELDS = (
    "pr_auc",
    "recall",
    "pct_drifted_features",
    "promoted_model_id",
    "operating_threshold",
    "batch_data_fingerprint",
)

_METRICS_DDL = ", ".join(f"{name} double" for name in METRIC_FIELDS)
_ENTRY_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in ENTRY_FIELDS.items()
)
_OBSERVED_DDL = ", ".join(f"{name} {ENTRY_FIELDS[name]}" for name in OBSERVED_FIELDS)
_VIEW_TYPE = f"struct<evidence_role string, promoted_model_id string, calibration_data_fingerprint string, {_METRICS_DDL}>"

ENTRY_TYPE = f"struct<{_ENTRY_DDL}>"
PER_FEATURE_TYPE = (
    "struct<per_feature map<string, struct<psi double, drifted boolean>>>"
)

DOCUMENT_TYPES = {
    "validation_report": """struct<
        overall_status string, raw_data_fingerprint string, split_parameter_fingerprint string,
        datasets map<string, struct<status string>>>""",
    "experiment_comparison": """struct<
        promoted_run_id string, candidates array<struct<model_name string, run_id string, promoted boolean>>>""",
    "promotion_record": """struct<
        promoted_model_id string, model_name string, run_id string, registered_model_name string,
        registered_model_version string, data_fingerprint string, parameter_fingerprint string>""",
    "metrics_default": _VIEW_TYPE,
    "metrics_operating": _VIEW_TYPE,
    "operating_point": f"""struct<
        threshold double, promoted_model_id string, calibration_data_fingerprint string,
        estimated_business_cost double, cost_assumptions struct<false_negative double, false_positive double>,
        calibration_metrics struct<{_METRICS_DDL}>>""",
    "drift_summary": f"array<{ENTRY_TYPE}>",
    "trigger_decisions": f"""struct<
        overall_status string, baseline struct<pr_auc double, operating_threshold double, promoted_model_id string>,
        decisions array<struct<
            batch string, status string, label_status string, reason_codes array<string>,
            observed struct<{_OBSERVED_DDL}>>>>""",
    "run_manifest": """struct<
        data struct<source string, rows double, fingerprint_sha256 string>,
        parameters struct<fingerprint_sha256 string>>""",
}

IS_READABLE = is_valid_json("body")


def with_column_names(metrics: dict) -> dict:
    """Return a document's metrics with the ``DOCUMENT_NAMES`` fields also keyed by column name."""
    return metrics | {
        column: metrics[field] for column, field in DOCUMENT_NAMES.items()
    }


def read_run_folder(run_dir: Location, run_id: int = 0) -> DataFrame:
    """Read the JSON documents that a workflow wrote to ``run_dir`` as archive rows."""
    relative_paths = [
        f"{prefix}{name}"
        for prefix in ("", DETAIL_PREFIX)
        for name in (run_dir / prefix).names()
    ]
    files_df = run_dir.spark.read.text(
        [f"{run_dir}/{path}" for path in relative_paths if path.endswith(".json")],
        wholetext=True,
    )
    prefix_expr = f"IF(endswith(_metadata.file_path, '/{DETAIL_PREFIX}' || _metadata.file_name), '{DETAIL_PREFIX}', '')"
    doc_name_expr = f"{prefix_expr} || substring_index(_metadata.file_name, '.json', 1)"
    # Add a placeholder row so that audits find the run even if it wrote no documents.
    placeholder_df = create_local_df(
        run_dir.spark,
        [(run_id, "", None)],
        "run_id bigint, doc_name string, body string",
    )
    return placeholder_df.union(
        files_df.select(
            *aliased_columns(run_id=f"{run_id}L", doc_name=doc_name_expr, body="value")
        )
    )


def parse_run_documents(evidence_df: DataFrame, *doc_names: str) -> DataFrame:
    """Return one row per run, with a typed column per requested document and missing or invalid ones in ``unreadable``.

    Documents are parsed before the aggregation, so only the fields in ``DOCUMENT_TYPES`` are shuffled.
    """
    doc_names_sql = ", ".join(map(text, doc_names))
    parsed_df = evidence_df.select(
        "run_id",
        *aliased_columns(
            readable_name=f"IF(doc_name IN ({doc_names_sql}) AND {IS_READABLE}, doc_name, NULL)"
        ),
        *aliased_columns(
            **{
                n: f"IF(readable_name = '{n}', {parse_json_document('body', DOCUMENT_TYPES[n])}, NULL)"
                for n in doc_names
            }
        ),
    )
    return parsed_df.groupBy("run_id").agg(
        *aliased_columns(
            unreadable=f"array_except(array({doc_names_sql}), collect_set(readable_name))"
        ),
        *aliased_columns(**{name: f"first({name}, true)" for name in doc_names}),
    )


def parse_summary_entries(evidence_df: DataFrame) -> DataFrame:
    """Explode the readable drift summaries into one row per ``entry``, with a 1-based ``entry_no``."""
    entries_expr = f"IF({IS_READABLE}, {parse_json_document('body', DOCUMENT_TYPES['drift_summary'])}, NULL)"
    return (
        evidence_df.filter("doc_name = 'drift_summary'")
        .selectExpr("run_id", f"posexplode({entries_expr}) AS (place, entry)")
        .select(
            "run_id",
            *aliased_columns(entry_no="place + 1", batch="entry.batch"),
            "entry",
        )
    )


def parse_batch_details(evidence_df: DataFrame, data_type: str) -> DataFrame:
    """Parse each run's per-batch documents into ``batch``, a ``readable`` flag and a ``detail`` of type ``data_type``."""
    return evidence_df.filter(f"startswith(doc_name, '{DETAIL_PREFIX}')").select(
        "run_id",
        *aliased_columns(
            batch=f"substring(doc_name, {len(DETAIL_PREFIX) + 1})",
            readable=IS_READABLE,
            detail=f"IF(readable, {parse_json_document('body', data_type)}, NULL)",
        ),
    )
