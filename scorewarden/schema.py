"""Payment column names and input table schemas."""

COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
FEATURES = (*COMPONENTS, "amount")
MEASURES = ("time_s", *FEATURES)
LABEL = "is_fraud"
VALUE_COLUMNS = (*MEASURES, LABEL)
HISTORY_COLUMNS = ("txn_id", *VALUE_COLUMNS)
BATCH_COLUMNS = ("txn_id", "batch", "row_position", *VALUE_COLUMNS, "arrived_at")
NON_NEGATIVE = ("time_s", "amount")
LINEAGE_COLUMNS = ("promoted_model_id", "operating_threshold", "batch_data_fingerprint")

# Header names for VALUE_COLUMNS in delimited payment files, in the same order.
FILE_HEADER = ("Time", *(name.upper() for name in COMPONENTS), "Amount", "Class")

DEVELOPMENT_SLICES = ("train", "model_valid", "calibration")
PRODUCTION_PREFIX = "prod_"

_VALUE_COLUMNS_DDL = ", ".join(f"{name} double" for name in MEASURES) + ", is_fraud int"

TABLE_SCHEMAS = {
    "transactions": f"txn_id bigint, {_VALUE_COLUMNS_DDL}",
    "batch_rows": f"txn_id bigint, batch string, row_position bigint, {_VALUE_COLUMNS_DDL}, arrived_at timestamp_ntz",
    "batches": "batch string, batch_no int, data_fingerprint string, opened_at timestamp_ntz",
    "predictions": """
        txn_id bigint, batch string, row_position bigint, time_s double, amount double, proba double, pred int,
        operating_threshold double, promoted_model_id string, batch_data_fingerprint string, is_fraud int,
        scored_at timestamp_ntz""",
    "label_events": "txn_id bigint, is_fraud int, labeled_at timestamp_ntz, channel string, remark string",
    "feed_files": """
        file_id bigint, file_name string, source_name string, declared_rows bigint, declared_fraud bigint,
        declared_rate double, expected_sha256 string, received_at timestamp_ntz""",
    "feed_lines": "file_id bigint, line_no bigint, line_text string",
    "model_versions": """
        model_id string, registered_name string, model_version int, model_family string, amount_mean double,
        amount_scale double, intercept double, coefficients array<double>, threshold double,
        baseline_pr_auc double, registered_at timestamp_ntz""",
    "tree_nodes": """
        model_id string, tree_no int, node_no int, feature_no int, node_value double, left_node int,
        right_node int, cover bigint""",
    "experiment_runs": """
        experiment_id bigint, candidate_no int, run_key string, registered_name string, model_name string,
        params_json string, valid_metrics struct<pr_auc: double, roc_auc: double, fp: bigint, fn: bigint>,
        started_at timestamp_ntz""",
    "batch_summaries": """
        run_id bigint, batch_no int, revision int, model_id string, promoted_model_id string,
        operating_threshold double, batch_data_fingerprint string, n_rows bigint, pct_drifted_features double,
        amount_psi double, prediction_psi double, label_status string, pr_auc double, recall double,
        written_at timestamp_ntz""",
    "evidence_files": "run_id bigint, doc_name string, body string, input_sha256 string, written_at timestamp_ntz",
}
