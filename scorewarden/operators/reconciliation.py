"""Cross-table checks that batches don't overlap and that the prediction log matches its source batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.errors import ContractError
from scorewarden.functions.confusion import flagged
from scorewarden.functions.expressions import (
    EMPTY_STRING_ARRAY,
    double,
    fails,
    finite_or_null,
    first_matching_name,
    is_true,
    aliased_columns,
    matching_names,
    text,
)
from scorewarden.functions.hashing import content_fingerprint
from scorewarden.functions.payments import IS_SCORED
from scorewarden.operators.joins import lookup_join
from scorewarden.schema import LINEAGE_COLUMNS
from scorewarden.session import materialize

_POSITION_KEY = ["batch", "row_position"]
_COMPARED_COLUMNS = ("time_s", "amount", "is_fraud")
_COPIED_COLUMNS = ("txn_id", *_COMPARED_COLUMNS)
CONTENT_FINGERPRINTS = f"""named_struct(
    'positions', {content_fingerprint(["row_position"])},
    'labelled', count(is_fraud) > 0,
    'values', {content_fingerprint(["row_position", *_COMPARED_COLUMNS])})"""

# Validation rules for a batch's predictions. Order matters: the first failing rule is reported.
_PREDICTION_RULES = {
    "row_count": "n_rows = n_predictions",
    "positions": "source.positions = logged.positions",
    "label_presence": "source.labelled = logged.labelled",
    "values": "source.values = logged.values",
    "threshold": "same_threshold",
    "model": "same_model",
    "fingerprint": "lowest_stamp = stamp AND highest_stamp = stamp",
    "proba": "all_scored",
    "binary": "all_binary",
    "decision": "flags_follow",
}


def compare_content(payments_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Compare per-batch fingerprints of the columns copied from the payments to the prediction log."""
    fingerprint = content_fingerprint(["row_position", *_COPIED_COLUMNS])
    source_df = payments_df.groupBy("batch").agg(
        *aliased_columns(n_source="count(*)", source_fingerprint=fingerprint)
    )
    logged_df = predictions_df.groupBy("batch").agg(
        *aliased_columns(n_logged="count(*)", logged_fingerprint=fingerprint)
    )
    return source_df.join(logged_df, "batch", "full").select(
        "batch",
        *aliased_columns(
            n_source="coalesce(n_source, 0)", n_logged="coalesce(n_logged, 0)"
        ),
        "source_fingerprint",
        "logged_fingerprint",
        *aliased_columns(
            same_content=is_true("source_fingerprint = logged_fingerprint")
        ),
    )


def check_predictions(
    payments_df: DataFrame,
    predictions_df: DataFrame,
    register_df: DataFrame,
    model_id: str,
    threshold: float,
) -> DataFrame:
    """Validate each batch's predictions against its source rows, model, threshold and registered fingerprint.

    Reports the first failing rule per batch. Positions and values are compared by fingerprint, so each table is
    scanned once and no input rows are shuffled. Use ``list_mismatches`` to find the mismatched rows of a failed batch.
    """
    batches_df = payments_df.groupBy("batch").agg(
        *aliased_columns(n_rows="count(*)", source=CONTENT_FINGERPRINTS)
    )
    return check_against_content(
        batches_df, predictions_df, register_df, model_id, threshold
    )


def check_against_content(
    batches_df: DataFrame,
    predictions_df: DataFrame,
    register_df: DataFrame,
    model_id: str,
    threshold: float,
) -> DataFrame:
    """Validate as in ``check_predictions``, using precomputed ``n_rows`` and ``source`` (``CONTENT_FINGERPRINTS``)."""
    missing_columns = {
        *_POSITION_KEY,
        *_COMPARED_COLUMNS,
        "proba",
        "pred",
        *LINEAGE_COLUMNS,
    } - set(predictions_df.columns)
    if missing_columns:
        raise ContractError(
            f"the predictions lack the columns {sorted(missing_columns)}"
        )
    source_df = batches_df.select("batch", "n_rows", "source")
    logged_df = predictions_df.groupBy("batch").agg(
        *aliased_columns(
            n_predictions="count(*)",
            logged=CONTENT_FINGERPRINTS,
            same_threshold=f"every(operating_threshold <=> {double(threshold)})",
            same_model=f"every(promoted_model_id <=> {text(model_id)})",
            lowest_stamp="min(xxhash64(batch_data_fingerprint))",
            highest_stamp="max(xxhash64(batch_data_fingerprint))",
            all_scored=f"every({IS_SCORED})",
            all_binary=f"every({is_true('pred IN (0, 1)')})",
            flags_follow=f"every(pred <=> int({flagged(threshold)}))",
        )
    )
    return (
        source_df.join(logged_df, "batch", "full")
        .join(
            register_df.select(
                "batch", *aliased_columns(stamp="xxhash64(data_fingerprint)")
            ),
            "batch",
            "left",
        )
        .select(
            "batch",
            *aliased_columns(
                n_rows="coalesce(n_rows, 0)",
                n_predictions="coalesce(n_predictions, 0)",
                failure=first_matching_name(
                    {name: fails(rule) for name, rule in _PREDICTION_RULES.items()}
                ),
                passed="failure IS NULL",
            ),
        )
    )


def list_mismatches(payments_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Return the row positions whose log records are unexpected, missing, duplicated or different from the source."""
    source_df = payments_df.select(
        *_POSITION_KEY,
        *aliased_columns(
            delivered="true", **{f"source_{name}": name for name in _COPIED_COLUMNS}
        ),
    )
    # Aggregate the log to one row per position first, so heavily duplicated keys don't skew the join.
    logged_df = predictions_df.groupBy(*_POSITION_KEY).agg(
        *aliased_columns(
            n="count(*)", **{name: f"max({name})" for name in _COPIED_COLUMNS}
        )
    )
    mismatch_conditions = {
        "unexpected": "delivered IS NULL",
        "missing": "n IS NULL",
        "repeated": "n > 1",
        "different": " OR ".join(
            f"NOT {name} <=> source_{name}" for name in _COPIED_COLUMNS
        ),
    }
    mismatched_columns = matching_names(
        {name: f"NOT {name} <=> source_{name}" for name in _COPIED_COLUMNS}
    )
    return (
        source_df.join(logged_df, _POSITION_KEY, "full")
        .select(
            *_POSITION_KEY,
            *aliased_columns(
                problem=first_matching_name(mismatch_conditions),
                n_predictions="coalesce(n, 0)",
                different_columns=f"IF(problem = 'different', {mismatched_columns}, {EMPTY_STRING_ARRAY})",
            ),
        )
        .filter("problem IS NOT NULL")
    )


def audit_order(payments_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Count each registered batch's duplicates, payments seen in earlier batches, and late-arriving rows."""
    event_times_df = payments_df.select(
        "batch", "txn_id", *aliased_columns(time_s=finite_or_null("time_s"))
    )
    max_times_df = register_df.join(
        event_times_df.groupBy("batch").agg(*aliased_columns(max_time="max(time_s)")),
        "batch",
        "left",
    )
    # These unpartitioned windows run over the delivery register, which has only one row per batch.
    batch_order = "ORDER BY batch_no, batch"
    high_watermark = f"max(max_time) OVER ({batch_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    window_columns = aliased_columns(
        place=f"row_number() OVER ({batch_order})", time_reached=high_watermark
    )
    batches_df = materialize(max_times_df.select("batch", *window_columns))

    # The aggregation leaves one row per payment and batch, which bounds the size of each txn_id window partition.
    occurrences_df = (
        lookup_join(event_times_df, batches_df, ["batch"])
        .groupBy("txn_id", "place")
        .agg(
            *aliased_columns(
                n="count(*)",
                n_early="count_if(time_s < time_reached)",
                low="min(time_s)",
                high="max(time_s)",
            )
        )
        .select(
            "*", *aliased_columns(first_place="min(place) OVER (PARTITION BY txn_id)")
        )
    )
    count_exprs = {
        "n_rows": "sum(n)",
        "n_repeated": "sum(n - 1)",
        "n_seen_before": "count_if(place > first_place)",
        "n_early": "sum(n_early)",
    }
    batch_stats_df = occurrences_df.groupBy("place").agg(
        *aliased_columns(**count_exprs, min_time="min(low)", max_time="max(high)")
    )
    return (
        batches_df.join(batch_stats_df, "place", "left")
        .select(
            "batch",
            *aliased_columns(**{name: f"coalesce({name}, 0)" for name in count_exprs}),
            "min_time",
            "max_time",
        )
        .select(
            "*",
            *aliased_columns(
                passed="n_rows > 0 AND n_repeated + n_seen_before + n_early = 0"
            ),
        )
    )
