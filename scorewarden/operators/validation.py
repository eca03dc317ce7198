"""Data contract validation at the dataset, batch and row level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType, StructType

from scorewarden.errors import ContractError
from scorewarden.functions import payments
from scorewarden.functions.expressions import (
    fails,
    finite_or_null,
    missing,
    name_at,
    aliased_columns,
    matching_names,
)
from scorewarden.functions.hashing import (
    combine_fingerprints,
    content_fingerprint,
    fingerprint_sums,
)
from scorewarden.operators.binning import to_long_format
from scorewarden.schema import (
    DEVELOPMENT_SLICES,
    HISTORY_COLUMNS,
    LABEL,
    NON_NEGATIVE,
    VALUE_COLUMNS,
)

# Fraud is rare; a higher rate suggests corrupt labels or a filtered export.
MAX_FRAUD_RATE = 0.05
RANGE_COLUMNS = (*NON_NEGATIVE, LABEL)
DATASETS = ("raw", *DEVELOPMENT_SLICES)


def require_columns(df: DataFrame, expected: Sequence[str]) -> None:
    """Raise ``ContractError`` unless the DataFrame has exactly the expected columns, in any order."""
    if sorted(df.columns) != sorted(expected):
        missing_columns = sorted(set(expected) - set(df.columns))
        unexpected_columns = sorted(set(df.columns) - set(expected))
        raise ContractError(
            f"wrong columns: missing {missing_columns}, unexpected {unexpected_columns}"
        )


def fingerprint_payments(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the payments."""
    return df.selectExpr(content_fingerprint(HISTORY_COLUMNS)).collect()[0][0]


def describe_data(history_df: DataFrame, provenance: Mapping[str, Any]) -> dict:
    """Return dataset metadata from ``provenance``, falling back to computed statistics where it is incomplete."""
    computed_stats = history_df.selectExpr(
        "count(*)", "count_if(is_fraud = 1)", content_fingerprint(HISTORY_COLUMNS)
    ).first()
    recorded_stats = [
        provenance.get(name) for name in ("n_rows", "n_fraud", "fraud_rate")
    ]
    stats = (
        [*computed_stats[:2], round(computed_stats[1] / max(computed_stats[0], 1), 6)]
        if None in recorded_stats
        else recorded_stats
    )
    return {
        "source": provenance.get("source_name") or "unknown",
        **dict(zip(("rows", "fraud", "fraud_rate"), stats)),
        "fingerprint_sha256": provenance.get("fingerprint") or computed_stats[2],
        "rows_fingerprint": computed_stats[2],
    }


def conform_history(raw_df: DataFrame) -> DataFrame:
    """Cast the history columns to their declared types. Missing columns and non-numeric values become null."""

    def cast_or_null(name: str, data_type: str) -> str:
        return f"try_cast({name if name in raw_df.columns else 'NULL'} AS {data_type})"

    label = cast_or_null(LABEL, "double")
    columns = {name: cast_or_null(name, "double") for name in VALUE_COLUMNS}
    # A plain cast would truncate a label of 0.5 to a valid 0; map it to -1 so it still fails validation.
    columns[LABEL] = (
        f"IF({missing(label)}, NULL, IF({label} <=> try_cast({label} AS int), int({label}), -1))"
    )
    return raw_df.select(
        *aliased_columns(txn_id=cast_or_null("txn_id", "bigint"), **columns)
    )


@dataclass(frozen=True)
class DatasetStats:
    """Statistics for validating a dataset against the labelled contract, stored as one row per slice."""

    parts: Sequence[Row]

    def total(self, metric: str) -> int:
        return sum(int(row[metric]) for row in self.parts)

    @property
    def fingerprint(self) -> str:
        return combine_fingerprints(row.fingerprint_sums for row in self.parts)

    @property
    def has_two_labels(self) -> bool:
        """Whether exactly two distinct labels occur: low != high and the sum of (x - low) * (high - x) is zero."""
        low, high = self.finite_range(LABEL).values()
        n, label_sum, label_square_sum = map(
            self.total, (f"present_{LABEL}", "label_sum", "label_square_sum")
        )
        return (
            low != high
            and (low + high) * label_sum - label_square_sum - n * low * high == 0
        )

    @property
    def n_fraud(self) -> int:
        return self.total("n_fraud")

    @property
    def fraud_rate(self) -> float | None:
        return self.n_fraud / self.total("n_rows") if self.parts else None

    @property
    def null_counts(self) -> dict[str, int]:
        return {
            name: self.total("n_rows") - self.total(f"present_{name}")
            for name in VALUE_COLUMNS
        }

    def finite_range(self, name: str) -> dict[str, float | None]:
        bounds = {
            row[f"{agg}_{name}"] for row in self.parts for agg in ("min", "max")
        } - {None}
        return {"min": min(bounds, default=None), "max": max(bounds, default=None)}

    def checks(self, schema: StructType) -> dict[str, bool]:
        """Return the labelled contract's check results in report order. ``schema`` is the original source schema."""
        all_numeric = all(
            isinstance(field.dataType, NumericType)
            for field in schema
            if field.name in VALUE_COLUMNS
        )
        all_finite = not self.total("n_not_finite")
        signs_valid = not self.total("n_negative")
        return {
            "strict_schema": all_finite
            and signs_valid
            and not self.total("n_not_binary"),
            "complete_column_set": sorted(schema.names) == sorted(HISTORY_COLUMNS),
            "numeric_and_finite": all_numeric and all_finite,
            "no_nulls": not any(self.null_counts.values()),
            "non_negative_time_and_amount": signs_valid,
            "binary_target": not self.total("n_not_binary"),
            "both_target_classes": self.has_two_labels,
            "fraud_rate_in_range": 0 < (self.fraud_rate or 0) <= MAX_FRAUD_RATE,
        }


def tally_datasets(sliced: DataFrame) -> dict[str, DatasetStats]:
    """Compute statistics for all ``DATASETS`` in a single pass over history rows with a ``slice_name`` column."""
    aggs = aliased_columns(
        n_rows="count(*)",
        n_not_finite=f"count_if(NOT {payments.MEASURES_FINITE} OR is_fraud IS NULL)",
        n_negative=f"count_if(NOT {payments.SIGNS_VALID})",
        n_not_binary=f"count_if({payments.LABEL_NOT_BINARY})",
        n_fraud="count_if(is_fraud = 1)",
        label_sum="coalesce(sum(CAST(is_fraud AS decimal(28))), 0)",
        label_square_sum="coalesce(sum(CAST(bigint(is_fraud) * is_fraud AS decimal(28))), 0)",
        fingerprint_sums=fingerprint_sums(HISTORY_COLUMNS),
        **{f"present_{name}": f"count(nanvl({name}, NULL))" for name in VALUE_COLUMNS},
        **{
            f"{agg}_{name}": f"{agg}({finite_or_null(name)})"
            for name in RANGE_COLUMNS
            for agg in ("min", "max")
        },
    )
    slice_stats = sliced.groupBy("slice_name").agg(*aggs).collect()
    return {
        name: DatasetStats(
            [row for row in slice_stats if name in ("raw", row.slice_name)]
        )
        for name in DATASETS
    }


def check_batches(df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Validate each batch as a whole. The labelled contract applies if any row in the batch has a label.

    Additional named aggregates in ``extra_aggs`` are computed in the same pass.
    """
    batch_stats_df = (
        df.select(
            "*",
            *aliased_columns(
                _finite=payments.MEASURES_FINITE, _signs_valid=payments.SIGNS_VALID
            ),
        )
        .groupBy("batch")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_labels="count(is_fraud)",
                n_sound="count_if(_finite AND _signs_valid)",
                n_sound_labelled=f"count_if(_finite AND _signs_valid AND {payments.IS_LABELLED})",
                not_finite="any(NOT _finite)",
                has_nulls=f"any(NOT _finite AND {payments.MEASURE_MISSING})",
                negative="any(NOT _signs_valid)",
                not_binary=f"any({payments.LABEL_NOT_BINARY})",
                **extra_aggs,
            )
        )
    )
    is_partially_labelled = "n_labels BETWEEN 1 AND n_rows - 1"
    failure_conditions = {
        "strict_schema": "n_bad_rows > 0",
        "numeric_and_finite": f"not_finite OR {is_partially_labelled}",
        "no_nulls": f"has_nulls OR {is_partially_labelled}",
        "non_negative_time_and_amount": "negative",
        "binary_target": "not_binary",
    }
    return batch_stats_df.select(
        "batch",
        *aliased_columns(
            contract_name="IF(n_labels > 0, 'labeled', 'inference')",
            n_rows="n_rows",
            n_bad_rows="n_rows - IF(n_labels > 0, n_sound_labelled, n_sound)",
            failed_checks=matching_names(failure_conditions),
            passed="n_bad_rows = 0",
        ),
        *extra_aggs,
    )


def split_valid_invalid(
    df: DataFrame, label_required: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows unchanged and the invalid rows with a ``violations`` column."""
    is_valid = payments.VALID_HISTORY if label_required else payments.VALID_PAYMENT
    invalid_df = df.filter(fails(is_valid)).select(
        "*", *aliased_columns(violations=payments.violations(label_required))
    )
    return df.filter(is_valid), invalid_df


def profile_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute missing, infinite and out-of-range counts and the finite min and max for each group and column."""
    column_name = name_at(VALUE_COLUMNS, "column_no")
    metrics = {
        "n_rows": "count(*)",
        "n_null": f"count_if({missing('value')})",
        "n_infinite": "count_if(abs(value) = double('inf'))",
        "n_out_of_range": f"count({payments.range_violation(column_name, finite_or_null('value'))})",
        "min_value": f"min({finite_or_null('value')})",
        "max_value": f"max({finite_or_null('value')})",
    }
    return (
        to_long_format(df, keys, VALUE_COLUMNS)
        .groupBy(*keys, "column_no")
        .agg(*aliased_columns(**metrics))
        .select(*keys, *aliased_columns(column_name=column_name), *metrics)
    )
