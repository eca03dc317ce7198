"""Split the history into chronological slices and simulate drift in one of them."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.config import DriftSimulationConfig, SplitConfig
from scorewarden.functions.documents import to_json_with_nulls
from scorewarden.functions.expressions import constant, double, name_at, aliased_columns
from scorewarden.operators.binning import with_bin
from scorewarden.operators.ordering import (
    RANGE,
    compute_range_boundaries,
    sort_key,
    with_range_index,
)
from scorewarden.session import materialize

# Null and NaN times sort last. txn_id breaks ties, so a skewed timestamp can be spread across many tasks.
TIME_ORDER = ("coalesce(time_s, double('nan'))", "txn_id")


def compute_slice_offsets(n_rows: int, config: SplitConfig) -> list[int]:
    """Return the 0-based start offset of each slice after the first."""
    dev_offsets = list(
        accumulate(int(n_rows * fraction) for fraction in config.fractions)
    )
    prod_start = dev_offsets[-1]
    n_prod_rows = n_rows - dev_offsets[-1]
    return dev_offsets + [
        prod_start + batch_no * n_prod_rows // config.n_prod_batches
        for batch_no in range(1, config.n_prod_batches)
    ]


@dataclass(frozen=True)
class TimeRanges:
    """A range partitioning by time: the range boundaries, each range's start offset, and the total row count.

    These allow a row's global position to be computed by ranking only its own range.
    """

    cuts: list[str]
    rows_before: list[int]

    @classmethod
    def of(cls, keys_df: DataFrame) -> TimeRanges:
        boundaries = compute_range_boundaries(keys_df, TIME_ORDER, keys_df.count())
        range_sizes = dict(
            with_range_index(keys_df, RANGE, TIME_ORDER, boundaries)
            .groupBy(RANGE)
            .count()
            .collect()
        )
        return cls(
            boundaries,
            list(
                accumulate(
                    (range_sizes.get(index, 0) for index in range(len(boundaries) + 1)),
                    initial=0,
                )
            ),
        )

    @property
    def n_rows(self) -> int:
        return self.rows_before[-1]

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add the 0-based global ``position``. The input must consist of complete ranges."""
        rank_in_range = (
            f"row_number() OVER (PARTITION BY {RANGE} ORDER BY {', '.join(TIME_ORDER)})"
        )
        position = f"{constant(self.rows_before, 'array<bigint>')}[{RANGE}] + {rank_in_range} - 1"
        return with_range_index(df, RANGE, TIME_ORDER, self.cuts).select(
            *df.columns, *aliased_columns(position=position)
        )

    def keys_at(self, keys_df: DataFrame, positions: Sequence[int]) -> list[str]:
        """Return the sort keys at ``positions``, skipping any past the end. Only ranges containing them are ranked."""
        positions, key = [
            position for position in positions if position < self.n_rows
        ], sort_key(TIME_ORDER)
        boundaries = [None, *map(json.loads, self.cuts), None]
        target_ranges = [
            boundaries[index - 1 : index + 1]
            for index in {bisect_right(self.rows_before, p) for p in positions}
        ]
        ranges_expr = constant(
            target_ranges, f"array<array<{keys_df.selectExpr(key).dtypes[0][1]}>>"
        )
        candidates_df = keys_df.filter(
            f"exists({ranges_expr}, e -> coalesce({key} >= e[0], true) AND coalesce({key} < e[1], true))"
        )
        matched_df = self.with_position(candidates_df).filter(
            F.col("position").isin(positions)
        )
        keys_by_position = dict(
            matched_df.selectExpr("position", to_json_with_nulls(key)).collect()
        )
        return [keys_by_position[position] for position in positions]


def with_period(
    df: DataFrame, offsets_fn: Callable[[int], Sequence[int]]
) -> tuple[DataFrame, TimeRanges]:
    """Add a 0-based chronological ``period``. ``offsets_fn(n_rows)`` gives the start of each period after the first.

    Period boundaries are computed from the sort keys alone. The wide rows are then assigned by comparison with
    those few boundary keys, so they are never shuffled.
    """
    keys_df = materialize(df.select("time_s", "txn_id"))
    ranges = TimeRanges.of(keys_df)
    return (
        with_range_index(
            df, "period", TIME_ORDER, ranges.keys_at(keys_df, offsets_fn(ranges.n_rows))
        ),
        ranges,
    )


def with_slice_name(df: DataFrame, config: SplitConfig) -> tuple[DataFrame, TimeRanges]:
    """Add ``slice_name`` without shuffling the rows."""
    periods_df, ranges = with_period(
        df, lambda n_rows: compute_slice_offsets(n_rows, config)
    )
    return (
        periods_df.select(
            *df.columns, *aliased_columns(slice_name=name_at(config.names, "period"))
        ),
        ranges,
    )


def split_by_time(df: DataFrame, config: SplitConfig, ranges: TimeRanges) -> DataFrame:
    """Add ``slice_name`` and the 0-based ``row_position`` within each slice, using one scan and one shuffle."""
    offsets = compute_slice_offsets(ranges.n_rows, config)
    periods_df = with_bin(
        ranges.with_position(df),
        "period",
        "position",
        constant(offsets, "array<bigint>"),
        len(offsets),
    )
    row_position = f"position - {constant([0, *offsets], 'array<bigint>')}[period]"
    return periods_df.select(
        *aliased_columns(
            slice_name=name_at(config.names, "period"), row_position=row_position
        ),
        *df.columns,
    )


def apply_shift(
    df: DataFrame, config: DriftSimulationConfig, condition: str
) -> DataFrame:
    """Simulate drift in rows matching ``condition``: scale and cap amounts, and shift features (doubled for fraud)."""
    feature_shift = double(config.feature_shift)
    capped_amount = f"least(greatest(amount * {double(config.amount_scale)}, 0D), {double(config.amount_cap)})"
    shifted_exprs = {
        name: f"{name} + {feature_shift} + IF(is_fraud = 1, {feature_shift}, 0D)"
        for name in config.features
    }
    shifted_exprs["amount"] = f"rint({capped_amount} * 100) / 100"
    return df.withColumns(
        {
            name: F.expr(f"IF({condition}, {expr}, {name})")
            for name, expr in shifted_exprs.items()
        }
    )
