"""Approximate quantiles with bounded rank error, and exact quantiles that avoid moving a large group to one task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from scorewarden.functions.expressions import constant, aliased_columns
from scorewarden.operators.binning import to_long_format, per_column, with_column_bin
from scorewarden.operators.ordering import with_running_totals
from scorewarden.session import materialize, parallelism

SKETCH_ACCURACY = 2000
GUIDE_STEPS = 1000
GUIDE_SHARE = 0.001
MIN_GUIDE_ROWS = 1_000_000
# Bracket margin for the sketch's sampling error, in standard errors.
GUIDE_SIGMAS = 5
MEDIAN = Fraction(1, 2)


class Quantile(NamedTuple):
    """An interpolated quantile, and the number of rows strictly below it."""

    value: float
    n_below: int


class QuantileSketch(NamedTuple):
    """A row count and ``GUIDE_STEPS + 1`` approximate quantiles per column, used only to narrow the exact search."""

    n_rows: int
    points: np.ndarray


def approx_quantiles(value: str, probabilities: Iterable[float]) -> str:
    """Return a SQL aggregate for an array of quantiles, each an observed value within 1/SKETCH_ACCURACY rank error."""
    return f"percentile_approx({value}, {constant(list(probabilities), 'array<double>')}, {SKETCH_ACCURACY})"


def sketch_columns(rows: DataFrame, columns: Sequence[str], parts: int) -> np.ndarray:
    """Return approximate quantiles 0, 1/parts, ..., 1 as one array row per finite column, or zeros for empty input."""
    # Each task emits one partial sketch per column; coalesce so their number scales with the cluster, not the data.
    long_df = to_long_format(rows.coalesce(parallelism(rows.sparkSession)), [], columns)
    quantiles = aliased_columns(
        quantiles=approx_quantiles("value", (part / parts for part in range(parts + 1)))
    )
    grid = np.zeros((len(columns), parts + 1))
    for row in long_df.groupBy("column_no").agg(*quantiles).collect():
        grid[row.column_no] += row.quantiles
    return grid


def build_quantile_sketch(rows: DataFrame, columns: Sequence[str]) -> QuantileSketch:
    """Count the rows and build a quantile sketch from a large sample. ``columns`` must be finite."""
    n_rows = rows.count()
    sample_df = rows.sample(
        min(1.0, _sketch_sample_size(n_rows) / max(n_rows, 1)), seed=0
    )
    return QuantileSketch(n_rows, sketch_columns(sample_df, columns, GUIDE_STEPS))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute and materialize the row count ``n`` for each group and distinct ``value``."""
    return materialize(
        df.select(*keys, *aliased_columns(value=value))
        .groupBy(*keys, "value")
        .agg(*aliased_columns(n="count(*)"))
    )


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the inclusive cumulative count ``n_through`` and the group total ``n_total`` to ``value_counts`` output."""
    return with_running_totals(counts, keys, ["value"], {"n": "n"})


def exact_quantile(probability: Fraction) -> str:
    """Return an aggregate over ``with_cumulative_counts`` that interpolates at rank ``probability * (n_total - 1)``."""
    scaled_rank = f"{probability.numerator} * (n_total - 1)"
    denominator = probability.denominator
    lower = f"min(IF(n_through > {scaled_rank} div {denominator}, value, NULL))"
    upper = f"min(IF(n_through > ({scaled_rank} + {denominator - 1}) div {denominator}, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % {denominator}) / {denominator})"


def exact_column_quantiles(
    rows: DataFrame, columns: Sequence[str], parts: int, sketch: QuantileSketch
) -> list[list[Quantile]]:
    """Return the exact quantiles 0, 1/parts, ..., 1 of each column. The input must be finite and non-empty."""
    positions = [
        Fraction(part * (sketch.n_rows - 1), parts) for part in range(parts + 1)
    ]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    selected_rows = _select_by_bracketing(rows, columns, ranks, sketch)
    by_column = [[] for _ in columns]
    for row in sorted(selected_rows, key=lambda row: row.n_through):
        by_column[row.column_no].append(row)
    return [
        [_interpolate(values, position) for position in positions]
        for values in by_column
    ]


def order_statistic(
    rows: DataFrame, column: str, place: int, sketch: QuantileSketch
) -> float:
    """Return the value at 0-based ascending rank ``place`` in a finite column, without a full sort."""
    selected_rows = _select_by_bracketing(
        rows, [column], sorted({0, place, sketch.n_rows - 1}), sketch
    )
    return min(row.value for row in selected_rows if row.n_through > place)


def _sketch_sample_size(n_rows: int) -> float:
    return max(MIN_GUIDE_ROWS, GUIDE_SHARE * n_rows)


def _select_by_bracketing(
    rows: DataFrame, columns: Sequence[str], places: list[int], sketch: QuantileSketch
) -> list[Row]:
    """Return each column's values at the 0-based ranks in ``places``, as ``with_cumulative_counts`` rows.

    Sketch quantiles bracket every target rank. Values inside a bracket are preserved, while those between two
    brackets are collapsed into one placeholder on the map side, so only a few percent of the values are shuffled.
    If a target rank falls on a placeholder, the search is retried with wider brackets.
    """
    rank_margin = 1 / SKETCH_ACCURACY + GUIDE_SIGMAS / (
        2 * math.sqrt(_sketch_sample_size(sketch.n_rows))
    )
    has_target_rank = f"exists({constant(places, 'array<bigint>')}, place -> place >= n_through - n AND place < n_through)"
    while True:
        bounds = _bracket_bounds(
            sketch.points, np.array(places) / sketch.n_rows, rank_margin
        )
        binned_df = with_column_bin(to_long_format(rows, [], columns), "zone", bounds)
        collapsed_value = (
            f"IF(zone % 2 = 1, value, {per_column(bounds, 'array<double>')}[zone - 1])"
        )
        counts_df = value_counts(binned_df, ["column_no", "zone"], collapsed_value)
        selected_rows = (
            with_cumulative_counts(counts_df, ["column_no"])
            .filter(has_target_rank)
            .collect()
        )
        if all(row.zone % 2 for row in selected_rows):
            return selected_rows
        rank_margin *= 4


def _bracket_bounds(
    sketch_points: np.ndarray, probabilities: np.ndarray, slack: float
) -> list[list[float]]:
    """Return alternating bracket starts and exclusive ends per column. The first and last brackets are open-ended."""
    indices = np.column_stack(
        [
            np.floor((probabilities - slack) * GUIDE_STEPS),
            np.ceil((probabilities + slack) * GUIDE_STEPS),
        ]
    )
    bounds = sketch_points[
        :, np.unique(indices.clip(0, GUIDE_STEPS).astype(int), axis=0).ravel()[:-1]
    ]
    bounds[:, 1::2] = np.nextafter(bounds[:, 1::2], np.inf)
    bounds[:, 0] = -np.inf
    return np.maximum.accumulate(bounds, axis=1).tolist()


def _interpolate(values: Sequence[Row], position: Fraction) -> Quantile:
    lower = next(row for row in values if row.n_through > math.floor(position))
    upper = next(row for row in values if row.n_through > math.ceil(position))
    value = min(
        lower.value + (upper.value - lower.value) * float(position % 1), upper.value
    )
    return Quantile(
        value, lower.n_through if value > lower.value else lower.n_through - lower.n
    )
