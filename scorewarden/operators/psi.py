"""Compute the population stability index (PSI) per group against fixed reference bins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DriftConfig
from scorewarden.functions.expressions import (
    array_sum,
    double,
    name_at,
    aliased_columns,
)
from scorewarden.operators.binning import to_long_format, per_column, with_column_bin
from scorewarden.operators.quantiles import (
    QuantileSketch,
    exact_column_quantiles,
    build_quantile_sketch,
)
from scorewarden.session import collect_bounded, create_local_df

N_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 1e-6
PSI_DECIMALS = 4

_BIN_SCHEMA = "feature string, bin_no int, lower_edge double, upper_edge double, n_reference bigint"


@dataclass(frozen=True)
class Bins:
    """Inner decile bin edges and per-bin row counts for each column of the reference data.

    Bins include their lower edge, and the first and last are open-ended. A column with fewer than three distinct
    deciles has a single bin, so its PSI is 0.
    """

    columns: tuple[str, ...]
    edges: list[list[float]]
    counts: list[list[int]]

    @property
    def n_rows(self) -> int:
        return sum(self.counts[0])

    @property
    def shares(self) -> list[list[float]]:
        return [
            [count / max(self.n_rows, 1) for count in counts] for counts in self.counts
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per column and bin, or an empty DataFrame if the reference is empty."""
        rows = [
            (column, bin_no, lower, upper, counts[bin_no])
            for column, edges, counts in zip(self.columns, self.edges, self.counts)
            for bin_no, (lower, upper) in enumerate(pairwise([None, *edges, None]))
        ]
        return create_local_df(spark, rows if self.n_rows else [], _BIN_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame, columns: Sequence[str]) -> Bins:
        rows = sorted(
            collect_bounded(df, N_BINS * len(columns), "reference bins"),
            key=lambda row: row.bin_no,
        )
        by_column = [
            [row for row in rows if row.feature == column] for column in columns
        ]
        edges = [[row.lower_edge for row in bins[1:]] for bins in by_column]
        return cls(
            tuple(columns),
            edges,
            [[row.n_reference for row in bins] or [0] for bins in by_column],
        )


def fit_bins(
    reference_df: DataFrame,
    columns: Sequence[str],
    sketch: QuantileSketch | None = None,
) -> Bins:
    """Fit bins at the exact reference deciles, reusing ``sketch`` if provided. ``columns`` must be finite."""
    sketch = sketch or build_quantile_sketch(reference_df, columns)
    edges = [[] for _ in columns]
    counts = [[0] for _ in columns]
    if n_rows := sketch.n_rows:
        for index, deciles in enumerate(
            exact_column_quantiles(reference_df, columns, N_BINS, sketch)
        ):
            inner_deciles = sorted(set(deciles))[1:-1]
            edges[index] = [decile.value for decile in inner_deciles]
            cumulative_counts = [
                0,
                *(decile.n_below for decile in inner_deciles),
                n_rows,
            ]
            counts[index] = [
                upper - lower for lower, upper in pairwise(cumulative_counts)
            ]
    return Bins(tuple(columns), edges, counts)


def build_bins_from_deciles(
    reference_df: DataFrame, columns: Sequence[str], deciles: Sequence[Sequence[float]]
) -> Bins:
    """Build bins with exact counts from given (possibly approximate) deciles, without shuffling reference values."""
    edges = [sorted(set(points))[1:-1] for points in deciles]
    counts = [[0] for _ in columns]
    for row in count_bins(
        to_long_format(reference_df, [], columns), [], edges
    ).collect():
        counts[row.column_no] = row.counts[: len(edges[row.column_no]) + 1]
    return Bins(tuple(columns), edges, counts)


def count_bins(
    values: DataFrame,
    keys: Sequence[str],
    edges: Sequence[Sequence[float]],
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate long-format rows into ``n_rows``, a ``counts`` array and ``extra_aggs`` per group and column.

    Null values aren't counted. This is a single aggregation with a fixed-size state, so it also supports streaming.
    """
    counts_expr = f"array({', '.join(f'count(IF(bin_no = {bin_no}, value, NULL))' for bin_no in range(N_BINS))})"
    binned_df = with_column_bin(values, "bin_no", edges)
    return binned_df.groupBy(*keys, "column_no").agg(
        *aliased_columns(n_rows="count(value)", counts=counts_expr, **extra_aggs)
    )


def merge_bin_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial ``count_bins`` results, such as those from incremental loads."""
    counts_expr = (
        f"array({', '.join(f'sum(counts[{bin_no}])' for bin_no in range(N_BINS))})"
    )
    return counts_df.groupBy(*keys, "column_no").agg(
        *aliased_columns(n_rows="sum(n_rows)", counts=counts_expr)
    )


def psi_expr(bins: Bins) -> str:
    """Return the SQL expression for the unrounded PSI of a ``count_bins`` row (null if the reference is empty)."""
    if not bins.n_rows:
        return double(None)
    current = f"greatest(n / n_rows, {double(MIN_SHARE)})"
    reference = f"greatest(share, {double(MIN_SHARE)})"
    term = f"({current} - {reference}) * ln({current} / {reference})"
    return array_sum(
        f"zip_with(counts, {per_column(bins.shares, 'array<double>')}, (n, share) -> {term})"
    )


def compute_drift_flags(
    counts_df: DataFrame, keys: Sequence[str], bins: Bins, config: DriftConfig
) -> DataFrame:
    """Map bin counts to ``feature``, ``n_rows``, rounded ``psi`` and a ``drifted`` flag based on the unrounded PSI."""
    return counts_df.select("*", *aliased_columns(unrounded=psi_expr(bins))).select(
        *keys,
        *aliased_columns(
            feature=name_at(bins.columns, "column_no"),
            n_rows="n_rows",
            psi=f"bround(unrounded, {PSI_DECIMALS})",
            drifted=f"unrounded > {double(config.psi_limit)}",
        ),
    )


def percent_drifted(window: str = "") -> str:
    """Return the drifted-feature percentage aggregate over ``compute_drift_flags``, rounded for the review rules."""
    return f"bround(100 * count_if(drifted) {window} / count(*) {window}, 1)"


def feature_drift(
    df: DataFrame, keys: Sequence[str], bins: Bins, config: DriftConfig
) -> DataFrame:
    """Compute the PSI and drift flag for every group and column in a single pass."""
    return compute_drift_flags(
        count_bins(to_long_format(df, keys, bins.columns), keys, bins.edges),
        keys,
        bins,
        config,
    )


def compute_score_drift(
    scored_df: DataFrame, keys: Sequence[str], bins: Bins, **extra_aggs: str
) -> DataFrame:
    """Return ``n_rows``, any extra aggregates over ``proba``, and the rounded score ``psi`` for each group."""
    counts_df = count_bins(
        to_long_format(scored_df, [*keys, "proba"], ["proba"]),
        keys,
        bins.edges,
        **extra_aggs,
    )
    return counts_df.select(
        *keys,
        "n_rows",
        *extra_aggs,
        *aliased_columns(psi=f"bround({psi_expr(bins)}, {PSI_DECIMALS})"),
    )


def compute_histograms(df: DataFrame, keys: Sequence[str], bins: Bins) -> DataFrame:
    """Return each group's count and share per bin, including empty bins, along with the reference share."""
    return (
        count_bins(to_long_format(df, keys, bins.columns), keys, bins.edges)
        .selectExpr(
            "*",
            f"posexplode({per_column(bins.shares, 'array<double>')}) AS (bin_no, reference_share)",
        )
        .select(
            *keys,
            *aliased_columns(feature=name_at(bins.columns, "column_no")),
            "bin_no",
            *aliased_columns(
                n_rows="counts[bin_no]", batch_share="counts[bin_no] / n_rows"
            ),
            "reference_share",
        )
    )
