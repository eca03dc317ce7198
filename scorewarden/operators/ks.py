"""The two-sample Kolmogorov-Smirnov distance between a reference and every batch, for many columns at once.

The *CDF gap* at a value is the batch's empirical CDF minus the reference's; the distance is the largest absolute gap.
Both sides are first counted in narrow buckets. That gives the gap at every bucket boundary, and within a bucket it can
exceed those by at most the fraction of the reference in that bucket. The reference is never replicated per batch.

Reference values must be finite. Batch values may also be null, in which case they are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from scorewarden.functions.expressions import (
    array_sum,
    constant,
    name_at,
    aliased_columns,
)
from scorewarden.operators.binning import to_long_format, per_column, with_column_bin
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.ordering import RANGE, with_bounded_ranges
from scorewarden.operators.quantiles import (
    GUIDE_STEPS,
    QuantileSketch,
    build_quantile_sketch,
)
from scorewarden.session import run_concurrently, materialize

# At least every eighth sketch point is a bucket boundary, so a bucket holds less than 1% of the reference.
CELL_STRIDE = 8
RANKED_PER_TASK = 250_000
PROBED_REFERENCE_ROWS = 50_000
# A column with up to this many distinct values is coarse (low-cardinality): a task can keep a count for each value.
MAX_COARSE_VALUES = 20_000
SERIES_TERMS = 8

_PAIR = "PARTITION BY batch, column_no"
_CELL = ["column_no", "cell"]


@dataclass(frozen=True)
class _ReferenceBuckets:
    """Quantile buckets of a reference. Each boundary has its own odd-numbered bucket, so heavy ties never widen one."""

    columns: Sequence[str]
    edges: list[list[float]]
    n_reference: int

    @classmethod
    def of(
        cls, guide: QuantileSketch, columns: Sequence[str], stride: int = CELL_STRIDE
    ) -> _ReferenceBuckets:
        boundaries = [np.unique(points[::stride]) for points in guide.points]
        edges = [
            np.column_stack([points, np.nextafter(points, np.inf)]).ravel().tolist()
            for points in boundaries
        ]
        return cls(columns, edges, guide.n_rows)

    def place(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Unpivot the rows to long format, drop nulls, and add each value's bucket index as ``cell``."""
        return with_column_bin(
            to_long_format(rows, keys, self.columns).filter("value IS NOT NULL"),
            "cell",
            self.edges,
        )

    def bound_leads(self, reference: DataFrame, rows: DataFrame) -> DataFrame:
        """Compute the CDF gap at the ``start`` of each batch's non-empty buckets, and bound the largest absolute gap in each."""
        reference_counts, batch_counts = run_concurrently(
            rows.sparkSession,
            self.place(reference).groupBy(*_CELL).count().collect,
            lambda: materialize(
                self.place(rows, "batch")
                .groupBy("batch", *_CELL)
                .agg(*aliased_columns(n="count(*)"))
            ),
        )
        cumulative_counts = [
            np.zeros(len(column_edges) + 2) for column_edges in self.edges
        ]
        for column_no, bucket, n in reference_counts:
            cumulative_counts[column_no][bucket + 1 :] += n
        reference_cdf = per_column(
            [
                (counts / max(self.n_reference, 1)).tolist()
                for counts in cumulative_counts
            ],
            "array<double>",
        )
        # These windows process one row per bucket, regardless of batch size.
        totals = aliased_columns(
            n_through=f"sum(n) OVER ({_PAIR} ORDER BY cell)",
            n_rows=f"sum(n) OVER ({_PAIR})",
        )
        bounds = aliased_columns(
            reference_start=f"{reference_cdf}[cell]",
            reference_end=f"{reference_cdf}[cell + 1]",
            batch_start="(n_through - n) / n_rows",
            batch_end="n_through / n_rows",
            start="batch_start - reference_start",
            at_least="greatest(abs(start), abs(batch_end - reference_end))",
            at_most="IF(cell % 2 = 1, at_least, greatest(batch_end - reference_start, reference_end - batch_start))",
        )
        return (
            (batch_counts if self.n_reference else batch_counts.limit(0))
            .select("*", *totals)
            .select("*", *bounds)
        )

    def by_feature(self, cells: DataFrame, **aggregates: str) -> DataFrame:
        grouped = cells.groupBy(
            "batch", *aliased_columns(feature=name_at(self.columns, "column_no"))
        )
        return grouped.agg(
            *aliased_columns(
                n_reference=f"{self.n_reference}L", n_rows="max(n_rows)", **aggregates
            )
        )


def estimated_distances(
    reference: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return row counts and ``ks_estimate``, accurate to 0.005, per batch and ``feature`` with values on both sides."""
    buckets = _ReferenceBuckets.of(build_quantile_sketch(reference, columns), columns)
    return buckets.by_feature(
        buckets.bound_leads(reference, rows),
        ks_estimate="(max(at_least) + max(at_most)) / 2",
    )


def exact_distances(
    reference: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    guide: QuantileSketch | None = None,
) -> DataFrame:
    """Return row counts, ``ks_stat`` and ``ks_pvalue`` per batch and ``feature`` with values on both sides.

    Values are ranked only in buckets whose upper bound exceeds the largest CDF gap at any boundary.
    """
    guide = guide or build_quantile_sketch(reference, columns)
    stride, coarse_indices = _plan_buckets(reference, rows, columns, guide.n_rows)
    buckets = _ReferenceBuckets.of(guide, columns, stride)
    gap_bounds = buckets.bound_leads(reference, rows).select(
        "*", *aliased_columns(reached=f"max(at_least) OVER ({_PAIR})")
    )
    candidates = gap_bounds.filter("at_most > reached OR at_least = reached")
    candidates = materialize(
        candidates.select("batch", *_CELL, "n_rows", "start", "reached", "at_most")
    )
    buckets_to_rank = candidates.filter("at_most > reached").select("batch", *_CELL)
    batch_values, reference_values = run_concurrently(
        rows.sparkSession,
        lambda: lookup_join(
            buckets.place(rows, "batch"),
            buckets_to_rank,
            ["batch", *_CELL],
            "left_semi",
        ),
        lambda: lookup_join(
            buckets.place(reference),
            buckets_to_rank.drop("batch").distinct(),
            _CELL,
            "left_semi",
        ),
    )
    values = materialize(
        _aggregate_coarse_columns(
            batch_values.unionByName(reference_values, allowMissingColumns=True),
            coarse_indices,
        )
    )
    extremes = _compute_cdf_gap_extremes(values, candidates, buckets.n_reference)
    ks_stat = "max(greatest(reached, abs(start + highest), abs(start + lowest)))"
    distances = buckets.by_feature(
        candidates.join(extremes, ["batch", *_CELL], "left"), ks_stat=ks_stat
    )
    return distances.select("*", *aliased_columns(ks_pvalue=f"bround({_p_value()}, 4)"))


def _plan_buckets(
    reference: DataFrame, rows: DataFrame, columns: Sequence[str], n_reference: int
) -> tuple[int, list[int]]:
    """Choose the bucket stride and the indices of the coarse columns from a sample. Neither affects the result.

    CDF gaps due to sampling noise shrink with the square root of the batch size. Buckets must shrink too, or all of
    them would have to be ranked.
    """
    fraction = PROBED_REFERENCE_ROWS / max(n_reference, PROBED_REFERENCE_ROWS)
    pooled = rows.select("batch", *columns).unionByName(
        reference.select(*columns), allowMissingColumns=True
    )
    size_aggs = aliased_columns(
        n_distinct="approx_count_distinct(value)",
        per_batch="count(batch) / greatest(approx_count_distinct(batch), 1)",
    )
    column_stats = (
        to_long_format(pooled.sample(fraction, seed=0), ["batch"], columns)
        .groupBy("column_no")
        .agg(*size_aggs)
        .collect()
    )
    min_sample_size = min(
        n_reference, column_stats[0].per_batch / fraction if column_stats else 0
    )
    stride = min(
        CELL_STRIDE, max(1, round(GUIDE_STEPS / (2 * math.sqrt(min_sample_size + 1))))
    )
    return stride, [
        stats.column_no
        for stats in column_stats
        if stats.n_distinct <= MAX_COARSE_VALUES
    ]


def _aggregate_coarse_columns(
    pooled: DataFrame, coarse_indices: list[int]
) -> DataFrame:
    """Aggregate equal values of the coarse columns into a count ``n``; all other values get ``n = 1``.

    Aggregating the high-cardinality columns too would make each task hold its entire input.
    """
    values = pooled.select("batch", *_CELL, *aliased_columns(value="value + 0D"))
    is_coarse = f"array_contains({constant(coarse_indices, 'array<int>')}, column_no)"
    aggregated = (
        values.filter(is_coarse)
        .groupBy(*values.columns)
        .agg(*aliased_columns(n="count(*)"))
    )
    return (
        values.filter(f"NOT {is_coarse}")
        .select("*", *aliased_columns(n="1L"))
        .union(aggregated)
    )


def _compute_cdf_gap_extremes(
    values: DataFrame, candidates: DataFrame, n_reference: int
) -> DataFrame:
    """Compute each batch's ``highest`` and ``lowest`` CDF gap, relative to the gap at the start of the bucket.

    In ``values``, reference rows have a null ``batch``. The values are split into ranges that are ranked independently,
    with the task count scaled to the number of values; preceding ranges in the same bucket only add an offset. Among
    a batch's tied rows, the first gives the gap just below their value and the last gives the gap at it.
    """
    n_values = values.count()
    range_partition = f"PARTITION BY {RANGE}, column_no, cell"
    batch_sizes = candidates.select("batch", "column_no", "n_rows").distinct()
    ranged = with_bounded_ranges(values, ["column_no", "value"], n_values)
    n_partitions = max(
        values.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_values / RANKED_PER_TASK),
    )
    ranked = lookup_join(
        ranged, batch_sizes, ["batch", "column_no"], "left"
    ).repartition(n_partitions, RANGE, *_CELL)

    reference_count_expr = "sum(IF(batch IS NULL, n, 0))"
    n_reference = max(n_reference, 1)
    cdf_cols = aliased_columns(
        base_below=f"{reference_count_expr} OVER ({range_partition} ORDER BY value, batch NULLS LAST) / {n_reference}",
        base_through=f"{reference_count_expr} OVER ({range_partition} ORDER BY value) / {n_reference}",
        own_through=f"sum(n) OVER ({range_partition}, batch ORDER BY value ROWS UNBOUNDED PRECEDING) / n_rows",
    )
    # Adding the columns in this order lets the first two windows share one sort.
    for cdf_col in cdf_cols:
        ranked = ranked.select("*", cdf_col)
    range_aggs = aliased_columns(
        highest="max(own_through - base_through)",
        lowest="min(own_through - n / n_rows - base_below)",
        own="sum(n) / max(n_rows)",
        base=f"{reference_count_expr} / {n_reference}",
    )
    range_stats = ranked.groupBy(RANGE, *_CELL, "batch").agg(*range_aggs)

    def sum_preceding(column: str, *keys: str) -> str:
        frame = f"ORDER BY {RANGE} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            f"coalesce(sum({column}) OVER (PARTITION BY {', '.join(keys)} {frame}), 0)"
        )

    with_offsets = range_stats.select(
        "*",
        *aliased_columns(
            shift=f"{sum_preceding('own', *_CELL, 'batch')} - {sum_preceding('base', *_CELL)}"
        ),
    )
    return with_offsets.select(
        "batch",
        *_CELL,
        *aliased_columns(highest="highest + shift", lowest="lowest + shift"),
    )


def _p_value() -> str:
    """Build the asymptotic p-value expression. Below 1 the Kolmogorov series converges slowly, so its dual is used."""
    t = "(ks_stat * sqrt(double(n_reference) * n_rows / (n_reference + n_rows)))"
    terms = f"sequence(1, {SERIES_TERMS})"
    direct = array_sum(
        f"transform({terms}, j -> pow(-1, j - 1) * exp(-2 * pow(j * {t}, 2)))"
    )
    dual = array_sum(
        f"transform({terms}, j -> exp(-pow((2 * j - 1) * pi() / {t}, 2) / 8))"
    )
    return f"CASE WHEN {t} = 0 THEN 1D WHEN {t} < 1 THEN 1 - sqrt(2 * pi()) / {t} * {dual} ELSE 2 * {direct} END"
