"""Exact ranks and running totals over groups of any size.

A window over a whole group runs in a single task. To avoid that, rows are first split by sort key into ranges of
similar size. Windows run within each range, and a small table of range totals supplies each range's offset. Range
boundaries come from a sample, which affects task balance but never the result.

An ``order`` is a list of SQL expressions, all ascending; negate a number to sort descending. Keys must not be null.
The input is read several times, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.documents import to_json_with_nulls
from scorewarden.functions.expressions import all_of, constant, aliased_columns
from scorewarden.operators.binning import with_bin

RANGE = "_range"
MIN_RANGE_ROWS = 10_000
TARGET_RANGE_ROWS = 1_000_000
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, str],
    n_rows: int | None = None,
    cut_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<name>_through`` and a group total ``<name>_total`` for each integer weight.

    Rows that tie in ``order`` are summed in no particular order, so aggregate ties first or end the order with a
    unique column. Pass ``n_rows`` if it is already known. If ``order`` has long values, pass a shorter sort key as
    ``cut_by``; it must be consistent with ``order`` within each group.
    """
    n_rows = df.count() if n_rows is None else n_rows
    ranged = with_ranges(df, cut_by or order, n_rows)
    partition_cols = [*keys, RANGE]
    sums = ranged.groupBy(*partition_cols).agg(
        *aliased_columns(**{name: f"sum({weight})" for name, weight in weights.items()})
    )
    window_exprs = _windowed_sums(partition_cols, order, weights)
    local_totals = ranged.select(
        "*",
        *aliased_columns(
            **{f"_{name}_inside": window_exprs[f"{name}_through"] for name in weights}
        ),
    )
    with_offsets = (
        _join_offsets(local_totals, sums, keys, weights)
        if keys
        else _inline_offsets(local_totals, sums, weights)
    )
    running_totals = {
        f"{name}_through": f"_{name}_before + _{name}_inside" for name in weights
    }
    return with_offsets.select(
        *df.columns,
        *aliased_columns(**running_totals),
        *(f"{name}_total" for name in weights),
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    cut_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add the 1-based ``rank`` within each group, and ``group_size``. ``order`` must be unique within a group."""
    totals = with_running_totals(df, keys, order, {"rows": "1"}, n_rows, cut_by)
    return totals.withColumnsRenamed(
        {"rows_through": "rank", "rows_total": "group_size"}
    )


def with_ranges(df: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Add the ``RANGE`` column, which is non-decreasing in ``order``. Rows that tie in ``order`` share a range."""
    return with_range_index(
        df, RANGE, order, compute_range_boundaries(df, order, n_rows)
    )


def with_bounded_ranges(df: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Assign ranges like ``with_ranges`` to rows that carry a count ``n`` and may have any number of duplicates.

    A sort key frequent enough to overflow a range appears among the boundaries. Only rows on a boundary are
    aggregated, so no task has to keep state for every distinct row it reads.
    """
    boundaries = compute_range_boundaries(df, order, n_rows)
    boundary_keys = F.broadcast(
        df.sparkSession.range(1).select(
            *aliased_columns(
                _cut=f"explode({_boundary_keys_literal(df, order, boundaries)})"
            )
        )
    )
    on_boundary = F.expr(
        all_of(
            f"{expression} = _cut.k{index}" for index, expression in enumerate(order)
        )
    )
    aggregated = (
        df.join(boundary_keys, on_boundary, "left_semi")
        .groupBy(*df.drop("n").columns)
        .agg(*aliased_columns(n="sum(n)"))
    )
    return with_range_index(
        df.join(boundary_keys, on_boundary, "left_anti").unionByName(aggregated),
        RANGE,
        order,
        boundaries,
    )


def compute_range_boundaries(
    df: DataFrame, order: Sequence[str], n_rows: int
) -> list[str]:
    """Return ascending, JSON-encoded sort keys that split the rows into ranges of similar size."""
    target_ranges = max(
        4 * df.sparkSession.sparkContext.defaultParallelism, n_rows // TARGET_RANGE_ROWS
    )
    n_ranges = max(2, min(target_ranges, n_rows // MIN_RANGE_ROWS, MAX_RANGES))
    sample_size = n_ranges * SAMPLES_PER_RANGE
    sample = df.select(*aliased_columns(key=sort_key(order))).sample(
        sample_size / max(n_rows, sample_size), seed=0
    )
    keys = [
        row[0]
        for row in sample.orderBy("key")
        .limit(2 * sample_size)
        .selectExpr(to_json_with_nulls("key"))
        .collect()
    ]
    stride = max(1, len(keys) // n_ranges)
    return keys[stride::stride]


def with_range_index(
    df: DataFrame, name: str, order: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Add the column ``name``: the number of ``boundaries`` (ascending, JSON-encoded sort keys) at or before the row."""
    return with_bin(
        df,
        name,
        sort_key(order),
        _boundary_keys_literal(df, order, boundaries),
        len(boundaries),
    )


def sort_key(order: Sequence[str]) -> str:
    """Combine the sort expressions into a single comparable struct."""
    return f"struct({', '.join(f'{expression} AS k{index}' for index, expression in enumerate(order))})"


def _boundary_keys_literal(
    df: DataFrame, order: Sequence[str], boundaries: Sequence[str]
) -> str:
    key_type = df.selectExpr(sort_key(order)).schema[0].dataType.simpleString()
    return constant(
        [json.loads(boundary) for boundary in boundaries], f"array<{key_type}>"
    )


def _windowed_sums(
    keys: Sequence[str], order: Sequence[str], weights: Mapping[str, str]
) -> dict[str, str]:
    """Build plain window expressions for running and overall totals, for groups of bounded size."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    frame_ends = {"through": "CURRENT ROW", "total": "UNBOUNDED FOLLOWING"}
    return {
        f"{name}_{suffix}": f"sum({weights[name]}) OVER ({window} {frame_ends[suffix]})"
        for suffix in frame_ends
        for name in weights
    }


def _join_offsets(
    rows: DataFrame, sums: DataFrame, keys: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Join range offsets and group totals. ``sums`` has one row per group and range, which bounds the window size."""
    window_exprs = _windowed_sums(keys, [RANGE], {name: name for name in weights})
    offsets = {
        f"_{name}_before": f"{window_exprs[f'{name}_through']} - {name}"
        for name in weights
    }
    totals = {f"{name}_total": window_exprs[f"{name}_total"] for name in weights}
    return rows.join(
        sums.select(*keys, RANGE, *aliased_columns(**offsets, **totals)), [*keys, RANGE]
    )


def _inline_offsets(
    rows: DataFrame, sums: DataFrame, weights: Mapping[str, str]
) -> DataFrame:
    """Add range offsets and totals as literals to avoid a join. Without groups, ``sums`` has only one row per range."""
    sums_by_range = {row[RANGE]: row for row in sums.collect()}
    columns = {}
    for name in weights:
        range_totals = [
            sums_by_range[index][name] if index in sums_by_range else 0
            for index in range(max(sums_by_range, default=0) + 1)
        ]
        offsets = list(accumulate(range_totals, initial=0))
        columns[f"_{name}_before"] = f"{constant(offsets, 'array<bigint>')}[{RANGE}]"
        columns[f"{name}_total"] = f"{offsets[-1]}L"
    return rows.select("*", *aliased_columns(**columns))
