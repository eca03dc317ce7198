"""Percentile bootstrap confidence intervals for the metrics at an operating point."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewarden.config import CostConfig
from scorewarden.functions.confusion import (
    RATE_EXPRESSIONS,
    business_cost,
    confusion_counts,
    flagged,
)
from scorewarden.functions.expressions import aliased_columns
from scorewarden.kernels.bootstrap import resample_block_counts, precision_sums
from scorewarden.operators.metrics import (
    compute_curve_metrics,
    score_counts,
    build_score_curve,
)
from scorewarden.session import run_concurrently, create_local_df, materialize

N_RESAMPLES = 1000
TAIL_SHARE = 0.025
MAX_BLOCKS = 2048
MIN_BLOCK_FRAUDS = 1024
METRICS = ("precision_score", "recall", "business_cost", "pr_auc")

_SCHEMA = "metric string, n_rows bigint, estimate double, lower_bound double, upper_bound double"


def bootstrap_intervals(
    scored: DataFrame, threshold: float, costs: CostConfig, seed: int
) -> DataFrame:
    """Return each of ``METRICS`` with its 95% confidence interval, or no rows if either class is missing."""
    spark = scored.sparkSession
    curve = build_score_curve(score_counts(scored, []), [])
    # The order of legitimate rows between two fraud scores affects no metric, so aggregate them into one bucket.
    bucket_counts = (
        curve.select(
            "*",
            *aliased_columns(
                cleared=f"NOT {flagged(threshold)}",
                frauds_above="frauds_through - frauds",
            ),
        )
        .groupBy("cleared", "frauds_above")
        .agg(*aliased_columns(frauds="sum(frauds)", legit="sum(legit)"))
    )
    estimates, buckets = run_concurrently(
        spark,
        compute_curve_metrics(curve, [], flagged(threshold), costs).first,
        lambda: materialize(bucket_counts),
    )
    if estimates is None or estimates.pr_auc is None:
        return create_local_df(spark, [], _SCHEMA)
    bounds = (
        _compute_resample_metrics(buckets, estimates.tp + estimates.fn, seed)
        .select(
            "*",
            *aliased_columns(**RATE_EXPRESSIONS, business_cost=business_cost(costs)),
        )
        .agg(
            *aliased_columns(**{metric: _interval_bounds(metric) for metric in METRICS})
        )
        .collect()[0]
    )
    return create_local_df(
        spark,
        [
            (metric, estimates.n_rows, estimates[metric], *bounds[metric])
            for metric in METRICS
        ],
        _SCHEMA,
    )


def _interval_bounds(metric: str) -> str:
    bounds = (
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {metric})"
        for quantile in (TAIL_SHARE, 1 - TAIL_SHARE)
    )
    return f"array({', '.join(bounds)})"


def _compute_resample_metrics(cells: DataFrame, n_fraud: int, seed: int) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``pr_auc`` for every resample.

    Blocks are defined by exact fraud ranks, so the draws don't depend on partitioning. Each task reproduces the
    block-level draws from the seed, which gives it the counts of the higher-scoring blocks in every resample.
    """
    frauds_per_block = max(MIN_BLOCK_FRAUDS, n_fraud // MAX_BLOCKS)
    blocks = cells.select(
        "*", *aliased_columns(stretch=f"frauds_above div {frauds_per_block}")
    ).groupBy("cleared", "stretch")
    block_sizes = sorted(blocks.sum("frauds", "legit").collect())
    index_by_key = {tuple(row[:2]): index for index, row in enumerate(block_sizes)}
    block_totals = np.array([row[2:] for row in block_sizes])

    def resample_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block_index = index_by_key[tuple(part.as_py() for part in key)]
        table = table.sort_by("frauds_above")
        draws = resample_block_counts(block_totals, N_RESAMPLES, seed)
        counts = np.stack([table["frauds"].to_numpy(), table["legit"].to_numpy()])
        return pa.table(
            {
                "resample": np.arange(N_RESAMPLES),
                "cleared": pa.repeat(key[0], N_RESAMPLES),
                "frauds": draws[:, block_index, 0],
                "legit": draws[:, block_index, 1],
                "precision_sum": precision_sums(counts, draws, block_index, seed),
            }
        )

    schema = "resample bigint, cleared boolean, frauds bigint, legit bigint, precision_sum double"
    # Sum as decimals so the result does not depend on summation order.
    mean_precision = "double(sum(CAST(precision_sum AS decimal(38, 18)))) / sum(frauds)"
    return (
        blocks.applyInArrow(resample_block, schema)
        .groupBy("resample")
        .agg(
            *aliased_columns(
                **confusion_counts("NOT cleared"),
                pr_auc=f"IF(sum(frauds) > 0 AND sum(legit) > 0, {mean_precision}, NULL)",
            )
        )
    )
