"""Select the decision threshold that minimizes business cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewarden.config import CostConfig
from scorewarden.functions.confusion import (
    COUNT_COLUMNS,
    RATE_EXPRESSIONS,
    business_cost,
)
from scorewarden.functions.expressions import constant, double, aliased_columns
from scorewarden.operators.binning import with_fixed_bin

# The candidate thresholds are these exact doubles; some are slightly above their two-decimal value.
THRESHOLD_GRID = [0.01 + step * 0.01 for step in range(99)]


def to_score_counts(scored_df: DataFrame) -> DataFrame:
    """Convert labelled rows to the score-count format, for steps that don't need equal scores aggregated."""
    return scored_df.select(
        "*", *aliased_columns(frauds="is_fraud", legit="1 - is_fraud")
    )


def sweep_thresholds(
    counts_df: DataFrame, keys: Sequence[str], costs: CostConfig
) -> DataFrame:
    """Compute confusion counts, cost, precision and recall at every grid threshold for each non-empty group.

    Each row is counted once, binned by the number of thresholds it meets. This leaves at most 100 bins per group,
    from which all metrics are derived. ``is_best`` marks the minimum-cost threshold, choosing the lowest on ties.
    """
    histogram_df = (
        with_fixed_bin(counts_df, "reached", "proba", THRESHOLD_GRID)
        .groupBy(*keys, "reached")
        .agg(*aliased_columns(frauds="sum(frauds)", legit="sum(legit)"))
        .groupBy(*keys)
        .agg(*aliased_columns(tallies="collect_list(struct(reached, frauds, legit))"))
        .filter("size(tallies) > 0")
    )

    def sum_bins(count_field: str, comparison: str) -> str:
        return f"aggregate(tallies, 0L, (n, t) -> n + IF(t.reached {comparison} step_no, t.{count_field}, 0))"

    sweep_expr = f"""transform({constant(THRESHOLD_GRID, "array<double>")}, (threshold, step_no) -> named_struct(
        'step_no', step_no, 'threshold', threshold,
        'tp', {sum_bins("frauds", ">")}, 'fp', {sum_bins("legit", ">")},
        'fn', {sum_bins("frauds", "<=")}, 'tn', {sum_bins("legit", "<=")}))"""
    min_cost_expr = f"array_min(transform(steps, s -> struct({business_cost(costs, 's.fn', 's.fp')}, s.step_no AS step_no)))"
    return (
        histogram_df.select(
            *keys,
            *aliased_columns(steps=sweep_expr, best_step=f"{min_cost_expr}.step_no"),
        )
        .selectExpr(*keys, "best_step", "inline(steps)")
        .select(
            *keys,
            "step_no",
            "threshold",
            *COUNT_COLUMNS,
            *aliased_columns(
                business_cost=business_cost(costs),
                precision_score=RATE_EXPRESSIONS["precision_score"],
                recall=RATE_EXPRESSIONS["recall"],
                is_best="step_no = best_step",
            ),
        )
    )


def select_thresholds_by_miss_cost(
    counts_df: DataFrame, miss_costs: Sequence[int], costs: CostConfig
) -> DataFrame:
    """Return the minimum-cost threshold and its alert volume for each assumed false-negative cost."""
    cost_expr = f"miss_cost * fn + {double(costs.false_positive)} * fp"
    metrics_expr = f"struct({cost_expr} AS business_cost, threshold, fp, fn, tp + fp AS n_flagged, recall)"
    return (
        sweep_thresholds(counts_df, [], costs)
        .select(
            "*",
            *aliased_columns(
                miss_cost=f"explode({constant(list(miss_costs), 'array<int>')})"
            ),
        )
        .groupBy("miss_cost")
        .agg(*aliased_columns(best=f"min({metrics_expr})"))
        .select("miss_cost", "best.*")
        .select(
            "miss_cost", "threshold", "business_cost", "fp", "fn", "n_flagged", "recall"
        )
    )


def cross_validate(
    counts_df: DataFrame, fold_column: str, costs: CostConfig
) -> DataFrame:
    """Compare each fold's cost at the threshold selected on the other folds with its own minimum cost.

    Costs are additive, so the other folds' cost is the pooled cost (one row per threshold) minus the held-out fold's.
    """
    sweep_df = sweep_thresholds(counts_df, [fold_column], costs)
    pooled_df = sweep_df.groupBy("step_no").agg(
        *aliased_columns(all_fn="sum(fn)", all_fp="sum(fp)", n_folds="count(*)")
    )
    other_folds_cost = business_cost(costs, "all_fn - fn", "all_fp - fp")
    return (
        sweep_df.join(pooled_df.filter("n_folds > 1").hint("broadcast"), "step_no")
        .groupBy(fold_column)
        .agg(
            *aliased_columns(
                n_rows="max(tp + fp + fn + tn)",
                held_out=f"min(struct({other_folds_cost}, threshold, business_cost))",
                own="min(struct(business_cost, threshold))",
            )
        )
        .select(
            fold_column,
            "n_rows",
            *aliased_columns(
                held_out_threshold="held_out.threshold",
                held_out_cost="held_out.business_cost",
                own_threshold="own.threshold",
                own_cost="own.business_cost",
                regret="held_out.business_cost - own.business_cost",
            ),
        )
    )
