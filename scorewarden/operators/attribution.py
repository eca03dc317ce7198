"""Feature attribution for model scores: per row, per batch, and for black-box models."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from scorewarden.config import DriftConfig
from scorewarden.functions.expressions import (
    array_sum,
    constant,
    double,
    name_at,
    aliased_columns,
    safe_divide,
)
from scorewarden.functions.hashing import sampling_hash
from scorewarden.kernels.arrays import list_array_to_matrix, matrix_to_list_array
from scorewarden.kernels.walks import marginal_contributions
from scorewarden.models.linear import LinearModel
from scorewarden.models.store import Model
from scorewarden.operators import psi
from scorewarden.operators.binning import to_long_format, per_column
from scorewarden.operators.joins import first_per_key, lookup_join
from scorewarden.operators.ordering import with_rank
from scorewarden.schema import FEATURES
from scorewarden.session import run_concurrently, materialize, repartition_evenly

PERMUTATIONS_PER_ROW = 2048
MIN_PERMUTATIONS_PER_TASK = 2000
RANK_DECIMALS = 9

_FEATURE_NAME_EXPR = name_at(FEATURES, "column_no")
# Avoid floating-point error in the mean of a constant column, whose contributions must be exactly 0.
_MEAN_EXPR = "IF(min(value) = max(value), min(value), avg(value))"


def compute_mean_contributions(explained: DataFrame) -> DataFrame:
    """Compute each feature's mean absolute and mean signed contribution over all explained rows."""
    return (
        explained.selectExpr("posexplode(contributions) AS (column_no, value)")
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                mean_abs_attribution="avg(abs(value))",
                mean_attribution="avg(value)",
            )
        )
        .select(
            *aliased_columns(feature=_FEATURE_NAME_EXPR),
            "n_rows",
            "mean_abs_attribution",
            "mean_attribution",
        )
    )


def get_top_reasons(explained: DataFrame, top_k: int) -> DataFrame:
    """Return each row's ``top_k`` features by absolute contribution as ``reason_rank``, ``feature`` and ``contribution``."""
    ranked = "sort_array(transform(contributions, (c, i) -> struct(-abs(c) AS lead, i AS column_no, c AS value)))"
    return (
        explained.selectExpr(
            "*", f"posexplode(slice({ranked}, 1, {top_k})) AS (place, reason)"
        )
        .select(
            "*",
            *aliased_columns(
                reason_rank="place + 1",
                feature=name_at(FEATURES, "reason.column_no"),
                contribution="reason.value",
            ),
        )
        .drop("contributions", "place", "reason")
    )


def compute_linear_importance(df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute and rank two feature importance measures per batch.

    ``mean_abs_attribution`` is the mean absolute contribution relative to the batch mean. The coarser
    ``coefficient_importance`` is the absolute coefficient times the standard deviation.
    """
    moments = materialize(
        to_long_format(df, ["batch"], FEATURES)
        .groupBy("batch", "column_no")
        .agg(*aliased_columns(mean=_MEAN_EXPR, deviation="stddev_pop(value)"))
    )
    means = moments.groupBy("batch").agg(
        *aliased_columns(means="sort_array(collect_list(struct(column_no, mean))).mean")
    )
    mean_abs_deviations = (
        to_long_format(lookup_join(df, means, ["batch"]), ["batch", "means"], FEATURES)
        .groupBy("batch", "column_no")
        .agg(*aliased_columns(distance="avg(abs(value - means[column_no]))"))
    )
    abs_coefficient = f"abs({_unscaled_coefficient(model)})"
    return mean_abs_deviations.join(moments, ["batch", "column_no"]).select(
        "batch",
        *aliased_columns(
            feature=_FEATURE_NAME_EXPR,
            mean_abs_attribution=f"{abs_coefficient} * distance",
            coefficient_importance=f"{abs_coefficient} * deviation",
            feature_rank=_rank_in_batch(f"{abs_coefficient} * distance"),
            coefficient_rank=_rank_in_batch(f"{abs_coefficient} * deviation"),
        ),
    )


def compute_contribution_shifts(
    df: DataFrame,
    calibration: DataFrame,
    model: LinearModel,
    bins: psi.Bins,
    drift_config: DriftConfig,
) -> DataFrame:
    """Compute the PSI and the shift in mean contribution from calibration, per batch and feature.

    Both are computed in a single pass over the batches. The result is empty if ``calibration`` is empty.
    """
    baseline = to_long_format(calibration, [], FEATURES).groupBy("column_no")
    baseline_means = [
        mean
        for _, mean in sorted(
            baseline.agg(*aliased_columns(centre=_MEAN_EXPR)).collect()
        )
    ]
    contribution = f"{_unscaled_coefficient(model)} * (value - get({constant(baseline_means, 'array<double>')}, column_no))"
    mean_aggs = {
        "attribution_shift": f"avg({contribution})",
        "batch_mean_abs": f"avg(abs({contribution}))",
    }
    bin_counts = psi.count_bins(
        to_long_format(df, ["batch"], FEATURES), ["batch"], bins.edges, **mean_aggs
    )
    joined = bin_counts.join(
        baseline.agg(
            *aliased_columns(calibration_mean_abs=mean_aggs["batch_mean_abs"])
        ),
        "column_no",
    )
    ranked = joined.select(
        "*", *aliased_columns(shift_rank=_rank_in_batch("abs(attribution_shift)"))
    )
    metric_columns = [
        "attribution_shift",
        "calibration_mean_abs",
        "batch_mean_abs",
        "shift_rank",
    ]
    flagged = psi.compute_drift_flags(
        ranked, ["batch", *metric_columns], bins, drift_config
    )
    return flagged.select(
        "batch", "feature", "n_rows", *metric_columns, "psi", "drifted"
    )


def get_top_scoring_rows(df: DataFrame, model: Model) -> DataFrame:
    """Return the features and ``proba`` of each batch's highest-scoring row, breaking ties by lowest ``row_position``."""
    return first_per_key(
        model.score(df, "batch", "row_position", *FEATURES),
        ["batch"],
        "proba DESC, row_position",
    )


def estimate_shapley_values(
    instances: DataFrame, background: DataFrame, model: Model, seed: int
) -> DataFrame:
    """Estimate Shapley values for scored ``instances`` by model-agnostic permutation sampling.

    Each permutation starts from a background row and substitutes the instance's features one by one in random
    order; each score change is that feature's marginal contribution. Background rows are distributed across the
    instances so that all are used and each instance gets about ``PERMUTATIONS_PER_ROW`` permutations or more, for a
    standard error near 0.01. The cost scales with the larger of the two inputs, not with their product.

    ``uncorrected`` is the raw mean over permutations; ``attribution`` is adjusted to sum to ``proba - base_value``.
    """
    instances, (n_background, base_value) = run_concurrently(
        instances.sparkSession,
        lambda: materialize(instances),
        lambda: model.score(background)
        .selectExpr("count(*)", "avg(proba)")
        .collect()[0],
    )
    n_instances = instances.count()
    indexed = with_rank(instances, [], ["batch", "row_position"], n_instances).select(
        "*", *aliased_columns(seat="rank - 1")
    )
    inputs_expr = f"array({', '.join(model.scaler.inputs)})"
    permutations = _sample_permutations(
        background, inputs_expr, n_background, max(n_instances, 1), seed
    )
    permutations = lookup_join(
        permutations,
        indexed.select("seat", *aliased_columns(goal=inputs_expr)),
        ["seat"],
    )
    # Each instance uses a subset of the background, whose mean score differs slightly from the exact base value.
    # Distribute this residual proportionally so that the attributions sum to proba - base_value.
    residual = f"(proba - base_value - {array_sum('gains')})"
    weight = safe_divide("abs(gain)", array_sum("transform(gains, g -> abs(g))"))
    return (
        indexed.join(_compute_mean_marginal_contributions(permutations, model), "seat")
        .selectExpr(
            "*",
            f"{double(base_value)} AS base_value",
            "posexplode(gains) AS (column_no, gain)",
        )
        .select(
            "batch",
            *aliased_columns(feature=_FEATURE_NAME_EXPR),
            "row_position",
            "proba",
            "base_value",
            *aliased_columns(
                attribution=f"gain + {residual} * {weight}", uncorrected="gain"
            ),
        )
    )


def _unscaled_coefficient(model: LinearModel) -> str:
    """Return SQL for a long-format row's coefficient. These rows hold the raw amount, so its coefficient is rescaled."""
    return per_column(
        [*model.coefficients[:-1], model.coefficients[-1] / model.scaler.scale],
        "double",
    )


def _rank_in_batch(value: str) -> str:
    return f"row_number() OVER (PARTITION BY batch ORDER BY round({value}, {RANK_DECIMALS}) DESC, column_no)"


def _sample_permutations(
    background: DataFrame,
    inputs_expr: str,
    n_background: int,
    n_instances: int,
    seed: int,
) -> DataFrame:
    """Sample permutations as an instance index (``seat``), background row (``start``) and feature sort keys (``lots``)."""
    n_repeats = math.ceil(PERMUTATIONS_PER_ROW * n_instances / max(n_background, 1))
    permutations = background.select(
        *aliased_columns(
            number=sampling_hash(["batch", "row_position"], seed), start=inputs_expr
        )
    )
    permutations = permutations.select(
        "*", *aliased_columns(walk_no=f"explode(sequence(1, {n_repeats}))")
    )
    permutations = repartition_evenly(
        permutations, n_background * n_repeats, MIN_PERMUTATIONS_PER_TASK
    )
    sort_keys = f"array({', '.join(f'xxhash64(number, walk_no, {index})' for index in range(len(FEATURES)))})"
    return permutations.select(
        "start",
        *aliased_columns(seat=f"pmod(number - walk_no, {n_instances})", lots=sort_keys),
    )


def _compute_mean_marginal_contributions(
    permutations: DataFrame, model: Model
) -> DataFrame:
    """Compute each feature's mean marginal contribution, as one array per instance (``seat``)."""
    score_fn = model.scoring_function()

    def evaluate_permutations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            contributions = marginal_contributions(
                score_fn,
                *(
                    list_array_to_matrix(batch[name])
                    for name in ("start", "goal", "lots")
                ),
            )
            yield pa.record_batch(
                {"seat": batch["seat"], "gains": matrix_to_list_array(contributions)}
            )

    means = (
        f"array({', '.join(f'avg(gains[{index}])' for index in range(len(FEATURES)))})"
    )
    return (
        permutations.mapInArrow(
            evaluate_permutations, "seat bigint, gains array<double>"
        )
        .groupBy("seat")
        .agg(*aliased_columns(gains=means))
    )
