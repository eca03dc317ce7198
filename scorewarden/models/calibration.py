"""Calibrators that map a model's raw scores to fraud probabilities. Both are fitted on ``score_counts``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from scorewarden.functions.expressions import constant, double, aliased_columns
from scorewarden.kernels.logistic import loss_terms
from scorewarden.models.blocks import Blocks
from scorewarden.models.linear import logistic
from scorewarden.models.logistic import minimise_log_loss
from scorewarden.operators.binning import with_fixed_bin

# Keeps the log-odds finite for scores of exactly 0 and 1.
SCORE_CLIP = 1e-6
MAX_ITERATIONS = 200

_CLIPPED_SCORE = (
    f"least(greatest(proba, {double(SCORE_CLIP)}), {double(1 - SCORE_CLIP)})"
)
_LOG_ODDS = f"ln({_CLIPPED_SCORE} / (1 - {_CLIPPED_SCORE}))"


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Platt scaling: a logistic curve over the score's log-odds."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, counts: DataFrame) -> SigmoidCalibrator | None:
        """Fit on smoothed targets to keep the slope finite. Return None given fewer than two distinct log-odds."""
        n_fraud, n_legit, has_variance = counts.selectExpr(
            "sum(frauds)", "sum(legit)", f"min({_LOG_ODDS}) < max({_LOG_ODDS})"
        ).collect()[0]
        if not has_variance:
            return None
        target = f"(frauds * {double((n_fraud + 1) / (n_fraud + 2))} + legit * {double(1 / (n_legit + 2))})"
        blocks = Blocks(
            counts, [_LOG_ODDS, f"{target} / (frauds + legit)", "frauds + legit"]
        )
        weights, _ = minimise_log_loss(
            lambda params: blocks.total(
                lambda block: loss_terms(block[:1], block[1], block[2], params)
            ),
            penalty=np.zeros(2),
            max_passes=MAX_ITERATIONS,
        )
        return cls(*weights.tolist())

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add the ``calibrated`` probability column."""
        z = f"{double(self.slope)} * {_LOG_ODDS} + {double(self.intercept)}"
        return scored.select("*", *aliased_columns(calibrated=logistic(z)))


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression as a step function: ``levels[i]`` applies to scores in ``[edges[i - 1], edges[i])``."""

    edges: list[float]
    levels: list[float]

    @classmethod
    def fit(cls, counts: DataFrame) -> IsotonicCalibrator:
        """Fit with Spark ML, which pools each score range in its own task and merges only the pooled steps.

        The model stores only the steps, so it stays small: their levels are distinct fractions whose denominators sum
        to the row count n, so there are at most about n ** (2 / 3) steps, and about n ** (1 / 3) with noisy labels.
        """
        points = counts.select(
            *aliased_columns(
                features="proba",
                weight="double(frauds + legit)",
                label="frauds / weight",
            )
        )
        model = IsotonicRegression(weightCol="weight").fit(points)
        scores = model.boundaries.toArray()
        levels = model.predictions.toArray().clip(0, 1)
        if not len(scores):
            return cls([], [])
        step_indices = np.flatnonzero(np.diff(levels) > 0) + 1
        return cls(scores[step_indices].tolist(), levels[[0, *step_indices]].tolist())

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add the ``calibrated`` column, without interpolation. Return no rows if fitted on empty input."""
        scored = scored if self.levels else scored.limit(0)
        level = f"get({constant(self.levels, 'array<double>')}, _step)"
        return with_fixed_bin(scored, "_step", "proba", self.edges).select(
            *scored.columns, *aliased_columns(calibrated=level)
        )
