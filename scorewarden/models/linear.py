"""Linear models, scored and explained with native column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from scorewarden.functions.expressions import constant, double, aliased_columns
from scorewarden.kernels.arrays import sigmoid
from scorewarden.models.scaler import Scaler
from scorewarden.schema import COMPONENTS, FEATURES


def logistic(z: str) -> str:
    return f"1 / (1 + exp(-({z})))"


def _linear_score(
    intercept: str, coefficients: Sequence[str], inputs: Sequence[str]
) -> str:
    terms = " + ".join(
        f"{coefficient} * {value}"
        for coefficient, value in zip(coefficients, inputs, strict=True)
    )
    return logistic(f"{intercept} + ({terms})")


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one coefficient per model input."""

    explainer: ClassVar[str] = "linear"

    scaler: Scaler
    intercept: float
    coefficients: Sequence[float]

    @property
    def proba(self) -> str:
        return _linear_score(
            double(self.intercept),
            list(map(double, self.coefficients)),
            self.scaler.inputs,
        )

    def score(self, df: DataFrame, *keep: str) -> DataFrame:
        return df.select(*keep, *aliased_columns(proba=self.proba))

    def scoring_function(self) -> Callable[[np.ndarray], np.ndarray]:
        intercept = self.intercept
        coefficients = np.array(self.coefficients)
        return lambda inputs: sigmoid(intercept + coefficients @ inputs)

    def explain(self, df: DataFrame, background: DataFrame, *keep: str) -> DataFrame:
        """Compute feature contributions in log-odds, as ``coefficient * (input - background mean)``.

        These are the model's exact Shapley values. The result is empty if ``background`` is empty.
        """
        inputs = self.scaler.inputs
        means = background.selectExpr(*(f"avg({value})" for value in inputs)).collect()[
            0
        ]
        coefs_sql, means_sql = (
            constant(list(values), "array<double>")
            for values in (self.coefficients, means)
        )
        contributions = f"transform(array({', '.join(inputs)}), (x, at) -> {coefs_sql}[at] * (x - {means_sql}[at]))"
        explained = df.select(
            *keep, *aliased_columns(proba=self.proba, contributions=contributions)
        )
        return explained.limit(0) if means[0] is None else explained


def score_with_models(
    df: DataFrame, models: Mapping[str, LinearModel], *keep: str
) -> DataFrame:
    """Return ``proba`` for each row and ``model_id``, using one pass and one expression for any number of models."""
    fields = "id string, scaler struct<mean double, scale double>, intercept double, coefficients array<double>"
    models_sql = constant(
        [{"id": name, **asdict(model)} for name, model in models.items()],
        f"array<struct<{fields}>>",
    )
    proba = _linear_score(
        "model.intercept",
        [f"model.coefficients[{index}]" for index in range(len(FEATURES))],
        [*COMPONENTS, "((amount - model.scaler.mean) / model.scaler.scale)"],
    )
    exploded = df.select("*", *aliased_columns(model=f"explode({models_sql})"))
    return exploded.select(*keep, *aliased_columns(model_id="model.id", proba=proba))
