"""The amount scaler and the training set statistics needed to fit every model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorewarden.functions.expressions import double, all_finite, aliased_columns
from scorewarden.schema import COMPONENTS

TRAINING_STATS_AGGS = {
    "n_rows": "count(*)",
    "n_fraud": "count_if(is_fraud = 1)",
    "amount_mean": "avg(amount)",
    "amount_scale": "IF(min(amount) = max(amount), 1D, stddev_pop(amount))",
}


@dataclass(frozen=True)
class Scaler:
    """Standardises ``amount`` by the training mean and population standard deviation; both are None for empty input."""

    mean: float | None
    scale: float | None

    @property
    def inputs(self) -> list[str]:
        """SQL expressions for the model inputs, in feature order. The components are already standardised."""
        return [*COMPONENTS, f"((amount - {double(self.mean)}) / {double(self.scale)})"]

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale ``amount``, leaving other columns unchanged. Non-finite amounts become null."""
        return df.withColumn(
            "amount", F.expr(f"IF({all_finite('amount')}, {self.inputs[-1]}, NULL)")
        )


@dataclass(frozen=True)
class TrainingStats:
    """The size and class balance of a training set, and the scaler fitted on it."""

    n_rows: int
    n_fraud: int
    scaler: Scaler

    @classmethod
    def of(cls, df: DataFrame) -> TrainingStats:
        """Compute the statistics in one pass. ``df`` must contain valid labelled rows."""
        return cls.from_row(
            df.agg(*aliased_columns(**TRAINING_STATS_AGGS)).collect()[0]
        )

    @classmethod
    def from_row(cls, row: Row) -> TrainingStats:
        return cls(row.n_rows, row.n_fraud, Scaler(row.amount_mean, row.amount_scale))

    @property
    def class_sizes(self) -> tuple[int, int]:
        return self.n_rows - self.n_fraud, self.n_fraud

    @property
    def has_both_classes(self) -> bool:
        return all(self.class_sizes)

    @property
    def balanced_weights(self) -> tuple[float | None, ...]:
        """Class weights, indexed by label, that give both classes the same total weight."""
        return tuple(
            self.n_rows / (2 * size) if size else None for size in self.class_sizes
        )

    @property
    def boosting_weights(self) -> tuple[float, float]:
        """Balanced class weights, scaled so that a legitimate row has weight 1."""
        return 1.0, self.class_sizes[0] / max(self.n_fraud, 1)


EMPTY_TRAINING_STATS = TrainingStats(0, 0, Scaler(None, None))
