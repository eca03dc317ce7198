"""Configuration shared by all jobs and workflow stages."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

from scorewarden.schema import DEVELOPMENT_SLICES, PRODUCTION_PREFIX


@dataclass(frozen=True)
class SplitConfig:
    """Chronological split fractions for the history; the remaining rows form the production batches."""

    train_frac: float = 0.5
    model_valid_frac: float = 0.1
    calibration_frac: float = 0.1
    n_prod_batches: int = 3

    def __post_init__(self) -> None:
        if self.n_prod_batches < 1:
            raise ValueError("a split needs one production batch or more")
        if min(self.fractions) < 0 or sum(self.fractions) > 1:
            raise ValueError(
                "split fractions can't be negative or add up to more than 1"
            )

    @property
    def fractions(self) -> tuple[float, float, float]:
        return self.train_frac, self.model_valid_frac, self.calibration_frac

    @property
    def production_names(self) -> tuple[str, ...]:
        return tuple(
            f"{PRODUCTION_PREFIX}{index + 1}" for index in range(self.n_prod_batches)
        )

    @property
    def names(self) -> tuple[str, ...]:
        return DEVELOPMENT_SLICES + self.production_names


@dataclass(frozen=True)
class DriftSimulationConfig:
    """Synthetic drift injected into one batch to verify that monitoring detects it."""

    enabled: bool = True
    batch: str = "prod_3"
    amount_scale: float = 3.0
    amount_cap: float = 25691.0
    feature_shift: float = 2.5
    features: tuple[str, ...] = ("v4", "v10", "v11", "v12", "v14", "v17")


@dataclass(frozen=True)
class TrainingConfig:
    """Candidate models to train and their hyperparameters.

    A ``class_weight`` of "balanced" gives both classes equal total weight; "none" gives every row a weight of 1.
    ``penalty`` is the L2 regularization strength of the linear model.
    """

    candidates: tuple[str, ...] = ("logistic_regression", "boosted_trees")
    registered_name: str = "card-risk"
    seed: int = 42
    class_weight: str = "balanced"
    penalty: float = 1.0
    max_iterations: int = 1000
    n_trees: int = 300
    boosting_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 0.9
    forest_depth: int = 6

    def __post_init__(self) -> None:
        if (
            min(
                len(self.candidates),
                self.max_iterations,
                self.n_trees,
                self.boosting_depth,
                self.forest_depth,
            )
            < 1
        ):
            raise ValueError(
                "training needs a candidate, and positive counts and depths"
            )
        if not 0 < self.subsample <= 1:
            raise ValueError("the subsample must be a share above 0")
        if self.class_weight not in ("balanced", "none") or not self.penalty > 0:
            raise ValueError(
                "the class weight must be 'balanced' or 'none', and the penalty positive"
            )

    def row_weights(self, balanced_weights: tuple[float, ...]) -> tuple[float, ...]:
        """Return the (legitimate, fraud) sample weights: ``balanced_weights`` if balancing is enabled, else 1 each."""
        return balanced_weights if self.class_weight == "balanced" else (1.0, 1.0)


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameter grid: class weights and penalties for the linear model, depths and tree counts for ensembles."""

    class_weights: tuple[str, ...] = ("balanced", "none")
    penalties: tuple[float, ...] = (1.0, 10.0, 100.0)
    depths: tuple[int, ...] = (3, 5)
    tree_counts: tuple[int, ...] = (100, 300)

    def __post_init__(self) -> None:
        if not all(asdict(self).values()):
            raise ValueError("a search needs a value for each setting")


@dataclass(frozen=True)
class CostConfig:
    """Business costs of a false negative (missed fraud) and a false positive."""

    false_negative: float = 100.0
    false_positive: float = 1.0


@dataclass(frozen=True)
class DriftConfig:
    """Drift detection settings. A feature has drifted when its population stability index exceeds ``psi_limit``.

    ``frozen_bins`` can point to the table written by the ``reference_bins`` job, to avoid re-ranking the history.
    """

    psi_limit: float = 0.2
    frozen_bins: str = ""


@dataclass(frozen=True)
class ReviewLimits:
    """Batch thresholds that trigger a retraining review; warnings start at half the drift threshold."""

    pr_auc_drop_pct: float = 10.0
    recall_floor: float = 0.75
    retrain_drift_pct: float = 50.0

    @property
    def warning_drift_pct(self) -> float:
        return self.retrain_drift_pct / 2

    def as_document(self) -> dict[str, float]:
        return asdict(self) | {"warning_drift_pct": self.warning_drift_pct}


@dataclass(frozen=True)
class ExplainConfig:
    """Sample size, number of top features and random seed for model explanations."""

    sample_size: int = 2000
    top_k: int = 15
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.sample_size, self.top_k) < 1:
            raise ValueError(
                "the sample size and the number of features to rank must be positive"
            )


@dataclass(frozen=True)
class ModelConfig:
    """Registry ids of the promoted scoring model, the stored tree ensemble and the live model that writes the log.

    If ``promoted_run`` points to a workflow run's output directory, its model and threshold override ``promoted``.
    """

    promoted: str = "card-risk:v3"
    trees: str = "card-boost:v1"
    live: str = "gateway:v4"
    promoted_run: str = ""


@dataclass(frozen=True)
class FeedConfig:
    """The source name that identifies real data, and the files that must be accepted (all files if empty)."""

    trusted_source: str = "REAL settlement export"
    required_files: tuple[int, ...] = ()


@dataclass(frozen=True)
class Parameters:
    """All settings, grouped by section."""

    split: SplitConfig = SplitConfig()
    shift: DriftSimulationConfig = DriftSimulationConfig()
    training: TrainingConfig = TrainingConfig()
    tuning: TuningConfig = TuningConfig()
    costs: CostConfig = CostConfig()
    drift: DriftConfig = DriftConfig()
    limits: ReviewLimits = ReviewLimits()
    explain: ExplainConfig = ExplainConfig()
    models: ModelConfig = ModelConfig()
    feeds: FeedConfig = FeedConfig()

    def updated(self, **overrides: Mapping[str, Any]) -> Parameters:
        """Return a copy with the overrides applied, e.g. ``updated(costs={"false_negative": 10})``."""
        _validate_parameter_names(self, overrides)
        updated_sections = {}
        for name, settings in overrides.items():
            section = getattr(self, name)
            _validate_parameter_names(section, settings)
            coerced = {
                key: _coerce_type(getattr(section, key), value, f"{name}.{key}")
                for key, value in settings.items()
            }
            updated_sections[name] = replace(section, **coerced)
        return replace(self, **updated_sections)


DEFAULTS = Parameters()


def fingerprint(settings: Any) -> str:
    """Return the SHA-256 of parameters or any other JSON value, serialized as compact JSON with sorted keys."""
    return hashlib.sha256(
        json.dumps(
            settings, default=asdict, sort_keys=True, separators=(",", ":")
        ).encode()
    ).hexdigest()


def _validate_parameter_names(section: Any, overrides: Mapping[str, Any]) -> None:
    if not isinstance(overrides, Mapping):
        raise ValueError(f"{overrides!r} is no section of settings")
    unknown_keys = set(overrides) - {field.name for field in fields(section)}
    if unknown_keys:
        raise ValueError(f"unknown parameter: {', '.join(sorted(unknown_keys))}")


def _coerce_type(current: Any, value: Any, name: str) -> Any:
    """Coerce ``value`` to the type of ``current``, so that 10 and 10.0 produce the same fingerprint."""
    if (type(current), type(value)) in ((float, int), (tuple, list)):
        return type(current)(value)
    if type(current) is not type(value):
        raise ValueError(
            f"{name} must be of type {type(current).__name__}, not {value!r}"
        )
    return value
