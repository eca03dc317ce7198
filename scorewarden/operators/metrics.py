"""Imbalance-aware classification metrics per group.

Metrics are built on ``score_counts``, which aggregates equal scores map-side. Even a score shared by a third of
all rows becomes a single row, and every later step works on counts instead of individual payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewarden.config import CostConfig
from scorewarden.functions.confusion import (
    COUNT_COLUMNS,
    RATE_EXPRESSIONS,
    business_cost,
    confusion_counts,
    flagged,
)
from scorewarden.functions.expressions import aliased_columns, safe_divide
from scorewarden.operators.binning import with_bin
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.ordering import with_running_totals
from scorewarden.operators.quantiles import approx_quantiles
from scorewarden.session import materialize

FRAUD_QUANTILES = 500

CLASS_COUNTS = {"frauds": "count_if(is_fraud = 1)", "legit": "count_if(is_fraud = 0)"}

_PRECISION = safe_divide("frauds_through", "frauds_through + legit_through")
_BOTH_CLASSES = "sum(frauds) > 0 AND sum(legit) > 0"
_CONCORDANT_PAIRS = "sum(frauds * (legit_total - legit_through + legit / 2))"
_ROC_AUC = f"IF({_BOTH_CLASSES}, {_CONCORDANT_PAIRS} / sum(frauds) / sum(legit), NULL)"


def _average_precision(precision: str) -> str:
    return f"IF({_BOTH_CLASSES}, sum(frauds * {precision}) / sum(frauds), NULL)"


def score_counts(
    scored: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Materialize ``frauds``, ``legit`` and any extra aggregates per group and distinct ``proba``."""
    return materialize(
        scored.groupBy(*keys, "proba").agg(
            *aliased_columns(**CLASS_COUNTS, **extra_aggs)
        )
    )


def build_score_curve(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``frauds_through`` and ``legit_through``, the counts of rows scoring at least ``proba``, and group totals."""
    return with_running_totals(
        counts, keys, ["-proba"], {"frauds": "frauds", "legit": "legit"}
    )


def compute_curve_metrics(
    curve: DataFrame,
    keys: Sequence[str],
    is_flagged: str,
    costs: CostConfig,
    **extra_aggs: str,
) -> DataFrame:
    """Compute confusion counts, rates, cost, PR-AUC, ROC-AUC and any extra aggregates for each non-empty group.

    ``pr_auc`` is stepwise average precision, with no interpolation between points. Both ``pr_auc`` and ``roc_auc``
    are null when a group has only one class.
    """
    totals = curve.groupBy(*keys).agg(
        *aliased_columns(
            n_rows="sum(frauds + legit)",
            **confusion_counts(is_flagged),
            pr_auc=_average_precision(_PRECISION),
            roc_auc=_ROC_AUC,
            **extra_aggs,
        )
    )
    derived_cols = aliased_columns(
        **RATE_EXPRESSIONS, business_cost=business_cost(costs)
    )
    return totals.filter("n_rows > 0").select(
        *keys, "n_rows", *COUNT_COLUMNS, *derived_cols, "pr_auc", "roc_auc", *extra_aggs
    )


def compute_performance(
    scored: DataFrame, keys: Sequence[str], threshold: float, costs: CostConfig
) -> DataFrame:
    """Evaluate labelled rows with a ``proba`` at one threshold, using ``compute_curve_metrics``."""
    return compute_curve_metrics(
        build_score_curve(score_counts(scored, keys), keys),
        keys,
        flagged(threshold),
        costs,
    )


def compute_curve_points(curve: DataFrame) -> DataFrame:
    """Return the points of the precision-recall and ROC curves, one per distinct score."""
    return curve.select(
        "proba",
        *aliased_columns(
            tp="frauds_through",
            fp="legit_through",
            precision_score=_PRECISION,
            recall=safe_divide("frauds_through", "frauds_total"),
            false_positive_rate=safe_divide("legit_through", "legit_total"),
        ),
    )


def estimate_aucs(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate PR-AUC and ROC-AUC in two scans, without shuffling or sorting the scores.

    Scores are bucketed at quantiles of each group's fraud scores, and each quantile has its own bucket, so ties stay
    exact. The order is unknown only in the buckets between, each with at most 0.3% of the frauds. Assuming their rows
    are evenly mixed keeps ROC-AUC within 0.0015 and PR-AUC within 0.01, regardless of the score distribution.
    """
    quantiles = approx_quantiles(
        "proba + 0D", (step / FRAUD_QUANTILES for step in range(FRAUD_QUANTILES + 1))
    )
    edges = (
        scored.filter("is_fraud = 1")
        .groupBy(*keys)
        .agg(*aliased_columns(edges=f"array_distinct({quantiles})"))
    )
    scored_with_edges = lookup_join(
        scored.select(*keys, "proba", "is_fraud"), edges, keys, "left"
    )
    bucket_counts = (
        with_bin(scored_with_edges, "step", "proba", "edges", FRAUD_QUANTILES + 1)
        .select(
            *keys,
            "is_fraud",
            "step",
            *aliased_columns(tied="proba <=> get(edges, step - 1)"),
        )
        .groupBy(*keys, "step", "tied")
        .agg(*aliased_columns(**CLASS_COUNTS))
    )
    group_window = f"PARTITION BY {', '.join(keys)}"
    descending_window = f"{group_window} ORDER BY step DESC, tied"
    curve = bucket_counts.select(
        "*",
        *aliased_columns(
            frauds_through=f"sum(frauds) OVER ({descending_window})",
            legit_through=f"sum(legit) OVER ({descending_window})",
            legit_total=f"sum(legit) OVER ({group_window})",
        ),
    )
    midpoint_tp = "(frauds_through - (frauds - 1) / 2)"
    precision = f"IF(tied, {_PRECISION}, {safe_divide(midpoint_tp, f'{midpoint_tp} + legit_through - legit / 2')})"
    return curve.groupBy(*keys).agg(
        *aliased_columns(
            n_rows="sum(frauds + legit)",
            n_fraud="sum(frauds)",
            pr_auc_estimate=_average_precision(precision),
            roc_auc_estimate=_ROC_AUC,
        )
    )
