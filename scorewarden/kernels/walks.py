"""Permutation sampling for model-agnostic Shapley value estimation."""

from collections.abc import Callable

import numpy as np


def marginal_contributions(
    score_fn: Callable[[np.ndarray], np.ndarray],
    baseline: np.ndarray,
    target: np.ndarray,
    sort_keys: np.ndarray,
) -> np.ndarray:
    """Switch each row from ``baseline`` to ``target`` one feature at a time, ordered by its ``sort_keys``.

    All matrices have shape (n_features, n_rows). Returns the change in score caused by switching each feature.
    """
    current = baseline.copy()
    contributions = np.empty(baseline.shape)
    row_idx = np.arange(baseline.shape[1])
    prev_scores = score_fn(current)
    for feature_idx in sort_keys.argsort(axis=0):
        current[feature_idx, row_idx] = target[feature_idx, row_idx]
        scores = score_fn(current)
        contributions[feature_idx, row_idx] = scores - prev_scores
        prev_scores = scores
    return contributions
