"""Test tree scoring and registered model loading."""

import json

import numpy as np
import pytest

from scorewarden.config import DEFAULTS
from scorewarden.errors import MissingModelError
from scorewarden.kernels import trees as tree_kernels
from scorewarden.models.store import load_registered_model
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.table import Table
from tests.brute_force import feature_matrix, random_tree, roc_auc, tree_output
from tests.support import get_data_dir

FEW_TREES_CONFIG = DEFAULTS.updated(training={"n_trees": 20})


def fit_weighted_logistic_regression(
    train_pdf, class_weight="balanced", l2_strength=1.0
):
    """Fit with full-batch damped Newton steps; return the design matrix builder, objective and optimal coefficients."""
    mean = train_pdf.amount.mean()
    scale = train_pdf.amount.std(ddof=0) or 1.0
    y = train_pdf.is_fraud.to_numpy()

    def build_design_matrix(pdf):
        return np.column_stack([feature_matrix(pdf, mean, scale).T, np.ones(len(pdf))])

    x = build_design_matrix(train_pdf)
    penalty = np.append(np.full(29, l2_strength), 0)
    weight = (
        len(y) / (2 * np.bincount(y)[y])
        if class_weight == "balanced"
        else np.ones(len(y))
    )
    w = np.zeros(30)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (weight * (p - y)) + penalty * w
        w -= 0.5 * np.linalg.solve(
            x.T * weight * p * (1 - p) @ x + np.diag(penalty), gradient
        )
    return (
        build_design_matrix,
        (
            lambda w: weight @ (np.logaddexp(0, x @ w) - y * (x @ w))
            + penalty @ w**2 / 2
        ),
        w,
    )


@pytest.mark.parametrize("depth", [0, 1, 4, 12])
def test_tree_scores_match_reference_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = random_tree(rng, depth, n_features=4)
    inputs = rng.integers(-3, 4, (4, 200)).astype(float)
    assert tree_kernels.sum_leaf_values([tree], inputs).tolist() == [
        tree_output(tree, row, range(4)) for row in inputs.T
    ]


@pytest.mark.parametrize("model_id", ["nobody:v1", "gateway:v4"])
def test_loading_unavailable_model_raises(spark, model_id):
    with pytest.raises(MissingModelError, match=model_id):
        load_registered_model(InputReader(spark, get_data_dir("sf0.001")), model_id)
