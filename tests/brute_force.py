"""Brute-force reference implementations of metrics, tree evaluation and Shapley values."""

from itertools import permutations

import numpy as np

from scorewarden.models.ensemble import Node, build_tree
from scorewarden.schema import FEATURES


def feature_matrix(pdf, mean, scale):
    """Convert a pandas DataFrame to a model input matrix with one row per feature."""
    return (
        pdf.assign(amount=(pdf.amount - mean) / scale)[list(FEATURES)]
        .to_numpy()
        .T.copy()
    )


def average_precision(y, scores):
    return np.mean([y[scores >= score].mean() for score in scores[y == 1]])


def roc_auc(y, scores):
    return np.mean((np.sign(scores[y == 1][:, None] - scores[y == 0]) + 1) / 2)


def ks_distance(sample_a, sample_b):
    return max(
        abs((sample_a <= x).mean() - (sample_b <= x).mean())
        for x in np.unique(np.append(sample_a, sample_b))
    )


def random_tree(rng, depth, n_features):
    """Generate an unbalanced tree with integer split thresholds. A feature may repeat along a path."""
    nodes = {}

    def build_subtree(node_id, remaining_depth):
        if remaining_depth == 0 or node_id > 7 and rng.random() < 0.1:
            nodes[node_id] = Node(-1, rng.normal(), -1, -1, int(rng.integers(1, 50)))
        else:
            cover = build_subtree(2 * node_id, remaining_depth - 1) + build_subtree(
                2 * node_id + 1, remaining_depth - 1
            )
            feature = rng.integers(n_features)
            threshold = float(rng.integers(-2, 3))
            nodes[node_id] = Node(
                feature, threshold, 2 * node_id, 2 * node_id + 1, cover
            )
        return nodes[node_id].cover

    build_subtree(1, depth)
    return build_tree(nodes, root=1)


def tree_output(tree, row, known, node=0):
    """Evaluate the tree using only the features in ``known``, taking a cover-weighted average at other splits."""
    if tree.feature[node] < 0:
        return tree.value[node]
    children = tree.left[node], tree.right[node]
    if tree.feature[node] in known:
        return tree_output(
            tree, row, known, children[int(row[tree.feature[node]] >= tree.value[node])]
        )
    return (
        sum(
            tree.cover[child] * tree_output(tree, row, known, child)
            for child in children
        )
        / tree.cover[node]
    )


def exact_shapley_values(value_fn, n_players):
    orders = list(permutations(range(n_players)))
    values = np.zeros(n_players)
    for order in orders:
        values[list(order)] += np.diff(
            [value_fn(frozenset(order[:size])) for size in range(n_players + 1)]
        )
    return values / len(orders)
