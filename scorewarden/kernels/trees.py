"""Decision tree scoring and exact Shapley values. ``inputs`` has shape (n_features, n_rows)."""

from typing import NamedTuple

import numpy as np

# Maximum tree size for which a node index fits in one byte.
SMALL_TREE_NODES = 256


class Tree(NamedTuple):
    """A tree stored as per-node arrays, parents before children. A row goes left if its feature is below ``value``.

    At a leaf, ``feature`` is -1 and ``value`` is the output.
    """

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray


def sum_leaf_values(trees: list[Tree], inputs: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    total = np.zeros(inputs.shape[1])
    for tree in trees:
        find_leaves = (
            _leaves_by_masks
            if len(tree.value) <= SMALL_TREE_NODES
            else _leaves_by_traversal
        )
        total += tree.value.take(find_leaves(tree, inputs))
    return total


def _leaves_by_masks(tree: Tree, inputs: np.ndarray) -> np.ndarray:
    """Evaluate every split on every row, bottom up. For small trees, byte operations are faster than random access."""
    leaf_ids = list(np.arange(len(tree.value), dtype=np.uint8))
    for node in np.flatnonzero(tree.feature >= 0)[::-1]:
        goes_left = (inputs[tree.feature[node]] < tree.value[node]).view(np.uint8)
        left_leaf = leaf_ids[tree.left[node]]
        right_leaf = leaf_ids[tree.right[node]]
        leaf_ids[node] = right_leaf ^ (goes_left * (left_leaf ^ right_leaf))
    return leaf_ids[0]


def _leaves_by_traversal(tree: Tree, inputs: np.ndarray) -> np.ndarray:
    node_ids = np.zeros(inputs.shape[1], dtype=np.intp)
    active_rows = np.arange(inputs.shape[1])
    while len(active_rows := active_rows[tree.feature[node_ids[active_rows]] >= 0]):
        current = node_ids[active_rows]
        node_ids[active_rows] = np.where(
            inputs[tree.feature[current], active_rows] < tree.value[current],
            tree.left[current],
            tree.right[current],
        )
    return node_ids


class LeafPaths(NamedTuple):
    """The value interval and cover fraction for each distinct feature on each root-to-leaf path.

    Short paths are padded with always-true conditions, which do not affect the Shapley values.
    """

    output: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def collect_leaf_paths(tree: Tree) -> LeafPaths:
    """Collect the split conditions on each root-to-leaf path, merging those on the same feature."""
    unconstrained = (-np.inf, np.inf, 1.0)
    paths = {0: {}}
    for node in np.flatnonzero(tree.feature >= 0):
        path = paths.pop(node)
        feature = tree.feature[node]
        threshold = tree.value[node]
        low, high, cover_fraction = path.get(feature, unconstrained)
        for child, interval in (
            (tree.left[node], (low, min(high, threshold))),
            (tree.right[node], (max(low, threshold), high)),
        ):
            paths[child] = path | {
                feature: (
                    *interval,
                    cover_fraction * tree.cover[child] / tree.cover[node],
                )
            }
    table = np.full(
        (len(paths), max(1, *map(len, paths.values())), 4), (0, *unconstrained)
    )
    for row, path in zip(table, paths.values()):
        for i, (feature, condition) in enumerate(path.items()):
            row[i] = (feature, *condition)
    return LeafPaths(
        tree.value[list(paths)],
        table[..., 0].astype(int),
        *np.moveaxis(table[..., 1:], -1, 0),
    )


def shapley_values(trees: list[LeafPaths], inputs: np.ndarray) -> np.ndarray:
    """Compute path-dependent Shapley values, with the same shape as ``inputs``.

    A leaf's contribution is a product over its path: ``on_path`` (0 or 1) for a feature in the coalition and ``share``
    for one outside it. The Shapley value of such a game is the integral of a polynomial (Owen, "Multilinear Extensions
    of Games", 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    values = np.zeros(inputs.shape)
    quadrature_rules = {
        depth: np.polynomial.legendre.leggauss((depth + 1) // 2)
        for depth in {t.low.shape[1] for t in trees}
    }
    for paths in trees:
        points, weights = quadrature_rules[paths.low.shape[1]]
        t = (points + 1) / 2
        weighted_outputs = paths.output[:, None, None] * weights / 2
        off_path_factor = paths.share[..., None] * (1 - t)
        on_path_factor = off_path_factor + t
        feature_values = inputs[paths.feature]
        on_path = (feature_values >= paths.low[..., None]) & (
            feature_values < paths.high[..., None]
        )
        product = np.exp(
            np.log(on_path_factor / off_path_factor).swapaxes(1, 2)
            @ on_path.astype(float)
        )
        product *= off_path_factor.prod(axis=1)[..., None]
        on_path_contrib = (
            weighted_outputs * (1 - paths.share[..., None]) / on_path_factor
        ) @ product
        off_path_contrib = (-weighted_outputs / (1 - t)) @ product
        feature_one_hot = np.eye(len(inputs))[:, paths.feature.ravel()]
        values += feature_one_hot @ np.where(
            on_path, on_path_contrib, off_path_contrib
        ).reshape(paths.feature.size, -1)
    return values
