"""Nearest neighbour search over Gaussian projections in a kd-tree, with chi-square early stopping (Sun et al., 2014)."""

import math
from collections.abc import Callable, Iterator

import numpy as np

LEAF_SIZE = 128
# Levels to descend per step. One vectorized operation on all their bounding boxes costs no more than on two boxes.
STRIDE_LEVELS = 4
FIRST_STEP_POINTS = 128
STEP_GROWTH = 8
VERIFY_BATCH_SIZE = 1024
ROUNDING_TOLERANCE = 1e-9


class KdTree:
    """A balanced kd-tree in heap order, where node i has children 2i + 1 and 2i + 2.

    Each leaf stores its points as one padded matrix, along with their squared norms. Padding has infinite distance.
    """

    def __init__(self, points: np.ndarray):
        n_leaves = 2 ** ((len(points) - 1) // LEAF_SIZE).bit_length()
        self.first_leaf = n_leaves - 1
        leaf_capacity = -(-len(points) // n_leaves)
        self.low, self.high = np.empty((2, 2 * n_leaves - 1, points.shape[1]))
        self.rows = np.full((n_leaves, leaf_capacity), -1)
        rows_by_node = {0: np.arange(len(points))}
        for node in range(2 * n_leaves - 1):
            rows = rows_by_node.pop(node)
            node_points, middle = points[rows], len(rows) // 2
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.first_leaf:
                rows = rows[
                    np.argpartition(
                        node_points[:, np.argmax(self.high[node] - self.low[node])],
                        middle,
                    )
                ]
                rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = (
                    rows[:middle],
                    rows[middle:],
                )
            else:
                self.rows[node - self.first_leaf, : len(rows)] = rows
        self.points = points[self.rows].transpose(0, 2, 1).copy()
        self.squares = np.where(
            self.rows < 0, np.inf, _squared_norms(points)[self.rows]
        )

    def nearest_first(
        self, point: np.ndarray, get_max_distance: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of row indices, each batch farther from ``point`` than the last.

        Stops when no rows remain within ``get_max_distance()``. Distances are squared. A node is expanded only when
        its bounding box could contain a row of the next batch.
        """

        def get_box_distances(node_ids: np.ndarray) -> np.ndarray:
            return _squared_norms(
                np.minimum(np.maximum(point, self.low[node_ids]), self.high[node_ids])
                - point
            )

        nodes = _descendants(
            np.zeros(1, np.intp), self.first_leaf.bit_length() % STRIDE_LEVELS
        )
        box_distances = get_box_distances(nodes)
        rows = np.zeros(0, np.intp)
        distances = np.zeros(0)
        batch_size = FIRST_STEP_POINTS
        radius = get_max_distance()
        while True:
            in_range = box_distances <= (
                radius if radius < np.inf else box_distances.min(initial=np.inf)
            )
            if len(expanded := nodes[in_range]):
                next_nodes = _descendants(
                    expanded[expanded < self.first_leaf], STRIDE_LEVELS
                )
                nodes = np.concatenate([nodes[~in_range], next_nodes])
                box_distances = np.concatenate(
                    [box_distances[~in_range], get_box_distances(next_nodes)]
                )
                if not len(
                    leaves := expanded[expanded >= self.first_leaf] - self.first_leaf
                ):
                    continue
                new_distances = (
                    self.squares.take(leaves, axis=0)
                    + point @ point
                    - 2 * point @ self.points.take(leaves, axis=0)
                )
                candidates = np.flatnonzero(new_distances < get_max_distance())
                rows = np.concatenate(
                    [rows, self.rows.take(leaves, axis=0).take(candidates)]
                )
                distances = np.concatenate([distances, new_distances.take(candidates)])
            elif len(ready := np.flatnonzero(distances <= radius + ROUNDING_TOLERANCE)):
                yield rows.take(ready)
                pending = np.flatnonzero(
                    (distances > radius + ROUNDING_TOLERANCE)
                    & (distances < get_max_distance())
                )
                rows = rows.take(pending)
                distances = distances.take(pending)
                batch_size = batch_size * STEP_GROWTH
            else:
                return
            radius = (
                np.partition(distances, batch_size)[batch_size]
                if len(distances) > batch_size
                else get_max_distance()
            )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the quantile (inverse CDF) of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        shapes = degrees_of_freedom / 2 + np.arange(2 * math.ceil(value) + 50)
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def top_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    dimensions: int,
    critical_ratio: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query id, candidate id and score of the top ``k`` candidates found per query, excluding its own id.

    An extra coordinate maps the candidates onto the unit sphere, where the largest inner product is the smallest
    distance. The ratio of projected to true squared distance is chi-square distributed, so the search stops once the
    next projected distance exceeds ``critical_ratio`` times the k-th smallest true distance found so far.
    """
    squared_norms = _squared_norms(vectors)
    max_norm = np.sqrt(squared_norms.max())
    projection = np.random.default_rng(seed).standard_normal(
        (1 + vectors.shape[1], dimensions)
    )
    tree = KdTree(
        np.outer(np.sqrt(1 - squared_norms / squared_norms.max()), projection[0])
        + vectors @ projection[1:] / max_norm
    )
    # Prefilter candidates in float32, and compute exact scores only for those that could still be in the top k.
    vectors_f32 = (vectors / max_norm).astype(np.float32)
    error_bound = (vectors.shape[1] + 2) * 2.0**-23

    def search(
        query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_norm = np.linalg.norm(query)
        query_f32, top_k, scores = (
            (query / query_norm).astype(np.float32),
            np.zeros(0, np.intp),
            np.zeros(0),
        )

        def get_kth_cosine() -> float:
            return scores[-1] / query_norm / max_norm if len(top_k) == k else -np.inf

        def get_max_distance() -> float:
            return critical_ratio * (2 - 2 * get_kth_cosine() + ROUNDING_TOLERANCE)

        for rows in tree.nearest_first(
            query @ projection[1:] / query_norm, get_max_distance
        ):
            batches = (
                rows[start : start + VERIFY_BATCH_SIZE]
                for start in range(0, len(rows) + 1, VERIFY_BATCH_SIZE)
            )
            cosines = np.concatenate(
                [vectors_f32.take(batch, axis=0) @ query_f32 for batch in batches]
            )
            rows = rows[cosines >= get_kth_cosine() - error_bound]
            rows = rows[ids[rows] != query_id]
            top_k = np.concatenate([top_k, rows])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", vectors.take(rows, axis=0), query)]
            )
            top_indices = np.lexsort((ids[top_k], -scores))[:k]
            top_k, scores = top_k[top_indices], scores[top_indices]
        # Sum from left to right so that a score is bitwise identical regardless of which shard computes it.
        return (
            np.full(len(top_k), query_id),
            ids[top_k],
            np.cumsum(vectors[top_k] * query, axis=1)[:, -1].copy(),
        )

    return tuple(map(np.concatenate, zip(*map(search, query_ids, queries))))


def _descendants(nodes: np.ndarray, levels: int) -> np.ndarray:
    return ((nodes[:, None] + 1 << levels) - 1 + np.arange(1 << levels)).ravel()


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
