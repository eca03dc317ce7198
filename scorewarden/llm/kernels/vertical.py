"""Exact top-k maximum inner product search over integer vectors, using branch and bound on dimension blocks."""

from typing import NamedTuple

import numpy as np

QUERIES_PER_TILE = 64
MAX_CANDIDATES_PER_TILE = 2048
# Dense matrix multiplication is faster than per-pair scoring until the active fraction of a tile drops to this value.
COMPACTION_SHARE = 0.05
FLOAT64_EXACT_LIMIT = 2.0**52
ROUNDING_TOLERANCE = 1e-9


class Columns(NamedTuple):
    """Vectors in columnar layout: a (dimensions, vectors) array per block, and the residual norms after each block."""

    blocks: list[np.ndarray]
    remaining: np.ndarray

    def part(self, vectors: slice) -> "Columns":
        return Columns(
            [block[:, vectors] for block in self.blocks], self.remaining[:, vectors]
        )


def top_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    block_dimensions: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, candidate ids and scores of each query's top ``k`` candidates.

    Candidates with the same id as the query are excluded. ``ids`` must be sorted.
    """
    query_squares = np.square(queries, dtype=float)
    candidate_squares = np.square(vectors, dtype=float)
    score_bound = np.sqrt(
        query_squares.sum(axis=1).max() * candidate_squares.sum(axis=1).max()
    )
    dtype = float if score_bound < FLOAT64_EXACT_LIMIT else object
    dims_by_energy = np.argsort(
        -query_squares.mean(axis=0) * candidate_squares.mean(axis=0)
    )
    blocks = np.split(
        dims_by_energy, range(block_dimensions, len(dims_by_energy), block_dimensions)
    )
    query_columns = _to_columnar(queries, blocks, dtype)
    candidate_columns = _to_columnar(vectors, blocks, dtype)

    results = []
    for start in range(0, len(queries), QUERIES_PER_TILE):
        tile = slice(start, start + QUERIES_PER_TILE)
        results.append(
            _scan_candidates(
                query_ids[tile],
                query_columns.part(tile),
                ids,
                candidate_columns,
                k,
                ROUNDING_TOLERANCE * score_bound,
            )
        )
    result_query_ids, match_ids, scores = map(np.concatenate, zip(*results))
    return (
        result_query_ids,
        match_ids,
        np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64),
    )


def prune_candidates(
    queries: Columns, candidates: Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of the pairs that meet their query's threshold.

    By the Cauchy-Schwarz inequality, the unprocessed dimensions add at most the product of the residual norms.
    """
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    scores = 0
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores += query_block.T @ candidate_block
        active = scores >= thresholds[:, None] - np.outer(
            query_residual, candidate_residual
        )
        if np.count_nonzero(active) <= COMPACTION_SHARE * active.size:
            break
    query_idx, candidate_idx = np.nonzero(active)
    scores = scores[query_idx, candidate_idx]
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores += (query_block[:, query_idx] * candidate_block[:, candidate_idx]).sum(
            axis=0
        )
        active = (
            scores
            >= thresholds[query_idx]
            - query_residual[query_idx] * candidate_residual[candidate_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return query_idx, candidate_idx, scores


def _to_columnar(vectors: np.ndarray, blocks: list[np.ndarray], dtype: type) -> Columns:
    squared_norms = np.stack(
        [np.square(vectors[:, block], dtype=float).sum(axis=1) for block in blocks]
    )
    suffix_sums = np.vstack(
        [np.cumsum(squared_norms[:0:-1], axis=0)[::-1], np.zeros(len(vectors))]
    )
    return Columns(
        [vectors.T[block].astype(dtype, order="C") for block in blocks],
        np.sqrt(suffix_sums),
    )


def _scan_candidates(
    query_ids: np.ndarray,
    queries: Columns,
    ids: np.ndarray,
    candidates: Columns,
    k: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the candidates in tiles, starting small to raise the pruning thresholds before the larger tiles."""
    top_k = (np.zeros(0, np.intp), ids[:0], np.zeros(0, queries.blocks[0].dtype))
    thresholds = np.full(len(query_ids), -np.inf)
    start = 0
    while start < len(ids):
        tile = slice(start, start + min(start + 2 * k, MAX_CANDIDATES_PER_TILE))
        query_idx, candidate_idx, scores = prune_candidates(
            queries, candidates.part(tile), thresholds - tolerance
        )
        match_ids = ids[tile][candidate_idx]
        not_self = match_ids != query_ids[query_idx]
        query_idx, match_ids, scores = (
            np.append(old, new[not_self])
            for old, new in zip(top_k, (query_idx, match_ids, scores))
        )
        order = np.lexsort((match_ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        top_k, thresholds[query_idx[kth_idx]] = (
            query_idx[top_idx],
            match_ids[top_idx],
            scores[top_idx],
        ), scores[kth_idx]
        start = tile.stop
    return query_ids[top_k[0]], top_k[1], top_k[2]
