"""Two-stage bootstrap resampling: first across score blocks, then within each block.

Both stages are multinomial, so together they are exactly equivalent to sampling n rows with replacement.
"""

import numpy as np

# Resamples are drawn in chunks of this many values to bound memory use per task.
CELLS_PER_DRAW = 2_000_000


def resample_block_counts(
    block_counts: np.ndarray, n_resamples: int, seed: int
) -> np.ndarray:
    """Resample row counts of shape (block, class), returning counts of shape (resample, block, class)."""
    resampled_counts = np.random.default_rng(seed).multinomial(
        block_counts.sum(), block_counts.ravel() / block_counts.sum(), n_resamples
    )
    return resampled_counts.reshape(n_resamples, *block_counts.shape)


def precision_sums(
    cell_counts: np.ndarray, resampled_counts: np.ndarray, block: int, seed: int
) -> np.ndarray:
    """For each resample, sum the precision at every fraud row in one block.

    ``cell_counts`` holds the block's fraud and legitimate row counts with shape (class, cell), by descending score.
    """
    rng = np.random.default_rng([seed, block + 1])
    probabilities = cell_counts / np.maximum(cell_counts.sum(axis=1, keepdims=True), 1)
    sums = []
    for chunk in np.array_split(
        resampled_counts,
        min(
            len(resampled_counts),
            1 + len(resampled_counts) * cell_counts.shape[1] // CELLS_PER_DRAW,
        ),
    ):
        fraud_counts, legit_counts = (
            rng.multinomial(chunk[:, block, class_idx], probabilities[class_idx])
            for class_idx in (0, 1)
        )
        preceding_counts = chunk[:, :block].sum(axis=1)
        tp = preceding_counts[:, :1] + fraud_counts.cumsum(axis=1)
        fp = preceding_counts[:, 1:] + legit_counts.cumsum(axis=1)
        sums.append((fraud_counts * (tp / np.maximum(tp + fp, 1))).sum(axis=1))
    return np.concatenate(sums)
