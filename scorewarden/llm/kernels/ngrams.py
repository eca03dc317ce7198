"""Feature hashing of text unigrams and bigrams."""

import numpy as np
import pyarrow as pa

from scorewarden.llm.kernels.text import mix64, to_utf8_buffer

SPACE, WORD, SYMBOL = range(3)
BYTE_CLASSES = np.array(
    [
        SPACE if byte <= 32 else WORD if byte >= 128 or chr(byte).isalnum() else SYMBOL
        for byte in range(256)
    ],
    np.uint8,
)
# Tabulation hashing: one random value for each combination of byte and position within a token.
POSITION_HASHES = mix64(np.arange(1, 1 + (1 << 16), dtype=np.uint64))
START, DITTO = np.uint64(1), np.uint64(2)


def ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and of the bigram ending in it, and each text's offsets into them.

    Tokens are case-sensitive runs of alphanumeric characters or of symbols. A token equal to the previous one is
    replaced by the ``DITTO`` sentinel, so repetition maps to one bucket regardless of which word is repeated.
    """
    tokens, offsets = _token_hashes(texts)
    text_starts = offsets[:-1][offsets[:-1] < len(tokens)]

    def get_previous_tokens() -> np.ndarray:
        previous = np.roll(tokens, 1)
        previous[text_starts] = START
        return previous

    tokens[tokens == get_previous_tokens()] = DITTO
    hashes = mix64(
        np.stack([tokens, mix64(get_previous_tokens()) + tokens], axis=1).ravel()
    )
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64), 2 * offsets


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = to_utf8_buffer(texts)
    byte_classes = BYTE_CLASSES.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        starts.astype(np.uint32), np.diff(boundaries)
    )
    hashes = np.add.reduceat(
        POSITION_HASHES.take((positions & 255) << 8 | data), starts
    )
    token_indices = np.flatnonzero(byte_classes[starts] != SPACE)
    return hashes[token_indices], np.searchsorted(starts[token_indices], text_offsets)
