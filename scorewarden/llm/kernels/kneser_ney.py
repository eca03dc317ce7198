"""Character-level interpolated Kneser-Ney language models, stored as sorted arrays of n-gram hashes."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorewarden.llm.kernels.text import lengths_to_offsets, segment_sums

SPACE = ord(" ")
# Roughly the number of letters in Unicode. The lowest order is interpolated with a uniform distribution over them.
ALPHABET = 1 << 17
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: the distinct n-grams as rows of code points, and an index for each occurrence."""

    distinct: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order and their contexts, both as sorted hashes.

    ``context_of`` maps each n-gram to its context. ``suffix_of`` maps each n-gram of the next higher order to its
    suffix at this level.
    """

    grams: np.ndarray
    contexts: np.ndarray
    context_of: np.ndarray
    suffix_of: np.ndarray


class LookupTable(NamedTuple):
    """A lookup table keyed by sorted hashes."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """A model of one language: discounted n-gram probabilities and context backoff weights per order, lowest first."""

    shares: list[LookupTable]
    backoffs: list[LookupTable]
    letter_entropy: float

    def probabilities(self, levels: list[NgramLevel]) -> np.ndarray:
        """Return the conditional probability of the last character of each n-gram used to build ``levels``."""
        probability = 1 / ALPHABET
        for level, discounted_probs, backoffs in zip(
            levels, self.shares, self.backoffs
        ):
            backoff_weights = backoffs.get(level.contexts, 1)[level.context_of].astype(
                np.float64
            )
            probability = (
                discounted_probs.get(level.grams, 0) + backoff_weights * probability
            )[level.suffix_of]
        return probability


def extract_char_ngrams(texts: list[str], order: int) -> Ngrams:
    """Extract one n-gram per letter and per end of word. Text is lowercased, and non-letters are word separators."""
    padded = [
        " " * (order - 1) + (text if any(map(str.isalpha, text)) else "") + " "
        for text in texts
    ]
    text_offsets = lengths_to_offsets([len(text) for text in padded])
    symbols = _normalize_code_points(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    in_word = symbols != SPACE
    is_target = in_word | np.roll(in_word, 1)
    keep_mask = is_target.copy()
    keep_mask[text_offsets[:-1, None] + np.arange(order - 1)] = keep_mask[-1] = True

    windows = np.lib.stride_tricks.sliding_window_view(symbols[keep_mask], order)
    starts = np.flatnonzero(is_target[keep_mask][order - 1 :])
    encoded = pa.array(_hash_rows(windows)[starts]).dictionary_encode()
    sequence = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[sequence] = starts
    return Ngrams(
        windows[distinct_starts],
        sequence,
        lengths_to_offsets(segment_sums(is_target, text_offsets)),
    )


def build_ngram_levels(ngrams: np.ndarray) -> list[NgramLevel]:
    """Build one level per n-gram order from rows of code points, unigrams first."""
    levels = []
    while ngrams.shape[1]:
        keys, first_indices, suffix_of = np.unique(
            _hash_rows(ngrams), return_index=True, return_inverse=True
        )
        contexts, context_of = np.unique(
            _hash_rows(ngrams[first_indices, :-1]), return_inverse=True
        )
        levels.append(NgramLevel(keys, contexts, context_of, suffix_of))
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit a model from highest-order n-gram counts. Lower orders use continuation counts (distinct predecessors)."""
    levels = build_ngram_levels(ngrams)
    discounted_probs = []
    backoffs = []
    for level in levels:
        level_counts = np.bincount(
            level.suffix_of, counts if level is levels[-1] else None
        )
        n_singletons = np.count_nonzero(level_counts == 1)
        n_doubletons = np.count_nonzero(level_counts == 2)
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
        )
        totals = np.bincount(level.context_of, level_counts)
        n_successors = np.bincount(level.context_of)
        discounted_probs.append(
            LookupTable(
                level.grams,
                ((level_counts - discount) / totals[level.context_of]).astype(
                    np.float32
                ),
            )
        )
        backoffs.append(
            LookupTable(
                level.contexts, (discount * n_successors / totals).astype(np.float32)
            )
        )
    frequencies = (
        np.bincount(np.unique(ngrams[:, -1], return_inverse=True)[1], counts)
        / counts.sum()
    )
    return CharacterModel(
        discounted_probs, backoffs, max(1.0, -frequencies @ np.log2(frequencies))
    )


def cross_entropies(
    models: list[CharacterModel], texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol, with one row per text and one column per model, and each text's symbol count."""
    ngrams = extract_char_ngrams(texts, order)
    levels = build_ngram_levels(ngrams.distinct)
    lengths = np.diff(ngrams.bounds)
    bits = [
        segment_sums(
            (-np.log2(model.probabilities(levels)))[ngrams.sequence], ngrams.bounds
        )
        for model in models
    ]
    return np.stack(bits, axis=1) / np.maximum(lengths, 1)[:, None], lengths


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and marks, and replace every other code point with a space."""
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    table = np.full(distinct_code_points[-1] + 1, SPACE, np.uint32)
    for code_point in distinct_code_points.tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table.take(code_points)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes
