"""SimHash text fingerprints and near-duplicate search using a binary trie."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scorewarden.llm.kernels.text import lower_words, ragged_range, to_utf8_buffer

BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
PAIRS_AT_ONCE = 1 << 15


def fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles."""
    words = lower_words(texts)
    word_offsets = words.offsets.to_numpy().astype(np.int64)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = ragged_range(word_offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )

    buffer, byte_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(words.flatten().cast(pa.binary()), b"", b" ")
    )
    data = buffer.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        byte_offsets[shingle_starts].tolist(), (byte_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array([digest(data[start:end], seed) for start, end in spans], "<u8")

    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


class Trie(NamedTuple):
    """A path-compressed binary trie. The leaves are stored first, in sorted order, followed by the root.

    All fingerprints under a node match its ``bits`` wherever its ``mask`` is set.
    """

    bits: np.ndarray
    mask: np.ndarray
    left: np.ndarray
    right: np.ndarray


def build_trie(leaves: np.ndarray) -> Trie:
    """Build a trie from at least two sorted, distinct, unsigned fingerprints."""
    n = len(leaves)
    trie = Trie(
        np.resize(leaves, 2 * n - 1),
        np.full(2 * n - 1, ~np.uint64(0)),
        *np.zeros((2, 2 * n - 1), np.intp),
    )
    nodes = np.array([n])
    first = np.array([0])
    last = np.array([n - 1])
    while len(nodes):
        suffix_mask = leaves[first] ^ leaves[last]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        trie.bits[nodes], trie.mask[nodes] = leaves[first], ~suffix_mask
        middle = np.searchsorted(leaves, leaves[last] & ~(suffix_mask >> 1))
        first = np.concatenate([first, middle])
        last = np.concatenate([middle - 1, last])
        is_internal = first < last
        children = np.where(is_internal, nodes[-1] + np.cumsum(is_internal), first)
        trie.left[nodes], trie.right[nodes] = np.split(children, 2)
        nodes = children[is_internal]
        first = first[is_internal]
        last = last[is_internal]
    return trie


def find_near_leaf_pairs(
    trie: Trie, ancestors: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf pairs within Hamming distance ``max_distance`` whose lowest common ancestor is in ``ancestors``.

    Nodes are traversed in pairs, expanding the one with the shorter prefix first. A pair is pruned as soon as the
    prefix bits fixed by both nodes differ in more than ``max_distance`` positions.
    """
    stack = [(trie.left[ancestors], trie.right[ancestors])]
    while stack:
        nodes_a, nodes_b = stack.pop()
        if len(nodes_a) > PAIRS_AT_ONCE:
            stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
            continue
        mask_a = trie.mask[nodes_a]
        common_mask = mask_a & trie.mask[nodes_b]
        within_distance = (
            np.bitwise_count((trie.bits[nodes_a] ^ trie.bits[nodes_b]) & common_mask)
            <= max_distance
        )
        is_leaf_pair = common_mask == ~np.uint64(0)
        if len(matches := np.flatnonzero(within_distance & is_leaf_pair)):
            yield nodes_a[matches], nodes_b[matches]
        if len(pending := np.flatnonzero(within_distance & ~is_leaf_pair)):
            expand_a = (mask_a == common_mask)[pending]
            nodes_a = nodes_a[pending]
            nodes_b = nodes_b[pending]
            parents = nodes_b + (nodes_a - nodes_b) * expand_a
            stack.append(
                (
                    np.concatenate([trie.left[parents], trie.right[parents]]),
                    np.tile(nodes_a + nodes_b - parents, 2),
                )
            )


def spanning_edges(
    one: np.ndarray, other: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning forest edges connecting near-duplicates across two subtrees, or within one if both are the same.

    There is at most one edge per fingerprint, regardless of how many pairs are within ``max_distance``.
    """
    leaves = np.union1d(one.view(np.uint64), other.view(np.uint64))
    n = len(leaves)
    root = np.arange(n)
    if n > 1:
        ancestors = np.arange(n, 2 * n - 1) if n == len(one) else np.array([n])
        for pairs in find_near_leaf_pairs(build_trie(leaves), ancestors, max_distance):
            root = _union_sets(root, *pairs)
    non_roots = np.flatnonzero(root != np.arange(n))
    return leaves[non_roots].view(np.int64), leaves[root[non_roots]].view(np.int64)


def _union_sets(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``root`` maps each element to the smallest member of its set."""
    while not np.array_equal(root[one], root[other]):
        np.minimum.at(
            root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other])
        )
        while not np.array_equal(grandparents := root[root], root):
            root = grandparents
    return root
