"""Byte-pair encoding (BPE) of single words, and decoding of token ids to bytes."""

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewarden.llm.kernels.text import lengths_to_offsets


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids, merging adjacent parts until no pair forms a token.

    A word that is already in the vocabulary maps directly to its id. The lowest-ranked pair merges first, with ties
    going to the leftmost. A heap keeps this O(n log n).
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Linked list of parts, indexed by start byte: each part's end (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def join_token_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode lists of token ids to bytes. Unknown ids map to the last entry of ``token_bytes``, which is null."""
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_bytes.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )
