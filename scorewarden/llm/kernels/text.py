"""Utilities for texts stored as flat arrays with offsets, where segment i is ``[offsets[i], offsets[i + 1])``."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
# Per-row memory overhead in intermediate arrays, even if the text is empty.
ROW_OVERHEAD_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment in 64 bits, returning 0 for empty segments. The offsets must span all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous chunks. Only a chunk's last row can push it over ``target_size``."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [slice(*span) for span in pairwise([0, *split_points.tolist(), len(sizes)])]


def text_chunk_slices(texts: pa.Array) -> list[slice]:
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        CHUNK_BYTES,
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric segment into one binary value, which Spark can store and shuffle without per-element work."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def unpack_segments(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and its offsets. This is the inverse of ``pack_segments``."""
    data, byte_offsets = to_utf8_buffer(packed)
    return data.view(dtype), byte_offsets // dtype.itemsize


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings, and invalid UTF-8 becomes the replacement character."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def lower_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z and split each text on ASCII whitespace. Nulls become empty lists."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        words.filter(non_empty),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_sparse_entries(vector: np.ndarray) -> pa.RecordBatch:
    """Return the nonzero entries of an integer vector as rows of ``position`` and ``value``."""
    positions = np.flatnonzero(vector)
    return pa.record_batch({"position": positions, "value": vector[positions]})
