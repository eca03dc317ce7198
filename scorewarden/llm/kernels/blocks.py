"""Dictionary-encoded blocks of documents, which store each distinct word once per block."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewarden.llm.kernels.text import (
    ROW_OVERHEAD_BYTES,
    pack_segments,
    chunk_slices,
    text_chunk_slices,
    unpack_segments,
)

SLOT_DTYPE = np.dtype("<i4")
CHUNK_WORDS = 1 << 17

SplitFunction = Callable[[pa.Array], pa.ListArray]
AssembleFunction = Callable[[pa.RecordBatch, np.ndarray], dict[str, pa.Array]]


def index_words(
    batches: Iterator[pa.RecordBatch],
    split: SplitFunction,
    block_ids: Iterator[int],
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode rows of ``carried``, ``counted`` and ``text`` into blocks of about ``block_bytes`` of text."""
    encoded_chunks, buffered_bytes = [], 0
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            words = split(batch["text"][chunk])
            # take() copies the rows, whereas a slice would keep the whole batch, including its texts, in memory.
            rows = batch.drop_columns("text").take(np.arange(chunk.start, chunk.stop))
            encoded_chunks.append(
                (
                    rows,
                    words.offsets.to_numpy(),
                    words.flatten().cast(pa.binary()).dictionary_encode(),
                )
            )
            buffered_bytes += batch["text"][chunk].nbytes + ROW_OVERHEAD_BYTES * len(
                rows
            )
            if buffered_bytes >= block_bytes:
                yield from _build_block(next(block_ids), encoded_chunks)
                encoded_chunks, buffered_bytes = [], 0
    if encoded_chunks:
        yield from _build_block(next(block_ids), encoded_chunks)


def reassemble_documents(
    documents: pa.Table, features: pa.Table, assemble: AssembleFunction
) -> pa.Table:
    """Look up the features of each word occurrence in a block, then build per-document columns with ``assemble``."""
    features = features.sort_by("slot").drop_columns(["block", "slot"]).combine_chunks()
    features = pa.record_batch(
        [column.combine_chunks() for column in features.columns], features.column_names
    )
    results = []
    for batch in documents.to_batches():
        for chunk in chunk_slices(
            pc.binary_length(batch["slots"]).to_numpy() // SLOT_DTYPE.itemsize,
            CHUNK_WORDS,
        ):
            slots, offsets = unpack_segments(batch["slots"][chunk], SLOT_DTYPE)
            columns = assemble(features.take(slots), offsets)
            results.append(
                pa.record_batch({"carried": batch["carried"][chunk], **columns})
            )
    return pa.Table.from_batches(results)


def _build_block(
    block_id: int, chunks: list[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]]
) -> Iterator[pa.RecordBatch]:
    """Yield the document rows with their words' dictionary indices (``slots``), then one row with the dictionary.

    The dictionary is sorted by length, then lexicographically. Frequent words tend to be short, so they get small
    indices, and adjacent entries are similar. Both improve compression.
    """
    merged = pa.concat_arrays(
        [words.dictionary for _, _, words in chunks]
    ).dictionary_encode()
    order = pc.sort_indices(merged.dictionary).to_numpy()
    order = order[
        np.argsort(pc.binary_length(merged.dictionary).to_numpy()[order], kind="stable")
    ]
    index_to_slot = np.argsort(order).astype(SLOT_DTYPE)[merged.indices.to_numpy()]
    counts = np.zeros(len(order), np.int64)
    dictionary_offset = 0

    def make_batch(carried: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
        column_types = {
            "slots": pa.binary(),
            "words": pa.list_(pa.binary()),
            "counts": pa.list_(pa.int64()),
        }
        defaults = {
            name: pa.nulls(len(carried), dtype) for name, dtype in column_types.items()
        }
        return pa.record_batch(
            {
                "block": np.full(len(carried), block_id),
                "carried": carried,
                **defaults,
                **columns,
            }
        )

    for rows, offsets, words in chunks:
        slots = index_to_slot[dictionary_offset + words.indices.to_numpy()]
        dictionary_offset += len(words.dictionary)
        np.add.at(
            counts,
            slots[
                np.repeat(
                    rows["counted"].to_numpy(zero_copy_only=False), np.diff(offsets)
                )
            ],
            1,
        )
        yield make_batch(rows["carried"], slots=pack_segments(slots, offsets))
    words = pa.ListArray.from_arrays([0, len(order)], merged.dictionary.take(order))
    counts = pa.ListArray.from_arrays([0, len(order)], counts)
    yield make_batch(pa.nulls(1, rows["carried"].type), words=words, counts=counts)
