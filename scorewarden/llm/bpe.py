"""Byte-level BPE tokenization of a corpus, encoding each distinct word once.

Texts are split into pre-tokens, which are tagged with their positions and repartitioned by value. Each distinct
pre-token is encoded once, the token ids are joined back, and the documents are reassembled by position. The expensive
merge step therefore scales with the number of distinct words rather than with the corpus size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.llm.kernels.merges import join_token_bytes, encode_word
from scorewarden.llm.kernels.text import (
    chunk_slices,
    to_python_strings,
    unpack_segments,
)
from scorewarden.llm.words import word_blocks

# The published pre-tokenization pattern for GPT-2-style byte-level vocabularies of 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_TOKENS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64-encoded token and its rank per line. Executors do not need access to it."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table for decoding: token bytes indexed by id, with a trailing null."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each text, returning the ``keep`` columns and ``token_ids`` for every input row, including duplicates.

    There are no special tokens, so such strings are encoded as ordinary text. Null or empty text yields no ids. When
    pairs tie on rank, the leftmost merges first. Other columns are ignored, and empty input gives an empty result.

    ``and_decode`` also adds the output column of ``decode`` in the same task, avoiding a second round trip to Python.
    """
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern
    token_bytes = vocabulary.token_bytes
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if and_decode else {}
    )
    # Shuffle ids as packed bytes: a word has so few that an array header would be larger than the data.
    id_dtype = np.min_scalar_type(len(token_bytes)).newbyteorder("<")

    def pre_tokenize(texts: pa.Array) -> pa.ListArray:
        find_all = regex.compile(pattern).findall
        return pa.array(
            [find_all(text, concurrent=False) for text in to_python_strings(texts)],
            pa.list_(pa.string()),
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words are sorted, so only the last word of a batch can recur in the next one.
        encode_cached = lru_cache(maxsize=1)(
            lambda word: np.array(encode_word(word, ranks), id_dtype).tobytes()
        )
        for batch in batches:
            words = batch["word"].dictionary_encode()
            ids = pa.array(
                map(encode_cached, words.dictionary.to_pylist()), pa.binary()
            )
            yield batch.drop_columns("word").append_column(
                "ids", ids.take(words.indices)
            )

    def concat_token_ids(
        encoded_words: pa.RecordBatch, doc_offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        flat_ids, word_offsets = unpack_segments(encoded_words["ids"], id_dtype)
        ids = pa.ListArray.from_arrays(
            word_offsets[doc_offsets], flat_ids.astype(np.int32)
        )
        return {"token_ids": ids} | (
            {"decoded": join_token_bytes(ids, token_bytes)} if and_decode else {}
        )

    blocks = word_blocks(
        docs,
        pre_tokenize,
        [f"`{name.replace('`', '``')}`" for name in keep if name not in output_types],
    )
    sorted_words_df = (
        blocks.words.select("block", "slot", "word")
        .repartition("word")
        .sortWithinPartitions("word")
    )
    encoded_df = sorted_words_df.mapInArrow(
        encode_partition, "block bigint, slot int, ids binary"
    )
    return blocks.join_back(
        encoded_df, concat_token_ids, ", ".join(map(" ".join, output_types.items()))
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null if the array is null or has an unknown or null id.

    The lookup table is only as large as the vocabulary, so it is shipped with every task to avoid a shuffle.
    """
    token_bytes = vocabulary.token_bytes

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                join_token_bytes(token_ids[chunk], token_bytes)
                for chunk in chunk_slices(lengths, CHUNK_TOKENS)
            ]
        )

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )
