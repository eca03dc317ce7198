"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import sys

import pytest
import tiktoken

from scorewarden.llm import bpe, queries, words
from scorewarden.llm.kernels.merges import encode_word
from scorewarden.session import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, read_table_rows

VOCABULARY = queries.load_production_vocabulary()
REFERENCE_ENCODING = tiktoken.Encoding(
    "check",
    pat_str=VOCABULARY.pattern,
    mergeable_ranks=VOCABULARY.ranks,
    special_tokens={},
)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"aabc": 259,
    }
    assert encode_word(b"abc", ranks) == [ord("a"), 256]
    assert encode_word(b"aaa", ranks) == [258, ord("a")]
    assert encode_word(b"aabcab", ranks) == [259, 257]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="each single byte"):
        bpe.Vocabulary({b"a": 0})


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark):
    data_dir, expected = get_data_dir("sf0.01"), []
    for row in read_table_rows(data_dir, "documents"):
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected_row = {"doc_id": row["doc_id"], "n_tokens": len(ids)}
        expected.append(
            expected_row | dict(zip(("ids_sha256", "decoded_sha256"), digests))
        )
    assert_same_rows(queries.encode_and_decode(spark, data_dir), expected)


def test_edge_case_rows_get_correct_token_ids_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 1)
    rng = random.Random(0)
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    random_texts = [
        "".join(rng.choices([*whitespace, *"aZé'stl9٣½ .!漢🙂́\u200b\ufeff"], k=40))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text("east", 70_000, 1),
        "a" * 30_000,
        " " * 5000 + "x",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(rng.choice([None, 1, 2]), text) for text in texts] + [
        (5, "twice"),
        (5, "twice"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)),
        VOCABULARY,
        keep=("doc_id", *CONFLICTING_COLUMNS),
    )
    expected = [
        {"doc_id": doc_id, **dict.fromkeys(CONFLICTING_COLUMNS, "kept")}
        | {
            "token_ids": REFERENCE_ENCODING.encode_ordinary(text or ""),
            "decoded": (text or "").encode(),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(bpe.decode(encoded_df, VOCABULARY), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), VOCABULARY), VOCABULARY)
    assert decoded_df.collect() == [(doc_id, [], b"") for doc_id, _ in rows]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [None], [-1], [10**6], [VOCABULARY.ranks[b"\xff"]]]
    decoded_df = bpe.decode(
        create_local_df(spark, [(ids,) for ids in id_lists], "token_ids array<int>"),
        VOCABULARY,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_encode_shuffles_only_words_and_leaves_no_temp_views(spark):
    encoded_df = bpe.encode(documents(spark, [(1, "some words")]), VOCABULARY)
    assert (
        encoded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("word_blocks")
    ]
