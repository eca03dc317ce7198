"""Tests for language identification: Kneser-Ney smoothing, held-out accuracy, rejection and edge cases."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from scorewarden.llm import language, queries
from scorewarden.llm.kernels import kneser_ney
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, index_by_key, collect_rows, read_table_rows

LABELLED_DOCS = [
    (i, generate_text(name, 150, i), name)
    for i, name in enumerate(["north", "south"] * 20)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return language.fit_language_identifier(
        with_conflicting_columns(documents(spark, [*LABELLED_DOCS, (99, None, "mute")]))
    )


def test_char_ngrams_normalize_case_and_collapse_non_letters_to_spaces():
    ngrams = kneser_ney.extract_char_ngrams(["Ab, 12 É", "42", "c"], 3)
    decoded = ["".join(map(chr, ngram)) for ngram in ngrams.distinct[ngrams.sequence]]
    assert decoded == ["  a", " ab", "ab ", "b é", " é ", "  c", " c "]
    assert ngrams.bounds.tolist() == [0, 5, 5, 7]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_kneser_ney_probabilities_match_reference_and_sum_to_one(order):
    train_ngrams = kneser_ney.extract_char_ngrams(
        [generate_text("north", 60, 1)], order
    )
    model = kneser_ney.estimate(
        train_ngrams.distinct, np.bincount(train_ngrams.sequence)
    )
    counts = Counter(map(tuple, train_ngrams.distinct[train_ngrams.sequence].tolist()))
    query_ngrams = kneser_ney.extract_char_ngrams(
        [generate_text("north", 15, 2), generate_text("south", 5, 3)], order
    ).distinct
    expected = [
        brute_force.kneser_ney(counts, tuple(ngram), kneser_ney.ALPHABET)
        for ngram in query_ngrams.tolist()
    ]
    assert model.probabilities(
        kneser_ney.build_ngram_levels(query_ngrams)
    ) == pytest.approx(expected, rel=1e-5)

    all_continuations = np.tile(query_ngrams[7], (kneser_ney.ALPHABET, 1))
    all_continuations[:, -1] = np.arange(kneser_ney.ALPHABET)
    assert model.probabilities(
        kneser_ney.build_ngram_levels(all_continuations)
    ).sum() == pytest.approx(1, rel=1e-5)


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = index_by_key(queries.identify_languages(spark, data_dir), "doc_id")
    ground_truth = index_by_key(read_table_rows(data_dir, "documents"), "doc_id")
    held_out = {
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert predictions.keys() == ground_truth.keys() and held_out == {
        doc_id for doc_id in predictions if predictions[doc_id]["held_out"]
    }
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == ground_truth[doc_id]["lang"]
                for doc_id in held_out
            ]
        )
        > 0.99
    )
    assert np.mean([predictions[doc_id]["rejected"] for doc_id in held_out]) < 0.01
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_unknown_languages_and_gibberish_are_rejected(spark, identifier):
    gibberish = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=500))
    texts = [
        generate_text("north", 40, 100),
        generate_text("south", 40, 101).upper(),
        generate_text("east", 40, 102),
        gibberish,
    ]
    docs = documents(spark, enumerate(texts))
    predictions = index_by_key(identifier.identify(docs), "doc_id")
    assert [predictions[i]["rejected"] for i in range(4)] == [False, False, True, True]
    assert (
        [predictions[i]["lang_pred"] for i in range(2)]
        == identifier.languages
        == ["north", "south"]
    )
    assert sorted(identifier.keep_identified(docs).collect()) == docs.collect()[:2]


def test_accepts_mixed_language_texts_when_trained_on_similar_texts(spark):
    def generate_mixed_text(seed):
        return f"{generate_text('north', 100, seed)} {generate_text('south', 80, seed)}"

    monolingual_rows = [
        (i, generate_text(name, 150, i), name)
        for i, name in enumerate(["north", "south"] * 100)
    ]
    train_df = documents(
        spark,
        [
            *monolingual_rows,
            *((i, generate_mixed_text(i), "north") for i in range(1000, 1040)),
        ],
    )
    held_out_df = documents(
        spark, [(i, generate_mixed_text(i)) for i in range(2000, 2100)]
    )
    assert (
        language.fit_language_identifier(train_df).keep_identified(held_out_df).count()
        >= 95
    )


def test_long_text_is_classified_without_truncation(spark, identifier):
    text = generate_text("north", 50_000, 1) + " " + generate_text("south", 150_000, 2)
    assert (
        identifier.identify(documents(spark, [(1, text)])).first().lang_pred == "south"
    )


def test_handles_edge_case_rows(spark, identifier):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions = collect_rows(identifier.identify(docs))
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in identifier.languages
        else:
            assert (
                row["lang_pred"],
                row["score"],
                row["cross_entropy"],
                row["rejected"],
            ) == ("und", 0, None, True)
        assert {row[name] for name in CONFLICTING_COLUMNS if name != "Score"} == {
            "kept"
        }
    assert identifier.keep_identified(docs).columns == docs.columns


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, generate_text("north", 300, 1), name) for name in "ba"]
    )
    prediction = language.fit_language_identifier(docs).identify(docs).first()
    assert prediction.lang_pred == "a" and prediction.score <= 0.5


def test_balanced_sample_respects_size_limits_and_deduplicates(spark):
    docs = documents(spark, [*LABELLED_DOCS, *[LABELLED_DOCS[0]] * 200])
    assert Counter(
        row.lang for row in language._balanced_sample(docs, 6, 10**6).collect()
    ) == {"north": 3, "south": 3}
    texts = [
        row.text for row in language._balanced_sample(docs, 1000, 20_000).collect()
    ]
    assert len(set(texts)) == len(texts) and 15_000 < sum(map(len, texts)) <= 20_000


def test_handles_empty_input_and_empty_training_set(spark, identifier):
    empty_df = documents(spark, [])
    assert identifier.identify(empty_df).collect() == []
    assert (
        language.fit_language_identifier(empty_df)
        .identify(documents(spark, [(1, "words")]))
        .first()
        .lang_pred
        == "und"
    )
