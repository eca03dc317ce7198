"""Tests for the GRU language model: parity with a reference implementation, training and corpus unigram statistics."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewarden.llm import likelihood, queries, words
from scorewarden.llm.kernels import gru
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    index_by_key,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def network():
    initial_network = gru.initialize_network(
        np.array([9, 40, 20, 5, 4, 3, 2, 1, 1]), n_classes=4, units=3, seed=0
    )
    return initial_network.with_weights(
        np.random.default_rng(0).normal(0, 0.7, len(initial_network.flat))
    )


def reference_log_likelihood(network, symbols):
    """Compute the log-likelihood one symbol at a time in double precision."""

    def log_softmax(output_slice, target_index):
        logits = (
            network.output[output_slice] @ state + network.output_bias[output_slice, 0]
        )
        return logits[target_index] - np.logaddexp.reduce(logits)

    total, prev_symbol, state = 0, gru.END, None
    for symbol in symbols:
        state = np.zeros(network.units) if prev_symbol == gru.END else state
        input_proj = np.split(
            network.input @ network.embedding[prev_symbol].astype(float)
            + network.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = network.class_of[symbol]
        class_start, class_end = network.class_bounds[class_id : class_id + 2]
        total += log_softmax(slice(network.n_symbols, None), class_id)
        total += log_softmax(slice(class_start, class_end), symbol - class_start)
        prev_symbol = symbol
    return total


@pytest.mark.parametrize("scored_at_once", [1, 7, 1000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch, scored_at_once
):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", scored_at_once)
    sequences = [
        [*np.random.default_rng(n).integers(1, 9, n), gru.END]
        for n in (5, 0, 60, 1, 17)
    ]
    actual = gru.log_likelihoods(
        network, np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences],
        rel=1e-5,
    )


def test_large_weights_do_not_overflow(network):
    scaled_network = network.with_weights(network.flat)
    sequence = [3, 1, 8, gru.END]
    scaled_network.output *= 500
    actual = gru.log_likelihoods(scaled_network, np.array(sequence), np.array([0, 4]))
    assert actual == pytest.approx(
        [reference_log_likelihood(scaled_network, sequence)], rel=1e-4
    )


def test_gradient_matches_finite_differences(network):
    targets = np.array([[1, 2, 8, 0, 3, 1], [5, 1, 1, 4, 7, 6]])
    inputs = np.insert(targets[:, :-1], 0, gru.END, axis=1)
    gradient, _ = gru.backpropagate(
        network, inputs.T.copy(), targets.T.copy(), np.zeros((3, 2), np.float32)
    )

    def compute_loss(delta):
        return -sum(
            reference_log_likelihood(
                network.with_weights(network.flat + delta), sequence
            )
            for sequence in targets
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-3
        for delta in 1e-3 * np.eye(len(network.flat))
    ]
    assert gradient.flat == pytest.approx(numerical_gradient, abs=2e-3)


def test_unigram_baseline_matches_reference_and_gru_outperforms_it_on_held_out_texts(
    spark,
):
    data_dir = get_data_dir("sf0.01")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    unigram_scores = brute_force.unigram_scores(
        [texts[i] for i in texts if not held_out[i]], list(texts.values())
    )
    expected = [
        {"doc_id": doc_id, "held_out": held_out[doc_id]} | row
        for doc_id, row in zip(texts, unigram_scores)
    ]
    actual = collect_rows(queries.score_likelihood(spark, data_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    gains = [
        (row["score"] - row["base_score"], row["n_tokens"])
        for row in actual
        if row["held_out"]
    ]
    assert np.divide(*np.sum(gains, axis=0)) > 0.2


def test_model_learns_word_order_deterministically_and_splits_rare_word_probability_by_count(
    spark,
):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(12)] * 6
    texts = [" ".join(cycle[rng.randrange(12) :][:50]) for _ in range(300)] + [
        "w0 twice",
        "w0 twice",
        "w0 once",
    ]
    docs = documents(spark, enumerate(texts)).coalesce(2)
    model, scores = likelihood.train_and_score(docs, F.lit(True))
    assert_same_rows(
        likelihood.train_and_score(docs, F.lit(True))[1], collect_rows(scores)
    )

    eval_texts = [
        " ".join(cycle[:40]),
        " ".join(rng.sample(cycle[:40], 40)),
        "w3 never",
        "w3 once",
        "w3 twice",
    ]
    actual = index_by_key(
        model.score(documents(spark, enumerate(eval_texts))), "doc_id"
    )
    assert actual[0]["base_score"] == pytest.approx(actual[1]["base_score"])
    assert actual[0]["perplexity"] < 2 and actual[1]["perplexity"] > 12
    assert [
        10 ** (actual[i]["score"] - actual[2]["score"]) for i in (3, 4)
    ] == pytest.approx([2, 3], rel=1e-3)


def test_handles_edge_case_rows_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one more"),
        (40, generate_text("south", 30_000, 1)),
        (41, "x" * 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = collect_rows(likelihood.train_and_score(docs, F.col("doc_id") < 40)[1])
    train_mask = [doc_id is not None and doc_id < 40 for doc_id, _ in rows]
    texts = [text for _, text in rows]
    unigram_scores = brute_force.unigram_scores(
        [text for text, is_train in zip(texts, train_mask) if is_train], texts
    )
    expected = [
        {"doc_id": doc_id, "held_out": not is_train} | row
        for (doc_id, _), is_train, row in zip(rows, train_mask, unigram_scores)
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert all(-math.inf < row["score"] < 0 for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, "unheard of")]])
def test_empty_training_set_treats_all_words_as_out_of_vocabulary(spark, rows):
    actual = likelihood.train_and_score(documents(spark, rows), F.lit(False))[
        1
    ].collect()
    assert [row[:6] for row in actual] == [(1, True, 3, 0, 0, 0.0)] * len(rows)
    assert all(row.perplexity == pytest.approx(2) for row in actual)
