"""Importance resampling. The junk in here is deliberately corrupted text, made up for the tests."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorewarden.llm import quality, queries
from scorewarden.llm.corpus import read_table
from scorewarden.llm.kernels.ngrams import ngram_buckets
from scorewarden.session import create_local_df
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

N_BUCKETS = quality.ResamplingSettings().n_buckets
CLEAN_DOCS = [(i, generate_text("north", 400, i)) for i in range(60)]
LOW_QUALITY_DOCS = [
    (100 + i, generate_text("north", 300, i).upper().replace(" ", "!! "))
    for i in range(6)
]
LOW_QUALITY_DOCS += [(110 + i, f"spam{i} " * 300) for i in range(6)]
LABELS = [(i, 1) for i in range(40)] + [(100, 0), (101, 0), (110, 0)]


def labels(spark, rows=LABELS):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def get_ngram_buckets(text):
    return ngram_buckets(pa.array([text], pa.string()), N_BUCKETS)[0].tolist()


def test_ngram_buckets_are_batch_independent_and_capture_repetition():
    batched_buckets, offsets = ngram_buckets(
        pa.array([*EDGE_CASE_TEXTS, "one", "one", None]), N_BUCKETS
    )
    per_text_buckets = [
        get_ngram_buckets(text) for text in (*EDGE_CASE_TEXTS, "one", "one", None)
    ]
    assert [
        part.tolist() for part in np.split(batched_buckets, offsets[1:-1])
    ] == per_text_buckets
    assert (
        get_ngram_buckets("ab,cd") == get_ngram_buckets(" ab \n , cd")
        and len(set(get_ngram_buckets("ab,ba Ab"))) == 8
    )
    assert get_ngram_buckets("ha ha ha")[4:] == get_ngram_buckets("ho ho ho")[4:]


def test_log_weights_match_target_to_raw_log_likelihood_ratio(spark):
    buckets_by_doc = {
        doc_id: get_ngram_buckets(text)
        for doc_id, text in CLEAN_DOCS + LOW_QUALITY_DOCS
    }
    raw_counts, target_counts = (
        Counter(bucket for i in ids for bucket in buckets_by_doc[i])
        for ids in (buckets_by_doc, range(40))
    )
    normalizer = (raw_counts.total() + N_BUCKETS) / (target_counts.total() + N_BUCKETS)
    decisions = index_by_key(
        quality.resample(
            documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS), labels(spark)
        ).decisions,
        "doc_id",
    )
    for doc_id, buckets in buckets_by_doc.items():
        log_ratio = sum(
            math.log(
                normalizer * (target_counts[bucket] + 1) / (raw_counts[bucket] + 1)
            )
            for bucket in buckets
        )
        assert decisions[doc_id]["log_weight"] == pytest.approx(
            256 * log_ratio / (len(buckets) + 16), abs=1e-3
        )
    assert {doc_id for doc_id, row in decisions.items() if row["selected"]} == set(
        range(60)
    )


def test_samples_exactly_k_rows_by_weight_regardless_of_partitioning(spark):
    docs = documents(spark, [(i, "ab"[i % 2]) for i in range(6000)])
    labels_df = labels(spark, [(i, 1) for i in range(6000) if i % 2 == 0 or i % 6 == 1])
    settings = quality.ResamplingSettings(example_ngrams=9)
    decisions = collect_rows(quality.resample(docs, labels_df, 400, settings).decisions)
    log_weights = {row["doc_id"] % 2: row["log_weight"] for row in decisions}
    assert math.exp(log_weights[0] - log_weights[1]) == pytest.approx(3, rel=0.01)
    selected_counts = Counter(row["doc_id"] % 2 for row in decisions if row["selected"])
    assert selected_counts.total() == 400 and selected_counts[0] == pytest.approx(
        300, abs=30
    )
    assert_same_rows(
        quality.resample(docs.repartition(3), labels_df, 400, settings).decisions,
        decisions,
    )


def test_selection_agrees_with_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    train_labels = read_table(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    resampling = quality.resample(
        read_table(spark, data_dir, "documents"), train_labels
    )
    decisions = index_by_key(resampling.decisions, "doc_id")
    for label in (0, 1):
        held_out = [
            row
            for row in read_table_rows(data_dir, "labels")
            if row["doc_id"] % 2 and row["quality"] == label
        ]
        assert (
            np.mean([decisions[row["doc_id"]]["selected"] == label for row in held_out])
            > 0.95
        )
    assert (
        index_by_key(queries.select_by_quality(spark, data_dir), "doc_id").keys()
        == decisions.keys()
    )


def test_handles_edge_case_rows(spark):
    text_with_spam_suffix = generate_text("north", 20_000, 1) + " again" * 100_000
    extra_rows = [
        (200, generate_text("north", 120_000, 2)),
        (201, text_with_spam_suffix),
        CLEAN_DOCS[50],
        (None, generate_text("north", 400, 3)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *extra_rows,
                *enumerate(EDGE_CASE_TEXTS, 300),
            ],
        )
    )
    edge_case_labels = with_conflicting_columns(
        labels(spark, [*LABELS, *LABELS, (102, 1), (102, 0), (None, 1), (45, None)])
    )
    resampling = quality.resample(docs, edge_case_labels)
    decisions = collect_rows(resampling.decisions)
    selected_counts = Counter(row["doc_id"] for row in decisions if row["selected"])
    assert len(decisions) == docs.count()
    assert [
        selected_counts[doc_id] for doc_id in (200, 201, 50, None, 102, 300, 301, 302)
    ] == [1, 0, 2, 1, 0, 0, 0, 0]
    assert {row["doc_id"] for row in decisions if row["log_weight"] is None} == {
        300,
        301,
        302,
    }
    selected_df = resampling.keep_selected(docs)
    assert (
        selected_df.columns == docs.columns
        and Counter(row.doc_id for row in selected_df.collect()) == selected_counts
    )


def test_empty_labels_select_all_documents_and_empty_input_returns_no_rows(spark):
    assert quality.resample(
        documents(spark, LOW_QUALITY_DOCS), labels(spark, [])
    ).decisions.filter("selected").count() == len(LOW_QUALITY_DOCS)
    assert (
        quality.resample(documents(spark, []), labels(spark)).decisions.collect() == []
    )
