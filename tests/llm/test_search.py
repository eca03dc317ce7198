"""Tests for exact and approximate top-k vector search against brute-force scoring of all pairs."""

import math

import duckdb
import numpy as np
import pytest

from scorewarden.llm import queries, queries_sql, search
from scorewarden.llm.kernels import projected, vertical
from scorewarden.session import create_local_df
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, read_table_rows

VALID_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (3, [1.0, 0.0]),
    (3, [1.0, 0.0]),
    (-4, [-0.5, 2.0, 1.0]),
    (5, [0.25]),
]
ZERO_VECTORS = [(6, [0.0, -0.0]), (7, [])]
INVALID_VECTORS = [
    (8, None),
    (9, [1.0, None]),
    (10, [math.nan, 9.0]),
    (11, [math.inf, 9.0]),
    (None, [9.0, 9.0]),
]


def create_embeddings_df(spark, rows, element_type="float"):
    return with_conflicting_columns(
        create_local_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def test_exact_search_matches_duckdb(spark):
    data_dir = get_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = (
            connection.sql(queries_sql.QUANTIZED_TOP_TEN).to_arrow_table().to_pylist()
        )
    assert_same_rows(queries.search_exactly(spark, data_dir), expected)


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
@pytest.mark.parametrize("block_dimensions", [1, 4, 50])
def test_pruning_is_exact_with_ties_and_scores_beyond_double_precision(
    spread, block_dimensions
):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread, (400, 7)) // rng.integers(1, 5, (400, 1))
    matrix[::3] = matrix[0] + rng.integers(0, 2, (134, 7))
    ids = np.arange(400)
    rows = list(enumerate(matrix.tolist()))
    actual = vertical.top_inner_products(
        ids[:70], matrix[:70], ids, matrix, 5, block_dimensions
    )
    expected = [
        (row["query_id"], row["vec_id"], row["score"])
        for row in brute_force.top_k(rows[:70], rows, 5)
    ]
    assert list(zip(*(column.tolist() for column in actual))) == expected


def test_exact_search_matches_brute_force_with_many_shards_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_VALUES", 150)
    monkeypatch.setattr(search, "MAX_BLOCK_VALUES", 40)
    rows = [
        *enumerate(np.random.default_rng(0).integers(-3, 4, (200, 4)).tolist()),
        *[(77, [3, 3, 0, 0])] * 100,
    ]
    actual = search.exact_top_k(
        create_embeddings_df(spark, rows[:30] * 2, "bigint"),
        create_embeddings_df(spark, rows, "bigint"),
        k=6,
    )
    assert_same_rows(actual, brute_force.top_k(rows[:30], rows, 6))


def test_exact_search_handles_edge_case_rows(spark):
    quantized_df = search.quantize_vectors(
        create_embeddings_df(spark, VALID_VECTORS + ZERO_VECTORS + INVALID_VECTORS)
    )
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in VALID_VECTORS + ZERO_VECTORS
    ]
    assert_same_rows(
        search.exact_top_k(quantized_df, quantized_df),
        brute_force.top_k(list(dict(rows).items()), rows, 10),
    )
    overflow_df = search.quantize_vectors(
        create_embeddings_df(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    )
    actual = (
        search.exact_top_k(overflow_df.limit(1), overflow_df).sort("rank").collect()
    )
    assert [row.score for row in actual] == [2**63 - 1, -(2**63)]


def test_approximate_search_handles_edge_case_rows(spark):
    embeddings_df = create_embeddings_df(
        spark, VALID_VECTORS + ZERO_VECTORS + INVALID_VECTORS
    )
    assert_same_rows(
        search.approximate_top_k(embeddings_df, embeddings_df),
        brute_force.top_k(list(dict(VALID_VECTORS).items()), VALID_VECTORS, 20),
    )


@pytest.mark.parametrize("find", [search.exact_top_k, search.approximate_top_k])
def test_empty_queries_or_corpus_return_no_rows(spark, find):
    embeddings_df = create_embeddings_df(spark, VALID_VECTORS)
    empty_df = create_embeddings_df(spark, [])
    assert (
        find(embeddings_df, empty_df).collect()
        == find(empty_df, embeddings_df).collect()
        == []
    )


def test_approximate_search_has_exact_scores_and_high_recall(spark):
    data_dir = get_data_dir("sf0.1")
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    expected = brute_force.top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    expected_scores = {
        (row["query_id"], row["vec_id"]): row["score"] for row in expected
    }
    actual_scores = {
        (row.query_id, row.vec_id): row.score
        for row in queries.search_approximately(spark, data_dir).collect()
    }
    hits = actual_scores.keys() & expected_scores.keys()
    assert len(actual_scores) == len(expected_scores) and len(hits) >= 0.95 * len(
        expected_scores
    )
    assert [actual_scores[pair] for pair in hits] == pytest.approx(
        [expected_scores[pair] for pair in hits], rel=1e-12
    )


def test_early_termination_skips_most_clustered_vectors_and_preserves_recall(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    candidate_counts = []
    original_nearest_first = projected.KdTree.nearest_first
    matrix = rng.normal(size=(40, 32))[np.arange(6000) % 40] + rng.normal(
        0, 0.1, (6000, 32)
    )
    matrix *= rng.uniform(0.9, 1, (6000, 1))
    matrix /= np.linalg.norm(matrix[:40], axis=1)[np.arange(6000) % 40, None]

    def spy_nearest_first(*args):
        for rows in original_nearest_first(*args):
            candidate_counts.append(len(rows))
            yield rows

    monkeypatch.setattr(projected.KdTree, "nearest_first", spy_nearest_first)
    stopping_ratio = projected.chi_square_quantile(0.97, 8)
    _, actual_ids, _ = projected.top_inner_products(
        np.full(50, -1), matrix[:50], np.arange(6000), matrix, 10, 8, stopping_ratio, 42
    )
    expected_ids = np.argsort(-matrix[:50] @ matrix.T)[:, :10]
    assert (
        np.mean(
            [
                len(np.intersect1d(*pair))
                for pair in zip(actual_ids.reshape(50, 10), expected_ids)
            ]
        )
        >= 9.5
    )
    assert sum(candidate_counts) < 0.25 * 50 * 6000


def test_kd_tree_yields_batches_nearest_first_within_search_radius():
    points = np.random.default_rng(2).normal(size=(3000, 3)).round(1)
    squared_distances = np.square(points - points[0]).sum(axis=1)
    batches = list(projected.KdTree(points).nearest_first(points[0], lambda: 6.005))
    assert (
        len(batches) > 2
        and sorted(np.concatenate(batches))
        == np.flatnonzero(squared_distances <= 6.005).tolist()
    )
    assert all(
        squared_distances[batch].max() <= squared_distances[next_batch].min() + 1e-12
        for batch, next_batch in zip(batches, batches[1:])
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.95, 8, 15.507), (0.99, 15, 30.578)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert projected.chi_square_quantile(probability, degrees) == pytest.approx(
        tabled, abs=1e-3
    )
