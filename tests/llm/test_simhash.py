"""Tests for SimHash fingerprints, the trie join and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from scorewarden.llm import queries, simhash
from scorewarden.llm.components import connected_components
from scorewarden.llm.kernels import simhash as kernel
from scorewarden.session import create_local_df
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_data_dir, index_by_key, collect_rows, read_table_rows


def generate_near_duplicate_fingerprints(n, seed):
    """Generate chains of fingerprints that differ in a few random bits, with many sharing one long prefix."""
    rng = random.Random(seed)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(rng.choice([12, 64])), rng.randint(1, 4))
        )
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_traversal_finds_each_near_duplicate_pair_once(monkeypatch, max_distance):
    monkeypatch.setattr(kernel, "PAIRS_AT_ONCE", 100)
    leaves = generate_near_duplicate_fingerprints(500, max_distance)
    pair_batches = kernel.find_near_leaf_pairs(
        kernel.build_trie(leaves),
        np.arange(len(leaves), 2 * len(leaves) - 1),
        max_distance,
    )
    actual = sorted(
        tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch)
    )
    assert actual == brute_force.find_close_pairs(
        dict(enumerate(leaves.tolist())), max_distance
    )


@pytest.mark.parametrize("subtree_size", [150, 10_000])
def test_hamming_edges_across_subtrees_yield_same_components_as_brute_force(
    spark, monkeypatch, subtree_size
):
    monkeypatch.setattr(simhash, "SUBTREE_SIZE", subtree_size)
    fingerprints = generate_near_duplicate_fingerprints(900, 7).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    expected = brute_force.find_components(
        set(fingerprints),
        brute_force.find_close_pairs(dict(zip(fingerprints, fingerprints)), 2),
    )
    assert (
        brute_force.find_components(
            set(fingerprints), simhash.build_hamming_edges(fingerprints_df, 2).collect()
        )
        == expected
    )


def test_connected_components_handles_chains_stars_and_cycles(spark, as_if_large):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    expected = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges, "one bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_corpus_fingerprints_and_components_match_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    fingerprints = {
        row["doc_id"]: brute_force.fingerprint(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    component_ids = brute_force.find_components(
        set(fingerprints), brute_force.find_close_pairs(fingerprints, 2)
    )
    actual = index_by_key(queries.find_near_duplicates(spark, data_dir), "doc_id")
    assert {
        i: (row["fingerprint"], row["component_id"]) for i, row in actual.items()
    } == {i: (f"{fingerprints[i]:016x}", component_ids[i]) for i in fingerprints}


def test_groups_and_deduplicates_edge_case_rows(spark, as_if_large):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text + " and one more"),
        (21, long_text),
        (21, long_text),
        (22, "two\twords "),
    ]
    rows += [
        (None, "ONE"),
        (None, "without any id"),
        (None, "without any id"),
        (3, "another text under a used id"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, *((100 + i, "a much copied text") for i in range(300))]
        )
    )

    groups = collect_rows(simhash.find_near_duplicate_groups(docs))
    assert len(groups) == len(rows) + 300
    actual = {
        (doc_id, fingerprint % 2**64): (component_id, size)
        for doc_id, fingerprint, component_id, size in map(dict.values, groups)
    }
    assert [actual[doc_id, brute_force.fingerprint(text)] for doc_id, text in rows] == [
        *[(0, 3)] * 3,
        *[(3, 2), (4, 2), (5, 1), (6, 1), (7, 1), (8, 1)],
        *[(20, 3)] * 3,
        *[(4, 2), (3, 2), (None, 2), (None, 2), (3, 1)],
    ]

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        0,
        3,
        3,
        4,
        5,
        6,
        7,
        8,
        20,
        100,
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
