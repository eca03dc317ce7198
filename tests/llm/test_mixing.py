"""Tests for apportionment and source mixing against references that allocate seats and cap sources iteratively."""

import random
from collections import Counter

import pytest

from scorewarden.llm import mixing, queries
from scorewarden.session import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_rows, read_table_rows

RNG = random.Random(3)
SOURCE_SIZES = {"big": 600, "Z": 150, "é": 40, "tiny": 2, "": 90, None: 200}
SKEWED_DOCS = [
    (i, "w " * RNG.randint(1, 90), None, source)
    for i, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_meets_targets(plan, rows, slack):
    """Assert that the plan for ``rows`` of (doc_id, text, source) meets each source's target within ``slack`` words."""
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in plan
    ) == Counter(
        (doc_id, len(brute_force.words(text)), source) for doc_id, text, source in rows
    )
    sources = sorted(
        {source for *_, source in rows}, key=lambda source: (source is None, source)
    )
    source_sizes = {
        source: sum(row["size"] for row in plan if row["source"] == source)
        for source in sources
    }
    sampled_sizes = {
        source: sum(row["taken"] for row in plan if row["source"] == source)
        for source in sources
    }
    targets = brute_force.mix_targets(
        source_sizes, {source: i % 3 + 1 for i, source in enumerate(sources)}
    )
    assert sampled_sizes == pytest.approx(targets, abs=slack)
    for row in plan:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (source_sizes[row["source"]], targets[row["source"]])
        )
        assert 0 <= row["taken"] <= 3 * row["size"]


def test_sainte_lague_allocation_matches_reference(spark):
    rng = random.Random(0)
    votes = [
        [rng.choice([0, 1, 3, 5, 15, 700]) for _ in range(rng.randint(0, 12))] + [3]
        for _ in range(60)
    ]
    seat_totals = [rng.choice([0, 1, 4, 17, 300]) for _ in votes]
    rows = [
        (group, party, n, seat_totals[group])
        for group, group_votes in enumerate(votes)
        for party, n in enumerate(group_votes)
    ]
    parties = create_local_df(
        spark, rows, "g int, party int, votes bigint, house bigint"
    )
    actual = (
        mixing.allocate_sainte_lague(parties, ["g"], "party", "votes", "house")
        .sort("g", "party")
        .collect()
    )
    assert [row.seats for row in actual] == [
        n for pair in zip(votes, seat_totals) for n in brute_force.sainte_lague(*pair)
    ]


def test_corpus_mix_meets_source_targets(spark):
    data_dir = get_data_dir("sf0.01")
    plan = queries.plan_source_mix(spark, data_dir)
    assert_native_plan(plan)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_meets_targets(collect_rows(plan), rows, slack=32)


def test_capped_and_sharded_sources_are_mixed_evenly_and_deterministically(
    spark, as_if_large
):
    docs = documents(spark, SKEWED_DOCS)
    settings = mixing.MixSettings(block_words=4, shard_documents=100)
    weights = mixing.assign_cyclic_weights(docs, (1, 2, 3))
    plan = collect_rows(mixing.plan_mix(docs, weights, settings))
    assert_meets_targets(
        plan, [(i, text, source) for i, text, _, source in SKEWED_DOCS], slack=4
    )
    for source, n_documents in SOURCE_SIZES.items():
        epochs = [row["taken"] / row["size"] for row in plan if row["source"] == source]
        assert max(epochs) - min(epochs) <= 1
        assert sum(not value.is_integer() for value in epochs) <= 2 * -(
            -n_documents // 100
        )

    assert_same_rows(mixing.plan_mix(docs.repartition(5), weights, settings), plan)
    copy_counts = Counter(
        row.doc_id for row in mixing.mix_documents(docs, weights, settings).collect()
    )
    assert copy_counts == Counter(
        {row["doc_id"]: int(row["taken"] / row["size"] + 0.5) for row in plan}
    )
    reseeded_settings = mixing.MixSettings(block_words=4, shard_documents=100, seed=1)
    assert copy_counts != Counter(
        row.doc_id
        for row in mixing.mix_documents(docs, weights, reseeded_settings).collect()
    )


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    weight_by_source = {"tiny": 1.0, "big": 0.0, "Z": None, "absent": 5.0}
    weights = create_local_df(
        spark, weight_by_source.items(), "source string, weight double"
    )
    plan = mixing.plan_mix(
        documents(spark, SKEWED_DOCS), weights, mixing.MixSettings(block_words=1)
    )
    assert {
        (row.source, row.taken / row.size) for row in plan.filter("taken > 0").collect()
    } == {("tiny", 3)}


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, None, "mute"), (21, "w " * 300_000, "long")]
    rows += [(22, "said twice over", None)] * 2 + [
        (None, "no id", None),
        (22, "same id", "odd"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(i, text, None, source) for i, text, source in rows])
    )
    weights = mixing.assign_cyclic_weights(docs, (1, 2, 3))
    settings = mixing.MixSettings(block_words=1)
    assert_meets_targets(
        collect_rows(mixing.plan_mix(docs, weights, settings)), rows, slack=1
    )
    mixed_df = mixing.mix_documents(docs, weights, settings)
    copy_counts = Counter(row.text for row in mixed_df.collect())
    assert mixed_df.columns == docs.columns
    assert [
        copy_counts[text] for text in ("said twice over", "no id", "same id", None, "")
    ] == [6, 3, 3, 0, 0]


def test_empty_input_returns_empty_plan(spark):
    empty_df = documents(spark, [])
    assert (
        mixing.plan_mix(
            empty_df, mixing.assign_cyclic_weights(empty_df, (1, 2, 3))
        ).collect()
        == []
    )
