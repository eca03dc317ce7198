"""Test ranks, running totals, quantiles, bins and joins against simple reference implementations."""

import math
import random
from bisect import bisect_right
from fractions import Fraction

import numpy as np
import pytest

from scorewarden.functions.expressions import aliased_columns
from scorewarden.operators import quantiles
from scorewarden.operators.binning import with_fixed_bin
from scorewarden.operators.joins import first_per_key, lookup_join
from scorewarden.operators.ordering import RANGE, with_ranges, with_rank
from scorewarden.operators.quantiles import build_quantile_sketch
from scorewarden.session import create_local_df
from tests.support import assert_same_rows, index_by_key, collect_rows


def generate_skewed_rows(n_rows=900):
    rng = random.Random(1)
    values = [1.0, 1.0, 1.0, 0.0, -0.0, math.inf, -math.inf]
    return [
        (rng.choice("aaabc"), rng.choice([*values, rng.random(), rng.gauss(0, 9)]), i)
        for i in range(n_rows)
    ]


@pytest.mark.parametrize("keys", [[], ["part"]])
def test_ranks_match_sort_order_with_many_ties(spark, either_size, keys):
    rows = generate_skewed_rows()
    ranked = index_by_key(
        with_rank(
            create_local_df(spark, rows, "part string, x double, id bigint"),
            keys,
            ["-x", "id"],
        ),
        "id",
    )
    for part in "abc":
        group = sorted(
            (row for row in rows if not keys or row[0] == part),
            key=lambda row: (-row[1], row[2]),
        )
        assert [ranked[row[2]]["rank"] for row in group] == list(
            range(1, len(group) + 1)
        )
        assert {ranked[row[2]]["group_size"] for row in group} == {len(group)}


def test_skewed_value_is_split_across_ranges(spark, as_if_large):
    df = create_local_df(
        spark, generate_skewed_rows(9000), "part string, x double, id bigint"
    )
    sizes = [
        row["count"]
        for row in with_ranges(df, ["x", "id"], 9000).groupBy(RANGE).count().collect()
    ]
    assert len(sizes) >= 3
    assert max(sizes) < 3 * 9000 / len(sizes)


@pytest.mark.parametrize("n_edges", [0, 1, 2, 7, 8, 99])
def test_bin_index_counts_edges_at_or_below_value(spark, n_edges):
    edges = [float(edge) for edge in range(n_edges)]
    values = [
        -math.inf,
        -0.0,
        math.inf,
        *(half_steps / 2 for half_steps in range(-2, 2 * n_edges + 2)),
    ]
    binned_df = with_fixed_bin(
        create_local_df(spark, [(value,) for value in values], "x double"),
        "bin",
        "x",
        edges,
    )
    assert all(row.bin == bisect_right(edges, row.x) for row in binned_df.collect())


def test_group_quantiles_interpolate(spark, either_size):
    rows = [row for row in generate_skewed_rows() if math.isfinite(row[1])] + [
        ("single", 4.0, -1)
    ]
    counts_df = quantiles.value_counts(
        create_local_df(spark, rows, "part string, x double, id bigint"), ["part"], "x"
    )
    fractions = {
        "low": Fraction(1, 20),
        "middle": Fraction(1, 2),
        "high": Fraction(97, 100),
        "top": Fraction(1),
    }
    agg_exprs = aliased_columns(
        **{
            name: quantiles.exact_quantile(fraction)
            for name, fraction in fractions.items()
        }
    )
    for actual in (
        quantiles.with_cumulative_counts(counts_df, ["part"])
        .groupBy("part")
        .agg(*agg_exprs)
        .collect()
    ):
        values = [row[1] for row in rows if row[0] == actual.part]
        assert actual[1:] == pytest.approx(
            np.quantile(values, [float(fraction) for fraction in fractions.values()])
        )


@pytest.mark.parametrize("n_rows", [1, 2, 13, 3001])
def test_column_quantiles_are_exact(spark, either_size, n_rows):
    rng = np.random.default_rng(n_rows)
    matrix = np.column_stack(
        [rng.normal(size=n_rows), rng.integers(0, 3, n_rows), np.full(n_rows, -0.0)]
    )
    df = create_local_df(spark, matrix.tolist(), "a double, b double, c double")
    for values, actual in zip(
        matrix.T,
        quantiles.exact_column_quantiles(
            df, "abc", 10, build_quantile_sketch(df, "abc")
        ),
    ):
        assert [q.value for q in actual] == pytest.approx(
            np.quantile(values, np.arange(11) / 10), abs=1e-12
        )
        assert [q.n_below for q in actual] == [(values < q.value).sum() for q in actual]


def test_column_quantiles_are_exact_with_unrepresentative_sample(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(quantiles, "MIN_GUIDE_ROWS", 40)
    monkeypatch.setattr(quantiles, "GUIDE_SIGMAS", 0.2)
    df = create_local_df(spark, [(float(value),) for value in range(1001)], "a double")
    (actual,) = quantiles.exact_column_quantiles(
        df, ["a"], 10, build_quantile_sketch(df, ["a"])
    )
    assert actual == [(value, value) for value in range(0, 1001, 100)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    df = create_local_df(
        spark,
        [*generate_skewed_rows(), (None, 1.0, -1), ("rare", None, -2)],
        "part string, x double, id bigint",
    )
    lookup_df = create_local_df(
        spark,
        [("a", 1), ("a", 2), ("rare", 3), ("unused", 4), (None, 5)],
        "part string, fact int",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["part"], how),
        collect_rows(df.join(lookup_df, "part", how)),
    )


def test_first_per_key_deduplicates_tied_rows(spark):
    df = create_local_df(
        spark, [("a", 2), ("a", 2), ("a", 1), ("b", 0)], "part string, revision int"
    )
    assert sorted(first_per_key(df, ["part"], "revision DESC").collect()) == [
        ("a", 2),
        ("b", 0),
    ]


@pytest.mark.parametrize("place", [0, 1, 1234, 2999])
def test_order_statistic_is_exact(spark, place):
    values = np.random.default_rng(0).standard_cauchy(3000)
    df = create_local_df(spark, zip(values.tolist()), "x double")
    assert (
        quantiles.order_statistic(df, "x", place, build_quantile_sketch(df, ["x"]))
        == np.sort(values)[place]
    )
