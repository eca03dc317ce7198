"""Tests for drift metrics on edge-case distributions, including the error bounds of the approximate metrics."""

import numpy as np
import pytest

from scorewarden.config import DEFAULTS
from scorewarden.jobs import drift
from scorewarden.operators import ks
from scorewarden.sources.inputs import InputReader
from tests.brute_force import ks_distance
from tests.support import (
    assert_same_rows,
    index_by_key,
    payment,
    collect_rows,
    write_tables,
)

N_ROWS = 6000
RNG = np.random.default_rng(5)
REFERENCE = {
    "v1": RNG.normal(size=N_ROWS),
    "v2": RNG.standard_cauchy(N_ROWS),
    "v3": RNG.normal(size=N_ROWS) * (RNG.random(N_ROWS) < 0.3),
    "v4": np.zeros(N_ROWS),
}
BATCHES = {
    "prod_same": REFERENCE,
    "prod_moved": REFERENCE | {"v1": REFERENCE["v1"] + 1},
    "prod_beyond": {name: values[:50] + 1e9 for name, values in REFERENCE.items()},
    "prod_narrow": {name: values[:500] * 1e-7 for name, values in REFERENCE.items()},
}


def make_payment_rows(columns, batch=None):
    return [
        payment(i, batch=batch, **dict(zip(columns, values)))
        for i, values in enumerate(zip(*columns.values()))
    ]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    batch_rows = [
        row
        for name, columns in BATCHES.items()
        for row in make_payment_rows(columns, name)
    ]
    return write_tables(
        tmp_path_factory.mktemp("drift"),
        transactions=make_payment_rows(REFERENCE),
        batch_rows=batch_rows,
    )


def assert_approx_quantile(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.0005) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.0005) * len(values) - 1


def test_psi_flags_only_shifted_features_and_matches_with_frozen_bins(
    spark, data, tmp_path
):
    psi_rows = index_by_key(drift.feature_psi(spark, data), "batch", "feature")
    assert {
        row["psi"] for (batch, _), row in psi_rows.items() if batch == "prod_same"
    } == {0}
    assert [
        name
        for (batch, name), row in psi_rows.items()
        if batch == "prod_moved" and row["drifted"]
    ] == ["v1"]
    assert psi_rows["prod_beyond", "v4"]["psi"] == 0
    drift.reference_bins(spark, data, str(tmp_path))
    params = DEFAULTS.updated(drift={"frozen_bins": str(tmp_path / "reference_bins")})
    assert_same_rows(drift.feature_psi(spark, data, params), list(psi_rows.values()))


@pytest.mark.parametrize(
    ("measure", "column", "error"),
    [
        (ks.exact_distances, "ks_stat", 1e-12),
        (ks.estimated_distances, "ks_estimate", 0.005),
    ],
)
def test_ks_distances_match_brute_force(
    spark, either_size, data, measure, column, error
):
    inputs = InputReader(spark, data)
    actual = index_by_key(
        measure(inputs.history(), inputs.payments(), list(REFERENCE)),
        "batch",
        "feature",
    )
    assert len(actual) == len(BATCHES) * len(REFERENCE)
    for (batch, name), row in actual.items():
        assert (row["n_reference"], row["n_rows"]) == (
            N_ROWS,
            len(BATCHES[batch][name]),
        )
        assert row[column] == pytest.approx(
            ks_distance(REFERENCE[name], BATCHES[batch][name]), abs=error
        )


def test_approx_deciles_are_within_rank_error_bound(spark, data):
    actual = index_by_key(
        drift.approx_batch_deciles(spark, data), "batch", "feature", "decile"
    )
    for name, values in BATCHES["prod_moved"].items():
        for decile in range(1, 10):
            assert actual["prod_moved", name, decile]["approx_value"] in values
            assert_approx_quantile(
                values, actual["prod_moved", name, decile]["approx_value"], decile / 10
            )


def test_approx_psi_is_exact_given_its_bin_edges(spark, data):
    actual = index_by_key(drift.approx_feature_psi(spark, data), "batch", "feature")
    for name, values in REFERENCE.items():
        row = actual["prod_narrow", name]
        assert row["quantiles"][::10] == [values.min(), values.max()]
        for decile, value in enumerate(row["quantiles"]):
            assert_approx_quantile(values, value, decile / 10)
        edges = np.unique(row["quantiles"])[1:-1]
        reference_freqs, batch_freqs = (
            np.maximum(
                np.bincount(edges.searchsorted(sample, "right"), minlength=10)
                / len(sample),
                1e-6,
            )
            for sample in (values, BATCHES["prod_narrow"][name])
        )
        assert row["psi"] == pytest.approx(
            np.dot(
                batch_freqs - reference_freqs, np.log(batch_freqs / reference_freqs)
            ),
            abs=1e-12,
        )


def test_column_report_records_failure_without_raising(spark, tmp_path):
    assert (
        collect_rows(
            drift.column_drift_report(spark, str(tmp_path / "no tables"), str(tmp_path))
        )
        == []
    )
    assert '"status": "failed"' in (tmp_path / "report_status.json").read_text()
