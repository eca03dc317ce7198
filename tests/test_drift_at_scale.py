"""Skew tests for drift jobs. The synthetic batch is so concentrated that all values must be ranked; no task may read most of them."""

import numpy as np
import pytest

from scorewarden.config import DriftConfig
from scorewarden.jobs import drift
from scorewarden.operators import ks, ordering
from scorewarden.plans.monitoring import compute_feature_drift
from scorewarden.sources.inputs import InputReader
from tests.brute_force import ks_distance
from tests.support import (
    index_by_key,
    measure_max_task_shuffle_rows,
    payment,
    write_tables,
)

RNG = np.random.default_rng(7)
REFERENCE = np.concatenate([RNG.normal(size=500), [-2e-8, 0.0, 1e-8]])
BATCH = np.concatenate(
    [RNG.normal(size=24_000) * 1e-7, np.full(12_000, 1e-8), [0.0, -0.0] * 50]
)
EXPECTED_KS_DISTANCE = pytest.approx(ks_distance(REFERENCE, BATCH), abs=1e-12)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    history, batch_rows = (
        [payment(i, v1=value) for i, value in enumerate(sample)]
        for sample in (REFERENCE, BATCH)
    )
    return write_tables(
        tmp_path_factory.mktemp("narrow"), transactions=history, batch_rows=batch_rows
    )


@pytest.fixture
def in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ks, "RANKED_PER_TASK", 1000)
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 500)
    monkeypatch.setattr(ordering, "TARGET_RANGE_ROWS", 500)

    def run_and_check_skew(job, key):
        rows_by_key = {}
        assert (
            measure_max_task_shuffle_rows(
                spark, lambda: rows_by_key.update(index_by_key(job(), key))
            )
            < len(BATCH) / 4
        )
        return rows_by_key

    return run_and_check_skew


def test_column_report_bounds_shuffle_rows_per_task(spark, data, in_small_tasks):
    report = in_small_tasks(
        lambda: drift.column_drift_report(spark, data), "column_name"
    )
    assert report["v1"]["ks_stat"] == EXPECTED_KS_DISTANCE


def test_exact_ks_bounds_shuffle_rows_per_task(spark, data, in_small_tasks):
    assert (
        in_small_tasks(lambda: drift.feature_ks(spark, data), "feature")["v1"][
            "ks_stat"
        ]
        == EXPECTED_KS_DISTANCE
    )


def test_monitoring_bounds_shuffle_rows_per_task(spark, data, in_small_tasks):
    inputs = InputReader(spark, data)
    feature_drift = in_small_tasks(
        lambda: compute_feature_drift(
            inputs.history(), inputs.payments(), DriftConfig()
        ),
        "feature",
    )
    assert (
        feature_drift["v1"]["ks_stat"] == EXPECTED_KS_DISTANCE
        and feature_drift["v1"]["drifted"]
    )
