"""Tests for metrics, thresholds, calibration and confidence intervals."""

import json

import numpy as np
import pytest

from scorewarden.config import DEFAULTS, CostConfig
from scorewarden.errors import ContractError
from scorewarden.jobs import common_sql, evaluation
from scorewarden.models.calibration import IsotonicCalibrator
from scorewarden.operators import intervals, thresholds
from scorewarden.operators.metrics import estimate_aucs, compute_performance
from scorewarden.session import create_local_df
from tests.brute_force import average_precision, roc_auc
from tests.support import (
    get_data_dir,
    index_by_key,
    make_prediction,
    run_duckdb_query,
    write_tables,
)


def create_scored_df(spark, labels, scores):
    return create_local_df(
        spark, zip(map(int, labels), map(float, scores)), "is_fraud int, proba double"
    )


def test_metrics_match_hand_computed_values(spark):
    actual = compute_performance(
        create_scored_df(spark, [0, 0, 1, 1], [0.1, 0.8, 0.2, 0.9]),
        [],
        0.5,
        CostConfig(),
    ).first()
    assert actual == pytest.approx(
        (4, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, 0.5, 101, (1 + 2 / 3) / 2, 0.75)
    )


def test_single_class_input_has_counts_but_null_aucs(spark):
    actual = compute_performance(
        create_scored_df(spark, [0, 0], [0.1, 0.5]), [], 0.5, CostConfig()
    ).first()
    assert (actual.fp, actual.tn, actual.recall, actual.pr_auc, actual.roc_auc) == (
        1,
        1,
        0,
        None,
        None,
    )


def test_sweep_selects_lowest_threshold_with_minimum_cost(spark):
    sweep_df = thresholds.sweep_thresholds(
        thresholds.to_score_counts(
            create_scored_df(spark, [0, 0, 0, 1], [0.1, 0.2, 0.4, 0.45])
        ),
        [],
        CostConfig(),
    )
    assert sweep_df.filter("is_best").select(
        "threshold", "business_cost"
    ).collect() == [(pytest.approx(0.41), 0)]
    assert thresholds.THRESHOLD_GRID == np.linspace(0.01, 0.99, 99).tolist()


def test_operating_point_is_saved_and_evaluation_checks_its_fingerprint(
    spark, tmp_path
):
    data_dir = get_data_dir("sf0.01")
    params = DEFAULTS.updated(costs={"false_negative": 10})
    point = evaluation.select_operating_point(
        spark, data_dir, str(tmp_path), params
    ).first()
    best_threshold_sql = common_sql.best_threshold(
        common_sql.linear_scores(common_sql.CALIBRATION_PAYMENTS), miss_cost=10
    )
    assert run_duckdb_query(f"FROM {best_threshold_sql}", data_dir) == [
        {"threshold": point.threshold}
    ]
    assert point.business_cost == 10 * point.fn + point.fp
    assert (
        json.loads((tmp_path / "operating_point.json").read_text())["threshold"]
        == point.threshold
    )
    assert len(json.loads((tmp_path / "threshold_trade_off.json").read_text())) == 99

    fingerprint = point.calibration_fingerprint
    assert (
        evaluation.evaluate_model_views(
            spark, data_dir, expected_fingerprint=fingerprint
        )
        .first()
        .pr_auc
        == point.pr_auc
    )
    with pytest.raises(ContractError, match="fingerprint"):
        evaluation.evaluate_model_views(
            spark,
            get_data_dir("sf0.001"),
            f"{tmp_path}/other",
            expected_fingerprint=fingerprint,
        )
    assert not (tmp_path / "other").exists()


def test_auc_estimates_are_accurate_for_clustered_or_tied_scores(spark):
    rng = np.random.default_rng(0)
    y = (rng.random(9000) < 0.3).astype(int)
    z = rng.normal(y, 1)
    cases = {
        "crowded": 1 - 1e-9 * np.exp(-z),
        "tied": np.round(z),
        "reversed": -z,
        "constant": 0 * z,
    }
    rows = [
        (name, int(label), float(score))
        for name in cases
        for label, score in zip(y, cases[name])
    ]
    rows += [("only frauds", 1, 0.3), ("no frauds", 0, 0.3)]
    predictions_df = create_local_df(
        spark, rows, "batch string, is_fraud int, proba double"
    )
    actual = index_by_key(estimate_aucs(predictions_df, ["batch"]), "batch")
    for name, scores in cases.items():
        assert actual[name]["pr_auc_estimate"] == pytest.approx(
            average_precision(y, scores), abs=0.003
        )
        assert actual[name]["roc_auc_estimate"] == pytest.approx(
            roc_auc(y, scores), abs=0.0015
        )
    assert list(actual["only frauds"].values())[1:] == [1, 1, None, None]
    assert list(actual["no frauds"].values())[1:] == [1, 0, None, None]


@pytest.mark.parametrize("labels", [[0, 0, 1, 0, 1, 1], [0, 0, 0, 1, 1, 1], [0] * 6])
def test_sigmoid_calibration_converges_to_zero_gradient(spark, tmp_path, labels):
    y = np.array(labels)
    scores = np.array([0.0, 0.2, 0.2, 0.6, 0.9, 1.0])
    predictions = [
        make_prediction(i, scores[i], is_fraud=label, batch="calibration")
        for i, label in enumerate(labels)
    ]
    actual = evaluation.calibrate_scores_sigmoid(
        spark, write_tables(tmp_path, predictions=predictions)
    ).first()
    clipped = scores.clip(1e-6, 1 - 1e-6)
    logits = np.log(clipped / (1 - clipped))
    calibrated = 1 / (1 + np.exp(-(actual.slope * logits + actual.intercept)))
    residual = calibrated - np.where(
        y, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2)
    )
    assert (residual.sum(), residual @ logits) == pytest.approx((0, 0), abs=1e-8)
    assert actual.brier_before == pytest.approx(np.mean((scores - y) ** 2))
    assert actual.brier_after == pytest.approx(np.mean((calibrated - y) ** 2))


def test_isotonic_fit_pools_across_partitions(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 9, 200)
    frauds = rng.binomial(sizes, np.linspace(0.2, 0.6, 200))
    rows = zip(np.arange(200.0), frauds, sizes - frauds)
    counts_df = create_local_df(
        spark, rows, "proba double, frauds bigint, legit bigint"
    ).repartition(7)
    actual = (
        IsotonicCalibrator.fit(counts_df).apply(counts_df).orderBy("proba").collect()
    )
    cum_sizes = np.append(0, sizes.cumsum())
    cum_frauds = np.append(0, frauds.cumsum())
    for i, row in enumerate(actual, start=1):
        means = (cum_frauds[i:] - cum_frauds[:i, None]) / (
            cum_sizes[i:] - cum_sizes[:i, None]
        )
        assert row.calibrated == pytest.approx(means.min(axis=1).max())


def test_intervals_match_naive_bootstrap_and_are_deterministic(spark, monkeypatch):
    monkeypatch.setattr(intervals, "MIN_BLOCK_FRAUDS", 4)
    rng = np.random.default_rng(1)
    y = (rng.random(300) < 0.1).astype(int)
    scores = np.round(1 / (1 + np.exp(-rng.normal(2 * y - 1, 1))), 2)
    scored_df = create_scored_df(spark, y, scores)
    actual = index_by_key(
        intervals.bootstrap_intervals(scored_df, 0.5, CostConfig(), 42), "metric"
    )
    assert actual.keys() == set(intervals.METRICS)
    repartitioned = index_by_key(
        intervals.bootstrap_intervals(scored_df.repartition(5), 0.5, CostConfig(), 42),
        "metric",
    )
    assert all(
        actual[m][bound] == repartitioned[m][bound]
        for m in actual
        for bound in ("lower_bound", "upper_bound")
    )

    def compute_metrics(y, scores):
        flagged = scores >= 0.5
        cost = 100 * (y & ~flagged).sum() + (flagged & (y == 0)).sum()
        return (
            y[flagged].mean(),
            flagged[y == 1].mean(),
            cost,
            average_precision(y, scores),
        )

    resampled = np.array(
        [
            compute_metrics(y[indices], scores[indices])
            for indices in rng.integers(0, 300, (3000, 300))
        ]
    )
    for name, expected, values in zip(
        intervals.METRICS, compute_metrics(y, scores), resampled.T
    ):
        assert actual[name]["estimate"] == pytest.approx(expected)
        assert (
            np.quantile(values, 0.01)
            <= actual[name]["lower_bound"]
            <= np.quantile(values, 0.05)
        )
        assert (
            np.quantile(values, 0.95)
            <= actual[name]["upper_bound"]
            <= np.quantile(values, 0.99)
        )
