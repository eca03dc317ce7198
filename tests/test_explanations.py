"""Test sampling and feature attributions against brute-force Shapley values."""

from functools import cache, partial

import numpy as np
import pytest

from scorewarden.config import DEFAULTS
from scorewarden.errors import ContractError
from scorewarden.jobs import explanations
from scorewarden.kernels.trees import collect_leaf_paths, shapley_values
from scorewarden.models.ensemble import TreeEnsemble
from scorewarden.models.linear import LinearModel
from scorewarden.models.scaler import Scaler
from scorewarden.models.store import load_registered_model
from scorewarden.operators.attribution import (
    get_top_scoring_rows,
    estimate_shapley_values,
)
from scorewarden.operators.sampling import sample_per_group
from scorewarden.schema import FEATURES
from scorewarden.sources.inputs import InputReader
from tests.brute_force import (
    feature_matrix,
    random_tree,
    exact_shapley_values,
    tree_output,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    index_by_key,
    payment,
    collect_rows,
    write_tables,
)


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(30_007).selectExpr(
        "IF(id < 7, 'small', 'large') AS batch", "id AS row_position"
    )
    sampled = sorted(
        sample_per_group(df, ["batch"], ["row_position"], 2000, 42).collect()
    )
    assert sampled == sorted(
        sample_per_group(
            df.repartition(7), ["batch"], ["row_position"], 2000, 42
        ).collect()
    )
    assert sampled != sorted(
        sample_per_group(df, ["batch"], ["row_position"], 2000, 43).collect()
    )
    large_batch = [row for row in sampled if row.batch == "large"]
    assert sorted(row.sample_no for row in large_batch) == list(range(1, 2001))
    assert (
        len({row.row_position for row in sampled}) == 2007
        and large_batch[0].group_size == 30_000
    )
    assert np.histogram([row.row_position for row in large_batch], 10)[
        0
    ] == pytest.approx([200] * 10, abs=60)


def test_small_batches_are_sampled_in_full(spark):
    data_dir = get_data_dir("sf0.001")
    valid_df = (
        InputReader(spark, data_dir)
        .payments()
        .select("batch", "row_position", "txn_id", "amount")
    )
    assert_same_rows(
        explanations.seeded_sample(spark, data_dir).select(*valid_df.columns),
        collect_rows(valid_df),
    )


def test_linear_model_attributions_match_closed_form(spark):
    inputs = InputReader(spark, get_data_dir("sf0.01"))
    model, _ = load_registered_model(inputs, "card-risk:v3")
    pdf = (
        inputs.payments("batch = 'calibration'", "is_fraud IS NOT NULL")
        .orderBy("row_position")
        .toPandas()
    )
    x = feature_matrix(pdf, model.scaler.mean, model.scaler.scale).T
    contributions = model.coefficients * (x - x.mean(axis=0))
    top_index = np.argmax(x @ model.coefficients)
    actual = index_by_key(
        explanations.explain_model(spark, inputs.folder.uri), "scope", "feature_rank"
    )
    assert (
        len(actual) == 30
        and actual["local", 1]["row_position"] == pdf.row_position[top_index]
    )
    for scope, values in (
        ("global", np.abs(contributions).mean(axis=0)),
        ("local", contributions[top_index]),
    ):
        for rank, index in enumerate(
            np.argsort(-np.abs(values), kind="stable")[:15], start=1
        ):
            assert actual[scope, rank]["feature"] == FEATURES[index]
            assert actual[scope, rank]["attribution"] == pytest.approx(values[index])


def test_explain_model_rejects_calibration_fingerprint_mismatch(spark, tmp_path):
    with pytest.raises(ContractError, match="fingerprint"):
        explanations.explain_model(
            spark, get_data_dir("sf0.001"), str(tmp_path), expected_fingerprint="0" * 64
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("depth", [0, 1, 3, 7])
def test_tree_shapley_values_are_exact(depth):
    rng = np.random.default_rng(depth)
    tree = random_tree(rng, depth, n_features=5)
    inputs = rng.integers(-3, 4, (5, 6)).astype(float)
    actual = shapley_values([collect_leaf_paths(tree)], inputs)
    for row, values in zip(inputs.T, actual.T):
        assert values == pytest.approx(
            exact_shapley_values(cache(partial(tree_output, tree, row)), 5), abs=1e-12
        )


def test_tree_attributions_sum_to_output_minus_base_value(spark):
    inputs = InputReader(spark, get_data_dir("sf0.001"))
    model, _ = load_registered_model(inputs, "card-boost:v1")
    rows = feature_matrix(
        inputs.payments("batch = 'calibration'").toPandas(),
        model.scaler.mean,
        model.scaler.scale,
    ).T
    outputs = [
        sum(tree_output(tree, row, range(29)) for tree in model.trees) for row in rows
    ]
    expected = np.mean(outputs) - sum(
        tree_output(tree, rows[0], ()) for tree in model.trees
    )
    actual = collect_rows(explanations.tree_attribution(spark, inputs.folder.uri))
    assert [row["n_rows"] for row in actual] == [len(rows)] * 29
    assert sum(row["mean_attribution"] for row in actual) == pytest.approx(expected)


def test_flag_reasons_supports_promoted_tree_model(spark):
    params = DEFAULTS.updated(
        models={"promoted": "card-boost:v1"}, explain={"top_k": 2}
    )
    reasons_df = explanations.flag_reasons(spark, get_data_dir("sf0.001"), params)
    reasons = index_by_key(reasons_df, "batch", "row_position", "reason_rank")
    assert reasons and all(row["proba"] >= 0.55 for row in reasons.values())
    assert all(
        abs(reasons[b, p, 1]["contribution"]) >= abs(reasons[b, p, 2]["contribution"])
        for b, p, _ in reasons
    )


@pytest.mark.parametrize(
    ("model", "n_background"),
    [
        (
            TreeEnsemble(
                Scaler(0, 1),
                0.0,
                [random_tree(np.random.default_rng(s), 4, 3) for s in range(5)],
            ),
            40,
        ),
        (LinearModel(Scaler(0, 1), -1.0, [2.0, -1.0, 0.5] + [0.0] * 26), 9000),
    ],
)
def test_sampled_shapley_values_approximate_exact_values(
    spark, tmp_path, model, n_background
):
    rng = np.random.default_rng(0)
    batches = ["prod_1", "prod_2"] * 5 + ["calibration"] * n_background
    rows = [
        payment(i, batch=batch, **dict(zip(FEATURES, rng.normal(0, 2, 3))))
        for i, batch in enumerate(batches)
    ]
    inputs = InputReader(spark, write_tables(tmp_path, batch_rows=rows))
    top_df = get_top_scoring_rows(inputs.payments("txn_id < 10"), model)
    background_df = inputs.payments("txn_id >= 10")
    actual = index_by_key(
        estimate_shapley_values(top_df, background_df, model, 42), "batch", "feature"
    )
    matrix = np.array([[row[name] for row in rows] for name in FEATURES])
    score = model.scoring_function()

    def coalition_value(index, coalition):
        return score(
            np.where(
                np.isin(range(29), list(coalition))[:, None],
                matrix[:, [index]],
                matrix[:, 10:],
            )
        ).mean()

    for offset, batch in enumerate(("prod_1", "prod_2")):
        top_index = offset + 2 * np.argmax(score(matrix[:, offset:10:2]))
        result = actual[batch, "v1"]
        estimates = [actual[batch, name]["attribution"] for name in FEATURES]
        assert (result["row_position"], result["base_value"]) == pytest.approx(
            (top_index, coalition_value(top_index, ()))
        )
        assert estimates == pytest.approx(
            [*exact_shapley_values(partial(coalition_value, top_index), 3), *[0] * 26],
            abs=0.03,
        )
        assert sum(estimates) == pytest.approx(result["proba"] - result["base_value"])
        uncorrected = [actual[batch, name]["uncorrected"] for name in FEATURES]
        assert sum(uncorrected) == pytest.approx(
            result["proba"] - result["base_value"], abs=0.02
        )
