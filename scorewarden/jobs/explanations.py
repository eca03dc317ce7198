"""Jobs that compute global and per-payment model explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.errors import MissingModelError, DataValidationError
from scorewarden.functions.confusion import flagged
from scorewarden.functions.expressions import aliased_columns
from scorewarden.functions.payments import IS_CALIBRATION, IS_LABELLED, IS_PRODUCTION
from scorewarden.jobs.catalogue import checked_job, has_rows, job
from scorewarden.models.linear import LinearModel
from scorewarden.models.store import load_promoted_model, load_registered_model
from scorewarden.operators import attribution
from scorewarden.operators.sampling import sample_per_group
from scorewarden.plans.evaluation import Calibration, explain_sample
from scorewarden.plans.monitoring import resolve_feature_bins
from scorewarden.schema import FEATURES
from scorewarden.session import create_local_df
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location


@checked_job(has_rows)
def explain_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
    expected_fingerprint: str | None = None,
) -> DataFrame:
    """Rank the promoted model's features by importance on a calibration sample, and explain its top-scoring payment."""
    inputs = InputReader(spark, data_dir)
    schema = """scope string, feature_rank int, feature string, attribution double, sample_size bigint,
        row_position bigint, proba double, is_fraud int"""
    model, operating_point = load_promoted_model(inputs, params.models)
    calibration_df = inputs.payments(IS_CALIBRATION, IS_LABELLED)
    try:
        calibration = Calibration.verified(
            calibration_df, model, operating_point.model_id, expected_fingerprint
        )
    except DataValidationError:
        return create_local_df(spark, [], schema)
    report = explain_sample(
        calibration, params.explain, Location.for_output(spark, output)
    )
    ranking = [
        entry
        | payment_fields
        | {"scope": scope, "feature_rank": rank, "sample_size": report["sample_size"]}
        for scope, payment_fields in (
            ("global", {}),
            ("local", report["explained_payment"]),
        )
        for rank, entry in enumerate(report[scope], start=1)
    ]
    return create_local_df(spark, ranking, schema)


@job
def seeded_sample(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Draw a reproducible, fixed-size sample from the valid payments of each batch."""
    payments_df = (
        InputReader(spark, data_dir)
        .payments()
        .select("batch", "row_position", "txn_id", "amount")
    )
    sample_df = sample_per_group(
        payments_df,
        ["batch"],
        ["row_position"],
        params.explain.sample_size,
        params.explain.seed,
    )
    return sample_df.select(
        "batch",
        "sample_no",
        *aliased_columns(n_valid="group_size"),
        "row_position",
        "txn_id",
        "amount",
    )


@job
def attribution_by_batch(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Rank the promoted linear model's features by importance per batch, alongside their ranking by coefficient."""
    inputs = InputReader(spark, data_dir)
    return attribution.compute_linear_importance(
        inputs.payments(), _load_promoted_linear_model(inputs, params)
    )


@job
def attribution_drift(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Report each feature's PSI and contribution shift to show whether its drift affects the model's scores."""
    inputs = InputReader(spark, data_dir)
    model = _load_promoted_linear_model(inputs, params)
    bins = resolve_feature_bins(inputs.history(), params.drift)
    production_df = inputs.payments(IS_PRODUCTION)
    calibration_df = inputs.payments(IS_CALIBRATION)
    return attribution.compute_contribution_shifts(
        production_df, calibration_df, model, bins, params.drift
    )


@job
def flag_reasons(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Return the largest feature contributions of each flagged production payment, for analyst review."""
    inputs = InputReader(spark, data_dir)
    id_cols = ("batch", "row_position", "txn_id")
    model, operating_point = load_promoted_model(inputs, params.models)
    flagged_df = model.score(
        inputs.payments(IS_PRODUCTION), *id_cols, *FEATURES
    ).filter(flagged(operating_point.threshold))
    contributions_df = model.explain(
        flagged_df, inputs.payments(IS_CALIBRATION), *id_cols
    )
    reasons_df = attribution.get_top_reasons(contributions_df, params.explain.top_k)
    return reasons_df.select(
        "batch",
        "row_position",
        "reason_rank",
        "txn_id",
        "feature",
        "contribution",
        "proba",
    )


@job
def tree_attribution(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Rank the features of the stored tree ensemble by exact Shapley values over the whole calibration batch."""
    inputs = InputReader(spark, data_dir)
    model, _ = load_registered_model(inputs, params.models.trees)
    calibration_df = inputs.payments(IS_CALIBRATION)
    return attribution.compute_mean_contributions(
        model.explain(calibration_df, calibration_df)
    )


@job
def model_agnostic_attribution(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Estimate Shapley values for the top-scoring payment of each production batch, using only the model's scores."""
    inputs = InputReader(spark, data_dir)
    model, _ = load_registered_model(inputs, params.models.trees)
    top_scoring_df = attribution.get_top_scoring_rows(
        inputs.payments(IS_PRODUCTION), model
    )
    estimates_df = attribution.estimate_shapley_values(
        top_scoring_df, inputs.payments(IS_CALIBRATION), model, params.explain.seed
    )
    return estimates_df.drop("uncorrected")


def _load_promoted_linear_model(inputs: InputReader, params: Parameters) -> LinearModel:
    model, operating_point = load_promoted_model(inputs, params.models)
    if not isinstance(model, LinearModel):
        raise MissingModelError(f"{operating_point.model_id} has no coefficients")
    return model
