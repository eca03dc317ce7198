"""Jobs that evaluate models, select thresholds and calibrate scores."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.errors import DataValidationError
from scorewarden.functions.confusion import business_cost, flagged
from scorewarden.functions.expressions import double, aliased_columns, safe_divide
from scorewarden.functions.payments import IS_CALIBRATION, IS_LABELLED, IS_PRODUCTION
from scorewarden.jobs.catalogue import checked_job, has_rows, job
from scorewarden.models.calibration import SigmoidCalibrator, IsotonicCalibrator
from scorewarden.models.store import (
    load_promoted_model,
    load_registered_operating_point,
)
from scorewarden.operators import metrics, thresholds
from scorewarden.operators.intervals import bootstrap_intervals
from scorewarden.plans.evaluation import (
    Calibration,
    choose_operating_point,
    evaluate_views,
)
from scorewarden.session import create_local_df
from scorewarden.sources.archive import with_column_names
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location

FALSE_NEGATIVE_COSTS = (1, 10, 50, 100, 200, 1000)


@checked_job(has_rows)
def select_operating_point(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Score the calibration batch with the promoted model, and select the threshold that minimizes business cost."""
    inputs = InputReader(spark, data_dir)
    schema = """promoted_model_id string, threshold double, business_cost double, tp bigint, fp bigint, fn bigint,
        tn bigint, precision_score double, recall double, pr_auc double, roc_auc double,
        calibration_fingerprint string"""
    model, registered_point = load_promoted_model(inputs, params.models)
    try:
        calibration = Calibration.verified(
            inputs.payments(IS_CALIBRATION, IS_LABELLED),
            model,
            registered_point.model_id,
        )
    except DataValidationError:
        return create_local_df(spark, [], schema)
    operating_point = choose_operating_point(
        calibration, params.costs, Location.for_output(spark, output)
    )
    provenance = {
        "promoted_model_id": calibration.model_id,
        "calibration_fingerprint": calibration.fingerprint,
    }
    return create_local_df(
        spark,
        [with_column_names(operating_point["calibration_metrics"]) | provenance],
        schema,
    )


@checked_job(has_rows)
def evaluate_model_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
    expected_fingerprint: str | None = None,
) -> DataFrame:
    """Report the promoted model's calibration metrics at the default threshold and at its operating threshold."""
    inputs = InputReader(spark, data_dir)
    schema = """evidence_role string, promoted_model_id string, threshold double, tp bigint, fp bigint, fn bigint,
        tn bigint, precision_score double, recall double, f1 double, false_positive_rate double,
        false_negative_rate double, business_cost double, pr_auc double, roc_auc double"""
    model, operating_point = load_promoted_model(inputs, params.models)
    calibration_df = inputs.payments(IS_CALIBRATION, IS_LABELLED)
    try:
        calibration = Calibration.verified(
            calibration_df, model, operating_point.model_id, expected_fingerprint
        )
    except DataValidationError:
        return create_local_df(spark, [], schema)
    views = evaluate_views(
        calibration,
        operating_point.threshold,
        params.costs,
        Location.for_output(spark, output),
    )
    return create_local_df(spark, map(with_column_names, views), schema)


@job
def batch_performance(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Evaluate the live model on the labelled predictions of every batch, at its registered threshold."""
    inputs = InputReader(spark, data_dir)
    threshold = load_registered_operating_point(inputs, params.models.live).threshold
    return metrics.compute_performance(
        inputs.scores(IS_LABELLED), ["batch"], threshold, params.costs
    )


@job
def approx_batch_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's PR-AUC and ROC-AUC within a fixed error bound, without sorting the prediction log."""
    return metrics.estimate_aucs(
        InputReader(spark, data_dir).scores(IS_LABELLED), ["batch"]
    )


@job
def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of the precision-recall and ROC curves over all labelled predictions."""
    counts_df = metrics.score_counts(
        InputReader(spark, data_dir).scores(IS_LABELLED), []
    )
    return metrics.compute_curve_points(metrics.build_score_curve(counts_df, []))


@job
def threshold_sweep(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Compute each labelled batch's cost, precision and recall over the threshold grid."""
    return thresholds.sweep_thresholds(
        thresholds.to_score_counts(InputReader(spark, data_dir).scores(IS_LABELLED)),
        ["batch"],
        params.costs,
    )


@job
def threshold_by_cost_ratio(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Report the optimal threshold and the number of flagged payments for each assumed false negative cost."""
    counts_df = thresholds.to_score_counts(
        InputReader(spark, data_dir).scores(IS_CALIBRATION, IS_LABELLED)
    )
    return thresholds.select_thresholds_by_miss_cost(
        counts_df, FALSE_NEGATIVE_COSTS, params.costs
    )


@job
def threshold_time_folds(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Cross-validate the threshold: compute each batch's cost at the threshold selected on all other batches."""
    counts_df = thresholds.to_score_counts(
        InputReader(spark, data_dir).scores(IS_LABELLED)
    )
    return thresholds.cross_validate(counts_df, "batch", params.costs)


@job
def operating_point_intervals(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Compute 95% bootstrap intervals for the live model's calibration metrics, which are based on few frauds."""
    inputs = InputReader(spark, data_dir)
    threshold = load_registered_operating_point(inputs, params.models.live).threshold
    return bootstrap_intervals(
        inputs.scores(IS_CALIBRATION, IS_LABELLED),
        threshold,
        params.costs,
        params.explain.seed,
    )


@job
def calibrate_scores_sigmoid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a sigmoid calibrator for the live model's scores, and return each batch's Brier scores."""
    scores_df = InputReader(spark, data_dir).scores(IS_LABELLED)
    calibrator = SigmoidCalibrator.fit(
        metrics.score_counts(scores_df.filter(IS_CALIBRATION), [])
    )
    if calibrator is None:
        schema = "batch string, n_rows bigint, slope double, intercept double, brier_before double, brier_after double"
        return create_local_df(spark, [], schema)
    (Location.for_output(spark, output) / "sigmoid_mapping.json").write_json(
        asdict(calibrator)
    )
    agg_cols = aliased_columns(
        n_rows="count(*)",
        slope=double(calibrator.slope),
        intercept=double(calibrator.intercept),
        brier_before="avg(pow(proba - is_fraud, 2))",
        brier_after="avg(pow(calibrated - is_fraud, 2))",
    )
    return calibrator.apply(scores_df).groupBy("batch").agg(*agg_cols)


@job
def calibrate_scores_isotonic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an isotonic calibrator mapping the live model's scores to the calibration batch's fraud rates."""
    counts_df = metrics.score_counts(
        InputReader(spark, data_dir).scores(IS_CALIBRATION, IS_LABELLED), []
    )
    calibrator = IsotonicCalibrator.fit(counts_df)
    (Location.for_output(spark, output) / "isotonic_mapping.json").write_json(
        asdict(calibrator)
    )
    return calibrator.apply(
        counts_df.select(
            "proba", *aliased_columns(n_rows="frauds + legit", n_fraud="frauds")
        )
    )


@job
def pending_performance_estimate(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Estimate precision, recall and cost for unlabelled predictions, treating calibrated scores as probabilities."""
    inputs = InputReader(spark, data_dir)
    is_flagged = flagged(
        load_registered_operating_point(inputs, params.models.live).threshold
    )
    calibrator = IsotonicCalibrator.fit(
        metrics.score_counts(inputs.scores(IS_CALIBRATION, IS_LABELLED), [])
    )
    agg_cols = aliased_columns(
        n_rows="count(*)",
        n_flagged=f"count_if({is_flagged})",
        expected_tp=f"sum(IF({is_flagged}, calibrated, 0))",
        expected_fn=f"sum(IF({is_flagged}, 0, calibrated))",
    )
    metric_cols = aliased_columns(
        expected_precision=safe_divide("expected_tp", "n_flagged"),
        expected_recall=safe_divide("expected_tp", "expected_tp + expected_fn"),
        expected_cost=business_cost(
            params.costs, "expected_fn", "n_flagged - expected_tp"
        ),
    )
    unlabelled_df = calibrator.apply(inputs.scores(IS_PRODUCTION, "is_fraud IS NULL"))
    return unlabelled_df.groupBy("batch").agg(*agg_cols).select("*", *metric_cols)
