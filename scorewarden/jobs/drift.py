"""Jobs that compare production batches with historical data. Without valid history, no feature drift is reported."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.errors import ScorewardenError
from scorewarden.functions.expressions import double, name_at, aliased_columns
from scorewarden.functions.payments import IS_CALIBRATION, IS_PRODUCTION, label_status
from scorewarden.jobs.catalogue import job
from scorewarden.operators import column_report, ks, psi
from scorewarden.operators.binning import to_long_format, per_column
from scorewarden.operators.quantiles import sketch_columns, approx_quantiles
from scorewarden.plans.monitoring import (
    resolve_feature_bins,
    fraud_rate,
    with_baseline_rate,
)
from scorewarden.schema import FEATURES
from scorewarden.session import create_local_df
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

_FEATURE_NAME = name_at(FEATURES, "column_no")


@job
def reference_bins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each feature's decile bins and counts to a table, for reuse via the ``drift.frozen_bins`` parameter."""
    bins = psi.fit_bins(InputReader(spark, data_dir).history(), FEATURES)
    return (
        Table(Location.for_output(spark, output) / "reference_bins")
        .replace(bins.to_frame(spark).coalesce(1))
        .read()
    )


@job
def batch_histograms(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Compute each production batch's feature histograms alongside the reference distribution."""
    inputs = InputReader(spark, data_dir)
    bins = resolve_feature_bins(inputs.history(), params.drift)
    histograms_df = psi.compute_histograms(
        inputs.payments(IS_PRODUCTION), ["batch"], bins
    )
    return histograms_df if bins.n_rows else histograms_df.limit(0)


@job
def feature_psi(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Flag the drifted features of each production batch by their population stability index (PSI)."""
    inputs = InputReader(spark, data_dir)
    bins = resolve_feature_bins(inputs.history(), params.drift)
    drift_df = psi.feature_drift(
        inputs.payments(IS_PRODUCTION), ["batch"], bins, params.drift
    ).filter("psi IS NOT NULL")
    pct_drifted = psi.percent_drifted("OVER (PARTITION BY batch)")
    return drift_df.select(
        "batch",
        "feature",
        "psi",
        "drifted",
        *aliased_columns(pct_drifted_features=pct_drifted),
    )


@job
def feature_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact Kolmogorov-Smirnov distance and its p-value for each feature and production batch."""
    inputs = InputReader(spark, data_dir)
    return ks.exact_distances(
        inputs.history(), inputs.payments(IS_PRODUCTION), FEATURES
    )


@job
def prediction_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production batch's score PSI against the calibration batch to detect drift without labels."""
    inputs = InputReader(spark, data_dir)
    return psi.compute_score_drift(
        inputs.scores(IS_PRODUCTION),
        ["batch"],
        psi.fit_bins(inputs.scores(IS_CALIBRATION), ["proba"]),
    )


@job
def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fully labelled production batch's fraud rate with the historical rate."""
    inputs = InputReader(spark, data_dir)
    agg_cols = aliased_columns(
        n_rows="count(*)",
        n_labeled="count(is_fraud)",
        label_status=label_status("count(is_fraud)", "count(*)"),
        target_rate="IF(count(is_fraud) = count(*), avg(is_fraud), NULL)",
    )
    return with_baseline_rate(
        inputs.payments(IS_PRODUCTION).groupBy("batch").agg(*agg_cols),
        fraud_rate(inputs.history()),
    )


@job
def column_drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a per-column drift report for each production batch, including batches that fail validation.

    The report is optional. On failure, the error is recorded in ``report_status.json``, the stale report is
    cleared, and an empty DataFrame is returned.
    """
    inputs = InputReader(spark, data_dir)
    output_dir = Location.for_output(spark, output)
    report_table = Table(output_dir / "column_reports", partition_by="batch")
    try:
        report_table.replace(
            column_report.compare_columns(
                inputs.history(), inputs.table("batch_rows", IS_PRODUCTION)
            )
        )
        status = {"status": "written"}
    except (PySparkException, Py4JJavaError, ScorewardenError) as error:
        report_table.replace(create_local_df(spark, [], column_report.SCHEMA))
        status = {"status": "failed", "error": str(error)}
    (output_dir / "report_status.json").write_json(status)
    return report_table.read()


@job
def approx_batch_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every feature's deciles per batch in one pass, with a rank error of at most 0.05%."""
    decile_exprs = (
        approx_quantiles(feature, (decile / 10 for decile in range(1, 10)))
        for feature in FEATURES
    )
    return (
        InputReader(spark, data_dir)
        .payments()
        .groupBy("batch")
        .agg(
            *aliased_columns(
                n_rows="count(*)", by_feature=f"array({', '.join(decile_exprs)})"
            )
        )
        .selectExpr("batch", "n_rows", "posexplode(by_feature) AS (column_no, deciles)")
        .selectExpr("*", "posexplode(deciles) AS (place, approx_value)")
        .select(
            "batch",
            *aliased_columns(feature=_FEATURE_NAME, decile="place + 1"),
            "n_rows",
            "approx_value",
        )
    )


@job
def approx_feature_psi(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Compute feature PSI using approximate decile edges, for reference data too large to rank exactly."""
    inputs = InputReader(spark, data_dir)
    deciles = sketch_columns(inputs.history(), FEATURES, psi.N_BINS).tolist()
    bins = psi.build_bins_from_deciles(inputs.history(), FEATURES, deciles)
    bin_counts_df = psi.count_bins(
        to_long_format(inputs.payments(IS_PRODUCTION), ["batch"], FEATURES),
        ["batch"],
        bins.edges,
    )
    return bin_counts_df.select(
        "batch",
        *aliased_columns(
            feature=_FEATURE_NAME,
            n_rows="n_rows",
            quantiles=per_column(deciles, "array<double>"),
            psi=psi.psi_expr(bins),
            drifted=f"psi > {double(params.drift.psi_limit)}",
        ),
    ).filter("psi IS NOT NULL")


@job
def approx_feature_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's Kolmogorov-Smirnov distance per batch within 0.005, without a large sort."""
    inputs = InputReader(spark, data_dir)
    return ks.estimated_distances(
        inputs.history(), inputs.payments(IS_PRODUCTION), FEATURES
    )
