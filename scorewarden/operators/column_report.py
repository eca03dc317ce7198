"""Per-column comparison of batches against the reference data, for analysts. Non-finite batch values count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import finite_or_null, name_at, aliased_columns
from scorewarden.operators import ks, psi
from scorewarden.operators.binning import to_long_format
from scorewarden.operators.quantiles import build_quantile_sketch
from scorewarden.schema import FEATURES, LABEL
from scorewarden.session import run_concurrently, materialize

COLUMNS = (*FEATURES, LABEL)
SCHEMA = """
    batch string, column_name string, n_finite bigint, n_missing bigint, batch_mean double, batch_std double,
    batch_min double, batch_max double, ref_mean double, ref_std double, ref_min double, ref_max double, psi double,
    ks_stat double"""

_STATISTIC_AGGS = {
    "mean": "avg(value)",
    "std": "stddev_pop(value)",
    "min": "min(value)",
    "max": "max(value)",
}
_OF_BATCH, _OF_REFERENCE = (
    {f"{prefix}_{name}": sql for name, sql in _STATISTIC_AGGS.items()}
    for prefix in ("batch", "ref")
)


def compare_columns(reference: DataFrame, df: DataFrame) -> DataFrame:
    """Compute batch and reference statistics, PSI and KS distance per batch and column.

    The label column is included only for batches with at least one label.
    """
    cleaned = df.select(
        "batch", *aliased_columns(**{name: finite_or_null(name) for name in COLUMNS})
    )
    long_df = to_long_format(cleaned, ["batch"], COLUMNS)
    sketch = build_quantile_sketch(reference, COLUMNS)

    def compute_stats() -> DataFrame:
        bins = psi.fit_bins(reference, COLUMNS, sketch)
        batch_stats = psi.count_bins(
            long_df,
            ["batch"],
            bins.edges,
            n_missing="count_if(value IS NULL)",
            **_OF_BATCH,
        )
        joined = batch_stats.join(_describe_reference(reference), "column_no").select(
            "batch",
            *aliased_columns(
                column_name=name_at(COLUMNS, "column_no"), n_finite="n_rows"
            ),
            "n_missing",
            *_OF_BATCH,
            *_OF_REFERENCE,
            *aliased_columns(psi=f"IF(n_rows > 0, {psi.psi_expr(bins)}, NULL)"),
        )
        return materialize(joined.filter(f"column_name != '{LABEL}' OR n_finite > 0"))

    stats, ks_distances = run_concurrently(
        df.sparkSession,
        compute_stats,
        lambda: materialize(ks.exact_distances(reference, cleaned, COLUMNS, sketch)),
    )
    ks_distances = ks_distances.select(
        "batch", *aliased_columns(column_name="feature"), "ks_stat"
    )
    return stats.join(ks_distances, ["batch", "column_name"], "left")


def describe_measured(
    reference: DataFrame, df: DataFrame, feature_drift: DataFrame
) -> DataFrame:
    """Build the column report for valid labelled rows, reusing ``psi`` and ``ks_stat`` from ``feature_drift``.

    Ranks are not recomputed. The label has no PSI, and its KS distance is the absolute difference in fraud rates.
    """
    counts = aliased_columns(n_finite="count(*)", n_missing="0L")
    batch_stats = (
        to_long_format(df, ["batch"], COLUMNS)
        .groupBy("batch", "column_no")
        .agg(*counts, *aliased_columns(**_OF_BATCH))
    )
    joined = batch_stats.join(_describe_reference(reference), "column_no")
    drift_metrics = feature_drift.select(
        "batch", *aliased_columns(column_name="feature"), "psi", "ks_stat"
    )
    joined = joined.select(
        *aliased_columns(column_name=name_at(COLUMNS, "column_no")), "*"
    ).drop("column_no")
    report = joined.join(drift_metrics, ["batch", "column_name"], "left")
    return report.withColumn(
        "ks_stat", F.expr("coalesce(ks_stat, abs(batch_mean - ref_mean))")
    )


def _describe_reference(reference: DataFrame) -> DataFrame:
    return (
        to_long_format(reference, [], COLUMNS)
        .groupBy("column_no")
        .agg(*aliased_columns(**_OF_REFERENCE))
    )
