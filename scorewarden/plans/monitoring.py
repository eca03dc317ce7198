"""Monitor delivered batches: verify their predictions, then measure drift and performance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorewarden.config import CostConfig, DriftConfig
from scorewarden.functions.documents import sorted_struct
from scorewarden.functions.expressions import double, aliased_columns, text
from scorewarden.models.store import OperatingPoint
from scorewarden.operators import ks, psi
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.labels import OUTCOME_METRICS, compute_outcomes
from scorewarden.operators.quantiles import QuantileSketch, build_quantile_sketch
from scorewarden.operators.reconciliation import (
    CONTENT_FINGERPRINTS,
    check_against_content,
)
from scorewarden.operators.validation import check_batches
from scorewarden.schema import FEATURES, LINEAGE_COLUMNS
from scorewarden.session import run_concurrently, materialize
from scorewarden.sources.archive import DOCUMENT_NAMES
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


@dataclass(frozen=True)
class BatchEligibility:
    """Monitoring eligibility per batch: ``n_rows``, ``data_fingerprint`` and, if ineligible, the ``reason``."""

    batches: DataFrame

    @classmethod
    def check(
        cls,
        rows: DataFrame,
        predictions: DataFrame,
        registry: DataFrame,
        operating_point: OperatingPoint,
    ) -> BatchEligibility:
        """Check that each batch passes its data contract and reconciles with its predictions."""
        batch_checks = materialize(check_batches(rows, source=CONTENT_FINGERPRINTS))
        prediction_checks = check_against_content(
            batch_checks,
            predictions,
            registry,
            operating_point.model_id,
            operating_point.threshold,
        )
        reason = "IF(passed, 'predictions: ' || failure, 'rows: ' || array_join(failed_checks, ', '))"
        results = batch_checks.join(
            prediction_checks.select("batch", "failure"), "batch"
        ).join(registry, "batch", "left")
        return cls(
            materialize(
                results.select(
                    "batch",
                    "n_rows",
                    "data_fingerprint",
                    *aliased_columns(reason=reason),
                )
            )
        )

    @property
    def stamps(self) -> DataFrame:
        """Each eligible batch with its ``batch_data_fingerprint``."""
        return self.batches.filter("reason IS NULL").select(
            "batch", *aliased_columns(batch_data_fingerprint="data_fingerprint")
        )

    @property
    def refusals(self) -> DataFrame:
        return self.batches.filter("reason IS NOT NULL").select("batch", "reason")

    def admitted(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.stamps.select("batch"), ["batch"], "left_semi")


def resolve_feature_bins(
    reference: DataFrame,
    drift_config: DriftConfig,
    sketch: QuantileSketch | None = None,
) -> psi.Bins:
    """Load the frozen bins if configured; otherwise fit bins on the reference data."""
    if drift_config.frozen_bins:
        return psi.Bins.from_frame(
            Table(Location(reference.sparkSession, drift_config.frozen_bins)).read(),
            FEATURES,
        )
    return psi.fit_bins(reference, FEATURES, sketch)


def compute_feature_drift(
    reference: DataFrame, current: DataFrame, drift_config: DriftConfig
) -> DataFrame:
    """Compute ``psi``, ``drifted``, ``ks_stat`` and ``ks_pvalue`` per batch and feature.

    An empty reference yields no rows. Only PSI determines ``drifted``, because at production sample sizes the KS
    test reports even negligible differences as significant.
    """
    sketch = build_quantile_sketch(reference, FEATURES)
    psi_results, ks_results = run_concurrently(
        current.sparkSession,
        lambda: materialize(
            psi.feature_drift(
                current,
                ["batch"],
                resolve_feature_bins(reference, drift_config, sketch),
                drift_config,
            )
        ),
        lambda: materialize(ks.exact_distances(reference, current, FEATURES, sketch)),
    )
    return psi_results.join(
        ks_results.select("batch", "feature", "ks_stat", "ks_pvalue"),
        ["batch", "feature"],
    )


def compute_prediction_metrics(
    predictions: DataFrame,
    reference: DataFrame,
    reference_scores: DataFrame,
    threshold: float,
    costs: CostConfig,
) -> DataFrame:
    """Compute score drift per batch of verified predictions, plus target drift and performance once labelled."""
    baseline_rate, score_bins, outcomes = run_concurrently(
        predictions.sparkSession,
        lambda: fraud_rate(reference),
        lambda: psi.fit_bins(reference_scores, ["proba"]),
        lambda: compute_outcomes(predictions, "batch", threshold, costs),
    )
    score_drift = psi.compute_score_drift(predictions, ["batch"], score_bins).select(
        "batch", *aliased_columns(prediction_psi="psi")
    )
    return materialize(
        with_baseline_rate(outcomes, baseline_rate).join(score_drift, "batch")
    )


def fraud_rate(labelled: DataFrame) -> float | None:
    """Return the fraction of rows labelled as fraud, or None if there are no rows."""
    return labelled.selectExpr("avg(is_fraud)").collect()[0][0]


def with_baseline_rate(batches: DataFrame, baseline_rate: float | None) -> DataFrame:
    """Add ``baseline_target_rate`` and ``target_rate_delta`` where a batch has a ``target_rate``."""
    return batches.select(
        "*",
        *aliased_columns(
            baseline_target_rate=f"IF(target_rate IS NULL, NULL, {double(baseline_rate)})",
            target_rate_delta="target_rate - baseline_target_rate",
        ),
    )


def summarize_batches(
    feature_drift: DataFrame,
    prediction_metrics: DataFrame,
    eligibility: BatchEligibility,
    operating_point: OperatingPoint,
) -> DataFrame:
    """Summarize each eligible batch from its feature drift and the output of ``compute_prediction_metrics``."""
    drift_aggregations = {
        "n_drifted": "int(count_if(drifted))",
        "pct_drifted_features": psi.percent_drifted(),
        "amount_psi": "max(IF(feature = 'amount', psi, NULL))",
    }
    target_columns = ("target_rate", "baseline_target_rate", "target_rate_delta")
    return (
        feature_drift.groupBy("batch")
        .agg(*aliased_columns(**drift_aggregations))
        .join(prediction_metrics, "batch")
        .join(eligibility.stamps, "batch")
        .select(
            "*",
            *aliased_columns(
                promoted_model_id=text(operating_point.model_id),
                operating_threshold=double(operating_point.threshold),
            ),
        )
        .select(
            "batch",
            "n_rows",
            "label_status",
            *drift_aggregations,
            "prediction_psi",
            *target_columns,
            *OUTCOME_METRICS,
            *LINEAGE_COLUMNS,
        )
    )


def with_feature_detail(summaries: DataFrame, feature_drift: DataFrame) -> DataFrame:
    """Rename summary columns to their JSON field names and add the ``per_feature`` map of drift metrics."""
    metrics_struct = sorted_struct(
        {name: name for name in ("psi", "ks_stat", "ks_pvalue", "drifted")}
    )
    per_feature = (
        f"map_from_entries(sort_array(collect_list(struct(feature, {metrics_struct}))))"
    )
    details = feature_drift.groupBy("batch").agg(
        *aliased_columns(per_feature=per_feature)
    )
    return summaries.withColumnsRenamed(DOCUMENT_NAMES).join(details, "batch")
