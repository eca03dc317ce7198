"""Jobs for experiment tracking and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.functions.confusion import COUNT_COLUMNS, DEFAULT_THRESHOLD
from scorewarden.functions.expressions import aliased_columns
from scorewarden.functions.payments import IS_HOLDOUT, IS_LABELLED
from scorewarden.jobs.catalogue import job
from scorewarden.models.linear import score_with_models
from scorewarden.models.store import load_registered_linear_models
from scorewarden.operators.metrics import compute_performance
from scorewarden.session import run_concurrently, create_local_df, materialize
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

RANK_DECIMALS = 9


@job
def compare_stored_models(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Score the holdout batch with every registered linear model and rank the models by PR-AUC."""
    inputs = InputReader(spark, data_dir)
    scored_df = score_with_models(
        inputs.payments(IS_HOLDOUT, IS_LABELLED),
        load_registered_linear_models(inputs),
        "is_fraud",
    )
    metrics_df = compute_performance(
        scored_df, ["model_id"], DEFAULT_THRESHOLD, params.costs
    ).select("model_id", "n_rows", *COUNT_COLUMNS, "business_cost", "pr_auc", "roc_auc")
    sorted_metrics = sorted(
        metrics_df.collect(),
        key=lambda row: (-round(row.pr_auc or 0, RANK_DECIMALS), row.model_id),
    )
    rows = [(*row, rank) for rank, row in enumerate(sorted_metrics, start=1)]
    return create_local_df(
        spark, rows, metrics_df.select("*", *aliased_columns(model_rank="0")).schema
    )
