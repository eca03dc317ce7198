"""Shadow scoring of a challenger model to measure the impact of replacing the champion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.config import CostConfig
from scorewarden.functions.confusion import business_cost, flagged
from scorewarden.functions.expressions import aliased_columns
from scorewarden.functions.payments import label_status
from scorewarden.models.store import Model, OperatingPoint
from scorewarden.schema import FEATURES

CHAMPION_ONLY = "champion_flags AND NOT challenger_flags"
CHALLENGER_ONLY = "challenger_flags AND NOT champion_flags"


def score_champion_and_challenger(
    df: DataFrame,
    champion: tuple[Model, OperatingPoint],
    challenger: tuple[Model, OperatingPoint],
) -> DataFrame:
    """Score and flag each payment with both models in a single pass, using each model's own threshold."""

    def score_and_flag(
        payments_df: DataFrame,
        role: str,
        model: Model,
        operating_point: OperatingPoint,
        *passthrough_columns: str,
    ) -> DataFrame:
        scored_df = model.score(
            payments_df,
            "batch",
            "row_position",
            "txn_id",
            "is_fraud",
            *passthrough_columns,
        )
        flags = aliased_columns(**{f"{role}_flags": flagged(operating_point.threshold)})
        return scored_df.select("*", *flags).withColumnRenamed("proba", f"{role}_proba")

    champion_scored_df = score_and_flag(df, "champion", *champion, *FEATURES)
    return score_and_flag(
        champion_scored_df,
        "challenger",
        *challenger,
        "champion_proba",
        "champion_flags",
    )


def compare_flags(scored_df: DataFrame, costs: CostConfig) -> DataFrame:
    """Compare the models' flag counts per batch, with frauds gained, frauds lost and cost change if fully labelled."""
    tp_gained, tp_lost = (
        f"count_if({condition} AND is_fraud = 1)"
        for condition in (CHALLENGER_ONLY, CHAMPION_ONLY)
    )
    fp_added, fp_removed = (
        f"count_if({condition} AND is_fraud = 0)"
        for condition in (CHALLENGER_ONLY, CHAMPION_ONLY)
    )
    impact_exprs = {
        "frauds_gained": tp_gained,
        "frauds_lost": tp_lost,
        "cost_change": business_cost(
            costs, f"{tp_lost} - {tp_gained}", f"{fp_added} - {fp_removed}"
        ),
    }
    aggs = aliased_columns(
        n_rows="count(*)",
        n_both="count_if(champion_flags AND challenger_flags)",
        n_champion_only=f"count_if({CHAMPION_ONLY})",
        n_challenger_only=f"count_if({CHALLENGER_ONLY})",
        n_neither="count_if(NOT champion_flags AND NOT challenger_flags)",
        label_status=label_status("count(is_fraud)", "count(*)"),
        **{
            name: f"IF(count(is_fraud) = count(*), {expr}, NULL)"
            for name, expr in impact_exprs.items()
        },
    )
    return scored_df.groupBy("batch").agg(*aggs)
