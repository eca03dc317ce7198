"""Jobs that score production payments or consume their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.functions.confusion import flagged
from scorewarden.functions.expressions import aliased_columns, text
from scorewarden.functions.payments import IS_LABELLED, IS_PRODUCTION
from scorewarden.jobs.catalogue import job
from scorewarden.models.store import (
    load_promoted_model,
    load_registered_model,
    load_registered_operating_point,
)
from scorewarden.operators import shadow
from scorewarden.operators.metrics import (
    compute_curve_metrics,
    score_counts,
    build_score_curve,
)
from scorewarden.operators.ordering import with_rank
from scorewarden.operators.splitting import apply_shift
from scorewarden.plans.scoring import BatchScorer, prediction_table, with_decision
from scorewarden.session import create_local_df, materialize
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table


def build_production_scoring(
    inputs: InputReader, output_dir: Location, params: Parameters
) -> BatchScorer:
    """Build a ``BatchScorer`` that scores all production batches with the promoted model."""
    model, operating_point = load_promoted_model(inputs, params.models)
    return BatchScorer(
        inputs.table("batch_rows", IS_PRODUCTION),
        inputs.table("batches"),
        model,
        operating_point,
        output_dir,
    )


@job
def score_production_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Validate production batches and write the promoted model's predictions, with lineage, for those that pass."""
    return (
        build_production_scoring(
            InputReader(spark, data_dir), Location.for_output(spark, output), params
        )
        .run()
        .read()
    )


@job
def resume_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Resume an interrupted scoring run in ``output`` and report which attempt scored each batch."""
    table = build_production_scoring(
        InputReader(spark, data_dir), Location.for_output(spark, output), params
    ).run(resume=True)
    attempts = [
        (batch, metadata["attempt"])
        for batch, metadata in table.current().notes.items()
    ]
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_positions="count(DISTINCT row_position)",
        n_flagged="sum(pred)",
        mean_proba="avg(proba)",
    )
    batch_stats_df = table.read().groupBy("batch").agg(*aggregations)
    return batch_stats_df.join(
        create_local_df(spark, attempts, "batch string, attempt int"), "batch"
    )


@job
def score_with_tree_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Score every valid production payment with the registered tree ensemble."""
    inputs = InputReader(spark, data_dir)
    model, operating_point = load_registered_model(inputs, params.models.trees)
    scored_df = model.score(
        inputs.payments(IS_PRODUCTION), "batch", "row_position", "txn_id"
    )
    table = prediction_table(Location.for_output(spark, output)).replace(
        with_decision(scored_df, operating_point)
    )
    return table.read().select("batch", "row_position", "txn_id", "proba", "pred")


@job
def shadow_model_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Run the registered tree ensemble in shadow mode and compare flags and costs per batch with the promoted model.

    Payments on which the models disagree are written for review. The champion is unchanged; promotion is manual.
    """
    inputs = InputReader(spark, data_dir)
    champion = load_promoted_model(inputs, params.models)
    challenger = load_registered_model(inputs, params.models.trees)
    scored_df = materialize(
        shadow.score_champion_and_challenger(
            inputs.payments(IS_PRODUCTION), champion, challenger
        )
    )
    model_id_columns = aliased_columns(
        champion_model_id=text(champion[1].model_id),
        challenger_model_id=text(challenger[1].model_id),
    )
    disagreements_df = scored_df.filter("champion_flags != challenger_flags").select(
        "*", *model_id_columns
    )
    Table(Location.for_output(spark, output) / "disagreements").replace(
        disagreements_df
    )
    return shadow.compare_flags(scored_df, params.costs)


@job
def review_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Deduplicate each batch's flagged payments and rank them by descending fraud score for analyst review."""
    inputs = InputReader(spark, data_dir)
    threshold = load_registered_operating_point(inputs, params.models.live).threshold
    flagged_df = (
        inputs.scores(IS_PRODUCTION, flagged(threshold))
        .groupBy("batch", "txn_id")
        .agg(*aliased_columns(proba="max(proba)"))
    )
    ranked_df = with_rank(materialize(flagged_df), ["batch"], ["-proba", "txn_id"])
    queue_df = ranked_df.withColumnsRenamed(
        {"rank": "queue_rank", "group_size": "n_flagged"}
    )
    return (
        Table(Location.for_output(spark, output) / "review_queue", partition_by="batch")
        .replace(queue_df)
        .read()
    )


@job
def shift_stress_test(
    spark: SparkSession, data_dir: str, params: Parameters = DEFAULTS
) -> DataFrame:
    """Compare the promoted model's performance on each labelled production batch with and without simulated drift."""
    inputs = InputReader(spark, data_dir)
    group_keys = ["batch", "scenario"]
    model, operating_point = load_promoted_model(inputs, params.models)
    scenarios_df = inputs.payments(IS_PRODUCTION, IS_LABELLED).select(
        "*", *aliased_columns(scenario="explode(array('original', 'shifted'))")
    )
    scored_df = model.score(
        apply_shift(scenarios_df, params.shift, "scenario = 'shifted'"),
        *group_keys,
        "amount",
        "is_fraud",
    )
    curve_df = build_score_curve(
        score_counts(scored_df, group_keys, amounts="sum(amount)"), group_keys
    )
    metrics_df = compute_curve_metrics(
        curve_df,
        group_keys,
        flagged(operating_point.threshold),
        params.costs,
        total_amount="sum(amounts)",
    )
    return metrics_df.select(
        *group_keys,
        "n_rows",
        *aliased_columns(n_flagged="tp + fp", mean_amount="total_amount / n_rows"),
        "recall",
        "business_cost",
        "pr_auc",
    )
