"""Late-arriving labels, which follow their payment by days or weeks and may be duplicated or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.config import CostConfig
from scorewarden.functions.confusion import flagged
from scorewarden.functions.expressions import aliased_columns
from scorewarden.functions.payments import SECONDS_PER_DAY, IS_LABELLED, label_status
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.metrics import (
    CLASS_COUNTS,
    compute_curve_metrics,
    build_score_curve,
)
from scorewarden.operators.quantiles import (
    MEDIAN,
    exact_quantile,
    with_cumulative_counts,
    value_counts,
)
from scorewarden.session import materialize

WEEK_DAYS = 7
LABEL_WAIT_DAYS = 14
PREDICTION_KEY = ["batch", "row_position", "txn_id", "scored_at"]
OUTCOME_METRICS = ("pr_auc", "precision_score", "recall", "business_cost")

# Aggregate for a payment's final label: the label of its latest event, with ties resolved as fraud.
FINAL_LABEL = "int(max(labeled_at) <=> max(IF(is_fraud = 1, labeled_at, NULL)))"


def seconds_between(start: str, end: str) -> str:
    """Build an expression for the exact seconds between two NTZ timestamps, independent of the session time zone."""
    return f"CAST({end} - {start} AS decimal(18, 6))"


def resolve_final_labels(events: DataFrame) -> DataFrame:
    """Return ``final_label`` and its timestamp ``final_at`` for each payment with a valid label event."""
    return (
        events.filter(IS_LABELLED)
        .groupBy("txn_id")
        .agg(*aliased_columns(final_label=FINAL_LABEL, final_at="max(labeled_at)"))
    )


def with_late_labels(df: DataFrame, events: DataFrame) -> DataFrame:
    """Set ``is_fraud`` to the payment's final label where there is one."""
    labelled = lookup_join(
        df, resolve_final_labels(events).drop("final_at"), ["txn_id"], "left"
    )
    return labelled.withColumn(
        "is_fraud", F.expr("coalesce(final_label, is_fraud)")
    ).select(*df.columns)


def compute_outcomes(
    scored: DataFrame, key: str, threshold: float, costs: CostConfig
) -> DataFrame:
    """Aggregate scored rows, labelled or not, and apply ``compute_outcomes_from_counts``."""
    return compute_outcomes_from_counts(
        count_scores_and_labels(scored, key), key, threshold, costs
    )


def count_scores_and_labels(scored: DataFrame, key: str) -> DataFrame:
    """Count all rows (``n``), ``frauds`` and ``legit`` per group and distinct score."""
    return scored.groupBy(key, "proba").agg(
        *aliased_columns(n="count(*)", **CLASS_COUNTS)
    )


def compute_outcomes_from_counts(
    counts: DataFrame, key: str, threshold: float, costs: CostConfig
) -> DataFrame:
    """Compute label coverage, fraud rate and performance per group. The last two are null until every row is labelled.

    Fraud labels arrive sooner than legitimate ones, so metrics on partial labels would be biased. ``counts`` may
    contain several rows per score, for example when each load was counted separately.
    """
    sums = aliased_columns(n="sum(n)", frauds="sum(frauds)", legit="sum(legit)")
    counts = materialize(counts.groupBy(key, "proba").agg(*sums))
    coverage = counts.groupBy(key).agg(
        *aliased_columns(
            n_rows="sum(n)", n_labeled="sum(frauds + legit)", n_fraud="sum(frauds)"
        )
    )
    metrics = compute_curve_metrics(
        build_score_curve(counts.filter("frauds + legit > 0"), [key]),
        [key],
        flagged(threshold),
        costs,
    )
    outcome_exprs = {"target_rate": "n_fraud / n_rows"} | {
        name: name for name in OUTCOME_METRICS
    }
    return coverage.join(metrics.select(key, *OUTCOME_METRICS), key, "left").select(
        key,
        "n_rows",
        "n_labeled",
        *aliased_columns(label_status=label_status("n_labeled", "n_rows")),
        *aliased_columns(
            **{
                name: f"IF(n_labeled = n_rows, {expr}, NULL)"
                for name, expr in outcome_exprs.items()
            }
        ),
    )


def label_wait_bucket(timestamp: str) -> str:
    """Build an expression that assigns a timestamp to a time bucket of ``LABEL_WAIT_DAYS`` days."""
    return f"floor(unix_date(date({timestamp})) / {LABEL_WAIT_DAYS})"


def match_labels(unlabelled: DataFrame, events: DataFrame) -> DataFrame:
    """Join each prediction to every label that arrived within ``LABEL_WAIT_DAYS``; unmatched ones appear once as ``pending``.

    A label is compared only with predictions in its own time bucket and the previous one.
    """
    predictions = unlabelled.select(
        *PREDICTION_KEY, *aliased_columns(period=label_wait_bucket("scored_at"))
    )
    candidate_buckets = f"explode(array({label_wait_bucket('labeled_at')}, {label_wait_bucket('labeled_at')} - 1))"
    labels = events.select(
        "txn_id", "is_fraud", "labeled_at", *aliased_columns(period=candidate_buckets)
    )
    delay = f"bigint({seconds_between('scored_at', 'labeled_at')})"
    matches = (
        lookup_join(predictions, labels, ["txn_id", "period"])
        .filter(
            f"labeled_at BETWEEN scored_at AND scored_at + INTERVAL {LABEL_WAIT_DAYS} DAYS"
        )
        .select(
            *PREDICTION_KEY,
            *aliased_columns(label_status="'available'"),
            "is_fraud",
            *aliased_columns(delay_s=delay),
        )
    )
    # A prediction's matches are deduplicated to one key map-side, so the matched rows are never shuffled.
    pending = predictions.join(
        matches.select(*PREDICTION_KEY).distinct(), PREDICTION_KEY, "left_anti"
    )
    pending = pending.select(
        *PREDICTION_KEY, *aliased_columns(label_status="'pending'")
    )
    return matches.unionByName(pending, allowMissingColumns=True)


def compute_label_delays(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Count the payments scored without a label in each batch, and summarize the delay until their first label."""
    unlabelled = (
        predictions.filter("is_fraud IS NULL")
        .groupBy("batch", "txn_id")
        .agg(*aliased_columns(since="min(scored_at)"))
    )
    first_labels = (
        events.filter(IS_LABELLED)
        .groupBy("txn_id")
        .agg(*aliased_columns(until="min(labeled_at)"))
    )
    delay_days = f"IF(until < since, 0D, double({seconds_between('since', 'until')}) / {SECONDS_PER_DAY})"
    delay_counts = value_counts(
        unlabelled.join(first_labels, "txn_id", "left"), ["batch"], delay_days
    )
    batch_stats = delay_counts.groupBy("batch").agg(
        *aliased_columns(
            n_waiting="sum(n)",
            n_labeled="sum(IF(value IS NULL, 0, n))",
            n_within_week=f"sum(IF(value <= {WEEK_DAYS}, n, 0))",
            max_days="max(value)",
        )
    )
    cumulative_counts = with_cumulative_counts(
        delay_counts.filter("value IS NOT NULL"), ["batch"]
    )
    medians = cumulative_counts.groupBy("batch").agg(
        *aliased_columns(median_days=exact_quantile(MEDIAN))
    )
    return batch_stats.join(medians, "batch", "left").select(
        "batch", "n_waiting", "n_labeled", "n_within_week", "median_days", "max_days"
    )
