"""Streaming jobs, backfilled from the stored tables.

Each function replays full tables through its stream, out of order and with a restart partway, and returns the
resulting output. ``python -m scorewarden watch`` runs the same streams on a landing directory fed by upstream systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.jobs.catalogue import job
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location
from scorewarden.streaming.base import StreamJob
from scorewarden.streaming.intake import FeedIngestion, PaymentScoring
from scorewarden.streaming.labels import FinalLabels, LabelMatching
from scorewarden.streaming.monitors import (
    BatchCounters,
    DailyDecisions,
    DailyFeatureDrift,
    SlidingScoreDrift,
)

STREAMS: dict[str, type[StreamJob]] = {
    "stream_validate_and_score": PaymentScoring,
    "stream_feed_files": FeedIngestion,
    "stream_window_drift": DailyFeatureDrift,
    "stream_score_drift": SlidingScoreDrift,
    "stream_late_labels": LabelMatching,
    "stream_label_upserts": FinalLabels,
    "stream_batch_counters": BatchCounters,
    "stream_window_decisions": DailyDecisions,
}


@job
def stream_validate_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Validate and score payments as they arrive, quarantining invalid rows."""
    return _replay_stream(PaymentScoring, spark, data_dir, output, params)


@job
def stream_feed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Ingest delimited files as they arrive, accepting valid lines and quarantining the rest."""
    return _replay_stream(FeedIngestion, spark, data_dir, output, params)


@job
def stream_window_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Incrementally compute daily feature drift against fixed reference bins."""
    return _replay_stream(DailyFeatureDrift, spark, data_dir, output, params)


@job
def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Monitor the production model's scores and flag volume over sliding windows to detect drift early."""
    return _replay_stream(SlidingScoreDrift, spark, data_dir, output, params)


@job
def stream_late_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Join predictions with labels that arrive within two weeks, and report unmatched predictions as pending."""
    return _replay_stream(LabelMatching, spark, data_dir, output, params)


@job
def stream_label_upserts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Upsert each payment's final label from a stream of chargebacks, clearances and corrections."""
    return _replay_stream(FinalLabels, spark, data_dir, output, params)


@job
def stream_batch_counters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Aggregate flag counts, confusion matrix counts and cost per batch from a log with at-least-once delivery."""
    return _replay_stream(BatchCounters, spark, data_dir, output, params)


@job
def stream_window_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Parameters = DEFAULTS,
) -> DataFrame:
    """Score the payment stream and maintain a daily recommendation: ok, warning or retrain."""
    return _replay_stream(DailyDecisions, spark, data_dir, output, params)


def _replay_stream(
    stream_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    params: Parameters,
) -> DataFrame:
    output_dir = Location.for_output(spark, output)
    return stream_cls(
        InputReader(spark, data_dir), output_dir / "inbox", output_dir, params
    ).replay()
