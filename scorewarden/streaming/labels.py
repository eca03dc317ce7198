"""Streaming jobs for late-arriving labels: resolve each payment's final label, and match labels to predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import fails, aliased_columns
from scorewarden.functions.payments import IS_LABELLED
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.labels import (
    FINAL_LABEL,
    PREDICTION_KEY,
    match_labels,
    label_wait_bucket,
)
from scorewarden.session import materialize
from scorewarden.sources.table import Table
from scorewarden.streaming.base import StreamFlow, StreamJob
from scorewarden.streaming.journal import Journal


class FinalLabels(StreamJob):
    """Maintains each payment's final label from chargebacks, clearances and corrections arriving in any order."""

    tables = ("label_events",)

    @property
    def labels(self) -> Table:
        return Table(self.out / "labels", keys=["txn_id"])

    def flows(self) -> dict[str, StreamFlow]:
        events_df = self.source("label_events")
        final_labels_df = (
            events_df.filter(IS_LABELLED)
            .select("txn_id", "is_fraud", "labeled_at")
            .distinct()
            .groupBy("txn_id")
            .agg(
                *aliased_columns(
                    is_fraud=FINAL_LABEL,
                    n_events="count(*)",
                    disputed="min(is_fraud) != max(is_fraud)",
                )
            )
        )
        return {
            "labels": StreamFlow(
                final_labels_df,
                lambda updates_df, _: self.labels.upsert(updates_df),
                "update",
            ),
            "set_aside": StreamFlow(
                events_df.filter(fails(IS_LABELLED)),
                Table(self.out / "set_aside").append,
            ),
        }

    def result(self) -> DataFrame:
        return self.labels.read()


class LabelMatching(StreamJob):
    """Joins unlabelled predictions to labels within the wait window. Unmatched predictions stay ``pending``.

    Either side can be arbitrarily late, so a stream-stream join could never evict state. Incoming rows are stored
    in a journal instead, and each micro-batch reads only the partitions for its own and adjacent periods.
    """

    tables = ("predictions", "label_events")

    @property
    def matches(self) -> Table:
        return Table(self.out / "matches", keys=PREDICTION_KEY)

    def flows(self) -> dict[str, StreamFlow]:
        unlabelled_df = self.source("predictions").filter("is_fraud IS NULL")
        events_df = self.source("label_events").filter(IS_LABELLED)
        combined_df = unlabelled_df.select(
            "batch", "row_position", "txn_id", *aliased_columns(moment="scored_at")
        ).unionByName(
            events_df.select(
                "txn_id", "is_fraud", *aliased_columns(moment="labeled_at")
            ),
            allowMissingColumns=True,
        )
        return {"matches": StreamFlow(combined_df, self._match)}

    def result(self) -> DataFrame:
        return self.matches.read().drop("scored_at").distinct()

    def _match(self, batch_df: DataFrame, load_id: int) -> None:
        batch_df = materialize(
            batch_df.distinct().select(
                "*", *aliased_columns(period=label_wait_bucket("moment"))
            )
        )
        journal = Journal(self.out / "arrivals", "period").append(batch_df, load_id)
        # A label in period p affects predictions in p - 1 and p; a prediction in p needs labels from p and p + 1.
        affected_keys_df = batch_df.selectExpr(
            "txn_id",
            "explode(sequence(period - int(is_fraud IS NOT NULL), period)) AS period",
        )
        lookup_keys_df = affected_keys_df.selectExpr(
            "txn_id",
            "stack(2, period, true, period + 1, false) AS (period, is_concerned)",
        )
        lookup_keys_df = lookup_keys_df.groupBy("txn_id", "period").agg(
            *aliased_columns(is_concerned="any(is_concerned)")
        )
        candidates_df = materialize(
            lookup_join(
                journal.read_near(lookup_keys_df), lookup_keys_df, ["txn_id", "period"]
            ).distinct()
        )
        unlabelled_df = candidates_df.filter(
            "is_fraud IS NULL AND is_concerned"
        ).withColumnRenamed("moment", "scored_at")
        events_df = candidates_df.filter(IS_LABELLED).withColumnRenamed(
            "moment", "labeled_at"
        )
        self.matches.upsert(match_labels(unlabelled_df, events_df))
