"""Resumable batch scoring with input validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row

from scorewarden.functions.confusion import flagged
from scorewarden.functions.expressions import double, aliased_columns, text
from scorewarden.functions.hashing import content_fingerprint
from scorewarden.models.store import Model, OperatingPoint
from scorewarden.operators.validation import check_batches
from scorewarden.schema import HISTORY_COLUMNS
from scorewarden.session import iter_concurrent_results, create_local_df, materialize
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Commit, Table

PREDICTIONS = "predictions"
REJECTED_BATCHES = "refused_batches"
REPORT = "scoring_report"
ATTEMPTS = "_scoring_attempts"
# Write batches concurrently so that small ones don't leave the cluster idle.
MAX_CONCURRENT_BATCHES = 8

_PASSTHROUGH_COLUMNS = ("batch", "row_position", "txn_id", "time_s", "amount")


def prediction_table(out: Location) -> Table:
    """Return the predictions table, partitioned by batch. Its commit notes record each batch's lineage."""
    return Table(out / PREDICTIONS, partition_by="batch")


def with_decision(scored: DataFrame, operating_point: OperatingPoint) -> DataFrame:
    """Add ``pred``, along with the threshold and model id that produced it."""
    return scored.select(
        "*",
        *aliased_columns(
            pred=f"int({flagged(operating_point.threshold)})",
            operating_threshold=double(operating_point.threshold),
            promoted_model_id=text(operating_point.model_id),
        ),
    )


@dataclass(frozen=True)
class BatchScorer:
    """Scores the batches in ``rows`` and writes to ``out``. ``register`` provides each batch's ``data_fingerprint``."""

    rows: DataFrame
    register: DataFrame
    model: Model
    point: OperatingPoint
    out: Location

    def run(self, resume: bool = False) -> Table:
        """Score all valid batches, committing each in name order as soon as it and all earlier ones are written.

        With ``resume``, skip batches that were already scored with the same model, threshold and data.
        """
        table = prediction_table(self.out)
        completed = table.current().notes
        attempt = self._count_attempt()
        valid_batches = self.screen()
        self._withdraw_all_but(valid_batches, completed)
        sorted_batches = (
            valid_batches.coalesce(1).sortWithinPartitions("batch").toLocalIterator()
        )
        pending = (
            b
            for b in sorted_batches
            if not resume or completed.get(b.batch, {}).get("basis") != self._basis(b)
        )
        for batches in batched(pending, MAX_CONCURRENT_BATCHES):
            self._score_side_by_side(batches, attempt)
        counts = (
            table.read()
            .groupBy("batch")
            .agg(*aliased_columns(n_scored="count(*)", n_flagged="sum(pred)"))
        )
        Table(self.out / REPORT, "json").replace(counts)
        return table

    def screen(self) -> DataFrame:
        """Validate the batches, record the rejected ones with their failed checks, and return the valid ones."""
        batch_checks = check_batches(
            self.rows, content=content_fingerprint(["row_position", *HISTORY_COLUMNS])
        )
        batches = materialize(
            batch_checks.join(
                self.register.select("batch", "data_fingerprint"), "batch", "left"
            )
        )
        Table(self.out / REJECTED_BATCHES, "json").replace(
            batches.filter("NOT passed").select("batch", "failed_checks")
        )
        return batches.filter("passed")

    def predictions(self, batch: str | None, data_fingerprint: str | None) -> DataFrame:
        """Return one batch's predictions with lineage columns. Predicate pushdown skips other batches' row groups."""
        scored = self.model.score(
            self.rows.filter(f"batch = {text(batch)}"),
            *_PASSTHROUGH_COLUMNS,
            "is_fraud",
        )
        with_lineage = with_decision(scored, self.point).select(
            "*", *aliased_columns(batch_data_fingerprint=text(data_fingerprint))
        )
        return with_lineage.select(
            *(name for name in with_lineage.columns if name != "is_fraud"), "is_fraud"
        )

    def write_batch(self, batch: Row) -> Commit:
        """Stage a batch's predictions in a separate folder, invisible to readers until committed."""
        return prediction_table(self.out).prepare(
            self.predictions(batch.batch, batch.data_fingerprint)
        )

    def _count_attempt(self) -> int:
        folder = self.out / ATTEMPTS
        attempt = len(folder.names()) + 1
        (folder / f"{attempt}.json").write_json(
            {"promoted_model_id": self.point.model_id}
        )
        return attempt

    def _score_side_by_side(self, batches: Sequence[Row], attempt: int) -> None:
        table = prediction_table(self.out)
        staged_commits = iter_concurrent_results(
            self.out.spark, *(partial(self.write_batch, batch) for batch in batches)
        )
        for staged_commit, batch in zip(staged_commits, batches):
            batch_notes = {
                batch.batch: {"attempt": attempt, "basis": self._basis(batch)}
            }
            table.replace_partitions(
                staged_commit, [batch.batch], table.current().notes | batch_notes
            )

    def _withdraw_all_but(self, valid_batches: DataFrame, completed: dict) -> None:
        """Drop the partitions of batches that are now missing or rejected. Create the table if it doesn't exist."""
        table = prediction_table(self.out)
        stale_batches = create_local_df(
            self.out.spark, zip(completed), "batch string"
        ).join(valid_batches, "batch", "left_anti")
        stale_names = {row.batch for row in stale_batches.collect()}
        retained_notes = {
            name: note for name, note in completed.items() if name not in stale_names
        }
        table.replace_partitions(
            Commit(schema=self.predictions(None, None).schema.jsonValue()),
            stale_names,
            retained_notes,
        )

    def _basis(self, batch: Row) -> dict:
        return {
            "promoted_model_id": self.point.model_id,
            "operating_threshold": self.point.threshold,
            "batch_data_fingerprint": batch.data_fingerprint,
            "content_fingerprint": batch.content,
        }
