"""Streaming payment ingestion with row-level validation. Invalid rows are quarantined."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import aliased_columns
from scorewarden.functions.payments import IS_PRODUCTION
from scorewarden.models.store import Model, OperatingPoint
from scorewarden.operators.feeds import IS_VALID_LINE, parse_data_lines, typed_rows
from scorewarden.operators.validation import split_valid_invalid
from scorewarden.plans.merges import split_into_loads
from scorewarden.plans.scoring import with_decision
from scorewarden.session import run_concurrently, create_local_df, materialize
from scorewarden.sources.files import (
    write_files_from_lines,
    list_files,
    many_files_per_task,
    number_lines,
    scan_text_lines,
)
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table
from scorewarden.streaming.base import StreamFlow, StreamJob


class PaymentScoring(StreamJob):
    """Scores valid production payments as they arrive. Invalid rows are quarantined without failing the batch."""

    tables = ("batch_rows",)

    def flows(self) -> dict[str, StreamFlow]:
        sink = partial(self._score, *self.frozen_model())
        return {
            "scoring": StreamFlow(self.source("batch_rows").filter(IS_PRODUCTION), sink)
        }

    def result(self) -> DataFrame:
        key_columns = ("batch", "row_position", "txn_id")
        scored_df = (
            Table(self.out / "predictions")
            .read()
            .select(*key_columns, *aliased_columns(outcome="'scored'"), "proba", "pred")
        )
        rejected_df = (
            Table(self.out / "quarantine")
            .read()
            .select(*key_columns, *aliased_columns(outcome="'quarantined'"))
        )
        return scored_df.unionByName(rejected_df, allowMissingColumns=True)

    def _score(
        self, model: Model, point: OperatingPoint, batch_df: DataFrame, load_id: int
    ) -> None:
        valid_df, rejected_df = split_valid_invalid(batch_df)
        scored_df = model.score(
            valid_df, "batch", "row_position", "txn_id", "time_s", "amount", "is_fraud"
        )
        run_concurrently(
            self.spark,
            lambda: Table(self.out / "predictions").append(
                with_decision(scored_df, point), load_id
            ),
            lambda: Table(self.out / "quarantine").append(rejected_df, load_id),
        )


class FeedIngestion(StreamJob):
    """Parses incoming delimited files using each file's own header, and accepts or quarantines each line."""

    tables = ("feed_lines",)

    def flows(self) -> dict[str, StreamFlow]:
        return {
            "intake": StreamFlow(
                scan_text_lines(self.reader(), (self.inbox / "feed_lines").as_folder()),
                self._take_in,
            )
        }

    def run(self, every: str | None = None) -> None:
        with many_files_per_task(self.spark):
            super().run(every)

    def result(self) -> DataFrame:
        if not Table(self.out / "accepted").exists():
            schema = "file_id bigint, n_accepted bigint, n_rejected bigint, n_fraud bigint, total_amount double"
            return create_local_df(self.spark, [], schema)
        accepted_df = (
            Table(self.out / "accepted")
            .read()
            .select("file_id", "amount", "label_value")
        )
        rejected_df = Table(self.out / "quarantine").read().select("file_id")
        return (
            accepted_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                *aliased_columns(
                    n_accepted="count(amount)",
                    n_rejected="count(*) - count(amount)",
                    n_fraud="count_if(label_value = 1)",
                    total_amount="coalesce(sum(amount), 0D)",
                )
            )
        )

    def deliveries(self, table: str, n_deliveries: int) -> list[DataFrame]:
        return split_into_loads(
            self.inputs.table(table), n_deliveries, together=["file_id"]
        )

    def delivered(self, table: str) -> DataFrame:
        return list_files(self.inbox / table)

    def without(self, df: DataFrame, delivered_df: DataFrame) -> DataFrame:
        return df.join(delivered_df, "file_id", "left_anti")

    def write_files(self, df: DataFrame, folder: Location) -> None:
        write_files_from_lines(df, folder)

    def _take_in(self, lines_df: DataFrame, load_id: int) -> None:
        validated_df = parse_data_lines(number_lines(lines_df), "file_path").select(
            "*", *aliased_columns(acceptable=IS_VALID_LINE)
        )
        lineage_columns = ("file_id", "file_path", "line_no")
        rejected_text = aliased_columns(line_text="IF(acceptable, NULL, line_text)")
        parsed_df = materialize(
            validated_df.select(
                *lineage_columns, "numbers", "malformed", "acceptable", *rejected_text
            )
        )
        accepted_df = typed_rows(parsed_df.filter("acceptable"), *lineage_columns)
        rejected_df = parsed_df.filter("NOT acceptable").select(
            *lineage_columns, "line_text", "malformed"
        )
        run_concurrently(
            self.spark,
            lambda: Table(self.out / "accepted").append(accepted_df, load_id),
            lambda: Table(self.out / "quarantine").append(rejected_df, load_id),
        )
