"""Streaming jobs that incrementally update drift metrics, counters and recommendations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from scorewarden.functions.confusion import business_cost, confusion_counts, flagged
from scorewarden.functions.expressions import double, all_finite, aliased_columns
from scorewarden.functions.hashing import row_digest
from scorewarden.functions.payments import (
    IS_CALIBRATION,
    DAY_NO,
    SECONDS_PER_DAY,
    IS_PRODUCTION,
    IS_SCORED,
)
from scorewarden.models.store import Model, OperatingPoint
from scorewarden.operators import psi
from scorewarden.operators.binning import to_long_format
from scorewarden.operators.decisions import decide
from scorewarden.operators.joins import lookup_join
from scorewarden.operators.labels import (
    count_scores_and_labels,
    compute_outcomes_from_counts,
)
from scorewarden.operators.validation import split_valid_invalid
from scorewarden.plans.monitoring import resolve_feature_bins
from scorewarden.schema import FEATURES
from scorewarden.session import run_concurrently, materialize
from scorewarden.sources.table import Table
from scorewarden.streaming.base import StreamFlow, StreamJob
from scorewarden.streaming.journal import Journal

SLIDE_SECONDS = 21600
WEEK_NO = "day_no div 7"


class DailyFeatureDrift(StreamJob):
    """Computes daily PSI per feature. State is only ten counters per day and feature, so it never needs eviction."""

    tables = ("batch_rows",)

    @property
    def drift(self) -> Table:
        return Table(self.out / "drift", keys=["day_no", "feature"])

    def flows(self) -> dict[str, StreamFlow]:
        bins = self.frozen_bins(
            lambda: resolve_feature_bins(self.inputs.history(), self.params.drift)
        )
        valid_df, _ = split_valid_invalid(
            self.source("batch_rows").filter(IS_PRODUCTION)
        )
        drift_df = psi.feature_drift(
            valid_df.select("*", *aliased_columns(day_no=DAY_NO)),
            ["day_no"],
            bins,
            self.params.drift,
        )
        return {
            "drift": StreamFlow(
                drift_df, lambda updates_df, _: self.drift.upsert(updates_df), "update"
            )
        }

    def result(self) -> DataFrame:
        return self.drift.read().filter("psi IS NOT NULL")


class SlidingScoreDrift(StreamJob):
    """Computes the live model's flag volume and score PSI over one-day windows that slide every six hours."""

    tables = ("predictions",)

    @property
    def windows(self) -> Table:
        return Table(self.out / "windows", keys=["window_start_s"])

    def flows(self) -> dict[str, StreamFlow]:
        bins = self.frozen_bins(
            lambda: psi.fit_bins(self.inputs.scores(IS_CALIBRATION), ["proba"])
        )
        threshold = self.frozen_point(self.params.models.live).threshold
        # A timestamp that overflows bigint gets no window, and must not fail the stream.
        latest_start = f"try_multiply(floor(time_s / {SLIDE_SECONDS}), {SLIDE_SECONDS})"
        window_starts = f"sequence({latest_start} - {SECONDS_PER_DAY - SLIDE_SECONDS}, {latest_start}, {SLIDE_SECONDS})"
        scored_df = self.source("predictions").filter(
            f"{IS_PRODUCTION} AND {IS_SCORED} AND {all_finite('time_s')} AND time_s >= 0"
        )
        windowed_df = scored_df.select(
            "proba", *aliased_columns(window_start_s=f"explode({window_starts})")
        )
        drift_df = psi.compute_score_drift(
            windowed_df,
            ["window_start_s"],
            bins,
            n_flagged=f"count_if({flagged(threshold)})",
        )
        return {
            "windows": StreamFlow(
                drift_df,
                lambda updates_df, _: self.windows.upsert(updates_df),
                "update",
            )
        }

    def result(self) -> DataFrame:
        return self.windows.read()


class BatchCounters(StreamJob):
    """Maintains flag and confusion counts per batch. Redelivered rows are deduplicated, however late they arrive."""

    tables = ("predictions",)

    @property
    def counters(self) -> Table:
        return Table(self.out / "counters", keys=["batch"])

    def flows(self) -> dict[str, StreamFlow]:
        threshold = self.frozen_point(self.params.models.live).threshold
        scored_df = self.source("predictions").filter(IS_SCORED)
        indicators = aliased_columns(
            is_flagged=flagged(threshold),
            frauds="int(is_fraud <=> 1)",
            legit="int(is_fraud <=> 0)",
        )
        counts_df = (
            scored_df.select(
                *aliased_columns(identity=row_digest(scored_df.schema)),
                "batch",
                *indicators,
            )
            .distinct()
            .groupBy("batch")
            .agg(
                *aliased_columns(
                    n_rows="count(*)",
                    n_flagged="count_if(is_flagged)",
                    n_unlabeled="sum(1 - frauds - legit)",
                    **confusion_counts("is_flagged"),
                )
            )
            .select(
                "*",
                *aliased_columns(
                    business_cost=f"IF(n_unlabeled < n_rows, {business_cost(self.params.costs)}, NULL)"
                ),
            )
        )
        return {
            "counters": StreamFlow(
                counts_df,
                lambda updates_df, _: self.counters.upsert(updates_df),
                "update",
            )
        }

    def result(self) -> DataFrame:
        return self.counters.read()


class DailyDecisions(StreamJob):
    """Scores payments and maintains a daily recommendation, updating it when late data arrives.

    Exact PR-AUC needs all of a day's scores, too many to hold under one state store key. Each micro-batch therefore
    appends its score and bin counts to journals, and only the affected days are re-aggregated.
    """

    tables = ("batch_rows",)

    @property
    def decisions(self) -> Table:
        return Table(self.out / "decisions", keys=["day_no"])

    def flows(self) -> dict[str, StreamFlow]:
        bins = self.frozen_bins(
            lambda: resolve_feature_bins(self.inputs.history(), self.params.drift)
        )
        sink = partial(self._revise, *self.frozen_model(), bins)
        return {
            "decisions": StreamFlow(
                self.source("batch_rows").filter(IS_PRODUCTION), sink
            )
        }

    def result(self) -> DataFrame:
        return self.decisions.read()

    def _revise(
        self,
        model: Model,
        point: OperatingPoint,
        bins: psi.Bins,
        batch_df: DataFrame,
        load_id: int,
    ) -> None:
        valid_df, rejected_df = split_valid_invalid(batch_df)
        dated_df = valid_df.select("*", *aliased_columns(day_no=DAY_NO))
        new_score_counts_df = count_scores_and_labels(
            model.score(dated_df, "day_no", "is_fraud"), "day_no"
        )
        new_bin_counts_df = materialize(
            psi.count_bins(
                to_long_format(dated_df, ["day_no"], FEATURES), ["day_no"], bins.edges
            )
        )
        affected_days_df = (
            new_bin_counts_df.select("day_no").distinct().filter(str(bins.n_rows > 0))
        )

        def append_and_read_counts(name: str, counts_df: DataFrame) -> DataFrame:
            journal = Journal(self.out / name, WEEK_NO).append(counts_df, load_id)
            return lookup_join(
                journal.read_near(affected_days_df),
                affected_days_df,
                ["day_no"],
                "left_semi",
            )

        score_counts_df, bin_counts_df, _ = run_concurrently(
            self.spark,
            lambda: append_and_read_counts("score_counts", new_score_counts_df),
            lambda: append_and_read_counts("bin_counts", new_bin_counts_df),
            lambda: Table(self.out / "quarantine").append(rejected_df, load_id),
        )
        self._decide(score_counts_df, bin_counts_df, point, bins)

    def _decide(
        self,
        score_counts_df: DataFrame,
        bin_counts_df: DataFrame,
        point: OperatingPoint,
        bins: psi.Bins,
    ) -> None:
        drift_df = psi.compute_drift_flags(
            psi.merge_bin_counts(bin_counts_df, ["day_no"]),
            ["day_no"],
            bins,
            self.params.drift,
        )
        summary_df = (
            compute_outcomes_from_counts(
                score_counts_df, "day_no", point.threshold, self.params.costs
            )
            .join(
                drift_df.groupBy("day_no").agg(
                    *aliased_columns(pct_drifted_features=psi.percent_drifted())
                ),
                "day_no",
            )
            .select(
                "day_no",
                "n_rows",
                "label_status",
                "pct_drifted_features",
                "pr_auc",
                "recall",
            )
            .select(
                "*", *aliased_columns(baseline_pr_auc=double(point.baseline_pr_auc))
            )
        )
        self.decisions.upsert(
            decide(summary_df, self.params.limits).drop("baseline_pr_auc")
        )
