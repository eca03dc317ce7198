"""End-to-end workflow from raw transaction history to a retraining recommendation.

Stages exchange data only through the output directory, so each one can also run independently.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import cached_property, partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from scorewarden.config import Parameters, fingerprint
from scorewarden.errors import ContractError, ScorewardenError
from scorewarden.models.store import (
    MODEL_FILE,
    OPERATING_POINT_FILE,
    Model,
    OperatingPoint,
    model_to_document,
    load_operating_point,
)
from scorewarden.operators.column_report import describe_measured
from scorewarden.operators.validation import describe_data
from scorewarden.plans import (
    evaluation,
    ingestion,
    monitoring,
    review,
    scoring,
    training,
)
from scorewarden.plans.stages import Stage
from scorewarden.schema import TABLE_SCHEMAS
from scorewarden.session import run_concurrently, create_local_df
from scorewarden.sources.archive import VIEW_ROLES
from scorewarden.sources.storage import Location
from scorewarden.sources.table import Table

MANIFEST_VERSION = 1
MANIFEST = "run_manifest.json"
RAW_DATA = "raw_data.json"
FEATURE_DRIFT = "feature_drift"
COLUMN_REPORTS = "column_reports"
COLUMN_REPORT_STATUS = "column_report_status.json"

OUTCOME_SCHEMA = """
    batch string, n_rows bigint, threshold double, baseline_pr_auc double, n_flagged bigint,
    pct_drifted_features double, prediction_psi double, pr_auc double, recall double, status string,
    reason_codes array<string>, overall_status string"""


def column_report_table(out: Location) -> Table:
    """Return the table of per-column comparison reports, partitioned by production batch."""
    return Table(out / COLUMN_REPORTS, partition_by="batch")


class Workflow:
    """A single workflow run over ``history``, with its source metadata in ``provenance``.

    If ``frozen`` is a ``(model, model_id)`` pair, that model is used and training is skipped.
    """

    def __init__(
        self,
        history: DataFrame,
        params: Parameters,
        out: Location,
        provenance: Mapping[str, Any],
        frozen: tuple[Model, str] | None = None,
    ):
        self.history = history
        self.params = params
        self.out = out
        self.provenance = provenance
        self.frozen = frozen

    @cached_property
    def stages(self) -> dict[str, Stage]:
        params = self.params
        slices = ingestion.SLICES
        report = ingestion.REPORT
        point_file = OPERATING_POINT_FILE
        validation_outputs = [report, ingestion.TIME_RANGES, ingestion.QUARANTINE]
        column_outputs = [COLUMN_REPORTS, COLUMN_REPORT_STATUS]
        champion_files = [MODEL_FILE, training.CHAMPION]
        candidate_files = [
            training.CANDIDATES,
            *map(training.candidate_file, params.training.candidates),
        ]
        scoring_inputs = [slices, *champion_files, point_file]
        monitor_inputs = [*scoring_inputs, scoring.PREDICTIONS, FEATURE_DRIFT]
        promotion_outputs = [*champion_files, training.COMPARISON, training.PROMOTION]
        threshold_outputs = [point_file, evaluation.TRADE_OFF]
        evaluation_outputs = [
            *(f"{name}.json" for name in VIEW_ROLES),
            evaluation.PR_CURVE,
        ]
        explain_outputs = [evaluation.EXPLANATION, evaluation.CONTRIBUTIONS]
        drift_reports = [
            review.SUMMARY_FILE,
            *map(review.detail_file, params.split.production_names),
        ]
        decision_files = [review.DECISIONS_FILE, review.DECISION_LOG_FILE]
        stages = [
            Stage("identify", self._identify, lambda: self._raw_data, [], [RAW_DATA]),
            Stage(
                "validate",
                self._validate,
                lambda: params.split,
                [RAW_DATA],
                validation_outputs,
            ),
            Stage(
                "ingest",
                self._ingest,
                lambda: [params.split, params.shift],
                [report],
                [slices],
            ),
            Stage(
                "train", self._train, lambda: params.training, [slices], candidate_files
            ),
            Stage(
                "promote",
                self._promote,
                lambda: params,
                [RAW_DATA, *candidate_files],
                promotion_outputs,
            ),
            Stage("adopt", self._adopt, self._frozen_model, [], champion_files),
            Stage(
                "threshold",
                self._threshold,
                lambda: params.costs,
                [slices, *champion_files],
                threshold_outputs,
            ),
            Stage(
                "evaluate",
                self._evaluate,
                lambda: params.costs,
                scoring_inputs,
                evaluation_outputs,
            ),
            Stage(
                "explain",
                self._explain,
                lambda: params.explain,
                scoring_inputs,
                explain_outputs,
            ),
            Stage(
                "score",
                self._score,
                lambda: None,
                scoring_inputs,
                [scoring.PREDICTIONS, scoring.REPORT],
            ),
            Stage(
                "drift",
                self._measure_feature_drift,
                lambda: params.drift,
                [slices],
                [FEATURE_DRIFT],
            ),
            Stage(
                "columns",
                self._report_columns,
                lambda: None,
                [slices, FEATURE_DRIFT],
                column_outputs,
            ),
            Stage(
                "monitor",
                self._monitor,
                lambda: params.costs,
                monitor_inputs,
                drift_reports,
            ),
            Stage(
                "decide",
                self._decide,
                lambda: params.limits,
                [review.SUMMARY_FILE, point_file],
                decision_files,
            ),
            Stage(
                "manifest",
                self._write_manifest,
                lambda: params,
                [RAW_DATA, review.DECISIONS_FILE],
                [MANIFEST],
            ),
        ]
        skipped_stages = ("train", "promote") if self.frozen else ("adopt",)
        return {
            stage.name: stage for stage in stages if stage.name not in skipped_stages
        }

    def run(self) -> set[str]:
        """Run every stage whose outputs are missing or stale, and return the names of those that ran."""
        executed_stages = set()

        def update_stages(*names: str) -> None:
            executed_stages.update(
                [name for name in names if self.stages[name].update(self.out)]
            )

        def update_model_stages() -> None:
            if self.frozen:
                update_stages("adopt", "threshold", "score")
            else:
                update_stages("train", "promote", "threshold")
                run_concurrently(
                    self.out.spark,
                    *(
                        partial(update_stages, name)
                        for name in ("evaluate", "explain", "score")
                    ),
                )

        update_stages("identify", "validate", "ingest")
        run_concurrently(
            self.out.spark,
            update_model_stages,
            partial(update_stages, "drift", "columns"),
        )
        update_stages("monitor", "decide", "manifest")
        return executed_stages

    def run_stage(self, name: str) -> None:
        """Run a single stage on the stored upstream outputs, even if it is already up to date."""
        if name not in self.stages:
            raise ScorewardenError(
                f"no stage is called {name!r}; choose from {', '.join(self.stages)}"
            )
        self.stages[name].run(self.out)

    def outcome(self) -> list[dict]:
        """Return the stored results for each production batch, including all ``OUTCOME_SCHEMA`` fields."""
        report = (self.out / review.DECISIONS_FILE).read_json()
        point = load_operating_point(self.out)
        scoring_reports = {
            row.batch: row.asDict()
            for row in Table(self.out / scoring.REPORT, "json").read().collect()
        }
        return [
            summary
            | decision
            | scoring_reports[summary["batch"]]
            | asdict(point)
            | {"overall_status": report["overall_status"]}
            for summary, decision in zip(
                (self.out / review.SUMMARY_FILE).read_json(),
                report["decisions"],
                strict=True,
            )
        ]

    @cached_property
    def _raw_data(self) -> dict:
        return describe_data(self.history, self.provenance)

    def _frozen_model(self) -> list:
        model, model_id = self.frozen
        return [model_to_document(model), model_id]

    def _slices(self, *names: str) -> DataFrame:
        return (
            ingestion.slice_table(self.out)
            .read(partitions=names)
            .withColumnRenamed("slice_name", "batch")
        )

    def _production(self) -> DataFrame:
        return self._slices(*self.params.split.production_names)

    def _slice_fingerprints(self) -> dict[str, str]:
        return {
            name: metadata["fingerprint"]
            for name, metadata in ingestion.slice_table(self.out)
            .current()
            .notes.items()
        }

    def _slice_register(self) -> DataFrame:
        return create_local_df(
            self.out.spark,
            self._slice_fingerprints().items(),
            "batch string, data_fingerprint string",
        )

    def _calibration(self) -> evaluation.Calibration:
        calibration_df = self._slices("calibration")
        data_fingerprint = self._slice_fingerprints()["calibration"]
        return evaluation.Calibration(
            calibration_df, *training.load_champion(self.out), data_fingerprint
        )

    def _calibrated(self) -> tuple[evaluation.Calibration, OperatingPoint]:
        """Return the calibration and the stored operating point, which must match the current model and calibration slice."""
        calibration = self._calibration()
        return calibration, load_operating_point(self.out, calibration.stamps)

    def _identify(self) -> None:
        (self.out / RAW_DATA).write_json(self._raw_data)

    def _validate(self) -> None:
        ingestion.quarantine_and_validate_history(
            self.history,
            self.params.split,
            self.out,
            self._raw_data["fingerprint_sha256"],
        )

    def _ingest(self) -> None:
        ingestion.write_slices(self.history, self.params, self.out)

    def _adopt(self) -> None:
        training.install_champion(*self.frozen, self.out)

    def _train(self) -> None:
        training.fit_candidates(
            self._slices("train"),
            self._slices("model_valid"),
            self.params.training,
            self.out,
        )

    def _promote(self) -> None:
        empty_versions_df = create_local_df(
            self.out.spark, [], TABLE_SCHEMAS["model_versions"]
        )
        training.promote_best(
            empty_versions_df, (self.out / RAW_DATA).read_json(), self.params, self.out
        )

    def _threshold(self) -> None:
        evaluation.choose_operating_point(
            self._calibration(), self.params.costs, self.out
        )

    def _evaluate(self) -> None:
        calibration, point = self._calibrated()
        evaluation.evaluate_views(
            calibration, point.threshold, self.params.costs, self.out
        )

    def _explain(self) -> None:
        calibration, _ = self._calibrated()
        evaluation.explain_sample(calibration, self.params.explain, self.out)

    def _score(self) -> None:
        calibration, point = self._calibrated()
        scoring.BatchScorer(
            self._production(),
            self._slice_register(),
            calibration.model,
            point,
            self.out,
        ).run()

    def _measure_feature_drift(self) -> None:
        drift_df = monitoring.compute_feature_drift(
            self._slices("train"), self._production(), self.params.drift
        )
        Table(self.out / FEATURE_DRIFT).replace(drift_df)

    def _report_columns(self) -> None:
        """Write the column reports. They are informational, so a failure is recorded without failing the workflow."""
        report_table = column_report_table(self.out)
        failure = None
        try:
            drift_df = Table(self.out / FEATURE_DRIFT).read()
            report_table.replace(
                describe_measured(self._slices("train"), self._production(), drift_df)
            )
        except (PySparkException, Py4JJavaError, ScorewardenError) as error:
            failure = {"status": "failed", "error": str(error)}
        batches = self._slice_fingerprints().keys() & set(
            self.params.split.production_names
        )
        (self.out / COLUMN_REPORT_STATUS).write_json(
            dict.fromkeys(batches, failure or {"status": "generated"})
        )

    def _monitor(self) -> None:
        calibration, point = self._calibrated()
        predictions_df = scoring.prediction_table(self.out).read()
        reference_dfs = self._slices("train"), calibration.model.score(calibration.rows)
        eligibility, metrics = run_concurrently(
            self.out.spark,
            lambda: monitoring.BatchEligibility.check(
                self._production(), predictions_df, self._slice_register(), point
            ),
            lambda: monitoring.compute_prediction_metrics(
                predictions_df, *reference_dfs, point.threshold, self.params.costs
            ),
        )
        if rejected := eligibility.refusals.first():
            raise ContractError(
                f"the stored batch {rejected.batch} fails its checks ({rejected.reason})"
            )
        drift_df = Table(self.out / FEATURE_DRIFT).read()
        details = monitoring.with_feature_detail(
            monitoring.summarize_batches(drift_df, metrics, eligibility, point),
            drift_df,
        )
        review.write_drift_reports(
            details, self.params.split.production_names, self.out
        )

    def _decide(self) -> None:
        review.write_decisions(
            load_operating_point(self.out), self.params.limits, self.out
        )

    def _write_manifest(self) -> None:
        data_summary = (self.out / RAW_DATA).read_json()
        parameters = {
            "values": asdict(self.params),
            "fingerprint_sha256": fingerprint(self.params),
        }
        (self.out / MANIFEST).write_json(
            {
                "schema_version": MANIFEST_VERSION,
                "data": data_summary,
                "parameters": parameters,
            }
        )
