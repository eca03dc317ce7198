"""Base class for streaming jobs: file sources, query lifecycle, and artifacts pinned on the first run."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from scorewarden.config import Parameters
from scorewarden.models.store import (
    Model,
    OperatingPoint,
    model_to_document,
    model_from_document,
    load_promoted_model,
    load_registered_operating_point,
)
from scorewarden.operators.psi import Bins
from scorewarden.plans.merges import split_into_loads
from scorewarden.schema import TABLE_SCHEMAS
from scorewarden.session import run_concurrently
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location

MICRO_BATCH_BYTES_PER_CORE = 1 << 30


class StreamFlow(NamedTuple):
    """A streaming DataFrame and its ``foreachBatch`` sink, which receives each micro-batch and its ID."""

    stream: DataFrame
    sink: Callable[[DataFrame, int], object]
    output_mode: str = "append"


class StreamJob(ABC):
    """Processes files that land in ``<inbox>/<table>``. ``inputs`` provides the model registry and reference data."""

    tables: ClassVar[tuple[str, ...]]

    def __init__(
        self, inputs: InputReader, inbox: Location, out: Location, params: Parameters
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.inbox = inbox
        self.out = out
        self.params = params

    @abstractmethod
    def flows(self) -> dict[str, StreamFlow]:
        """Return the job's streams, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            flow.stream.writeStream.outputMode(flow.output_mode)
            .option("checkpointLocation", (self.out / f"_checkpoints/{name}").uri)
            .foreachBatch(flow.sink)
            .trigger(**trigger)
            .start()
            for name, flow in self.flows().items()
        ]

    def run(self, every: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop the others and raise its error."""
        queries = self.start(every)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def replay(self, n_deliveries: int = 2) -> DataFrame:
        """Backfill from the stored tables, delivering rows out of order and restarting the job for each delivery.

        Rows already in the inbox are skipped, so rerunning resumes an interrupted replay and picks up new rows.
        """
        existing = {
            table: self.delivered(table)
            for table in self.tables
            if (self.inbox / table).names()
        }
        for index in range(n_deliveries):
            loads = {
                table: self.deliveries(table, n_deliveries)[index]
                for table in self.tables
            }
            loads |= {
                table: self.without(loads[table], delivered_df)
                for table, delivered_df in existing.items()
            }
            name = f"replay-{uuid.uuid4().hex}"
            run_concurrently(
                self.spark,
                *(
                    partial(self.deliver, table, name, df)
                    for table, df in loads.items()
                ),
            )
            self.run()
        return self.result()

    def delivered(self, table: str) -> DataFrame:
        """Return the data currently in the inbox for ``table``."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            (self.inbox / table).uri, recursiveFileLookup=True
        )

    def without(self, df: DataFrame, delivered_df: DataFrame) -> DataFrame:
        return df.exceptAll(delivered_df)

    def deliveries(self, table: str, n_deliveries: int) -> list[DataFrame]:
        return split_into_loads(self.inputs.table(table), n_deliveries)

    def deliver(self, table: str, name: str, df: DataFrame) -> None:
        """Atomically write ``df`` to the inbox, unless a delivery with this name already exists."""
        target = (self.inbox / table).as_folder() / name
        staging = self.inbox / f"_drafts/{uuid.uuid4().hex}"
        if not target.exists():
            self.write_files(df, staging)
            staging.publish_as(target)

    def write_files(self, df: DataFrame, folder: Location) -> None:
        df.write.parquet(folder.uri)

    def source(self, table: str) -> DataFrame:
        folder = (self.inbox / table).as_folder()
        return (
            self.reader()
            .schema(TABLE_SCHEMAS[table])
            .parquet(folder.uri, recursiveFileLookup=True)
        )

    def reader(self) -> DataStreamReader:
        """Return a reader that caps micro-batch size, so an interruption during a backlog repeats only one batch."""
        max_bytes = (
            MICRO_BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self.spark.readStream.option("maxBytesPerTrigger", max_bytes)

    def frozen_bins(self, fit: Callable[[], Bins]) -> Bins:
        """Return the bins fitted on the first run. Changing them after a restart would invalidate earlier counts."""
        return Bins(**self._frozen("bins", lambda: asdict(fit())))

    def frozen_point(self, model_id: str) -> OperatingPoint:
        return OperatingPoint(
            **self._frozen(
                "point",
                lambda: asdict(load_registered_operating_point(self.inputs, model_id)),
            )
        )

    def frozen_model(self) -> tuple[Model, OperatingPoint]:
        """Return the promoted model and its operating point, as pinned on the first run."""

        def build_snapshot() -> dict:
            model, point = load_promoted_model(self.inputs, self.params.models)
            return {"model": model_to_document(model), "point": asdict(point)}

        snapshot = self._frozen("model", build_snapshot)
        return model_from_document(snapshot["model"]), OperatingPoint(
            **snapshot["point"]
        )

    def _frozen(self, name: str, factory: Callable[[], dict]) -> dict:
        file = self.out / f"frozen_{name}.json"
        if not file.exists():
            file.create_json(factory())
        return file.read_json()
