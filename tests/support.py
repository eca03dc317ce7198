"""Test helpers for comparing results, running SQL in DuckDB, and building small tables."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from scorewarden.operators import joins, ordering
from scorewarden.schema import COMPONENTS, TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 3)


@contextmanager
def lowered_size_limits() -> Iterator[None]:
    """Force small inputs onto the large-table code paths: many range partitions, no broadcasts, and salted joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_RANGE_ROWS", 4)
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 20)
        yield


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / name)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write the given rows as Parquet tables and return the directory path. Missing fields are written as null.

    The model registry and tree nodes default to the test data; all other tables default to empty.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        if name in tables or name not in ("model_versions", "tree_nodes"):
            table = pa.Table.from_pylist(list(tables.get(name, [])), table.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def payment(txn_id: int, **values: Any) -> dict:
    """Build a valid, non-fraud payment row for the history or a batch, with optional field overrides."""
    defaults = {
        "batch": "prod_1",
        "row_position": txn_id,
        "time_s": float(txn_id),
        "amount": 1.0,
        "is_fraud": 0,
    }
    return {
        "txn_id": txn_id,
        "arrived_at": START_TIME,
        **defaults,
        **dict.fromkeys(COMPONENTS, 0.0),
        **values,
    }


def make_prediction(txn_id: int, proba: float | None, **values: Any) -> dict:
    """Build the prediction row the live model would log for ``payment(txn_id)``, with optional field overrides."""
    metadata = {
        "operating_threshold": 0.62,
        "promoted_model_id": "gateway:v4",
        "batch_data_fingerprint": "stamp",
    }
    return (
        payment(txn_id)
        | metadata
        | {"proba": proba, "pred": int((proba or 0) >= 0.62), "scored_at": START_TIME}
        | values
    )


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


@contextmanager
def described_as(spark: SparkSession, description: str) -> Iterator[None]:
    """Set this thread's Spark job description so that ``get_executed_plans`` can find its queries."""
    spark.sparkContext.setJobDescription(description)
    try:
        yield
    finally:
        spark.sparkContext.setJobDescription(None)


def get_executed_plans(spark: SparkSession, description: str) -> list[str]:
    """Return the physical plans still in the status store for a job description, including intermediate queries."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    java_executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        executions
    )
    return [
        execution.physicalPlanDescription()
        for execution in java_executions
        if execution.description() == description
    ]


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and return the maximum number of shuffle rows read by a single task."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    store = context.statusStore()
    tasks = [
        task
        for job in jobs
        for stage in job.stageIds
        for task in as_list(store.taskList(stage, 0, 1000))
    ]
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def assert_same_rows(result: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    result = collect_rows(result) if isinstance(result, DataFrame) else result
    assert len(result) == len(
        expected
    ), f"{len(result)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(result, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), value) for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return (
            math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(actual)
            and math.isnan(wanted)
        )
    return actual == wanted and type(actual) is type(wanted)
