"""Spark session setup and helpers for the shared directory, checkpointing, bounded collects and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewarden.errors import ScorewardenError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Target maximum partition size, as a multiple of the minimum size that justifies a task.
TASK_SIZE_SPAN = 500

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with every distinct row or payment, so keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A workflow repeats many query plans, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Resource sizing and the shared directory come from the cluster configuration."""
    builder = SparkSession.builder.appName("scorewarden")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and make it the checkpoint directory if none is set.

    Only a local session can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ScorewardenError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="scorewarden-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/scorewarden-{uuid.uuid4().hex}"
    )


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive relative to its input size.

    Dynamic allocation may leave few cores active, so the configured shuffle partition count acts as a lower bound.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_evenly(
    df: DataFrame, n_rows: int, min_partition_rows: int
) -> DataFrame:
    """Repartition evenly before expensive per-row work: one partition per core, unless they would be too small or large."""
    partitions_by_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // min_partition_rows
    )
    return df.repartition(
        max(1, partitions_by_cores, n_rows // (TASK_SIZE_SPAN * min_partition_rows))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it can be reused even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ScorewardenError(f"more than {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so its size is known and scanning it starts no Python worker.

    Each row is a sequence in column order or a mapping by column name. Extra keys are ignored; missing ones become null.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group, and return their results in order."""
    return list(iter_concurrent_results(spark, *actions))


def iter_concurrent_results(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[Any]:
    """Like ``run_concurrently``, but yield each result as soon as it and all earlier results are available."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
