"""Shared utilities for the text operators: the document key, Arrow UDF wrappers and Parquet I/O."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.llm.kernels.text import text_chunk_slices
from scorewarden.session import resolve_output_dir

TEXT = "CAST(text AS string)"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Duplicates of a document share this key. A struct is never null, so it works as a join key even if doc_id is null.
DOCUMENT_KEY = f"named_struct('doc_id', doc_id, 'text_hash', xxhash64({TEXT}))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize_as_parquet(
    df: DataFrame, *partition_by: str, path: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, by default to the shared directory, and read it back.

    Unlike a checkpoint, the output is compressed and columnar, which matters for corpus-sized data.
    """
    path = resolve_output_dir(df.sparkSession, path)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns, replacing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.select("*", struct.alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a kernel to the ``text`` column, in chunks small enough for its intermediate arrays to fit in CPU cache."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    # The UDF is deterministic, but marking it so would let the optimizer duplicate it in every filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(F.expr(TEXT))


def sum_sparse_entries(entries_df: DataFrame, length: int) -> np.ndarray:
    """Sum integer ``value`` by ``position`` into a dense vector. Integer sums are independent of task order."""
    sums = entries_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(length, np.int64)
    vector[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return vector
