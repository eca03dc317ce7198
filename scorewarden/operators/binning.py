"""Assign values to bins and unpivot wide DataFrames to long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import constant, aliased_columns


def with_bin(
    df: DataFrame, output_column: str, value: str, edges: str, max_edges: int
) -> DataFrame:
    """Add a bin index column: the number of ``edges`` (a sorted array expression) at or below ``value``.

    This is a binary search unrolled into one projection per step. Unlike a lambda over the array it stays in
    whole-stage code generation, and unlike a chain of comparisons its size is logarithmic in the number of edges.
    """
    steps = {"_needle": value, "_edges": edges}
    bin_index = "0"
    for bit in reversed(range(max_edges.bit_length())):
        stride = 1 << bit
        steps[f"_found_{bit}"] = (
            f"{bin_index} + IF(_needle >= get(_edges, {bin_index} + {stride - 1}), {stride}, 0)"
        )
        bin_index = f"_found_{bit}"
    return df.select("*", *aliased_columns(**steps, **{output_column: bin_index})).drop(
        *steps
    )


def with_fixed_bin(
    df: DataFrame, output_column: str, value: str, edges: Sequence[float]
) -> DataFrame:
    """Apply ``with_bin`` using the same edges for every row."""
    return with_bin(
        df, output_column, value, constant(list(edges), "array<double>"), len(edges)
    )


def with_column_bin(
    long_df: DataFrame, output_column: str, edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Apply ``with_bin`` to the output of ``to_long_format``, using one list of edges per column."""
    return with_bin(
        long_df,
        output_column,
        "value",
        per_column(edges, "array<double>"),
        max(map(len, edges)),
    )


def to_long_format(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and column, containing ``keys``, ``column_no`` and ``value``."""
    values = ", ".join(f"double({column})" for column in columns)
    # Build the array in a separate projection. Otherwise each column becomes a parameter of one generated method,
    # exceeding the JIT compiler's limit.
    packed = df.selectExpr(*keys, f"array({values}) AS _values")
    # The array is never empty, but without "outer" Spark would evaluate it a second time to check.
    return packed.selectExpr(
        "*", "posexplode_outer(_values) AS (column_no, value)"
    ).drop("_values")


def per_column(values: Sequence, data_type: str) -> str:
    """Return SQL that indexes ``values`` by a long-format row's ``column_no``."""
    return f"{constant(list(values), f'array<{data_type}>')}[column_no]"
