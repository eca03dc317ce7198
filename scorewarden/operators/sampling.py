"""Exact-size samples that don't depend on row order, file layout or cluster size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import aliased_columns
from scorewarden.functions.hashing import sampling_hash
from scorewarden.operators.joins import lookup_join


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, adding ``sample_no`` and ``group_size``.

    Selects the rows with the lowest sampling hashes. A first pass counts the hashes in log2 buckets and finds the
    exact cutoff bucket at which each group has enough rows. Only rows up to that cutoff, at most about twice the
    sample size, are sorted.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    hashed_df = df.select(
        "*",
        *aliased_columns(
            _number=sampling_hash([*keys, *id_columns], seed),
            _magnitude="int(log2(_number + 1D))",
        ),
    )
    cutoffs_df = (
        hashed_df.groupBy(*keys, "_magnitude")
        .agg(*aliased_columns(n="count(*)"))
        .select(
            "*",
            *aliased_columns(
                n_lower=f"sum(n) OVER ({partition_clause} ORDER BY _magnitude) - n"
            ),
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                group_size="sum(n)",
                _cutoff=f"max(IF(n_lower < {sample_size}, _magnitude, NULL))",
            )
        )
    )
    rank_expr = f"row_number() OVER ({partition_clause} ORDER BY _number, {', '.join(id_columns)})"
    return (
        lookup_join(hashed_df, cutoffs_df, keys)
        .filter("_magnitude <= _cutoff")
        .select(*df.columns, "group_size", *aliased_columns(sample_no=rank_expr))
        .filter(f"sample_no <= {sample_size}")
    )
