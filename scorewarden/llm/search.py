"""Exact and approximate maximum inner product search (MIPS).

Queries and candidates are DataFrames with an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. For both searches:

- A query never matches its own id. Ties go to the smaller id, and a query with fewer than k candidates gets them all.
- A row is dropped if its id or vector is null, or if a component is null or not finite.
- Shorter vectors are zero-padded.
- Duplicate candidate rows are ranked separately. Queries are deduplicated by id, keeping the smallest vector.
- The result is empty if there are no queries or no candidates.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task searches one block
against one shard and emits only its local top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scorewarden.functions.expressions import double, all_finite, aliased_columns
from scorewarden.llm.kernels import projected, vertical
from scorewarden.session import materialize

# Sizes of a candidate shard and a query block, in total vector components.
SHARD_VALUES = 1 << 22
MIN_BLOCK_VALUES = 1 << 11
MAX_BLOCK_VALUES = 1 << 20
MIN_SHARDS = 2

Kernel = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, ...]
]


def quantize_vectors(vectors: DataFrame, scale: float = 1024) -> DataFrame:
    """Drop invalid rows and quantise each component x to the 64-bit integer ``floor(scale * x)``."""
    return _filter_valid_vectors(vectors).select(
        "vec_id",
        *aliased_columns(
            embedding=f"transform(embedding, x -> floor({double(scale)} * x))"
        ),
    )


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_dimensions: int = 8
) -> DataFrame:
    """Return each query's top ``k`` inner products over integer vectors, such as those from ``quantize_vectors``.

    Scores accumulate one block of dimensions at a time, and a candidate is pruned once the remaining dimensions can't
    bring it into the top ``k``. Scores that overflow are clamped to the 64-bit range.
    """
    kernel = partial(vertical.top_inner_products, block_dimensions=block_dimensions)
    return _search_in_blocks(
        _filter_valid_vectors(queries, "bigint"),
        _filter_valid_vectors(candidates, "bigint"),
        k,
        kernel,
        "bigint",
    )


def approximate_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    dimensions: int = 8,
    confidence: float = 0.97,
    seed: int = 42,
) -> DataFrame:
    """Return each query's top ``k`` inner products, finding each with probability at least ``confidence``.

    Every candidate is projected to a few ``dimensions`` and indexed in its shard's kd-tree; no training is needed. A
    query verifies its projected neighbours, nearest first, until a chi-square test shows that a better match is
    unlikely. Scores are exact, in double precision. Zero vectors are excluded.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    ratio = projected.chi_square_quantile(confidence, dimensions)
    kernel = partial(
        projected.top_inner_products,
        dimensions=dimensions,
        critical_ratio=ratio,
        seed=seed,
    )
    queries, candidates = (
        _filter_valid_vectors(df).filter("exists(embedding, x -> x != 0)")
        for df in (queries, candidates)
    )
    return _search_in_blocks(queries, candidates, k, kernel, "double")


def _filter_valid_vectors(
    vectors: DataFrame, component_type: str = "double"
) -> DataFrame:
    is_valid = f"vec_id IS NOT NULL AND forall(CAST(embedding AS array<double>), x -> {all_finite('x')})"
    cast_columns = aliased_columns(
        vec_id="bigint(vec_id)", embedding=f"CAST(embedding AS array<{component_type}>)"
    )
    return vectors.filter(is_valid).select(*cast_columns)


def _search_in_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, kernel: Kernel, score_type: str
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        queries.groupBy("vec_id").agg(*aliased_columns(embedding="min(embedding)"))
    )
    # At most k duplicates of a row can appear in a result, so drop the rest to limit shard skew.
    duplicate_counts = candidates.groupBy("vec_id", "embedding").count()
    row = "struct(vec_id, embedding)"
    candidates = materialize(
        duplicate_counts.selectExpr(
            f"inline(array_repeat({row}, int(least(count, {k}))))"
        )
    )

    def search_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_query", "descending"), ("vec_id", "ascending")])
        ids = table["vec_id"].to_numpy()
        lengths = pc.list_value_length(table["embedding"]).to_numpy()
        values = pc.list_flatten(table["embedding"]).to_numpy()
        matrix = np.zeros((len(ids), max(1, lengths.max())), values.dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        n = pc.sum(table["is_query"]).as_py()
        empty_result = (ids[:0], ids[:0], values[:0])
        result = (
            kernel(ids[:n], matrix[:n], ids[n:], matrix[n:], k)
            if 0 < n < len(ids)
            else empty_result
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), result)))

    matches = _partition_into_grid(queries, candidates).groupBy("cell")
    matches = matches.applyInArrow(
        search_cell, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return matches.select(
        "query_id", *aliased_columns(rank=rank), "vec_id", "score"
    ).filter(f"rank <= {k}")


def _partition_into_grid(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate both inputs across a grid of query blocks by candidate shards, with one partition per cell.

    Adding shards makes pruning less effective in all of them, so parallelism comes from smaller query blocks instead.
    """
    size_expr = "coalesce(sum(1 + size(embedding)), 1)"
    query_values, candidate_values = (
        df.selectExpr(size_expr).first()[0] for df in (queries, candidates)
    )
    n_shards = max(MIN_SHARDS, math.ceil(candidate_values / SHARD_VALUES))
    target_blocks = 2 * queries.sparkSession.sparkContext.defaultParallelism / n_shards
    n_blocks = math.ceil(
        max(
            query_values / MAX_BLOCK_VALUES,
            min(target_blocks, query_values / MIN_BLOCK_VALUES),
        )
    )

    def assign_cells(
        vectors: DataFrame, is_query: bool, block: str, shard: str
    ) -> DataFrame:
        replicated = vectors.select(
            "*", *aliased_columns(is_query=str(is_query), block=block, shard=shard)
        )
        return replicated.select(
            "vec_id",
            "embedding",
            "is_query",
            *aliased_columns(cell=f"int(block * {n_shards} + shard)"),
        )

    hash_bucket = "pmod(xxhash64(vec_id, embedding), {})".format
    all_buckets = "explode(sequence(0, {} - 1))".format
    grid = assign_cells(queries, True, hash_bucket(n_blocks), all_buckets(n_shards))
    grid = grid.unionByName(
        assign_cells(candidates, False, all_buckets(n_blocks), hash_bucket(n_shards))
    )
    return grid.repartitionById(n_blocks * n_shards, "cell")
