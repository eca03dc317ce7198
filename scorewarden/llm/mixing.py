"""Mix sources to target weights by Sainte-Laguë apportionment, using built-in Spark functions.

The word budget is split into equal-sized blocks. Blocks are allocated to sources by the highest quotients of their
targets, and then to each source's shards in the same way, by shard size. Each shard uses circular sampling: documents
are ordered by a seeded hash, and the quota is read as consecutive blocks from a seeded offset, wrapping around for
each additional epoch. Sample counts within a shard therefore differ by at most one, and at most two of its documents
are partially sampled.

Planning shuffles document sizes rather than text, and large sources are split across many shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import (
    constant,
    double,
    aliased_columns,
    safe_divide,
    text,
)
from scorewarden.llm.corpus import DOCUMENT_KEY, TEXT, WORD_PATTERN
from scorewarden.operators.joins import salted_join
from scorewarden.operators.ordering import with_rank
from scorewarden.session import materialize

# Null-safe join key for the source. Sorts by code point, nulls last.
SOURCE_KEY = "named_struct('nameless', source IS NULL, 'source', string(source))"
MAX_SHARDS_PER_SOURCE = 1 << 16


@dataclass(frozen=True)
class MixSettings:
    """The word budget is ``budget_share`` times the corpus size. No text is sampled more than ``max_epochs`` times."""

    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 32
    shard_documents: int = 2048
    seed: int = 42


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    sources = materialize(docs.select(*aliased_columns(origin=SOURCE_KEY)).distinct())
    weight_expr = f"{constant(list(weight_cycle), 'array<double>')}[int((rank - 1) % {len(weight_cycle)})]"
    return with_rank(sources, [], ["origin.nameless", "origin.source"]).select(
        "origin.source", *aliased_columns(weight=weight_expr)
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

    ``weights`` has the columns ``source`` and ``weight``. Sources without a positive weight are not sampled, and null
    is treated as a regular source. Targets split the budget by weight, capped at ``max_epochs`` times the source size;
    the excess is redistributed to the other sources. ``taken`` is the number of words sampled from the row across all
    epochs. Null or blank text has size 0, duplicate rows are sampled evenly, and quotient ties go to the first source
    or shard. Other columns are ignored, and empty input yields an empty plan.
    """
    taken_per_row = "transform(sequence(0L, n_rows - 1), i -> (taken + i) div n_rows)"
    plan = _build_sampling_plan(docs, weights, settings)
    taken_cols = aliased_columns(taken=f"explode({taken_per_row})")
    return plan.select(
        "key.doc_id", "size", "source_size", "target", *taken_cols, "origin.source"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mixed corpus, replicating each row with all its columns according to ``plan_mix``.

    Texts are never truncated, so partially sampled documents (at most two per shard) are rounded to whole copies.
    Texts with no words are dropped.
    """
    plan = _build_sampling_plan(docs, weights, settings).filter("taken > 0")
    copy_counts = plan.select(
        "origin", "key", *aliased_columns(copies="int(round(taken / (size * n_rows)))")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        *aliased_columns(origin=SOURCE_KEY, key=DOCUMENT_KEY),
    )
    return salted_join(keyed_docs, copy_counts, ["origin", "key"]).selectExpr(
        "inline(array_repeat(document, copies))"
    )


def allocate_sainte_lague(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight_col: str,
    total_seats_col: str,
) -> DataFrame:
    """Add ``seats`` by allocating each group's total seats to the highest quotients ``weight / (2 * seat - 1)``.

    Each row's allocation is within half a seat of its share under a common divisor, which gives a lower and an upper
    bound. Only the few seats between these bounds are ranked, so the cost is independent of the total seat count.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    share = safe_divide(weight_col, f"sum({weight_col}) OVER ({partition_by})")
    margin = f"count(*) OVER ({partition_by}) / 2"
    min_seats = f"floor({share} * ({total_seats_col} - {margin}) - 0.5D)"
    max_seats = f"ceil({share} * ({total_seats_col} + {margin}) + 0.5D)"
    with_bounds = df.select(
        "*", *aliased_columns(_safe=f"greatest({min_seats}, 0)", _most=max_seats)
    )
    with_bounds = with_bounds.select(
        "*",
        *aliased_columns(_open=f"{total_seats_col} - sum(_safe) OVER ({partition_by})"),
    )
    candidate_seats = with_bounds.select(
        "*", *aliased_columns(_seat="explode(sequence(_safe + 1, _most))")
    )
    rank_expr = f"row_number() OVER ({partition_by} ORDER BY {weight_col} / (2 * _seat - 1) DESC, {id_col}, _seat)"
    ranked = candidate_seats.select(
        "*", *aliased_columns(_won=f"{weight_col} > 0 AND {rank_expr} <= _open")
    )
    return ranked.groupBy(*df.columns).agg(
        *aliased_columns(seats="max(_safe) + count_if(_won)")
    )


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Build a plan with one row per document and source, aggregated over its ``n_rows`` duplicates."""
    size_expr = f"bigint(coalesce(regexp_count({TEXT}, {text(WORD_PATTERN)}), 0))"
    doc_sizes = docs.select(
        *aliased_columns(origin=SOURCE_KEY, key=DOCUMENT_KEY, size=size_expr)
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("origin", "key", "size").agg(
            *aliased_columns(n_rows="count(*)")
        )
    )
    sources = materialize(_source_quotas(doc_sizes, weights, settings))

    sharded_docs = salted_join(
        doc_sizes, sources.select("origin", "n_shards"), ["origin"]
    )
    shard_expr = f"pmod(xxhash64(key, {settings.seed}), n_shards)"
    sharded_docs = materialize(
        sharded_docs.select(*doc_sizes.columns, *aliased_columns(shard=shard_expr))
    )
    shards = (
        sharded_docs.groupBy("origin", "shard")
        .agg(*aliased_columns(ring="sum(size * n_rows)"))
        .join(sources, "origin")
    )
    shards = allocate_sainte_lague(shards, ["origin"], "shard", "ring", "source_blocks")
    first_block = f"pmod(xxhash64(origin, shard, {settings.seed}), ring div {settings.block_words} + 1)"
    quota_expr = f"least(seats * {settings.block_words}, ring * {settings.max_epochs})"
    shards = shards.select(
        "*",
        *aliased_columns(
            start=f"{first_block} * {settings.block_words}", quota=quota_expr
        ),
    )

    window = f"PARTITION BY origin, shard ORDER BY xxhash64({settings.seed}, key), key"
    with_offsets = sharded_docs.select(
        "*",
        *aliased_columns(offset=f"sum(size * n_rows) OVER ({window}) - size * n_rows"),
    )
    taken_expr = f"IF(size = 0, 0, {_words_covered('start + quota')} - {_words_covered('start')})"
    return with_offsets.join(shards, ["origin", "shard"]).select(
        "*", *aliased_columns(taken=taken_expr)
    )


def _words_covered(end_offset: str) -> str:
    """Build a SQL expression counting a document's words before ``end_offset`` in its shard, including wraparounds."""
    partial_epoch_words = (
        f"least(greatest(({end_offset}) % ring - offset, 0), size * n_rows)"
    )
    return f"((({end_offset}) div ring) * size * n_rows + {partial_epoch_words})"


def _source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, target, block count and shard count.

    Targets are computed by water-filling: sources reach their cap in order of cap per unit weight. Each position in
    that order gives a candidate level, the remaining words per unit weight if only the preceding sources are capped.
    The highest candidate is the final level. The unpartitioned windows process only one row per source.
    """
    n_shards_expr = (
        f"least(ceil(count(*) / {settings.shard_documents}), {MAX_SHARDS_PER_SOURCE})"
    )
    sources = doc_sizes.groupBy("origin").agg(
        *aliased_columns(source_size="sum(size * n_rows)", n_shards=n_shards_expr)
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(*aliased_columns(origin=SOURCE_KEY))
        .agg(*aliased_columns(weight="double(max(weight))"))
    )
    sources = sources.join(weights, "origin", "left").fillna(0, "weight")

    cap = f"source_size * {settings.max_epochs}"
    order_by = "ORDER BY try_divide(source_size, weight) NULLS LAST, origin"
    budget = f"{double(settings.budget_share)} * sum(source_size) OVER ()"
    preceding_caps = f"sum({cap}) OVER ({order_by} ROWS UNBOUNDED PRECEDING) - {cap}"
    remaining_weight = f"sum(weight) OVER ({order_by} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    levels = sources.select(
        "*",
        *aliased_columns(
            level=safe_divide(f"{budget} - ({preceding_caps})", remaining_weight)
        ),
    )
    targets = levels.select(
        *sources.columns,
        *aliased_columns(target=f"least({cap}, weight * max(level) OVER ())"),
    )
    targets = targets.select(
        "*",
        *aliased_columns(
            house=f"bigint(round(sum(target) OVER () / {settings.block_words}))"
        ),
    )
    return allocate_sainte_lague(
        targets, [], "origin", "target", "house"
    ).withColumnRenamed("seats", "source_blocks")
