"""Near-duplicate detection using SimHash fingerprints and a self-join of their binary trie.

Two fingerprints can be within a Hamming distance only if their prefixes are, so trie nodes are traversed in pairs and
pruned once their prefixes differ in too many bits. Spark traverses the top of the trie as a DataFrame of node pairs.
Once both subtrees of a pair are small enough, a single task traverses them to the leaves. Duplicates share one leaf,
and dense branches are split further before being assigned to tasks, so task size does not grow with duplicate count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import aliased_columns
from scorewarden.llm.components import connected_components
from scorewarden.llm.corpus import DOCUMENT_KEY, apply_text_kernel
from scorewarden.llm.kernels.simhash import fingerprints, spanning_edges
from scorewarden.operators.joins import first_per_key, salted_join
from scorewarden.session import create_local_df, materialize, parallelism

HASH_SEED = 42
# Number of trie levels that Spark traverses per iteration.
STRIDE_BITS = 4
# Maximum number of fingerprints in a subtree assigned to a task; must be at least 2 ** STRIDE_BITS.
SUBTREE_SIZE = 1 << 17


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null or blank text has fingerprint 0, which is matched like any other. Tied bit votes resolve to 0.
    Fingerprints match if their Hamming distance is at most ``max_distance``. A component contains all transitively
    matched rows, including duplicates, and is identified by its smallest ``doc_id``, which is null only if all its IDs
    are null. Other input columns are ignored.
    """
    fingerprinted = _compute_fingerprints(docs, shingle_words)
    grouped = salted_join(
        fingerprinted, _find_components(fingerprinted, max_distance), ["fingerprint"]
    )
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        *aliased_columns(component_id="head.key.doc_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ID in each ``find_near_duplicate_groups`` component, with all its columns.

    Ties are broken by the hash of the text, then by the hash of the whole row.
    """
    components = _find_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = components.filter("first = head").select("head.key")
    keyed_docs = docs.select(
        F.struct("*").alias("document"), F.expr(DOCUMENT_KEY).alias("key")
    )
    deduplicated = first_per_key(keyed_docs, ["key"], "xxhash64(string(document))")
    return deduplicated.join(canonical_keys, "key", "left_semi").select("document.*")


def build_hamming_edges(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``one``, ``other``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """

    def traverse_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subtrees in zip(*batch.columns):
                src, dst = spanning_edges(
                    *(subtree.values.to_numpy() for subtree in subtrees), max_distance
                )
                yield pa.record_batch({"one": src, "other": dst})

    pairs = reduce(DataFrame.union, _iter_subtree_pairs(leaves, max_distance))
    return pairs.mapInArrow(traverse_subtrees, "one bigint, other bigint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = apply_text_kernel(
        partial(fingerprints, shingle_words=shingle_words, seed=HASH_SEED), "bigint"
    )
    return materialize(
        docs.select(F.expr(DOCUMENT_KEY).alias("key"), fingerprint.alias("fingerprint"))
    )


def _find_components(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document and its component's ``head`` and size.

    ``head`` is the canonical document of the component.
    """
    first_doc_expr = "min(struct(key.doc_id IS NULL AS nameless, key))"
    leaves = materialize(
        rows.groupBy("fingerprint").agg(
            *aliased_columns(first=first_doc_expr, n_rows="count(*)")
        )
    )
    roots = connected_components(
        build_hamming_edges(leaves, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled = leaves.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    labeled = materialize(labeled)
    components = labeled.groupBy("root").agg(
        *aliased_columns(head="min(first)", component_size="sum(n_rows)")
    )
    return salted_join(labeled, components, ["root"]).select(
        "fingerprint", "first", "head", "component_size"
    )


def _iter_subtree_pairs(leaves: DataFrame, max_distance: int) -> Iterator[DataFrame]:
    """Traverse the top of the trie, yielding at each depth the leaves of node pairs small enough for a single task."""
    pairs = create_local_df(leaves.sparkSession, [(0, 0)], "one bigint, other bigint")
    for depth in count(STRIDE_BITS, STRIDE_BITS):
        prefixed = leaves.select(
            "fingerprint",
            *aliased_columns(node=f"shiftrightunsigned(fingerprint, {64 - depth})"),
        )
        child_pairs = materialize(
            _expand_child_pairs(pairs, prefixed.groupBy("node").count(), max_distance)
        )
        n_small, n_large = child_pairs.selectExpr(
            "count_if(small)", "count_if(NOT small)"
        ).first()
        if n_small or not n_large:
            yield _join_leaves(child_pairs.filter("small"), prefixed)
        if not n_large:
            return
        pairs = child_pairs.filter("NOT small")


def _expand_child_pairs(
    pairs: DataFrame, node_sizes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs of non-empty nodes one stride deeper whose prefixes are still within ``max_distance``."""
    fan_out = 2**STRIDE_BITS
    for side in ("one", "other"):
        pairs = pairs.withColumn(
            side,
            F.expr(
                f"explode(sequence({side} * {fan_out}, ({side} + 1) * {fan_out} - 1))"
            ),
        )
    pairs = pairs.filter(f"one <= other AND bit_count(one ^ other) <= {max_distance}")
    for side in ("one", "other"):
        pairs = pairs.join(node_sizes.toDF(side, f"{side}_size"), side)
    return pairs.select(
        "one",
        "other",
        *aliased_columns(small=f"greatest(one_size, other_size) <= {SUBTREE_SIZE}"),
    )


def _join_leaves(pairs: DataFrame, prefixed: DataFrame) -> DataFrame:
    nodes = pairs.selectExpr("explode(array(one, other)) AS node").distinct()
    subtrees = (
        salted_join(prefixed, nodes, ["node"])
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    # Traversing a pair costs far more than its byte size suggests, so set the partition count instead of using AQE.
    with_left = pairs.join(subtrees.toDF("one", "one_leaves"), "one").repartition(
        parallelism(pairs.sparkSession), "other"
    )
    with_both = with_left.join(
        subtrees.toDF("other", "other_leaves").hint("merge"), "other"
    )
    return with_both.select("one_leaves", "other_leaves")
