"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewarden.functions.expressions import aliased_columns
from scorewarden.operators.joins import salted_join
from scorewarden.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``one`` and ``other``.

    Root nodes have no output row. The number of iterations is logarithmic in the component size. No step increases
    the edge count or collects all neighbours of a node in one task.
    """
    directed_df = pairs_df.filter("one != other").select(
        *aliased_columns(node="greatest(one, other)", parent="least(one, other)")
    )
    edges_df = materialize(directed_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.withColumnRenamed("parent", "root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(*aliased_columns(open="any(has_parent) AND count(*) > 1"))
        .filter("open")
        .isEmpty()
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(*aliased_columns(lowest="min(parent)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined_df = salted_join(
        edges_df,
        _min_parents(edges_df).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.select("node", *aliased_columns(parent="coalesce(lowest, parent)"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach the node's other parents to it."""
    joined_df = salted_join(edges_df, _min_parents(edges_df), ["node"])
    return joined_df.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()
