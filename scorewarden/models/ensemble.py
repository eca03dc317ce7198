"""Tree ensembles. Thousands of nested conditions are too much for generated code, so they run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorewarden.kernels.arrays import sigmoid, matrix_to_list_array, to_matrix
from scorewarden.kernels.trees import (
    Tree,
    collect_leaf_paths,
    sum_leaf_values,
    shapley_values,
)
from scorewarden.models.scaler import Scaler
from scorewarden.session import repartition_evenly

# A model travels with every task that uses it, so its size is limited.
MAX_NODES = 2_000_000
MIN_SHAPLEY_ROWS_PER_TASK = 250
# Rows are explained in chunks of this many (row, leaf, condition) cells, to stay within the processor's cache.
SHAPLEY_CHUNK_CELLS = 200_000


class Node(NamedTuple):
    """A node under any numbering. ``feature`` counts from 0, and is -1 at a leaf."""

    feature: int
    value: float
    left: int
    right: int
    cover: int


def build_tree(nodes: Mapping[int, Node], root: int = 0) -> Tree:
    """Renumber the nodes that the root reaches, level by level."""
    order = [root]
    for number in order:
        if nodes[number].feature >= 0:
            order += [nodes[number].left, nodes[number].right]
        if len(order) > len(nodes):
            raise ValueError("the nodes don't form a tree")
    place = {number: index for index, number in enumerate(order)}
    feature, value, *children, cover = zip(*(nodes[number] for number in order))
    left, right = ([place.get(child, -1) for child in side] for side in children)
    return Tree(*map(np.array, (feature, value, left, right, cover)))


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees whose leaves add up to log-odds (boosting) or, with ``log_odds`` false, to the score itself (a forest)."""

    explainer: ClassVar[str] = "tree"

    scaler: Scaler
    intercept: float
    trees: list[Tree]
    log_odds: bool = True

    def score(self, rows: DataFrame, *keep: str) -> DataFrame:
        proba = self.scoring_function()
        return self._map_inputs(
            rows, keep, "proba double", lambda inputs: [proba(inputs)]
        )

    def explain(
        self, rows: DataFrame, background: DataFrame | None, *keep: str
    ) -> DataFrame:
        """Exact Shapley values of the leaf sum. The trees' own cover takes the place of a background."""
        proba = self.scoring_function()
        paths = [collect_leaf_paths(tree) for tree in self.trees]
        chunk = max(
            1,
            SHAPLEY_CHUNK_CELLS
            // max((tree.feature.size for tree in paths), default=1),
        )

        def compute(inputs: np.ndarray) -> list:
            parts = [
                shapley_values(paths, inputs[:, at : at + chunk])
                for at in range(0, inputs.shape[1], chunk)
            ]
            return [proba(inputs), matrix_to_list_array(np.hstack(parts))]

        # Explaining a row costs a hundred times more than moving it, and the rows of interest often share one file.
        spread = repartition_evenly(rows, rows.count(), MIN_SHAPLEY_ROWS_PER_TASK)
        return self._map_inputs(
            spread, keep, "proba double, contributions array<double>", compute
        )

    def scoring_function(self) -> Callable[[np.ndarray], np.ndarray]:
        intercept = self.intercept
        trees = self.trees
        link = sigmoid if self.log_odds else lambda z: z.clip(0, 1)
        return lambda inputs: link(intercept + sum_leaf_values(trees, inputs))

    def _map_inputs(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        added: str,
        compute: Callable[[np.ndarray], list],
    ) -> DataFrame:
        # Renaming the inputs one by one would make the optimizer restate any kept score in every mix of both names.
        selected = rows.selectExpr(
            *keep, f"struct({', '.join(self.scaler.inputs)}) AS _inputs"
        )
        schema = StructType(
            [*selected.schema.fields[: len(keep)], *StructType.fromDDL(added)]
        )
        n_kept, names = len(keep), schema.names

        def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    [
                        *batch.columns[:n_kept],
                        *compute(to_matrix(batch[n_kept].flatten())),
                    ],
                    names,
                )

        return selected.mapInArrow(on_batches, schema)
