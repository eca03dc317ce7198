"""Load models from the registry tables, and save fitted models together with their scaler."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from scorewarden.config import ModelConfig
from scorewarden.errors import ContractError, MissingModelError
from scorewarden.functions.expressions import text
from scorewarden.kernels.trees import Tree
from scorewarden.models.ensemble import MAX_NODES, Node, TreeEnsemble, build_tree
from scorewarden.models.linear import LinearModel
from scorewarden.models.scaler import Scaler
from scorewarden.session import collect_bounded
from scorewarden.sources.inputs import InputReader
from scorewarden.sources.storage import Location

MODEL_FILE = "model.json"
OPERATING_POINT_FILE = "operating_point.json"
MAX_COMPARED_MODELS = 10_000

Model = LinearModel | TreeEnsemble


@dataclass(frozen=True)
class OperatingPoint:
    """A model's ID, decision threshold and baseline PR-AUC."""

    model_id: str
    threshold: float
    baseline_pr_auc: float | None


def load_registered_operating_point(
    inputs: InputReader, model_id: str
) -> OperatingPoint:
    """Load the operating point of any registered model, including externally scored models."""
    return _operating_point_from_entry(_get_registry_entry(inputs, model_id))


def load_registered_model(
    inputs: InputReader, model_id: str
) -> tuple[Model, OperatingPoint]:
    """Load a registered model and its operating point. Externally scored models raise ``MissingModelError``."""
    entry = _get_registry_entry(inputs, model_id)
    if entry.model_family == "linear":
        return _linear_model_from_entry(entry), _operating_point_from_entry(entry)
    if entry.model_family == "trees":
        trees = collect_trees(
            inputs.table("tree_nodes", f"model_id = {text(model_id)}")
        )
        if trees:
            return TreeEnsemble(
                Scaler(entry.amount_mean, entry.amount_scale), entry.intercept, trees
            ), _operating_point_from_entry(entry)
    raise MissingModelError(
        f"the registry holds neither coefficients nor trees for {model_id}"
    )


def load_promoted_model(
    inputs: InputReader, model_config: ModelConfig
) -> tuple[Model, OperatingPoint]:
    """Load the promoted model and its operating point from ``promoted_run`` if set, otherwise from the registry."""
    if model_config.promoted_run:
        run_dir = Location(inputs.spark, model_config.promoted_run)
        return load_model(run_dir / MODEL_FILE), load_operating_point(run_dir)
    return load_registered_model(inputs, model_config.promoted)


def load_operating_point(
    run_dir: Location, expected_lineage: Mapping[str, str] | None = None
) -> OperatingPoint:
    """Load a run's operating point. Raise ``ContractError`` if it does not match ``expected_lineage``."""
    document = (run_dir / OPERATING_POINT_FILE).read_json()
    if any(
        document[name] != expected
        for name, expected in (expected_lineage or {}).items()
    ):
        raise ContractError(
            "the stored operating point was chosen for another model or other calibration rows"
        )
    return OperatingPoint(
        document["promoted_model_id"],
        document["threshold"],
        document["calibration_metrics"]["pr_auc"],
    )


def load_registered_linear_models(inputs: InputReader) -> dict[str, LinearModel]:
    """Load all linear models in the registry, keyed by model ID."""
    entries = inputs.table("model_versions", "model_family = 'linear'")
    return {
        entry.model_id: _linear_model_from_entry(entry)
        for entry in collect_bounded(entries, MAX_COMPARED_MODELS, "linear models")
    }


def collect_trees(nodes: DataFrame) -> list[Tree]:
    """Collect one model's nodes, given in the ``tree_nodes`` schema, and build its trees on the driver."""
    fields = nodes.selectExpr(
        "tree_no",
        "node_no",
        "feature_no - 1",
        "node_value",
        "left_node",
        "right_node",
        "cover",
    )
    nodes_by_tree = defaultdict(dict)
    for tree_no, node_no, *node in collect_bounded(
        fields, MAX_NODES, "nodes in one model"
    ):
        nodes_by_tree[tree_no][node_no] = Node(*node)
    return [build_tree(nodes_by_tree[tree_no]) for tree_no in sorted(nodes_by_tree)]


def model_to_document(model: Model) -> dict:
    """Serialize a model and its scaler to a JSON-compatible dict."""
    document = vars(model) | {"scaler": asdict(model.scaler)}
    if isinstance(model, TreeEnsemble):
        document["trees"] = [
            {name: array.tolist() for name, array in tree._asdict().items()}
            for tree in model.trees
        ]
    return document


def model_from_document(document: dict) -> Model:
    """Deserialize a model from the output of ``model_to_document``."""
    fields = document | {"scaler": Scaler(**document["scaler"])}
    if "trees" not in fields:
        return LinearModel(**fields)
    fields["trees"] = [
        Tree(**{name: np.array(values) for name, values in tree.items()})
        for tree in fields["trees"]
    ]
    return TreeEnsemble(**fields)


def save_model(model: Model, file: Location) -> None:
    """Write a model and its scaler as one JSON document. Reloading it with ``load_model`` gives identical scores."""
    file.write_json(model_to_document(model), indent=None)


def load_model(file: Location) -> Model:
    """Load a model written by ``save_model``."""
    if not file.exists():
        raise MissingModelError(f"no model has been saved at {file}")
    return model_from_document(file.read_json())


def _get_registry_entry(inputs: InputReader, model_id: str) -> Row:
    entry = inputs.table("model_versions", f"model_id = {text(model_id)}").first()
    if entry is None:
        raise MissingModelError(f"the registry has no model {model_id}")
    return entry


def _operating_point_from_entry(entry: Row) -> OperatingPoint:
    has_baseline = entry.baseline_pr_auc is not None and np.isfinite(
        entry.baseline_pr_auc
    )
    return OperatingPoint(
        entry.model_id, entry.threshold, entry.baseline_pr_auc if has_baseline else None
    )


def _linear_model_from_entry(entry: Row) -> LinearModel:
    return LinearModel(
        Scaler(entry.amount_mean, entry.amount_scale),
        entry.intercept,
        entry.coefficients,
    )
