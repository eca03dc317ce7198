"""Job entry points.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write data also take
``output``, which defaults to a new directory under the shared one. Configurable jobs take ``params``.
"""

from scorewarden.jobs import (
    audits,
    decisions,
    drift,
    evaluation,
    explanations,
    feeds,
    history,
    labels,
    monitoring,
    quality,
    registry,
    scoring,
    streams,
    workflows,
)
from scorewarden.jobs.catalogue import JOBS

__all__ = [
    "JOBS",
    "audits",
    "decisions",
    "drift",
    "evaluation",
    "explanations",
    "feeds",
    "history",
    "labels",
    "monitoring",
    "quality",
    "registry",
    "scoring",
    "streams",
    "workflows",
]
