"""Train, score and monitor fraud models on payment tables of any size with Spark."""

from scorewarden.config import DEFAULTS, Parameters
from scorewarden.errors import ContractError, MissingModelError, ScorewardenError

__all__ = [
    "DEFAULTS",
    "ContractError",
    "MissingModelError",
    "Parameters",
    "ScorewardenError",
]
__version__ = "0.2.0"
