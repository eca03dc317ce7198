"""Confusion matrix counts and derived metrics. Fraud is the positive class."""

from scorewarden.config import CostConfig
from scorewarden.functions.expressions import double, safe_divide

DEFAULT_THRESHOLD = 0.5
COUNT_COLUMNS = ("tp", "fp", "fn", "tn")

RATE_EXPRESSIONS = {
    "precision_score": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "false_positive_rate": safe_divide("fp", "fp + tn"),
    "false_negative_rate": safe_divide("fn", "fn + tp"),
}


def flagged(threshold: float) -> str:
    """Build a predicate for scores at or above the threshold."""
    return f"(proba >= {double(threshold)})"


def confusion_counts(is_flagged: str) -> dict[str, str]:
    """Build the confusion matrix aggregates for rows with pre-aggregated ``frauds`` and ``legit`` payment counts."""
    return {
        "tp": f"sum(IF({is_flagged}, frauds, 0))",
        "fp": f"sum(IF({is_flagged}, legit, 0))",
        "fn": f"sum(IF({is_flagged}, 0, frauds))",
        "tn": f"sum(IF({is_flagged}, 0, legit))",
    }


def business_cost(costs: CostConfig, fn_count: str = "fn", fp_count: str = "fp") -> str:
    """Build an expression for the total cost of false negatives and false positives."""
    return f"({double(costs.false_negative)} * ({fn_count}) + {double(costs.false_positive)} * ({fp_count}))"
