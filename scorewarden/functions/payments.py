"""SQL predicates for valid, labelled, scored and production payments."""

from scorewarden.functions.expressions import (
    all_of,
    any_of,
    all_finite,
    first_matching_name,
    is_true,
    missing,
    name_at,
    is_in,
)
from scorewarden.schema import (
    LABEL,
    MEASURES,
    NON_NEGATIVE,
    PRODUCTION_PREFIX,
    VALUE_COLUMNS,
)

IS_LABELLED = "is_fraud IN (0, 1)"
IS_SCORED = all_finite("proba")
IS_PRODUCTION = f"startswith(batch, '{PRODUCTION_PREFIX}')"
IS_CALIBRATION = "batch = 'calibration'"
IS_HOLDOUT = "batch = 'model_valid'"

MEASURES_FINITE = all_finite(*MEASURES)
MEASURE_MISSING = any_of(missing(name) for name in MEASURES)
SIGNS_VALID = is_true(
    all_of(f"{name} >= 0 AND NOT isnan({name})" for name in NON_NEGATIVE)
)
LABEL_NOT_BINARY = is_true(f"NOT {IS_LABELLED}")

# Historical rows require a label; an incoming payment's label may still be pending.
VALID_HISTORY = all_of([MEASURES_FINITE, SIGNS_VALID, is_true(IS_LABELLED)])
VALID_PAYMENT = all_of([MEASURES_FINITE, SIGNS_VALID, f"NOT {LABEL_NOT_BINARY}"])

SECONDS_PER_DAY = 86400
DAY_NO = f"floor(time_s / {SECONDS_PER_DAY})"


def label_status(n_labelled: str, n_rows: str) -> str:
    """Build the label status: ``available`` if every row is labelled, otherwise ``pending``."""
    return f"IF({n_labelled} = {n_rows}, 'available', 'pending')"


def range_violation(column: str, value: str) -> str:
    """Return the range rule that a finite value violates in the named column: ``negative``, ``not_binary`` or null."""
    rules = {
        "negative": f"{is_in(column, NON_NEGATIVE)} AND {value} < 0",
        "not_binary": f"{column} = '{LABEL}' AND {value} NOT IN (0, 1)",
    }
    return first_matching_name(rules)


def violations(label_required: bool) -> str:
    """Build an array with one ``<column>:<rule>`` entry for each invalid column in a row.

    A single lambda handles all columns. Inlining the rules would make the scan's generated code too large for the JIT.
    """
    column = name_at(VALUE_COLUMNS, "at")
    rules = {
        "null": f"{missing('value')} AND ({label_required} OR {column} != '{LABEL}')",
        "infinite": "abs(value) = double('inf')",
    }
    violation = f"concat({column}, ':', coalesce({first_matching_name(rules)}, {range_violation(column, 'value')}))"
    return f"array_compact(transform(array({', '.join(VALUE_COLUMNS)}), (value, at) -> {violation}))"
