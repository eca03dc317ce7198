"""SQL literals and general-purpose expression helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(value: float | None) -> str:
    """Build a double literal. SQL would parse a bare ``0.1`` as a decimal, which rounds differently."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str | None) -> str:
    """Build a safely escaped string literal."""
    if value is None:
        return "string(NULL)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def constant(value: Any, data_type: str) -> str:
    """Build a nested-type literal, which the optimizer constant-folds once regardless of its size."""
    return f"from_json({text(json.dumps(value))}, '{data_type}')"


def name_at(names: Sequence[str], index: str) -> str:
    """Look up a name by 0-based index."""
    return f"{constant(list(names), 'array<string>')}[{index}]"


def all_of(conditions: Iterable[str]) -> str:
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def is_in(value: str, names: Collection[str]) -> str:
    """Build an IN predicate that can be pushed down to file sources."""
    return f"{value} IN ({', '.join(map(text, names))})" if names else "false"


def is_true(condition: str) -> str:
    """Check whether the condition is true, treating null as false."""
    return f"coalesce({condition}, false)"


def fails(condition: str) -> str:
    """Check whether the condition is false or null."""
    return f"(NOT {is_true(condition)})"


def all_finite(*values: str) -> str:
    """Check that no value is null, NaN or infinite, using the fact that ``x * 0`` is 0 only for finite ``x``.

    Values are checked in small groups. Given a single predicate over many columns, the optimizer would infer
    exponentially many constraints once those columns are aliased.
    """
    return all_of(
        " + ".join(f"({value}) * 0D" for value in group) + " <=> 0D"
        for group in batched(values, 5)
    )


def finite_or_null(value: str) -> str:
    return f"IF({all_finite(value)}, {value}, NULL)"


def missing(value: str) -> str:
    """Check whether the value is null or NaN."""
    return f"({value} IS NULL OR isnan({value}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def array_sum(array: str) -> str:
    return f"aggregate({array}, 0D, (total, term) -> total + term)"


def matching_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in mapping order."""
    entries = ", ".join(
        f"IF({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({entries}))"


def first_matching_name(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression that returns the first name whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {text(name)}" for name, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {text(otherwise)} END"


def format_fixed_point(value: str, digits: int) -> str:
    """Format a double with ``digits`` decimal places, rounding half-even on its exact binary value.

    ``format_number`` does this except at half a unit in the last place (0.0005 for three digits), which it
    always treats as an exact tie. Values of that magnitude are rounded first.
    """
    half_unit = float(f"5e-{digits + 1}")
    adjusted = f"IF(abs({value}) = {double(half_unit)}, signum({value}) * {double(round(half_unit, digits))}, {value})"
    return f"format_number({adjusted}, '0.{'0' * digits}')"
