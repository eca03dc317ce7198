"""SQL expressions for strict JSON parsing and for serialization with explicit nulls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from scorewarden.functions.expressions import any_of, all_finite, is_true, text

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"


def _wrap_in_envelope(body: str) -> str:
    """Wrap JSON in an envelope so trailing text is a syntax error; Spark otherwise stops after the first value."""
    return f"""concat('{{"values":[', {body}, '],"envelope_end":true}}')"""


def is_valid_json(body: str) -> str:
    """Check whether the string contains exactly one JSON value.

    Crafted input could close one envelope early and reopen it, but can't do so for both an array and an object.
    """
    parsed_array = f"from_json({_wrap_in_envelope(body)}, 'values array<string>, envelope_end boolean, error string', {_STRICT_JSON_OPTIONS})"
    object_envelope = f"""concat('{{"value":', {body}, ',"envelope_end":true}}')"""
    parsed_object = f"from_json({object_envelope}, 'envelope_end boolean, error string', {_STRICT_JSON_OPTIONS})"
    is_well_formed = "e.error IS NULL AND e.envelope_end"
    has_one_element = (
        f"exists(array({parsed_array}), e -> {is_well_formed} AND size(e.values) = 1)"
    )
    return is_true(
        f"{has_one_element} AND exists(array({parsed_object}), e -> {is_well_formed})"
    )


def parse_json_document(body: str, data_type: str) -> str:
    """Parse well-formed JSON as the given type; missing fields are null."""
    return f"get(from_json({_wrap_in_envelope(body)}, 'values array<{data_type}>', {_STRICT_JSON_OPTIONS}).values, 0)"


def sorted_struct(fields: Mapping[str, str]) -> str:
    """Build a struct with fields sorted by name, so that it serializes to JSON with sorted keys."""
    return f"named_struct({', '.join(f'{text(name)}, {fields[name]}' for name in sorted(fields))})"


def to_json_with_nulls(value: str) -> str:
    """Serialize the value to JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def has_non_finite(value: str, data_type: DataType) -> str:
    """Recursively check the value for NaN or infinity, which JSON can't represent."""
    if isinstance(data_type, DoubleType):
        return f"({value} IS NOT NULL AND NOT {all_finite(value)})"
    if isinstance(data_type, StructType):
        return any_of(
            has_non_finite(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        return has_non_finite(f"map_values({value})", ArrayType(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return is_true(
            f"exists({value}, item -> {has_non_finite('item', data_type.elementType)})"
        )
    return "false"
