"""SQL expressions for splitting CSV lines into cells and parsing numeric values.

Spark's CSV reader applies one schema to all files and can't distinguish an empty cell from a short line. Column
order varies by sender, so lines are split here and matched against their own file's header.
"""

from scorewarden.functions.expressions import text

# Matches one cell and its trailing comma. Quoting starts only at the beginning of a cell; "" is an escaped quote.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),'
_QUOTED_CELL_PATTERN = r'(?s)\A"(.*)"( *)\z'
_NUMERIC_LINE_PATTERN = r"\A[0-9eE+\-., ]*+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def strip_trailing_cr(line: str) -> str:
    return f"IF(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def is_blank(line: str) -> str:
    """Check whether the line is empty or contains only spaces and carriage returns."""
    pattern = r"\A[ \r]*+\z"
    return f"({line} RLIKE {text(pattern)})"


def split_cells(line: str) -> str:
    """Split a line into unquoted cells, or return null for an unclosed quote. Lines without quotes use a fast path."""
    terminated = f"concat({line}, ',')"
    line_regex = text(rf"\A(?:{_CELL_PATTERN})*+\z")
    cell_regex = text(rf"\G{_CELL_PATTERN}")
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {terminated} RLIKE {line_regex} THEN transform(
            regexp_extract_all({terminated}, {cell_regex}, 1), cell -> regexp_replace(cell, {text(_QUOTED_CELL_PATTERN)}, '$1$2'))
        END"""


def parse_numeric_cells(line: str, cells: str) -> str:
    """Parse ASCII decimal cells as doubles; other cells become null. Very large exponents overflow to infinity.

    A plain cast also accepts ``inf``, ``1d`` or ``0x1p3``, so it is used only on lines without such letters.
    """
    validated_cells = f"transform({cells}, cell -> IF(cell RLIKE {text(_NUMBER_PATTERN)}, cell, NULL))"
    return f"try_cast(IF({line} RLIKE {text(_NUMERIC_LINE_PATTERN)}, {cells}, {validated_cells}) AS array<double>)"


def cell_is_missing(cell: str) -> str:
    """Check whether the cell is missing (empty or ``NaN``), as opposed to malformed."""
    return f"trim({cell}) IN ('', 'NaN')"
