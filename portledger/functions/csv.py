"""Spark SQL expressions for parsing CSV lines and casting and validating their cells.

Spark's CSV reader applies one schema to all files, silently repairs malformed quoting and cannot report which
cell of a record is invalid, all of which make it unsuitable for a drop folder. These functions return SQL strings
because a table needs a few hundred expressions, which Spark parses faster than Python builds them as Columns.
"""

from __future__ import annotations

from datetime import datetime

from portledger.schema import LOAD_TIME, Field

TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

# RFC 4180. Possessive quantifiers keep matching linear and prevent stack overflows on long cells.
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_CELL = f'(?>"{_QUOTED_CONTENT}"|[^",]*+)'
_WELL_FORMED_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_CELL_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?,'
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CELL},)*+"{_QUOTED_CONTENT}\z'

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?)?"
_TYPE_PATTERNS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": _DATE,
    "timestamp_ntz": _TIMESTAMP,
}


def split_cells(line: str) -> str:
    """Split a line into cells without their enclosing quotes. Yields null if a quote is misplaced or unclosed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_WELL_FORMED_LINE}' THEN regexp_extract_all({line} || ',', r'{_CELL_CONTENT}')
    END"""


def unescape_cell(cell: str) -> str:
    """Unescape doubled quotes in a cell from `split_cells`, and convert an empty cell to null."""
    return f"""CASE WHEN {cell} != '' THEN replace({cell}, '""', '"') END"""


def pad_fixed_width(text: str, field: Field) -> str:
    """Right-pad a fixed-width field with spaces. Overlong values are not truncated, so they fail the length rule."""
    return (
        f"rpad({text}, greatest(length({text}), {field.max_length}))"
        if field.padded
        else text
    )


def cast_cell(text: str, data_type: str) -> str:
    """Cast a cell to a number, boolean, date or timestamp. Yields null if it is malformed or out of range."""

    def matches(pattern: str) -> str:
        return rf"{text} RLIKE r'\A *+(?:{pattern}) *+\z'"

    if data_type == "boolean":
        is_true, is_false = (
            matches("(?i)" + "|".join(literals))
            for literals in (TRUE_VALUES, FALSE_VALUES)
        )
        return f"CASE WHEN {is_false} THEN false WHEN {is_true} THEN true END"
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type in _TYPE_PATTERNS:
        return f"CASE WHEN {matches(_TYPE_PATTERNS[data_type])} THEN {cast_expr} END"
    # Check the magnitude as a double first, since expanding an extreme exponent as a decimal could stall the task.
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN {matches(_DECIMAL)} THEN {cast_expr}
        WHEN {matches(f"{_DECIMAL}[eE]{_INTEGER}")} THEN
            CASE WHEN {magnitude} < 1e-20 THEN 0BD WHEN {magnitude} < 1e20 THEN {cast_expr} END
    END"""


def default_cell_expr(field: Field, now: datetime) -> str:
    """Return the default cell value for a field whose column is missing from the input."""
    if field.default is None:
        return "cast(NULL AS string)"
    return (
        f"'{now:%Y-%m-%d %H:%M:%S.%f}'"
        if field.default == LOAD_TIME
        else f"'{field.default}'"
    )


def violation_struct(column: str, rule: str) -> str:
    return f"named_struct('column_name', '{column}', 'rule', '{rule}')"


def first_violation_expr(text: str, value: str, field: Field) -> str:
    """Return the `violation_struct` for the first schema rule that a cell violates, or null if it is valid."""
    if field.type == "string":
        checks = {"length": f"length({text}) > {field.max_length}"}
    else:
        checks = {"type": f"{text} IS NOT NULL AND {value} IS NULL"}
    if field.required:
        checks["required"] = f"{text} IS NULL"
    if field.allowed:
        checks["check"] = f"{text} NOT IN ({', '.join(map(repr, field.allowed))})"
    branches = " ".join(
        f"WHEN {check} THEN {violation_struct(field.name, rule)}"
        for rule, check in checks.items()
    )
    return f"CASE {branches} END"
