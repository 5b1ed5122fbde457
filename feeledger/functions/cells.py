"""Lenient parsing of manually entered spreadsheet cells."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    lit,
    lpad,
    raise_error,
    when,
)

from feeledger.functions.text import as_column, ascii_lower, empty_to_null

# Leading and trailing whitespace is U+0009 to U+000D and U+0020; digits are ASCII only.
_INTEGER_PATTERN = r"\A[\t-\r ]*[+-]?[0-9]+[\t-\r ]*\z"
_TRUE_PATTERN = r"(?i)\A[\t-\r ]*true[\t-\r ]*\z"


def parse_integer(cell: Column | str, data_type: str = "bigint") -> Column:
    """Parse a cell as an integer, returning 0 if it is missing, malformed or out of range."""
    cell = as_column(cell)
    parsed = when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))
    return coalesce(parsed, lit(0).cast(data_type))


def get_integer_parse_error(cell: Column | str, data_type: str = "bigint") -> Column:
    """Return 'format' or 'overflow' if a non-empty cell fails :func:`parse_integer`, else null."""
    cell = empty_to_null(cell)
    return when(~cell.rlike(_INTEGER_PATTERN), "format").when(
        cell.isNotNull() & cell.try_cast(data_type).isNull(), "overflow"
    )


def flag(cell: Column | str) -> Column:
    """Parse a boolean. Only 'true' (case-insensitive) is true; 'yes', '1' and null are false."""
    return coalesce(as_column(cell).rlike(_TRUE_PATTERN), lit(False))


def zero_pad_code(cell: Column | str, width: int) -> Column:
    """Restore the leading zeros that a spreadsheet drops. A code of ``width`` zeros becomes null.

    Codes longer than ``width`` are returned unchanged.
    """
    cell = as_column(cell)
    padded = when(length(cell) < width, lpad(cell, width, "0")).otherwise(cell)
    return when(padded != "0" * width, padded)


def parse_enum(
    cell: Column | str, codes_by_name: Mapping[str, int], strict: bool = False
) -> Column:
    """Map an enum name to its numeric code, ignoring ASCII case. Null and empty cells map to 0.

    ``codes_by_name`` has lowercase keys. An unknown name returns null, or raises if ``strict``.
    """
    cell = as_column(cell)
    parsed = when(empty_to_null(cell).isNull(), 0)
    for name, code in codes_by_name.items():
        parsed = parsed.when(ascii_lower(cell) == name, code)
    if strict:
        return parsed.otherwise(raise_error(format_string("Unknown name '%s'", cell)))
    return parsed


def format_enum(code: Column | str, codes_by_name: Mapping[str, int]) -> Column:
    """Map a numeric code to its enum name, or null if unknown. Inverse of :func:`parse_enum`."""
    code = as_column(code)
    return coalesce(
        *(when(code == value, name) for name, value in codes_by_name.items())
    )
