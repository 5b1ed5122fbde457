"""Parse the cells of payment lines into typed columns without dropping any rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from feeledger.functions.cells import (
    get_integer_parse_error,
    zero_pad_code,
    parse_integer,
)
from feeledger.functions.text import empty_to_null
from feeledger.schemas import CELL_COLUMNS, LINEAGE_COLUMNS

PAYEE_CODE_WIDTH = 6

NUMBER_CELLS = {"amount": "bigint", "reported_count": "int"}


def parse_cell(name: str) -> Column:
    """Parse a cell column: parse numbers leniently, zero-pad the payee code, null out blanks."""
    if name in NUMBER_CELLS:
        return parse_integer(name, NUMBER_CELLS[name])
    if name == "payee_code":
        return zero_pad_code(name, PAYEE_CODE_WIDTH)
    return empty_to_null(name)


def clean(lines: DataFrame) -> DataFrame:
    """Parse all nine cell columns and pass the rest through. Supports streaming DataFrames."""
    return lines.withColumns({name: parse_cell(name) for name in CELL_COLUMNS})


def number_parse_errors() -> Column:
    """Return an array of errors for non-empty numeric cells that :func:`clean` coerces to 0."""
    errors = []
    for name, data_type in NUMBER_CELLS.items():
        reason = get_integer_parse_error(name, data_type)
        error = struct(
            lit(name).alias("column_name"),
            col(name).alias("cell_text"),
            reason.alias("reason"),
        )
        errors.append(when(reason.isNotNull(), array(error)).otherwise(array()))
    return concat(*errors)


def cell_errors(lines: DataFrame) -> DataFrame:
    """Return one row per numeric cell that failed to parse, so the sender can correct it."""
    return lines.select(*LINEAGE_COLUMNS, inline(number_parse_errors()))
