"""Read one sheet from each of many XLSX workbooks.

XLSX is not splittable, so each workbook is decoded by a single task and parallelism depends on the
number of files. A sheet has at most 1,048,576 rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feeledger.sources.folders import list_files_recursive, with_content_or_error
from feeledger.sources.xlsx_parts import MissingSheetError, read_sheet

UNREADABLE, NO_SHEET = "unreadable", "no_sheet"

_XLSX_GLOB = "*.[xX][lL][sS][xX]"
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SheetLayout:
    """The location of the data within a workbook.

    Attributes:
        sheet: the sheet name; its position in the workbook does not matter.
        start_row: the first row to read (1-based).
        columns: names for columns A, B, C and so on. Headers are ignored.
        required: an optional column whose first empty cell marks the end of the data.
    """

    sheet: str
    start_row: int
    columns: Sequence[str]
    required: str | None = None

    def __post_init__(self) -> None:
        if self.start_row < 1:
            raise ValueError("Sheet rows are counted from 1")


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all XLSX files, regardless of name or size, without reading them."""
    return list_files_recursive(spark, folder, _XLSX_GLOB)


def decode_files(files_df: DataFrame, folder: str, layout: SheetLayout) -> DataFrame:
    """Fetch and decode files listed by :func:`workbook_files`.

    Returns the output of :func:`decode_workbooks` with ``source_file`` and ``received_at`` columns.
    ``fault`` is 'missing' if a file was removed after listing, and 'forbidden' if access is denied.
    """
    renames = {"file_name": "source_file", "modified_at": "received_at"}
    fetched_df = with_content_or_error(files_df, folder).withColumnsRenamed(renames)
    error_columns = {
        name: coalesce(f"fetch_{name}", name) for name in ("fault", "detail")
    }
    decoded_df = decode_workbooks(fetched_df, layout).withColumns(error_columns)
    return decoded_df.drop("fetch_fault", "fetch_detail")


def decode_workbooks(
    workbooks_df: DataFrame, layout: SheetLayout, *, exact_numbers: bool = False
) -> DataFrame:
    """Decode each workbook's ``content``, copying its other columns to all of its output rows.

    Each workbook produces one row per non-empty sheet row, with ``sheet_row`` and the cells as
    strings, plus one status row with a null ``sheet_row``. On the status row, ``fault`` and
    ``detail`` record why a workbook was rejected; invalid workbooks do not fail the job.
    ``stop_row`` is the first row with no value in the required column.

    Numbers are rounded to 15 significant digits to remove floating-point noise from spreadsheet
    arithmetic. Set ``exact_numbers`` to preserve all digits stored in the file.
    """
    sheet = layout.sheet
    start_row = layout.start_row
    width = len(layout.columns)
    required_index = layout.columns.index(layout.required) if layout.required else None
    decoded_schema = pa.schema(
        [("sheet_row", pa.int32()), ("stop_row", pa.int32())]
        + [(name, pa.string()) for name in ("fault", "detail", *layout.columns)]
    )
    null_cells = [None] * width

    def decode_workbook(content: bytes) -> list[tuple]:
        try:
            rows = read_sheet(content, sheet, width, exact_numbers)
        except MemoryError:
            raise
        except Exception as error:
            fault = NO_SHEET if isinstance(error, MissingSheetError) else UNREADABLE
            return [(None, None, fault, repr(error), *null_cells)]
        stop_row = start_row
        while stop_row in rows and (
            required_index is None or rows[stop_row][required_index]
        ):
            stop_row += 1
        data_rows = [
            (n, stop_row, None, None, *cells)
            for n, cells in rows.items()
            if n >= start_row
        ]
        return [(None, stop_row, None, None, *null_cells), *data_rows]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indexes, rows = [], []
            for index, content in enumerate(batch["content"]):
                rows += decode_workbook(content.as_py())
                source_indexes += [index] * (len(rows) - len(source_indexes))
                if len(rows) >= _ROWS_PER_BATCH or index == len(batch) - 1:
                    output = batch.drop_columns("content").take(source_indexes)
                    for field, values in zip(decoded_schema, zip(*rows)):
                        output = output.append_column(
                            field, pa.array(values, field.type)
                        )
                    yield output
                    source_indexes, rows = [], []

    schema = StructType(
        [*workbooks_df.drop("content").schema, *from_arrow_schema(decoded_schema)]
    )
    return workbooks_df.mapInArrow(decode_partition, schema)


def get_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return all sheet rows of the decoded workbooks, excluding the status rows."""
    return decoded_df.where(isnotnull("sheet_row")).drop("stop_row", "fault", "detail")


def get_rows_until_gap(decoded_df: DataFrame) -> DataFrame:
    """Return each workbook's sheet rows before the first empty cell in the required column."""
    return get_sheet_rows(decoded_df.where(col("sheet_row") < col("stop_row")))
