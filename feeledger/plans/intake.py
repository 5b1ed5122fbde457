"""Ingest submitted workbooks as parsed payment lines and report rejected files and skipped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, struct, when

from feeledger.functions.money import sum_as_decimal, total
from feeledger.functions.text import fingerprint
from feeledger.operators.joins import with_group_aggregates
from feeledger.operators.sizing import ensure_parallelism
from feeledger.plans.cleaning import clean, parse_cell
from feeledger.schemas import CELL_COLUMNS
from feeledger.sources.scratch import materialize
from feeledger.sources.task_files import MISSING
from feeledger.sources.xlsx_source import (
    SheetLayout,
    decode_workbooks,
    get_rows_until_gap,
)

_EMPTY = "empty"


def payment_sheet_layout(sheet: str = "Payments", start_row: int = 2) -> SheetLayout:
    """Return the payment sheet layout: nine columns, read until the first missing payee name."""
    return SheetLayout(sheet, start_row, CELL_COLUMNS, required="payee_name")


PAYMENT_SHEET = payment_sheet_layout()


def decode(workbooks: DataFrame, layout: SheetLayout = PAYMENT_SHEET) -> DataFrame:
    """Decode payment workbooks in parallel across all cores."""
    return decode_workbooks(ensure_parallelism(workbooks, "source_file"), layout)


def payment_lines(decoded: DataFrame, layout: SheetLayout = PAYMENT_SHEET) -> DataFrame:
    """Return the parsed lines of decoded workbooks, with a zero-based ``row_id`` per file."""
    row_id = (col("sheet_row") - layout.start_row).cast("bigint")
    return clean(get_rows_until_gap(decoded)).select(row_id.alias("row_id"), "*")


def rejected_workbooks(
    decoded: DataFrame, layout: SheetLayout = PAYMENT_SHEET
) -> DataFrame:
    """Return workbooks that produced no lines, with the read error or 'empty' as the reason."""
    reason = coalesce("fault", when(col("stop_row") == layout.start_row, _EMPTY))
    workbooks = decoded.filter(isnull("sheet_row") & reason.isNotNull())
    return workbooks.select("source_file", reason.alias("reason"), "detail")


def find_unloaded_workbooks(
    decoded: DataFrame, lines: DataFrame, layout: SheetLayout = PAYMENT_SHEET
) -> DataFrame:
    """Return :func:`rejected_workbooks` for an earlier read of the files that produced ``lines``.

    A workbook that produced lines in that read is not rejected, regardless of its current state.
    One that produces lines only in the current read is reported as missing.
    """
    loaded_files = lines.select("source_file").distinct()
    workbooks = decoded.filter(isnull("sheet_row")).join(
        loaded_files, "source_file", "left_anti"
    )
    error = coalesce("fault", when(col("stop_row") > layout.start_row, MISSING))
    return rejected_workbooks(workbooks.withColumn("fault", error), layout)


def audit_intake(decoded: DataFrame) -> DataFrame:
    """Return each workbook's load status, loaded totals, stop row and ignored row count."""
    is_loaded = col("sheet_row") < col("stop_row")
    metrics = decoded.groupBy("source_file", "stop_row", "fault", "detail").agg(
        count_if(is_loaded).alias("rows_loaded"),
        total(when(is_loaded, parse_cell("amount"))).alias("amount_loaded"),
        count_if(~is_loaded).alias("rows_ignored"),
    )
    status = coalesce(
        "fault", when(col("rows_loaded") == 0, _EMPTY).otherwise("loaded")
    )
    return metrics.select(
        "source_file",
        status.alias("status"),
        "rows_loaded",
        "amount_loaded",
        "rows_ignored",
        "stop_row",
        "detail",
    )


def find_duplicate_workbooks(lines: DataFrame) -> DataFrame:
    """Map each workbook in ``lines`` to the earliest one with the same lines, in any order.

    Contents are compared by two sums of independent 64-bit hashes to avoid collecting the lines.
    """
    digest_columns = ["digest", "second_digest"]
    workbooks = materialize(
        lines.groupBy("source_file", "received_at").agg(
            count("*").alias("n_lines"),
            total("amount").alias("total_amount"),
            *(
                sum_as_decimal(fingerprint(CELL_COLUMNS, seed)).alias(name)
                for seed, name in enumerate(digest_columns)
            ),
        )
    )
    original_file = F.min(struct("received_at", "source_file"))["source_file"]
    aggregates = (original_file.alias("original_file"), count("*").alias("n_workbooks"))
    return with_group_aggregates(workbooks, digest_columns, *aggregates).select(
        "source_file",
        "original_file",
        (col("source_file") != col("original_file")).alias("is_copy"),
        "n_workbooks",
        "n_lines",
        "total_amount",
    )
