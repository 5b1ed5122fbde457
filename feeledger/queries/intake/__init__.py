"""Queries that ingest workbooks and parse their cells into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feeledger.jobs import importing
from feeledger.operators.joins import with_group_aggregates
from feeledger.plans import cleaning, deliveries, intake
from feeledger.queries.context import QueryContext
from feeledger.schemas import CELL_COLUMNS, LINEAGE_COLUMNS
from feeledger.sources.xlsx_source import get_rows_until_gap, get_sheet_rows


def xlsx_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all non-empty rows of each workbook's payment sheet as raw strings."""
    return get_sheet_rows(_decode_workbooks(spark, sf_dir))


def rows_until_blank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw rows to import, stopping before each sheet's first missing payee name."""
    return get_rows_until_gap(_decode_workbooks(spark, sf_dir))


def import_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the parsed lines of all workbooks and return the stored table."""
    ctx = QueryContext(spark, sf_dir)
    importing.import_workbooks(ctx.workspace, ctx.table("payment_workbooks"))
    return ctx.workspace.table(importing.PAYMENTS_TABLE).read()


def workbook_intake_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each workbook's load status, where reading stopped, and how many rows were skipped."""
    return intake.audit_intake(_decode_workbooks(spark, sf_dir))


def duplicate_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate workbooks with different file names, which would be disclosed twice."""
    decoded = intake.decode(QueryContext(spark, sf_dir).table("payment_workbooks"))
    return intake.find_duplicate_workbooks(intake.payment_lines(decoded))


def clean_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and stage the raw payment lines, and return the stored table."""
    ctx = QueryContext(spark, sf_dir)
    return ctx.workspace.store(importing.PAYMENTS_TABLE, ctx.payments)


def coerce_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's parsed values and the names of the columns that failed to parse."""
    raw_payments = QueryContext(spark, sf_dir).table("raw_payments")
    flagged = raw_payments.withColumn(
        "failed_columns", cleaning.number_parse_errors()["column_name"]
    )
    return cleaning.clean(flagged).select("row_id", *CELL_COLUMNS, "failed_columns")


def normalize_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct raw payee code with its normalized value and payment count."""
    raw_payments = QueryContext(spark, sf_dir).table("raw_payments")
    return raw_payments.groupBy(
        col("payee_code").alias("typed_code"),
        cleaning.parse_cell("payee_code").alias("code"),
    ).agg(count("*").alias("n_payments"))


def cell_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the numeric cells that are coerced to 0 during parsing, with the reason."""
    return cleaning.cell_errors(QueryContext(spark, sf_dir).table("raw_payments"))


def reload_resent_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each file's first delivery, then its redeliveries, and return the resulting table."""
    ctx = QueryContext(spark, sf_dir)
    raw_payments = ctx.table("raw_payments")
    lines = with_group_aggregates(
        raw_payments, ["source_file"], F.min("received_at").alias("first_at")
    )
    table = importing.DeliveryTable(ctx.workspace.batches("deliveries"))
    for batch_filter in ("received_at = first_at", "received_at > first_at"):
        table.load(
            lines.filter(batch_filter).select(
                *LINEAGE_COLUMNS, "received_at", *CELL_COLUMNS
            )
        )
    return table.read()


def resent_file_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that differ between each file's first and latest deliveries."""
    return deliveries.diff_resent_files(QueryContext(spark, sf_dir).payments)


def _decode_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return intake.decode(
        QueryContext(spark, sf_dir).table("payment_workbooks").drop("received_at")
    )
