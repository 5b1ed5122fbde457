"""Queries for end-to-end disclosure runs and their output workbooks."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feeledger.errors import EmptyImportError
from feeledger.jobs.disclosure import RUNS_TABLE
from feeledger.jobs.editions import SUMMARY_TABLE
from feeledger.jobs.gate import WarningAction
from feeledger.jobs.run_record import COUNT_FIELDS
from feeledger.jobs.tracing import store_audit_trail
from feeledger.plans.reports import RECIPIENT_COLUMNS, REPORT_COLUMNS
from feeledger.plans.routing import DISTRICT
from feeledger.queries.context import QueryContext

_FILE_NAME_COLUMNS = ("base_name", "file_name")
_FILE_TOTAL_COLUMNS = ("n_lines", "count_sum", "amount_sum")


def disclosure_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job end to end, ignoring warnings, and return the published workbook rows."""
    ctx = QueryContext(spark, sf_dir)
    job = ctx.job(ctx.template(), WarningAction.IGNORE)
    job.run(ctx.table("payment_workbooks"), ctx.masters)
    lines = job.publication.read_lines()
    return lines.select(
        "recipient.*", *_FILE_NAME_COLUMNS, "sheet_row", *REPORT_COLUMNS
    )


def disclosure_run_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job, stopping if any facility is unresolved, and return the recorded outcome."""
    ctx = QueryContext(spark, sf_dir)
    ctx.job(ctx.template(), WarningAction.STOP).run(
        ctx.table("payment_workbooks"), ctx.masters
    )
    runs = ctx.workspace.batches(RUNS_TABLE).read()
    return runs.select(
        "status",
        col("rows_loaded").alias("n_payments"),
        "payee_warnings",
        "facility_warnings",
        (col("district_files") + col("representative_files")).alias("files_written"),
        "folder",
    )


def disclosure_run_passing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on workbooks without facility warnings and return totals per output file."""
    ctx = QueryContext(spark, sf_dir)
    job = ctx.job(ctx.template(), WarningAction.HOLD_BACK)
    with suppress(EmptyImportError):
        job.run(ctx.table("payment_workbooks"), ctx.masters)
    if not job.publication.is_complete():
        string_fields = [
            f"{name} string" for name in (*RECIPIENT_COLUMNS, *_FILE_NAME_COLUMNS)
        ]
        return spark.createDataFrame(
            [],
            ", ".join(
                string_fields + [f"{name} bigint" for name in _FILE_TOTAL_COLUMNS]
            ),
        )
    return job.publication.read_totals().select(
        "recipient.*", *_FILE_NAME_COLUMNS, *_FILE_TOTAL_COLUMNS
    )


def publish_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one workbook per district and per representative, and return the published rows."""
    ctx = QueryContext(spark, sf_dir)
    publication = ctx.publication()
    publication.write(ctx.stored_summary, ctx.snapshot)
    return publication.read_lines().select(
        "recipient.*", "file_name", "sheet_row", *REPORT_COLUMNS
    )


def republish_from_resolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the resolved table, then publish directly from it as of January with another template."""
    ctx = QueryContext(spark, sf_dir)
    ctx.store_resolved()
    job = ctx.job(
        ctx.template("notes_first", "Report"), WarningAction.IGNORE, as_of="201301"
    )
    yearmon = lit(job.run_from_resolved().yearmon).alias("yearmon")
    return job.publication.read_totals().select(
        "recipient.*", yearmon, *_FILE_NAME_COLUMNS, *_FILE_TOTAL_COLUMNS
    )


def resume_stopped_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop publishing after the district files, resume, and report which attempt wrote each file."""
    ctx = QueryContext(spark, sf_dir)
    publication = ctx.publication()
    publication.write(ctx.stored_summary, ctx.snapshot, audiences=[DISTRICT])
    publication.write(ctx.stored_summary, ctx.snapshot)
    totals = publication.read_totals()
    return totals.select(
        "recipient.*", *_FILE_NAME_COLUMNS, "attempt", "n_lines", "amount_sum"
    )


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perform a dry run on the raw payments and return the stored run record."""
    ctx = QueryContext(spark, sf_dir)
    ctx.job(None, WarningAction.IGNORE).run_from_payments(ctx.payments, ctx.masters)
    return (
        ctx.workspace.batches(RUNS_TABLE)
        .read()
        .select("yearmon", "folder", "gate_passed", *COUNT_FIELDS)
    )


def payment_audit_trail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the lineage from each submitted sheet row to its published workbook rows."""
    ctx = QueryContext(spark, sf_dir)
    ctx.store_run()
    return store_audit_trail(ctx.workspace, ctx.snapshot)
