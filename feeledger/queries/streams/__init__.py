"""Queries that backfill the streaming jobs from the input tables, restarting after each period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.queries.context import QueryContext
from feeledger.schemas import CELL_COLUMNS, LINEAGE_COLUMNS
from feeledger.streaming.backfill import BackfillSource, backfill
from feeledger.streaming.corrections import CorrectedPayments, CorrectionDelays
from feeledger.streaming.intake import PaymentLinking, WorkbookImport
from feeledger.streaming.totals import DailyIntake, PayeeTotals


def stream_import_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all workbooks as a stream and return their payment rows."""
    ctx = QueryContext(spark, sf_dir)
    job = WorkbookImport(ctx.workspace)
    backfill(job.start, _history(ctx, "payment_workbooks", "received_at"))
    return job.lines.read().select(*LINEAGE_COLUMNS, "received_at", *CELL_COLUMNS)


def stream_resolve_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link the payment stream to the master tables and return all resulting rows."""
    ctx = QueryContext(spark, sf_dir)
    job = PaymentLinking(ctx.workspace, ctx.masters)
    backfill(job.start, _lines(ctx))
    payee_cols = ("payee_status", "pm_id", "pm_code", "pm_name")
    facility_cols = ("facility_status", "fm_id", "fm_code", "fm_name")
    return job.resolved.read().select(
        *LINEAGE_COLUMNS, "category", "amount", *payee_cols, *facility_cols
    )


def stream_payee_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running totals per category and payee after processing all payments."""
    ctx = QueryContext(spark, sf_dir)
    job = PayeeTotals(ctx.workspace)
    backfill(job.start, _lines(ctx))
    return job.read()


def stream_daily_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return intake totals per submission day and category after processing all payments."""
    ctx = QueryContext(spark, sf_dir)
    job = DailyIntake(ctx.workspace)
    backfill(job.start, _lines(ctx))
    return job.read()


def stream_merge_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored payment rows after merging all corrections."""
    ctx = QueryContext(spark, sf_dir)
    job = CorrectedPayments(ctx.workspace, ctx.table("raw_payments"))
    backfill(job.start, _corrections_history(ctx))
    return job.read()


def stream_correction_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find corrections made within 30 days of their payment's arrival, via a stream-stream join."""
    ctx = QueryContext(spark, sf_dir)
    job = CorrectionDelays(ctx.workspace)
    backfill(job.start, _lines(ctx), _corrections_history(ctx))
    return job.delays.read()


def _lines(ctx: QueryContext) -> BackfillSource:
    return _history(ctx, "raw_payments", "received_at")


def _corrections_history(ctx: QueryContext) -> BackfillSource:
    """Build a source that replays corrections in stored (arrival) order.

    Ordering by ``changed_at`` would hide late-arriving corrections.
    """
    return _history(ctx, "payment_corrections", None)


def _history(ctx: QueryContext, table: str, time_col: str | None) -> BackfillSource:
    return BackfillSource(
        ctx.table(table), time_col, ctx.workspace.path(f"inbox/{table}")
    )
