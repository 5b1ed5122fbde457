"""Queries that update stored tables and refresh downstream results."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feeledger.jobs import maintenance
from feeledger.jobs.editions import record_edition
from feeledger.jobs.gate import CANDIDATES_TABLE, WarningAction
from feeledger.jobs.publishing import Publication
from feeledger.jobs.work_lists import ReviewQueues
from feeledger.plans.masters import Masters
from feeledger.queries.context import RUN_TIME, QueryContext
from feeledger.schemas import CELL_COLUMNS, FACILITY_FIELDS
from feeledger.sources.tables import VersionedTable

_EARLY_CORRECTIONS_CUTOFF = datetime(2013, 4, 1, tzinfo=UTC)
_FILE_TOTAL_COLUMNS = ("n_lines", "amount_sum")


def update_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reclassify stored payments with negative amounts as refunds and return the updated table."""
    ctx = QueryContext(spark, sf_dir)
    table = _create_stored_table(
        ctx, "payments", ctx.payments.select("row_id", *CELL_COLUMNS)
    )
    maintenance.update_where(
        table,
        (col("amount") < 0) & (col("category") != "refund"),
        {"category": lit("refund"), "reported_count": lit(0)},
    )
    return table.read()


def save_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the edited records into the facility master and return the updated table."""
    facilities = _edited_facilities(QueryContext(spark, sf_dir))
    return facilities.select("facility_id", *FACILITY_FIELDS, "outcome", "edit_id")


def _create_stored_table(ctx: QueryContext, name: str, df: DataFrame) -> VersionedTable:
    table = ctx.workspace.table(name)
    table.replace(df)
    return table


def _edited_facilities(ctx: QueryContext) -> DataFrame:
    table = _create_stored_table(ctx, "facility_master", ctx.table("facility_master"))
    maintenance.upsert_facilities(table, ctx.table("facility_edits"))
    return table.read()


def _with_totals(
    outcomes: DataFrame,
    publication: Publication,
    previous_publication: Publication | None = None,
) -> DataFrame:
    """Add the totals read back from each recipient's latest workbook, or 0 if it was withdrawn."""
    recipients = outcomes.select("recipient", "outcome", "written")
    result = recipients.filter("outcome = 'withdrawn'").withColumns(
        dict.fromkeys(_FILE_TOTAL_COLUMNS, lit(0).cast("bigint"))
    )
    for source, predicate in (
        (publication, "written"),
        (previous_publication, "outcome = 'unchanged'"),
    ):
        if source and source.is_complete():
            totals = source.read_totals().select("recipient", *_FILE_TOTAL_COLUMNS)
            result = result.unionByName(
                recipients.filter(predicate).join(totals, "recipient", "left")
            )
    return result
