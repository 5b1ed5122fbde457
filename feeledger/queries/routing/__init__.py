"""Queries that route summary rows through the field organisation and validate its coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feeledger.jobs.publishing import format_run_folder_name
from feeledger.operators.joins import lookup
from feeledger.plans import reports, routing, territories
from feeledger.plans.linking import CONSERVATIVE_RULES
from feeledger.queries.context import AS_OF, RUN_TIME, QueryContext


def latest_common_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest month, up to the current one, in both the territory and staff tables."""
    return QueryContext(spark, sf_dir).snapshot.describe(AS_OF)


def split_by_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign an audience to each summary row based on its facility count."""
    return routing.with_audience(QueryContext(spark, sf_dir).summary)


def assign_territory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each summary row to every position covering its facility, including vacant ones."""
    ctx = QueryContext(spark, sf_dir)
    return lookup(ctx.summary, ctx.snapshot.positions(), ["facility_code"], "inner")


def assign_staff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the employees covering each facility, with their organisational units."""
    return QueryContext(spark, sf_dir).snapshot.coverage()


def district_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each district's numbered report lines for single-facility payees."""
    return _report(spark, sf_dir, routing.DISTRICT)


def representative_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each representative's numbered report lines for multi-facility payees."""
    return _report(spark, sf_dir, routing.REPRESENTATIVE)


def report_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eight report columns for every line, with line numbers per recipient."""
    numbered_df = reports.number_report_lines(QueryContext(spark, sf_dir).routed)
    return numbered_df.select("recipient.*", "line_no", *reports.REPORT_COLUMNS)


def report_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the folder and file name of each recipient's workbook, flagging name collisions."""
    ctx = QueryContext(spark, sf_dir)
    return reports.manifest(ctx.summary, ctx.snapshot).select(
        "recipient.*",
        lit(format_run_folder_name(RUN_TIME)).alias("folder"),
        "base_name",
        "file_name",
        "name_shared",
        "n_lines",
    )


def unrouted_summary_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary rows that have no recipient, with the reason."""
    ctx = QueryContext(spark, sf_dir)
    return routing.find_unrouted_lines(ctx.summary, ctx.snapshot).drop("department")


def territory_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find facilities and positions that would drop or duplicate rows in each usable month."""
    tables = map(
        QueryContext(spark, sf_dir).table, ("facility_master", "territory", "staff")
    )
    return territories.find_coverage_gaps(*tables)


def territory_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find facilities that were reassigned between consecutive snapshots."""
    return territories.find_territory_changes(
        QueryContext(spark, sf_dir).table("territory")
    )


def route_by_submission_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate payments by the position that covered their facility at submission time."""
    ctx = QueryContext(spark, sf_dir)
    return territories.totals_by_submission_month(
        ctx.payments, ctx.table("territory"), ctx.table("staff")
    )


def organisation_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate payments by district, branch and area, counting each payment once per unit."""
    ctx = QueryContext(spark, sf_dir)
    resolved_df = ctx.settled(CONSERVATIVE_RULES, ["fm_code", "pm_code", "amount"])
    return territories.organisation_totals(resolved_df, ctx.snapshot)


def _report(spark: SparkSession, sf_dir: str, audience: str) -> DataFrame:
    routed_df = QueryContext(spark, sf_dir).routed.filter(col("audience") == audience)
    return reports.number_report_lines(routed_df).select(
        *routing.POSITION_KEY,
        *routing.STAFF_LABELS,
        "line_no",
        "payee_code",
        "facility_code",
        *reports.REPORT_COLUMNS,
    )
