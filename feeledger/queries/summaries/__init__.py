"""Payee totals: the disclosure summary, its intermediate steps, and alternative aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.plans import accounting, payees, summary
from feeledger.plans.linking import CONSERVATIVE_RULES
from feeledger.queries.context import QueryContext
from feeledger.sources.scratch import materialize


def payment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored summary of payments, totals and facilities per category and payee name."""
    return QueryContext(spark, sf_dir).stored_summary


def canonical_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the canonical payee name disclosed for each resolved row that has a facility."""
    output_cols = ["payee_code", "payee_name"]
    resolved_df = QueryContext(spark, sf_dir).linked(
        ["row_id", *summary.get_source_columns(output_cols)]
    )
    return summary.select_reportable_rows(resolved_df, shown=output_cols)


def max_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the department reported for each payee and facility."""
    return summary.get_max_departments(_lines(spark, sf_dir))


def partition_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the disclosed count and total, with one row per category and payee name."""
    return summary.aggregate_payee_metrics(_lines(spark, sf_dir)).drop("facility_count")


def distinct_facility_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct facilities per category and payee name, which determines the audience."""
    return summary.aggregate_payee_metrics(_lines(spark, sf_dir)).select(
        *summary.PAYEE_NAME_KEY, "facility_count"
    )


def payee_totals_by_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate payments by category and person.

    Payees who share a name stay separate, and the totals reconcile with the input.
    """
    source_cols = ["category", "pm_code", "payee_name", "fm_code", "amount"]
    return payees.totals_by_person(
        QueryContext(spark, sf_dir).settled(CONSERVATIVE_RULES, source_cols)
    )


def merged_namesakes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find summary totals that merge distinct payees of the same name, with each payee's share."""
    resolved_df = QueryContext(spark, sf_dir).linked(
        summary.get_source_columns(payees.SHARE_COLUMNS)
    )
    return payees.merged_namesakes(resolved_df)


def top_payees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each facility's top ten payees by amount, with their share of its payments."""
    return payees.get_top_payees(QueryContext(spark, sf_dir).payments)


def facility_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find networks of facilities connected by shared payees."""
    ctx = QueryContext(spark, sf_dir)
    return payees.find_facility_networks(ctx.payments, ctx.masters)


def amount_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile input amounts with reported amounts for each category."""
    ctx = QueryContext(spark, sf_dir)
    resolved_df = materialize(ctx.resolved)
    return accounting.reconcile_amounts(ctx.payments, resolved_df, ctx.snapshot)


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.aggregate_summary_lines(
        QueryContext(spark, sf_dir).linked(summary.get_source_columns())
    )
