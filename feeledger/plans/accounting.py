"""Reconcile row counts and amounts between the input and the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from feeledger.functions.money import sum_as_decimal, total
from feeledger.operators.joins import lookup
from feeledger.plans.linking import settle
from feeledger.plans.masters import FACILITY, PAYEE, Masters
from feeledger.plans.names import BY_NAME, is_unsettled
from feeledger.plans.routing import AUDIENCES, Snapshot, with_destination
from feeledger.plans.summary import (
    PAYEE_NAME_KEY,
    aggregate_payee_metrics,
    aggregate_summary_lines,
)
from feeledger.schemas import LINEAGE_COLUMNS
from feeledger.sources.scratch import materialize


def compute_link_metrics(resolved: DataFrame) -> DataFrame:
    """Return one row of linking metrics. Status counts are per payment, ignoring join fan-out."""
    status_counts = resolved.groupBy(
        "payee_status",
        "facility_status",
        "n_copies",
        isnull("fm_code").alias("no_facility"),
    ).agg(F.count("*").alias("n_rows"))
    status_counts = status_counts.withColumn("n_payments", expr("n_rows div n_copies"))
    return status_counts.agg(
        _sum_if(lit(True), "n_payments").alias("rows_loaded"),
        _sum_if(lit(True), "n_rows").alias("rows_resolved"),
        _sum_if(col("payee_status") == BY_NAME, "n_payments").alias("payees_by_name"),
        _sum_if(col("facility_status") == BY_NAME, "n_payments").alias(
            "facilities_by_name"
        ),
        _sum_if(is_unsettled(PAYEE), "n_payments").alias("payee_warnings"),
        _sum_if(is_unsettled(FACILITY), "n_payments").alias("facility_warnings"),
        _sum_if(col("no_facility"), "n_rows").alias("rows_without_facility"),
    )


def compute_report_metrics(manifest: DataFrame) -> DataFrame:
    """Return one row with the line and file counts for each audience."""
    audience = col("recipient.audience")
    return manifest.agg(
        *(
            _sum_if(audience == name, "n_lines").alias(f"{name}_lines")
            for name in AUDIENCES
        ),
        *(count_if(audience == name).alias(f"{name}_files") for name in AUDIENCES),
    )


def reconcile_amounts(
    payments: DataFrame, resolved: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return row counts and total amounts by category and ``outcome``.

    Inputs ('input', plus the 'copies' added by duplicate master codes) must equal outputs (routed
    to an audience, or dropped with a reason). The two sides are aggregated independently, so
    comparing them is a meaningful check. ``resolved`` is read three times; materialize it first.
    """

    def aggregate_by_outcome(
        df: DataFrame, outcome: Column, count: Column, amount: Column
    ) -> DataFrame:
        return df.groupBy("category", outcome.alias("outcome")).agg(
            F.sum(count).alias("n_rows"), total(amount).alias("total_amount")
        )

    fan_out_totals = (
        resolved.filter(col("n_copies") > 1)
        .groupBy(*LINEAGE_COLUMNS, "category", "amount")
        .agg(
            F.count("*").alias("all_rows"), sum_as_decimal("amount").alias("all_amount")
        )
    )
    lines = materialize(aggregate_summary_lines(resolved))
    lines_with_metrics = lookup(
        lines, aggregate_payee_metrics(lines), PAYEE_NAME_KEY, nulls_alike=True
    )
    one, amount = lit(1), col("amount")
    outcome_totals = [
        aggregate_by_outcome(payments, lit("input"), one, amount),
        aggregate_by_outcome(
            fan_out_totals,
            lit("copies"),
            col("all_rows") - 1,
            col("all_amount") - amount,
        ),
        aggregate_by_outcome(
            resolved.filter(isnull("fm_code")), lit("no_facility"), one, amount
        ),
        aggregate_by_outcome(
            with_destination(lines_with_metrics, snapshot),
            col("destination"),
            col("line_count"),
            col("line_amount"),
        ),
    ]
    return reduce(DataFrame.unionByName, outcome_totals)


def erased_facility_losses(payments: DataFrame, masters: Masters) -> DataFrame:
    """Return payments whose valid facility was 'lost' or 'moved' due to a payee name match."""
    had_facility = (col("payee_status") == BY_NAME) & (col("facility_matches") > 0)
    facility_columns = (
        "facility_code",
        "facility_name",
        "facility_status",
        "facility_matches",
        "fm_code",
    )
    required_columns = (
        *LINEAGE_COLUMNS,
        "payee_status",
        "pm_code",
        *facility_columns,
        "amount",
    )
    return (
        settle(payments, masters, columns=required_columns)
        .filter(had_facility & ~col("fm_code").eqNullSafe(col("facility_code")))
        .select(
            *LINEAGE_COLUMNS,
            "pm_code",
            "facility_name",
            col("facility_code").alias("code_before"),
            col("fm_code").alias("code_after"),
            "facility_status",
            when(isnull("fm_code"), "lost").otherwise("moved").alias("outcome"),
            "amount",
        )
    )


def _sum_if(condition: Column, count_column: str) -> Column:
    return coalesce(F.sum(when(condition, col(count_column))), lit(0))
