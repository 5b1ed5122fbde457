"""Trace row-level lineage from submitted sheets to the report rows that disclose them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feeledger.operators.joins import lookup
from feeledger.operators.ordering import nulls_last, number_rows
from feeledger.plans import reports
from feeledger.plans.routing import Snapshot, find_unrouted_lines
from feeledger.plans.summary import SUMMARY_KEY, to_report_columns
from feeledger.schemas import LINEAGE_COLUMNS
from feeledger.sources.xlsx_sink import FIRST_ROW

_AUDIT_PAYMENT_COLUMNS = (
    *LINEAGE_COLUMNS,
    "category",
    "amount",
    "payee_code",
    "payee_name",
    "facility_code",
)


def audit_trail(
    resolved: DataFrame,
    summary: DataFrame,
    snapshot: Snapshot,
    held_back: DataFrame | None = None,
) -> DataFrame:
    """Return one row per resolved row and report line derived from its summary row.

    Each line includes its recipient, file, ``report_row`` in the sheet and ``disclosed_amount``,
    with the audience as its ``outcome``. Resolved rows with no report line and ``held_back`` rows
    each appear once, with the reason as the outcome.

    Row numbers and file names are assigned before the join, so the payments are joined only once.
    That join salts skewed payees.
    """
    unrouted = find_unrouted_lines(summary, snapshot).select(
        *SUMMARY_KEY, col("reason").alias("outcome")
    )
    outcomes = _locate_sheet_rows(summary, snapshot).unionByName(
        unrouted, allowMissingColumns=True
    )
    payments = to_report_columns(resolved, LINEAGE_COLUMNS, [*SUMMARY_KEY, "amount"])
    joined = lookup(payments, outcomes, SUMMARY_KEY, nulls_alike=True, packed=True)
    audit_df = joined.select(
        *_AUDIT_PAYMENT_COLUMNS, *outcomes.drop(*SUMMARY_KEY).columns
    )
    if held_back is not None:
        outcome = lit("held_back").alias("outcome")
        held_back_audit = to_report_columns(held_back, LINEAGE_COLUMNS).select(
            *_AUDIT_PAYMENT_COLUMNS, outcome
        )
        audit_df = audit_df.unionByName(held_back_audit, allowMissingColumns=True)
    return audit_df.fillna({"outcome": "no_facility"})


def _locate_sheet_rows(summary: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the workbook and sheet row of each report line, along with its summary key."""
    files = reports.manifest(summary, snapshot).select(
        "recipient", "base_name", "file_name"
    )
    lines = reports.get_recipient_lines(summary, snapshot, files)
    numbered = number_rows(
        lines, ["file_name"], nulls_last(*reports.LINE_ORDER), "line_no"
    )
    return numbered.select(
        *SUMMARY_KEY,
        "recipient.*",
        "base_name",
        "file_name",
        (col("line_no") + FIRST_ROW - 1).cast("int").alias("report_row"),
        col("total_amount").alias("disclosed_amount"),
    ).withColumnRenamed("audience", "outcome")
