"""Aggregate linked payments into counts and totals per category and payee."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    struct,
    when,
)

from feeledger.functions.money import sum_as_decimal, total
from feeledger.operators.joins import lookup, with_exists
from feeledger.operators.sieve import BloomFilter
from feeledger.operators.sizing import reads_little
from feeledger.sources.scratch import materialize

SUMMARY_KEY = (
    "category",
    "payee_code",
    "payee_name",
    "payee_kana",
    "facility_code",
    "facility_name",
    "facility_kana",
)
SUMMARY_AGGREGATES = ("department", "payment_count", "total_amount", "facility_count")

# Disclosed totals are grouped by name, so payees who share a name are aggregated together.
PAYEE_NAME_KEY = ("category", "payee_name")

_PAYEE_FACILITY_KEY = ("payee_code", "facility_code")

# Each report column takes the first non-null value of its resolved source columns.
_SOURCE_COLUMNS = {
    "category": ("category",),
    "payee_code": ("pm_code",),
    "payee_name": ("pm_name", "payee_name"),
    "payee_kana": ("pm_kana",),
    "facility_code": ("fm_code",),
    "facility_name": ("fm_name",),
    "facility_kana": ("fm_kana",),
    "department": ("department",),
    "amount": ("amount",),
}
REPORTED_COLUMNS = tuple(_SOURCE_COLUMNS)


def get_source_columns(shown: Sequence[str] = REPORTED_COLUMNS) -> list[str]:
    """Return the columns :func:`select_reportable_rows` needs for ``shown``, besides ``identity``."""
    return sorted(
        {"fm_code", *(source for name in shown for source in _SOURCE_COLUMNS[name])}
    )


def select_reportable_rows(
    resolved: DataFrame,
    identity: Sequence[str] = ("row_id",),
    shown: Sequence[str] = REPORTED_COLUMNS,
) -> DataFrame:
    """Filter to resolved rows that have a facility and map them to the report columns."""
    return to_report_columns(
        resolved.filter(col("fm_code").isNotNull()), identity, shown
    )


def to_report_columns(
    resolved: DataFrame,
    identity: Sequence[str],
    shown: Sequence[str] = REPORTED_COLUMNS,
) -> DataFrame:
    """Select the ``identity`` columns and the report columns listed in ``shown``.

    The payee name falls back to the submitted name when the master provides none.
    """
    return resolved.select(
        *identity, *(coalesce(*_SOURCE_COLUMNS[name]).alias(name) for name in shown)
    )


def aggregate_summary_lines(resolved: DataFrame) -> DataFrame:
    """Aggregate payments to one row of subtotals per category, payee and facility."""
    return _lines(select_reportable_rows(resolved, identity=()))


def aggregate_payee_metrics(
    lines: DataFrame, identity: Sequence[str] = PAYEE_NAME_KEY
) -> DataFrame:
    """Compute the payment count, total amount and distinct facility count per ``identity``.

    Groups with a null in any key column get a null facility count, which excludes them from reports.
    """
    has_complete_key = ~array_contains(array(*map(isnull, identity)), True)
    return lines.groupBy(*identity).agg(
        F.sum("line_count").alias("payment_count"),
        total("line_amount").alias("total_amount"),
        when(has_complete_key, count_distinct("facility_code")).alias("facility_count"),
    )


def get_max_departments(lines: DataFrame) -> DataFrame:
    """Return the maximum department per matched payee and facility, across all categories."""
    return (
        lines.filter(col("payee_code").isNotNull())
        .groupBy(*_PAYEE_FACILITY_KEY)
        .agg(F.max("line_department").alias("department"))
    )


def summarise(
    resolved: DataFrame, identity: Sequence[str] = PAYEE_NAME_KEY
) -> DataFrame:
    """Build the summary, with one row per category, payee and facility.

    Metrics are computed per ``identity`` group and repeated on each of the group's facility
    rows, so summing the summary overcounts payees with multiple facilities.
    """
    lines = materialize(aggregate_summary_lines(resolved))
    metrics = aggregate_payee_metrics(lines, identity)
    with_metrics = lookup(
        lines.select(*SUMMARY_KEY), metrics, identity, nulls_alike=True, packed=True
    )
    summary = lookup(
        with_metrics,
        get_max_departments(lines),
        _PAYEE_FACILITY_KEY,
        keys_from=lines,
        packed=True,
    )
    return summary.select(*SUMMARY_KEY, *SUMMARY_AGGREGATES)


def summarise_incrementally(
    summary: DataFrame, resolved: DataFrame, changed: DataFrame
) -> DataFrame:
    """Update a previous summary to match ``resolved``, given the rows inserted or deleted since.

    Only groups affected by ``changed`` are recomputed: totals by category and payee name, and
    departments by payee and facility. If there are too many changed keys to broadcast, payments
    are pre-filtered with Bloom filters and aggregated before any join shuffles them.
    """
    changed_keys = materialize(
        select_reportable_rows(changed)
        .select(*PAYEE_NAME_KEY, *_PAYEE_FACILITY_KEY)
        .distinct()
    )
    name_struct = struct(*PAYEE_NAME_KEY).alias("_name")
    name_keys = changed_keys.select(name_struct)
    payee_facility_keys = changed_keys.select(*_PAYEE_FACILITY_KEY)

    def flag_affected_rows(df: DataFrame) -> DataFrame:
        with_total_flag = with_exists(
            df.select("*", name_struct), name_keys, ["_name"], "_total"
        )
        return with_exists(
            with_total_flag, payee_facility_keys, _PAYEE_FACILITY_KEY, "_department"
        )

    payments = select_reportable_rows(resolved)
    is_affected = "_total OR _department"
    if reads_little(changed_keys):
        affected_lines = _lines(
            flag_affected_rows(payments).filter(is_affected), "_total", "_department"
        )
    else:
        for keys, flag in (
            (PAYEE_NAME_KEY, "_total"),
            (_PAYEE_FACILITY_KEY, "_department"),
        ):
            payments = BloomFilter.of(changed_keys.select(*keys)).flag(
                payments, keys, flag
            )
        affected_lines = flag_affected_rows(
            materialize(_lines(payments.filter(is_affected)))
        ).filter(is_affected)
    lines = materialize(affected_lines)
    name_join_options = {"nulls_alike": True, "packed": True}
    metric_lines = lines.filter("_total")
    metrics = aggregate_payee_metrics(metric_lines)
    recomputed_rows = lookup(
        metric_lines.select(*SUMMARY_KEY), metrics, PAYEE_NAME_KEY, **name_join_options
    )
    previous_rows = with_exists(
        summary.drop("department"),
        changed_keys,
        PAYEE_NAME_KEY,
        "_total",
        **name_join_options,
    )
    unchanged_rows = previous_rows.filter("NOT _total").drop("_total")
    previous_depts = summary.select(
        *_PAYEE_FACILITY_KEY, col("department").alias("line_department")
    )
    unchanged_depts = with_exists(
        previous_depts, payee_facility_keys, _PAYEE_FACILITY_KEY, "_department"
    ).filter("NOT _department")
    all_depts = get_max_departments(lines.filter("_department")).union(
        get_max_departments(unchanged_depts)
    )
    merged_rows = unchanged_rows.union(recomputed_rows.select(unchanged_rows.columns))
    lookup_keys = summary.select(*_PAYEE_FACILITY_KEY).union(
        metric_lines.select(*_PAYEE_FACILITY_KEY)
    )
    updated = lookup(
        merged_rows, all_depts, _PAYEE_FACILITY_KEY, keys_from=lookup_keys, packed=True
    )
    return updated.select(*SUMMARY_KEY, *SUMMARY_AGGREGATES)


def _lines(df: DataFrame, *flag_columns: str) -> DataFrame:
    """Aggregate by the summary key, with category last since Spark sorts by key for the max department."""
    category, *entity_columns = SUMMARY_KEY
    return df.groupBy(*entity_columns, category, *flag_columns).agg(
        F.max("department").alias("line_department"),
        count("*").alias("line_count"),
        sum_as_decimal("amount").alias("line_amount"),
    )
