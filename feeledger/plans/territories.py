"""Territory coverage, assignment changes and payment totals for the field organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from feeledger.functions.money import sum_as_decimal, total
from feeledger.functions.months import is_valid_month, to_utc_month
from feeledger.operators import snapshots
from feeledger.operators.joins import lookup
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.plans.masters import facility_records, filter_active
from feeledger.plans.routing import POSITION_KEY, Snapshot, has_position
from feeledger.sources.scratch import materialize

# The organisation hierarchy columns from the top down, and the name of each rollup level.
_ORG_UNIT_COLUMNS = ("area_code", "branch_name", "district_name")
_ROLLUP_LEVELS = ("all", "area", "branch", "district")


def find_coverage_gaps(
    facility_master: DataFrame, territory: DataFrame, staff: DataFrame
) -> DataFrame:
    """Find coverage issues that would drop or duplicate report lines, per month in both snapshots."""
    months = snapshots.common_months(territory, staff)
    territory = territory.filter(col("yearmon").isin(months))
    territory_row_count = count("*").alias("territory_rows")

    expected_facilities = (
        filter_active(facility_records(facility_master))
        .select("facility_code")
        .dropna()
        .distinct()
        .withColumn("yearmon", explode(lit(months).cast("array<string>")))
        .withColumn("is_active", lit(True))
    )
    facility_gap = when(isnull("territory_rows"), "uncovered_facility").when(
        isnull("is_active"), "unknown_facility"
    )
    facilities = (
        territory.filter(col("facility_code") != "")
        .groupBy("yearmon", "facility_code")
        .agg(territory_row_count)
        .join(expected_facilities, ["yearmon", "facility_code"], "full")
        .withColumn("gap", facility_gap)
    )

    month_position_key = ["yearmon", *POSITION_KEY]
    position_gap = when(isnull("holders"), "unstaffed_position").when(
        col("holders") > 1, "shared_position"
    )
    positions = (
        territory.filter(has_position())
        .groupBy(*month_position_key)
        .agg(territory_row_count)
        .join(
            staff.groupBy(*month_position_key).agg(count("*").alias("holders")),
            month_position_key,
            "left",
        )
        .withColumn("gap", position_gap)
    )
    return (
        facilities.unionByName(positions, allowMissingColumns=True)
        .filter(isnotnull("gap"))
        .select("yearmon", "gap", "facility_code", *POSITION_KEY, "territory_rows")
        .fillna({"territory_rows": 0})
    )


def find_territory_changes(territory: DataFrame) -> DataFrame:
    """Find position changes per facility and area between consecutive snapshots.

    Each row is exploded into a new value for its own month and an old value for the next, so a
    single aggregation compares all months.
    """
    assignments = territory.filter(
        is_valid_month("yearmon") & (col("facility_code") != "") & has_position()
    )
    months = snapshots.common_months(assignments)
    yearmon = col("yearmon")
    position = col("position_code")
    is_new = col("age") == 0
    comparison_months = array(yearmon, snapshots.next_month(yearmon, months))
    change_type = (
        when(size("old_positions") == 0, "added")
        .when(size("new_positions") == 0, "dropped")
        .otherwise("reassigned")
    )
    return (
        assignments.select(
            "facility_code",
            *POSITION_KEY,
            posexplode(comparison_months).alias("age", "yearmon"),
        )
        .filter(yearmon.isin(months[1:]))
        .groupBy("yearmon", "facility_code", "area_code")
        .agg(
            sort_array(collect_set(when(~is_new, position))).alias("old_positions"),
            sort_array(collect_set(when(is_new, position))).alias("new_positions"),
        )
        .filter(col("old_positions") != col("new_positions"))
        .select(
            "yearmon",
            "facility_code",
            "area_code",
            snapshots.previous_month(yearmon, months).alias("previous_yearmon"),
            change_type.alias("change_type"),
            "old_positions",
            "new_positions",
        )
    )


def totals_by_submission_month(
    payments: DataFrame, territory: DataFrame, staff: DataFrame
) -> DataFrame:
    """Aggregate payments by the staffed positions covering their facility as of submission.

    Payments with no coverage are aggregated under a null position.
    """
    submission_month = to_utc_month(coalesce("submitted_at", "received_at"))
    effective_month = snapshots.effective_month(
        col("month"), snapshots.common_months(territory, staff)
    )
    facility_totals = (
        payments.groupBy(submission_month.alias("month"), "facility_code")
        .agg(count("*").alias("n_payments"), sum_as_decimal("amount").alias("amount"))
        .groupBy(effective_month.alias("yearmon"), "facility_code")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            sum_as_decimal("amount").alias("amount"),
        )
    )
    month_position_key = ["yearmon", *POSITION_KEY]
    assignments = (
        territory.filter(has_position())
        .select("facility_code", *month_position_key)
        .distinct()
    )
    staffed = lookup(
        assignments,
        staff.select(*month_position_key).distinct(),
        month_position_key,
        "inner",
        keys_from=territory,
    )
    return (
        facility_totals.join(staffed, ["yearmon", "facility_code"], "left")
        .groupBy(*month_position_key)
        .agg(
            F.sum("n_payments").alias("n_payments"),
            total("amount").alias("total_amount"),
            count("facility_code").alias("n_facilities"),
        )
    )


def organisation_totals(linked_payments: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Aggregate covered payments at the district, branch, area and organisation levels.

    A payment counts once per covering unit, so rolling up district totals would double count.
    Instead, each facility's units are deduplicated first and then joined to its totals.
    """
    org_units = [
        struct(
            lit(level).alias("level"),
            *(
                when(lit(i < depth), col(name)).alias(name)
                for i, name in enumerate(_ORG_UNIT_COLUMNS)
            ),
        )
        for depth, level in enumerate(_ROLLUP_LEVELS)
    ]
    districts = snapshot.holders().drop("employee_name", "area_name").distinct()
    facility_units = materialize_for_reuse(
        lookup(snapshot.positions(), districts, POSITION_KEY, "inner")
        .select(col("facility_code").alias("fm_code"), inline(array(*org_units)))
        .distinct()
    )
    facility_payee_totals = materialize(
        linked_payments.groupBy("fm_code", "pm_code").agg(
            count("*").alias("n_payments"), sum_as_decimal("amount").alias("amount")
        )
    )
    # One totals row per facility allows counting facilities without a second distinct aggregate.
    facility_totals = facility_payee_totals.groupBy("fm_code").agg(
        F.sum("n_payments").alias("n_payments"),
        sum_as_decimal("amount").alias("amount"),
    )
    totals_and_payees = facility_totals.unionByName(
        facility_payee_totals.select("fm_code", "pm_code"), allowMissingColumns=True
    )
    return (
        lookup(
            totals_and_payees,
            facility_units,
            ["fm_code"],
            "inner",
            keys_from=facility_payee_totals,
        )
        .groupBy("level", *_ORG_UNIT_COLUMNS)
        .agg(
            F.sum("n_payments").alias("n_payments"),
            total("amount").alias("total_amount"),
            count_distinct("pm_code").alias("n_payees"),
            count("n_payments").alias("n_facilities"),
        )
    )
