"""Route summary lines to the field staff who cover their facility."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, isnull, lit, when

from feeledger.functions.months import to_month_index
from feeledger.functions.text import empty_to_null
from feeledger.operators.joins import lookup, with_exists
from feeledger.operators.snapshots import latest_common_month

DISTRICT = "district"
REPRESENTATIVE = "representative"
AUDIENCES = (DISTRICT, REPRESENTATIVE)

POSITION_KEY = ("area_code", "position_code")
STAFF_LABELS = ("employee_name", "area_name", "branch_name", "district_name")


def has_position() -> Column:
    """Return whether a territory or staff row has both an area code and a position code."""
    return (col("area_code") != "") & (col("position_code") != "")


@dataclass(frozen=True)
class Snapshot:
    """A monthly snapshot of territory coverage and field staff assignments."""

    yearmon: str
    territory: DataFrame
    staff: DataFrame

    @classmethod
    def latest(cls, territory: DataFrame, staff: DataFrame, as_of: str) -> Snapshot:
        """Select the latest month in both tables up to ``as_of``, pruning their scans to it."""
        yearmon = latest_common_month([territory, staff], as_of)
        in_month = col("yearmon") == yearmon
        return cls(yearmon, territory.filter(in_month), staff.filter(in_month))

    def describe(self, as_of: str) -> DataFrame:
        """Return one row with the snapshot's month, table row counts and age in months."""
        territory = self.territory.select("yearmon", lit(True).alias("is_territory"))
        staff = self.staff.select("yearmon", lit(False).alias("is_territory"))
        return (
            territory.unionByName(staff)
            .groupBy("yearmon")
            .agg(
                count_if("is_territory").alias("territory_rows"),
                count_if(~col("is_territory")).alias("staff_rows"),
                lit(to_month_index(as_of) - to_month_index(self.yearmon)).alias(
                    "months_back"
                ),
            )
        )

    def positions(self) -> DataFrame:
        """Return the distinct positions that cover each facility."""
        assignments = self.territory.filter(
            (col("facility_code") != "") & has_position()
        )
        return assignments.select("facility_code", *POSITION_KEY).distinct()

    def holders(self) -> DataFrame:
        """Return staff rows per position. Duplicates are kept and yield duplicate report lines."""
        labels = [empty_to_null(name).alias(name) for name in STAFF_LABELS]
        return self.staff.filter(has_position()).select(*POSITION_KEY, *labels)

    def coverage(self) -> DataFrame:
        """Join each facility to every staff row that covers it."""
        return lookup(self.positions(), self.holders(), POSITION_KEY, "inner")

    def reach(self) -> DataFrame:
        """Flag each facility in the territory as ``is_staffed`` if it has a filled position."""
        staffing = with_exists(
            self.territory, self.holders(), POSITION_KEY, "is_staffed"
        )
        return staffing.groupBy("facility_code").agg(
            bool_or("is_staffed").alias("is_staffed")
        )


def audience() -> Column:
    """Return a payee's report audience: district for one facility, representative for several."""
    facility_count = col("facility_count")
    return when(facility_count == 1, DISTRICT).when(facility_count > 1, REPRESENTATIVE)


def with_audience(summary: DataFrame) -> DataFrame:
    """Add the ``audience`` column and drop summary lines where it is null."""
    return summary.withColumn("audience", audience()).filter(isnotnull("audience"))


def route(summary: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Join each summary line that has an audience to every staff row covering its facility."""
    return lookup(
        with_audience(summary), snapshot.coverage(), ["facility_code"], "inner"
    )


def with_destination(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add each line's ``destination``: its audience, or the first reason it cannot be routed."""
    destination = (
        when(audience().isNull(), "no_audience")
        .when(isnull("is_staffed"), "no_territory")
        .when(~col("is_staffed"), "no_staff")
        .otherwise(audience())
    )
    joined = lookup(lines, snapshot.reach(), ["facility_code"])
    return joined.select(*lines.columns, destination.alias("destination"))


def find_unrouted_lines(summary: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the summary lines that have no recipient, with the ``reason``."""
    lines = with_destination(summary, snapshot).withColumnRenamed(
        "destination", "reason"
    )
    return lines.filter(~col("reason").isin(*AUDIENCES))
