"""Select monthly snapshots, which are tables with a ``yearmon`` column in yyyyMM format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, lit, map_from_arrays

from feeledger.errors import NoSnapshotError
from feeledger.functions.months import is_valid_month, to_month_index


def common_months(*snapshots: DataFrame) -> list[str]:
    """Return the valid months present in all snapshots, in ascending order.

    At most twelve values per year are collected to the driver.
    """
    month_dfs = [
        df.select("yearmon").distinct().filter(is_valid_month("yearmon"))
        for df in snapshots
    ]
    return sorted(
        row.yearmon for row in reduce(DataFrame.intersect, month_dfs).collect()
    )


def latest_common_month(snapshots: Sequence[DataFrame], as_of: str) -> str:
    """Return the latest month present in all snapshots, up to and including ``as_of``."""
    as_of_index = to_month_index(as_of)
    eligible_months = [
        month
        for month in common_months(*snapshots)
        if to_month_index(month) <= as_of_index
    ]
    if not eligible_months:
        raise NoSnapshotError(f"The snapshots have no month in common up to {as_of}")
    return eligible_months[-1]


def effective_month(as_of: Column, months: Sequence[str]) -> Column:
    """Return the latest of ``months`` at or before each row's ``as_of``, or null if none is."""
    return array_max(F.filter(_as_array(months), lambda month: month <= as_of))


def previous_month(yearmon: Column, months: Sequence[str]) -> Column:
    """Return the entry before ``yearmon`` in ``months`` (ascending), or null for the first."""
    return map_from_arrays(_as_array(months[1:]), _as_array(months[:-1]))[yearmon]


def next_month(yearmon: Column, months: Sequence[str]) -> Column:
    """Return the entry after ``yearmon`` in ``months`` (ascending), or null for the last."""
    return map_from_arrays(_as_array(months[:-1]), _as_array(months[1:]))[yearmon]


def _as_array(months: Sequence[str]) -> Column:
    return lit(list(months)).cast("array<string>")
