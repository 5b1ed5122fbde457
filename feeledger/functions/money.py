"""Exact aggregation of integer monetary amounts.

Partial sums use decimal(38,0), so totals never depend on partitioning and never silently
overflow, whether or not the session is in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error

from feeledger.functions.text import as_column


def sum_as_decimal(amount: Column | str) -> Column:
    """Sum amounts as decimal(38,0), for subtotals that will be aggregated further."""
    return F.sum(as_column(amount).cast("decimal(38,0)"))


def cast_to_amount(value: Column | str) -> Column:
    """Cast a decimal to a bigint amount, treating null as 0. Raises on overflow."""
    return coalesce(
        coalesce(value, lit(0)).try_cast("bigint"),
        raise_error("A total amount does not fit into 64 bits"),
    )


def total(amount: Column | str) -> Column:
    """Sum amounts as a bigint, returning 0 if there are no non-null values."""
    return cast_to_amount(sum_as_decimal(amount))
