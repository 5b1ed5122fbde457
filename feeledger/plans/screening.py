"""Screen payments for duplicates, outliers and frequent unmatched names before disclosure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_multiply,
    when,
)

from feeledger.functions.text import fingerprint, remove_spaces
from feeledger.operators.joins import lookup
from feeledger.operators.ordering import lower_median
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.schemas import CELL_COLUMNS, LINEAGE_COLUMNS
from feeledger.sources.scratch import materialize

PEER_GROUP = ("category", "title")

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row in the same file delivery.

    Spaces in the payee name are ignored. Cell values are shuffled as a 128-bit fingerprint rather
    than as text.
    """
    normalized = payments.withColumn("payee_name", remove_spaces("payee_name"))
    hashes = [
        fingerprint(["received_at", *CELL_COLUMNS], seed).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    hashed_rows = materialize_for_reuse(
        normalized.select(*LINEAGE_COLUMNS, "amount", *hashes)
    )
    dedup_key = ("half_1", "half_2", "source_file")
    first_row = F.min(struct("sheet_row", "row_id"))
    duplicate_groups = (
        hashed_rows.groupBy(*dedup_key)
        .agg(first_row.alias("first"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return (
        lookup(hashed_rows, duplicate_groups, dedup_key, "inner", nulls_alike=True)
        .filter(col("row_id") != col("first.row_id"))
        .select(
            *LINEAGE_COLUMNS,
            "amount",
            col("first.row_id").alias("first_row_id"),
            (col("sheet_row").cast("bigint") - col("first.sheet_row")).alias(
                "rows_apart"
            ),
            "group_size",
        )
    )


def find_amount_outliers(payments: DataFrame, factor: int = 10) -> DataFrame:
    """Return fees above ``factor`` times the median positive fee for their category and title."""
    fees = payments.filter(col("amount") > 0).select("row_id", *PEER_GROUP, "amount")
    medians = lower_median(fees, PEER_GROUP, "amount").withColumnRenamed(
        "median", "median_amount"
    )
    return (
        lookup(fees, medians, PEER_GROUP, "inner", nulls_alike=True)
        .filter(col("amount") > try_multiply("median_amount", lit(factor)))
        .withColumn("ratio", col("amount") / col("median_amount"))
    )


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the positive fees, per category and overall, in a single pass."""
    quantiles = percentile_approx(
        "amount", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        payments.filter(col("amount") > 0)
        .rollup("category")
        .agg(
            when(grouping("category") == 1, "all").otherwise("category").alias("level"),
            count("*").alias("n_payments"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("pct", "amount"))
        .select("level", "category", "pct", "n_payments", "amount")
    )


def find_frequent_unmatched_names(
    payments: DataFrame, facilities: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return frequent facility names among rows that have a name but no valid facility code.

    A name is frequent if it appears in at least ``1 / support_denominator`` of those rows. Rows
    are aggregated by code and name before the master join, which is cheap enough that
    ``estimated_lines`` is an exact count.
    """
    grouped = payments.filter(isnotnull("facility_name")).groupBy(
        "facility_code", "facility_name"
    )
    valid_codes = facilities.select("facility_code").distinct()
    name_counts = materialize(
        lookup(grouped.count(), valid_codes, ["facility_code"], "left_anti")
        .groupBy("facility_name")
        .agg(F.sum("count").alias("estimated_lines"))
    )
    n_lines = name_counts.agg(F.sum("estimated_lines")).first()[0] or 0
    frequent_names = name_counts.filter(
        col("estimated_lines") * support_denominator >= n_lines
    )
    return frequent_names.withColumn("n_lines", lit(n_lines).cast("bigint"))
