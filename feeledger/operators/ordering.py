"""Row numbering, ranking and pagination that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize

# Pages that end within this many rows use a per-partition top-N; later pages need a full sort.
SHALLOW_ROWS = 100_000

_RANGE = "_range"
_PLACE = "_place"
_SIZE = "_size"
_START = "_start"
_WHOLE = "_whole"


def nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the named columns."""
    return [asc_nulls_last(name) for name in names]


def first_by(value: Column, *names: str) -> Column:
    """Aggregate to the first ``value`` when ordered by the named columns, nulls last."""
    sort_fields = [expr for name in names for expr in (isnull(name), col(name))]
    return min_by(value, struct(*sort_fields))


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number by ``order_by`` within each group, or globally without ``keys``.

    Rows are range-partitioned, so a large group spans many tasks; the input partition ID breaks
    ties, so even equal rows can be split up. A row's number is its position within its partition
    plus its group's row count in earlier partitions.
    """
    if not keys:
        return number_rows(
            rows.withColumn(_WHOLE, lit(0)), [_WHOLE], order_by, name
        ).drop(_WHOLE)
    partitioned = materialize(
        rows.withColumn(_RANGE, spark_partition_id())
        .repartitionByRange(*keys, *order_by, _RANGE)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_RANGE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )
    range_stats = partitioned.groupBy(*keys, _RANGE).agg(
        count("*").alias(_SIZE), F.min(_PLACE).alias(_PLACE)
    )
    offsets = range_stats.select(
        *keys, _RANGE, (_size_before(keys, _RANGE) - col(_PLACE)).alias(_START)
    )
    return lookup(partitioned, offsets, [*keys, _RANGE], nulls_alike=True).select(
        *rows.columns, (col(_START) + col(_PLACE) + 1).alias(name)
    )


def lower_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact lower ``median`` of a non-null column, and its ``group_size``.

    Rows are first counted per distinct value, and the counts are range-partitioned by key and
    value. Only the partition that contains a group's median is then searched.
    """
    value_counts = rows.groupBy(*keys, value_col).agg(count("*").alias(_SIZE))
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    range_stats = partitioned.groupBy(*keys, _RANGE).agg(F.sum(_SIZE).alias(_SIZE))
    range_stats = range_stats.withColumns(
        {
            _START: _size_before(keys, _RANGE),
            "group_size": F.sum(_SIZE).over(Window.partitionBy(*keys)),
        }
    )
    start = col(_START)
    end = col(_START) + col(_SIZE)
    group_size = col("group_size")
    contains_median = (start * 2 < group_size) & (end * 2 >= group_size)
    median_ranges = range_stats.filter(contains_median).drop(_SIZE)
    return (
        lookup(partitioned, median_ranges, [*keys, _RANGE], "inner", nulls_alike=True)
        .withColumn(_START, start + _size_before([*keys, _RANGE], value_col))
        .filter(contains_median)
        .select(*keys, col(value_col).alias("median"), "group_size")
    )


def filter_top_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, max_rank: int, name: str
) -> DataFrame:
    """Keep each group's rows ranked up to ``max_rank`` by descending ``value_col``, including ties.

    Only distinct values are ranked, and Spark applies a per-partition top-N before shuffling
    them, so neither a large group nor a large number of ties ends up in one task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(value_col))
    top_values = (
        rows.groupBy(*keys, value_col)
        .agg(count("*").alias(_SIZE))
        .withColumn(_PLACE, row_number().over(rank_window))
        .filter(col(_PLACE) <= max_rank)
        .select(*keys, value_col, (_size_before(keys, _PLACE) + 1).alias(name))
        .filter(col(name) <= max_rank)
        .withColumn(name, col(name).cast("int"))
    )
    return lookup(rows, top_values, [*keys, value_col], "inner", nulls_alike=True)


def paginate(
    rows: DataFrame, order_by: Sequence[Column | str], offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows after ``offset``, with their global row number as ``row_no``."""
    if offset < 0 or limit < 1:
        raise ValueError(
            "Rows to skip must not be negative and rows to take must be positive"
        )
    end = offset + limit
    candidates = (
        materialize(rows.orderBy(*order_by).limit(end)) if end <= SHALLOW_ROWS else rows
    )
    return number_rows(candidates, [], order_by, "row_no").filter(
        col("row_no").between(offset + 1, end)
    )


def page(
    rows: DataFrame, order_by: Sequence[Column | str], number: int, size: int
) -> DataFrame:
    """Return page ``number`` (1-based), with ``row_no``, ``total_rows`` and ``total_pages``."""
    page_rows = paginate(rows, order_by, (number - 1) * size, size)
    total_rows = rows.count()
    totals = {"total_rows": total_rows, "total_pages": (total_rows + size - 1) // size}
    return page_rows.withColumns(
        {name: lit(n).cast("bigint") for name, n in totals.items()}
    )


def _size_before(keys: Sequence[str], order_by: str) -> Column:
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(_SIZE).over(preceding_rows), lit(0))
