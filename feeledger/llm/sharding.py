"""Split a table into key-ordered, equally sized shards using sampled range boundaries.

Keys are sampled with probability proportional to row size, and the sample quantiles partition
the table into many more ranges than shards. Oversized ranges are resampled and split. Each range
is then sorted by one task, and the exact cumulative size of the preceding ranges determines the
shard boundaries. Only the DataFrame API is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feeledger.llm.steps import get_shuffle_partitions, stored_result
from feeledger.sources.scratch import materialize

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16

# Caps the sample, boundaries and range totals, which are processed in one task or broadcast.
_MAX_RANGES = 200_000


@stored_result
def assign_shards(
    df: DataFrame,
    order_by: Sequence[Column | str],
    size: Column,
    n_shards: int,
    skew_factor: float = 2.0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the consecutive zero-based index within it.

    Shards and slots follow ``order_by``, nulls first. Each row is assigned to the shard containing
    its midpoint, so a shard deviates from its target ``size`` by at most the largest row. Tied rows
    are adjacent, in arbitrary order, and are separated only at shard boundaries. Sizes that are
    null or below 1 count as 1. Existing ``shard`` and ``slot`` columns are overwritten. Small
    inputs may leave some shards empty.

    Args:
        skew_factor: a range is split if its size, excluding its largest row, exceeds this
            multiple of the target size. Does not affect the result.
    """
    if not 1 <= n_shards <= _MAX_RANGES or skew_factor <= 1:
        raise ValueError(
            f"Need 1 to {_MAX_RANGES} shards, and an overfull factor above 1"
        )
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in order_by]
    sort_cols.append(monotonically_increasing_id())
    sort_key = struct(
        *(col.alias(f"part{index}") for index, col in enumerate(sort_cols))
    )
    records = materialize(
        df.select(
            struct("*").alias("row"),
            sort_key.alias("key"),
            greatest(size.cast("long"), lit(1)).alias("size"),
        )
    )
    total_size = records.agg(F.sum("size")).first()[0] or 1
    n_ranges = min(
        _RANGES_PER_TASK * max(n_shards, get_shuffle_partitions(df)), _MAX_RANGES
    )
    with_range, range_stats = _build_balanced_ranges(
        records, total_size / n_ranges, skew_factor
    )

    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = range_stats.select(
        "range",
        coalesce(F.sum("size").over(preceding_window), lit(0)).alias("size_before"),
        coalesce(F.sum("n_rows").over(preceding_window), lit(0)).alias("rows_before"),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded = materialize(
        with_range.join(broadcast(range_offsets), "range")
        .withColumn("end", F.col("size_before") + F.sum("size").over(running_window))
        .select(
            "row",
            expr(f"int((2BD * end - size) * {n_shards} div {2 * total_size})").alias(
                "shard"
            ),
            (F.col("rows_before") + count("*").over(running_window)).alias("place"),
        )
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("place").alias("first"))
    input_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return sharded.join(broadcast(shard_starts), "shard").select(
        *input_cols, "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with files in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_balanced_ranges(
    records: DataFrame, range_size: float, skew_factor: float
) -> tuple[DataFrame, DataFrame]:
    """Return the records with a ``range`` column, and each range's ``size`` and ``n_rows``."""
    boundaries = records.select("key").limit(0)
    to_split = records
    attempt = 0
    while True:
        boundaries = materialize(
            boundaries.union(_estimate_quantile_keys(to_split, range_size, attempt))
        )
        with_range = _assign_ranges(records, boundaries)
        range_stats = materialize(
            with_range.groupBy("range").agg(
                F.sum("size").alias("size"),
                count("*").alias("n_rows"),
                F.max("size").alias("largest"),
            )
        )
        oversized = range_stats.filter(
            F.col("size") - F.col("largest") > skew_factor * range_size
        )
        if oversized.isEmpty():
            return with_range, range_stats
        to_split = with_range.join(
            broadcast(oversized.select("range")), "range", "left_semi"
        )
        attempt += 1


def _estimate_quantile_keys(
    records: DataFrame, range_size: float, seed: int
) -> DataFrame:
    """Return sampled keys where the estimated running size crosses a multiple of ``range_size``."""
    stride = range_size / _SAMPLES_PER_RANGE
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / float(1 << 53)
    weight = greatest("size", lit(stride))
    running_window = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    return (
        records.filter(uniform_draw * stride < F.col("size"))
        .withColumn("end", F.sum(weight).over(running_window))
        .filter(
            floor(F.col("end") / range_size)
            > floor((F.col("end") - weight) / range_size)
        )
        .select("key")
    )


def _assign_ranges(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Set ``range`` to the number of boundaries <= key by binary search, one projection per bit."""
    sorted_bounds = boundaries.agg(sort_array(collect_list("key"))).scalar()
    result = records.withColumn("range", lit(0))
    for bit in reversed(range(boundaries.count().bit_length())):
        candidate = F.col("range") + (1 << bit)
        can_advance = get(sorted_bounds, candidate - 1) <= F.col("key")
        result = result.withColumn(
            "range", when(can_advance, candidate).otherwise(F.col("range"))
        )
    return result
