"""Execution heuristics based on input size statistics, available without running the query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feeledger.sources.scratch import materialize


def estimate_largest_input_bytes(rows: DataFrame) -> int:
    """Estimate the plan's largest input in bytes; very large if a source has no size statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def reads_little(rows: DataFrame) -> bool:
    """Return whether every input of the plan is within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_largest_input_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def is_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a plain table scan, whose size is therefore the table's size."""
    return rows._jdf.queryExecution().analyzed().children().isEmpty()


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is read several times, unless recomputing it is cheaper."""
    return rows if reads_little(rows) else materialize(rows)


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` so that expensive per-row work uses all cores.

    An input whose scan is large enough to use all cores is not shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        rows.repartition(num_cores, key)
        if estimate_largest_input_bytes(rows) < num_cores * split_bytes
        else rows
    )
