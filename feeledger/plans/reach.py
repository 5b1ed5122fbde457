"""Estimate distinct payee counts per facility using mergeable monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from feeledger.functions.months import to_utc_month

# 2^13 registers: about 1.2% standard error in at most 8 KB. Low-cardinality sketches stay small.
_SKETCH_BITS = 13


def monthly_sketches(payments: DataFrame) -> DataFrame:
    """Build a payment count and a HyperLogLog payee sketch per facility code and month received."""
    return (
        payments.dropna(subset=["payee_code", "facility_code"])
        .groupBy("facility_code", to_utc_month("received_at").alias("yearmon"))
        .agg(
            count("*").alias("n_payments"),
            hll_sketch_agg("payee_code", _SKETCH_BITS).alias("payees"),
        )
    )


def estimate_distinct_payees(sketches: DataFrame) -> DataFrame:
    """Merge sketches over a facility/month cube. A null key means all facilities or all months."""
    return sketches.cube("facility_code", "yearmon").agg(
        F.sum("n_payments").alias("n_payments"),
        hll_sketch_estimate(hll_union_agg("payees")).alias("n_payees"),
    )
