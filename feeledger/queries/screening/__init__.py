"""Data quality checks and approximate profiling for payments and master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.plans import master_drafts, master_quality, reach, screening
from feeledger.queries.context import QueryContext


def master_duplicate_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate codes among active master records and the amounts they would inflate."""
    ctx = QueryContext(spark, sf_dir)
    return master_quality.compute_duplicate_code_exposure(ctx.payments, ctx.masters)


def payments_to_deleted_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments to deleted codes and flag whether the code was valid at submission time."""
    ctx = QueryContext(spark, sf_dir)
    return master_quality.find_payments_to_deleted_codes(ctx.payments, ctx.masters)


def draft_missing_master_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draft master records for unregistered codes paid under the same name in multiple files."""
    ctx = QueryContext(spark, sf_dir)
    return master_drafts.draft_missing_records(ctx.payments, ctx.masters)


def payee_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster payee records that may refer to the same person."""
    return master_quality.cluster_payees(
        QueryContext(spark, sf_dir).table("payee_master")
    )


def similar_facility_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate names among active facilities."""
    return master_quality.find_similar_facility_names(
        QueryContext(spark, sf_dir).table("facility_master")
    )


def repeated_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find suspected duplicate payments within a single delivery."""
    return screening.find_duplicate_payments(QueryContext(spark, sf_dir).payments)


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fees that exceed ten times the median for their category and title."""
    return screening.find_amount_outliers(QueryContext(spark, sf_dir).payments)


def frequent_unmatched_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the facility names that appear most often without a usable code."""
    ctx = QueryContext(spark, sf_dir)
    return screening.find_frequent_unmatched_names(ctx.payments, ctx.facilities)


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate fee quantiles per category and overall."""
    return screening.estimate_amount_quantiles(QueryContext(spark, sf_dir).payments)


def approx_payee_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct payees by facility and month, and across each, from persisted sketches."""
    ctx = QueryContext(spark, sf_dir)
    sketches_df = ctx.workspace.store(
        "payee_sketches", reach.monthly_sketches(ctx.payments)
    )
    return reach.estimate_distinct_payees(sketches_df)
