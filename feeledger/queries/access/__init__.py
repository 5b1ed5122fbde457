"""Queries for key lookups, pagination and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from feeledger.operators.ordering import page
from feeledger.operators.shaping import conform_to_schema
from feeledger.plans import master_quality
from feeledger.plans.payees import build_payee_profiles
from feeledger.queries.context import QueryContext

_FACILITY_DIRECTORY_SCHEMA = """
    FACILITY_ID string, Code_Prefix string, Code_Suffix string, NAME string, reading string,
    Deleted_On bigint, bed_count int, phone string, is_public boolean
"""


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the facility master to the facility directory schema."""
    facilities = QueryContext(spark, sf_dir).table("facility_master")
    return conform_to_schema(
        facilities, StructType.fromDDL(_FACILITY_DIRECTORY_SCHEMA), {"reading": "KANA"}
    )


def codes_exist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each code in the payments is in its master, active, and covered in May 2013."""
    ctx = QueryContext(spark, sf_dir)
    territory = ctx.table("territory")
    return master_quality.check_code_status(
        ctx.payments, ctx.masters, territory, "201305"
    )


def single_or_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the single or first master row for each payee code in the payments."""
    ctx = QueryContext(spark, sf_dir)
    return master_quality.lookup_payee_rows_by_code(
        ctx.payments, ctx.table("payee_master")
    )


def page_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the third page of 500 payments, ordered by amount descending."""
    columns = ("row_id", "payee_code", "payee_name", "category", "amount")
    payments = QueryContext(spark, sf_dir).payments.select(*columns)
    page_rows = page(payments, [desc("amount"), "row_id"], number=3, size=500)
    return page_rows.select("row_no", *columns, "total_rows", "total_pages")


def nest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one nested record per payee, with the payee's facilities and their totals."""
    ctx = QueryContext(spark, sf_dir)
    return build_payee_profiles(ctx.payments, ctx.masters)
