"""Queries that link payments to the payee and facility masters and report unresolved matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from feeledger.jobs.disclosure import store_resolved
from feeledger.jobs.gate import RESOLVED_TABLE
from feeledger.plans import accounting, linking, match_review, names, unsettled
from feeledger.plans.masters import ENTITIES, FACILITY, PAYEE, Entity, union_entities
from feeledger.queries.context import QueryContext


def active_payees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active payee records that payments can be linked to."""
    return QueryContext(spark, sf_dir).payees.select(*PAYEE.record)


def active_facilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active facility records; only those with a complete code can be linked by code."""
    return QueryContext(spark, sf_dir).facilities


def lookup_by_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join payments to active payees on the payee code."""
    ctx = QueryContext(spark, sf_dir)
    return linking.join_by_code(
        ctx.payments.select("row_id", "payee_code"), PAYEE, ctx.masters
    )


def lookup_by_composite_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join payments to active facilities on the composite code (prefix and suffix)."""
    ctx = QueryContext(spark, sf_dir)
    codes = ctx.payments.select("row_id", "facility_code")
    return linking.join_by_code(codes, FACILITY, ctx.masters)


def enrich_by_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich payments with the payee and facility master records that match by code."""
    ctx = QueryContext(spark, sf_dir)
    return linking.enrich_by_code(ctx.payments, ctx.masters)


def split_unresolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows not resolved by code, flagging which entities need name matching."""
    unresolved_flags = [
        isnull(entity.proof).alias(entity.own("open")) for entity in ENTITIES
    ]
    flagged = enrich_by_code(spark, sf_dir).select(
        "row_id", "payee_name", "facility_name", *unresolved_flags
    )
    return flagged.filter("payee_open OR facility_open")


def match_normalized_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each input payee name to all master records with the same name, ignoring spaces."""
    ctx = QueryContext(spark, sf_dir)
    return names.candidates(ctx.payments, PAYEE, ctx.payees)


def match_substring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each input facility name to all master records whose name contains it."""
    ctx = QueryContext(spark, sf_dir)
    return names.candidates(ctx.payments, FACILITY, ctx.facilities)


def accept_unique_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a lookup table of input names that match exactly one payee or facility."""
    ctx = QueryContext(spark, sf_dir)

    def get_unique_matches(entity: Entity) -> DataFrame:
        match_results = names.resolve_names(
            ctx.payments, entity, ctx.masters.active(entity)
        )
        return match_results.filter(col("status") == names.BY_NAME).select(
            col(entity.own("name")).alias("input_name"),
            col(entity.master("code")).alias("code"),
            col(entity.master("name")).alias("master_name"),
        )

    return union_entities(get_unique_matches)


def match_payee_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the match result for each input payee name."""
    ctx = QueryContext(spark, sf_dir)
    return names.resolve_names(ctx.payments, PAYEE, ctx.payees)


def match_facility_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the match result for each input facility name."""
    ctx = QueryContext(spark, sf_dir)
    return names.resolve_names(ctx.payments, FACILITY, ctx.facilities)


def resolve_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link every payment by code and then by name, and return the stored resolved table."""
    ctx = QueryContext(spark, sf_dir)
    store_resolved(ctx.workspace, ctx.payments, ctx.masters)
    return ctx.workspace.table(RESOLVED_TABLE).read().select(*linking.RESOLVED_COLUMNS)


def resolve_payments_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link payments under the conservative rules, which never duplicate rows or clear matches."""
    ctx = QueryContext(spark, sf_dir)
    resolved = linking.resolve(
        ctx.payments, ctx.masters, linking.CONSERVATIVE_RULES, fields=["id", "code"]
    )
    payee_columns = ("payee_status", "pm_id", "pm_code")
    facility_columns = ("facility_status", "fm_id", "fm_code")
    return resolved.select("row_id", "amount", *payee_columns, *facility_columns)


def match_exceptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every unresolved payee or facility, with the source sheet row to fix."""
    return QueryContext(spark, sf_dir).warnings


def match_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each ambiguous name's candidate records for manual review."""
    ctx = QueryContext(spark, sf_dir)
    return unsettled.list_warning_candidates(ctx.warnings, ctx.masters)


def quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether match quality is sufficient to publish, per file and overall."""
    return unsettled.quality_gate(QueryContext(spark, sf_dir).settled())


def erased_facility_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments whose valid facility is cleared or overwritten by a payee name match."""
    ctx = QueryContext(spark, sf_dir)
    return accounting.erased_facility_losses(ctx.payments, ctx.masters)


def settle_namesakes_by_facility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Disambiguate payee names where exactly one candidate has known payments at the facility."""
    ctx = QueryContext(spark, sf_dir)
    return match_review.disambiguate_payees_by_facility(ctx.payments, ctx.payees)


def suggest_payee_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest master names at edit distance 1 from each unmatched payee name."""
    ctx = QueryContext(spark, sf_dir)
    return match_review.find_payee_spelling_candidates(ctx.payments, ctx.payees)


def code_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments whose valid code matches a master record with a different name."""
    ctx = QueryContext(spark, sf_dir)
    return match_review.find_code_name_conflicts(ctx.payments, ctx.masters)
