"""Aggregate payments by individual payee rather than by disclosed name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from feeledger.functions.money import cast_to_amount, sum_as_decimal, total
from feeledger.functions.text import remove_spaces
from feeledger.operators.components import with_component
from feeledger.operators.joins import lookup, with_group_aggregates
from feeledger.operators.ordering import first_by, filter_top_ranks
from feeledger.operators.shaping import collect_sorted_list, nullable_struct
from feeledger.plans.masters import ENTITIES, FACILITY, PAYEE, Masters
from feeledger.plans.summary import PAYEE_NAME_KEY, select_reportable_rows
from feeledger.sources.scratch import materialize

# Minimum payments to treat a payee as affiliated with a facility. One payment may just be a visit.
MIN_AFFILIATION_PAYMENTS = 2

# Reported columns needed to break down totals between payees with the same name.
SHARE_COLUMNS = (*PAYEE_NAME_KEY, "payee_code", "amount")


def totals_by_person(resolved: DataFrame) -> DataFrame:
    """Aggregate payments by category and payee code, separating payees with the same name.

    Totals reconcile with the input. Unmatched payments are grouped by input name, ignoring spaces.
    """
    unmatched_name = when(isnull("pm_code"), remove_spaces("payee_name"))
    return resolved.groupBy(
        "category",
        col("pm_code").alias("payee_code"),
        unmatched_name.alias("unmatched_name"),
    ).agg(
        count("*").alias("payment_count"),
        total("amount").alias("total_amount"),
        count_distinct("fm_code").alias("facility_count"),
    )


def merged_namesakes(resolved: DataFrame) -> DataFrame:
    """Return summary totals that combine multiple payee codes, with a subtotal for each code."""
    code_totals = materialize(
        select_reportable_rows(resolved, identity=(), shown=SHARE_COLUMNS)
        .groupBy(*PAYEE_NAME_KEY, "payee_code")
        .agg(
            count("*").alias("own_count"), sum_as_decimal("amount").alias("own_amount")
        )
    )
    multi_code_groups = (
        code_totals.groupBy(*PAYEE_NAME_KEY)
        .agg(
            F.sum("own_count").alias("group_count"),
            total("own_amount").alias("group_amount"),
            count("*").alias("n_codes"),
        )
        .filter(col("n_codes") > 1)
    )
    joined = lookup(
        code_totals, multi_code_groups, PAYEE_NAME_KEY, "inner", nulls_alike=True
    )
    return joined.withColumn("own_amount", cast_to_amount("own_amount"))


def get_top_payees(payments: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return each facility's top payee codes by amount, including ties, with their share."""
    payee_totals = materialize(
        _aggregate_by_input_codes(payments)
        .dropna()
        .withColumn("total_amount", cast_to_amount("amount"))
    )
    facility_totals = payee_totals.groupBy("facility_code").agg(
        total("amount").alias("facility_amount")
    )
    top_payees = filter_top_ranks(
        payee_totals, ["facility_code"], "total_amount", max_rank, "payee_rank"
    )
    return lookup(
        top_payees, facility_totals, ["facility_code"], keys_from=payee_totals
    ).select(
        "facility_code",
        "payee_code",
        "payee_rank",
        col("n_payments").alias("payment_count"),
        "total_amount",
        "facility_amount",
        try_divide("total_amount", "facility_amount").alias("share"),
    )


def build_payee_profiles(payments: DataFrame, masters: Masters) -> DataFrame:
    """Build one nested record per payee matched by code, with payment totals for each facility."""
    payee = nullable_struct(lit(True), id="pm_id", name="pm_name", kana="pm_kana")
    payees = (
        masters.coded(PAYEE)
        .groupBy("pm_code")
        .agg(first_by(payee, "pm_id", "pm_name", "pm_kana").alias("payee"))
    )
    facility_columns = ("fm_code", "fm_id", "fm_name")
    facilities = (
        masters.coded(FACILITY).select("facility_code", *facility_columns).distinct()
    )
    facility = nullable_struct(
        isnotnull("fm_code"), code="fm_code", id="fm_id", name="fm_name"
    )
    entry = struct(facility.alias("facility"), "n_payments", "total_amount")
    facilities_by_payee = (
        lookup(_aggregate_by_input_codes(payments), facilities, ["facility_code"])
        .groupBy(col("payee_code").alias("pm_code"), *facility_columns)
        .agg(
            F.sum("n_payments").alias("n_payments"),
            total("amount").alias("total_amount"),
        )
        .groupBy("pm_code")
        .agg(collect_sorted_list(entry, *facility_columns).alias("facilities"))
    )
    return payees.join(facilities_by_payee, "pm_code")


def find_facility_networks(payments: DataFrame, masters: Masters) -> DataFrame:
    """Find connected components of facilities linked by shared affiliated payees."""
    affiliations = _aggregate_by_input_codes(payments).filter(
        col("n_payments") >= MIN_AFFILIATION_PAYMENTS
    )
    for entity in ENTITIES:
        code = entity.own("code")
        valid_codes = masters.coded(entity).select(code).distinct()
        affiliations = lookup(
            affiliations, valid_codes, [code], "inner", keys_from=payments
        )
    affiliations = materialize(affiliations.select("payee_code", "facility_code"))

    # All of a payee's facilities are in the same component, so count the payee at only one of them.
    first_facilities = affiliations.groupBy("payee_code").agg(
        F.min("facility_code").alias("home")
    )
    facilities = (
        lookup(affiliations, first_facilities, ["payee_code"])
        .groupBy("facility_code")
        .agg(count_if(col("home") == col("facility_code")).alias("n_residents"))
    )
    return with_group_aggregates(
        materialize(
            with_component(facilities, affiliations, "facility_code", "payee_code")
        ),
        ["component"],
        F.min("facility_code").alias("network_id"),
        count("*").alias("n_facilities"),
        F.sum("n_residents").alias("n_payees"),
    ).drop("component", "n_residents")


def _aggregate_by_input_codes(payments: DataFrame) -> DataFrame:
    return payments.groupBy("facility_code", "payee_code").agg(
        count("*").alias("n_payments"), sum_as_decimal("amount").alias("amount")
    )
