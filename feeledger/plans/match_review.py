"""Review matches: suggest candidates for unresolved payees and find code/name conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from feeledger.functions.text import remove_spaces
from feeledger.operators.joins import lookup, pair_up, with_group_aggregates
from feeledger.operators.similarity import find_one_edit_pairs
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.plans.masters import PAYEE, Entity, Masters, union_entities
from feeledger.sources.scratch import materialize


def disambiguate_payees_by_facility(
    payments: DataFrame, payees: DataFrame
) -> DataFrame:
    """Resolve ambiguous payee names where exactly one candidate was paid at the same facility.

    Evidence is any payment with a candidate's payee code and the same facility code. It is
    aggregated by name and facility to avoid joining each payment to all of its candidates.
    """
    master_names = payees.select(
        "payee_code", remove_spaces("pm_name").alias("bare_name")
    )
    ambiguous_names = (
        master_names.groupBy("bare_name")
        .agg(count("*").alias("n_candidates"))
        .filter(col("n_candidates") > 1)
    )
    evidence = payments.groupBy("payee_code", "facility_code").agg(
        count("*").alias("n_evidence")
    )
    support = (
        lookup(evidence.dropna(), master_names.distinct(), ["payee_code"], "inner")
        .groupBy("bare_name", "facility_code")
        .agg(
            count("*").alias("n_supported"),
            when(count("*") == 1, F.min("payee_code")).alias("settled_code"),
            when(count("*") == 1, F.min("n_evidence")).alias("n_evidence"),
        )
    )
    normalized = payments.withColumn("bare_name", remove_spaces("payee_name"))
    ambiguous = lookup(normalized, ambiguous_names, ["bare_name"], "inner")
    unmatched = lookup(
        ambiguous,
        master_names.select("payee_code").distinct(),
        ["payee_code"],
        "left_anti",
    )
    return (
        lookup(unmatched, support, ["bare_name", "facility_code"], keys_from=normalized)
        .fillna({"n_supported": 0})
        .select(
            "row_id",
            "payee_name",
            "facility_code",
            "n_candidates",
            "n_supported",
            "settled_code",
            "n_evidence",
        )
    )


def find_payee_spelling_candidates(payments: DataFrame, payees: DataFrame) -> DataFrame:
    """Return the master names at edit distance one from each unmatched payee name."""
    master_names = payees.select(
        col("pm_code").alias("candidate_code"),
        col("pm_name").alias("candidate_name"),
        remove_spaces("pm_name").alias("listed_name"),
    ).distinct()
    input_names = (
        payments.groupBy("payee_name")
        .agg(count("*").alias("n_payments"))
        .withColumn("typed_name", remove_spaces("payee_name"))
    )
    known_names = master_names.select(col("listed_name").alias("typed_name")).distinct()
    unmatched = materialize(input_names.join(known_names, "typed_name", "left_anti"))
    fuzzy_matches = find_one_edit_pairs(
        unmatched, "typed_name", master_names, "listed_name"
    ).join(unmatched, "typed_name")
    suggestions = materialize(
        pair_up(materialize_for_reuse(fuzzy_matches), master_names, ["listed_name"])
    )
    with_counts = with_group_aggregates(
        suggestions, ["payee_name"], count("*").alias("n_suggestions")
    )
    return with_counts.select(
        "payee_name", "candidate_code", "candidate_name", "n_suggestions", "n_payments"
    )


def find_code_name_conflicts(payments: DataFrame, masters: Masters) -> DataFrame:
    """Return payments with a valid code whose input name matches no master record for that code.

    Spaces are ignored. Payee names require an exact match and facility names a substring match.
    """

    def find_entity_conflicts(entity: Entity) -> DataFrame:
        payment_rows = payments.select(
            "row_id",
            col(entity.own("code")).alias("code"),
            col(entity.own("name")).alias("input_name"),
            remove_spaces(entity.own("name")).alias("typed_name"),
            "amount",
        )
        master_names = masters.coded(entity).select(
            col(entity.own("code")).alias("code"),
            col(entity.master("name")).alias("master_name"),
        )
        input_name = col("typed_name")
        master_name = remove_spaces("master_name")
        is_match = (
            master_name == input_name
            if entity == PAYEE
            else master_name.contains(input_name)
        )
        code_name_pairs = payment_rows.select("code", "typed_name").distinct().dropna()
        conflicts = (
            lookup(code_name_pairs, master_names.distinct(), ["code"], "inner")
            .groupBy("code", "typed_name")
            .agg(
                F.min("master_name").alias("master_name"),
                count_if(is_match).alias("n_agreeing"),
            )
            .filter(col("n_agreeing") == 0)
        )
        return lookup(payment_rows, conflicts, ["code", "typed_name"], "inner")

    return union_entities(find_entity_conflicts).select(
        "row_id", "entity", "code", "input_name", "master_name", "amount"
    )
