"""Draft master records for codes that recur in payments but are missing from the masters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, zeroifnull

from feeledger.functions.money import cast_to_amount, sum_as_decimal
from feeledger.functions.text import remove_spaces
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.operators.substring import substring_join
from feeledger.plans.masters import PAYEE, Entity, Masters, union_entities
from feeledger.sources.scratch import materialize

_PAIR_COLUMNS = ["code", "name"]


def draft_missing_records(
    payments: DataFrame, masters: Masters, min_files: int = 2
) -> DataFrame:
    """Return consistently used codes that are missing from the masters, with a suggested name.

    Spaces are removed from names. A code and a name are paired if each is the other's most frequent
    match by line count (ties go to the smallest value) and they co-occur in at least ``min_files``
    files. Existing master codes are ranked too, so a mistyped code for a known entity produces no
    draft. ``n_agreeing`` counts master rows of any status that already match the name and may only
    be missing the code.
    """

    def build_drafts(entity: Entity) -> DataFrame:
        pairs = materialize_for_reuse(_count_code_name_pairs(payments, entity))
        master_codes = (
            masters.records(entity)
            .select(col(entity.own("code")).alias("code"))
            .distinct()
        )
        drafts = materialize(
            pairs.filter(col("n_files") >= min_files)
            .join(
                _most_frequent_partner(pairs, "code", "name"),
                _PAIR_COLUMNS,
                "left_semi",
            )
            .join(
                _most_frequent_partner(pairs, "name", "code"),
                _PAIR_COLUMNS,
                "left_semi",
            )
            .join(master_codes, "code", "left_anti")
        )
        return drafts.join(
            _find_matching_master_rows(drafts, entity, masters), "name", "left"
        ).select(
            *_PAIR_COLUMNS,
            "n_payments",
            "n_files",
            cast_to_amount("amount").alias("total_amount"),
            zeroifnull("n_agreeing").alias("n_agreeing"),
        )

    return union_entities(build_drafts)


def _count_code_name_pairs(payments: DataFrame, entity: Entity) -> DataFrame:
    code = col(entity.own("code"))
    name = remove_spaces(entity.own("name"))
    return (
        payments.filter(code.isNotNull() & name.isNotNull())
        .groupBy(code.alias("code"), name.alias("name"))
        .agg(
            count("*").alias("n_payments"),
            count_distinct("source_file").alias("n_files"),
            sum_as_decimal("amount").alias("amount"),
        )
    )


def _most_frequent_partner(
    pairs: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    """Return the most frequent value per key, using partial aggregation before the shuffle."""
    sort_key = struct((-col("n_payments")).alias("rarity"), value_column)
    return pairs.groupBy(key_column).agg(
        F.min(sort_key)[value_column].alias(value_column)
    )


def _find_matching_master_rows(
    drafts: DataFrame, entity: Entity, masters: Masters
) -> DataFrame:
    """Count master rows per name, by exact match for payees and substring match for facilities."""
    master = masters.payee_master if entity == PAYEE else masters.facility_master
    name_counts = master.groupBy(remove_spaces("name").alias("listed")).agg(
        count("*").alias("n")
    )
    if entity == PAYEE:
        return name_counts.toDF("name", "n_agreeing")
    matches = substring_join(drafts, "name", name_counts, "listed", wildcards=False)
    return matches.groupBy("name").agg(F.sum("n").alias("n_agreeing"))
