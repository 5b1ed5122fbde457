"""Manual review lists for unresolved matches, and the quality gate before publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from feeledger.operators.joins import lookup
from feeledger.operators.ordering import nulls_last, number_rows
from feeledger.plans.masters import (
    ENTITIES,
    FACILITY,
    PAYEE,
    Entity,
    Masters,
    union_entities,
)
from feeledger.plans.names import (
    AMBIGUOUS,
    UNRESOLVED_STATUSES,
    candidates,
    is_unsettled,
)
from feeledger.schemas import LINEAGE_COLUMNS
from feeledger.sources.scratch import materialize

# The linked payment columns required to build warnings.
WARNING_INPUT_COLUMNS = (
    *LINEAGE_COLUMNS,
    *(
        entity.own(field)
        for entity in ENTITIES
        for field in ("status", "name", "candidates")
    ),
)


def match_warnings(linked_payments: DataFrame) -> DataFrame:
    """Return one warning per payment and ambiguous or unmatched entity, with source row lineage."""
    entity_structs = [
        struct(
            lit(entity.label).alias("entity"),
            col(entity.own("status")).alias("status"),
            col(entity.own("name")).alias("input_name"),
            col(entity.own("candidates")).alias("n_candidates"),
            lit(entity == FACILITY).alias("blocks_publishing"),
        )
        for entity in ENTITIES
    ]
    return (
        linked_payments.filter(is_unsettled(PAYEE) | is_unsettled(FACILITY))
        .select(*LINEAGE_COLUMNS, inline(array(*entity_structs)))
        .filter(col("status").isin(*UNRESOLVED_STATUSES))
    )


def list_warning_candidates(
    warnings: DataFrame, masters: Masters, *, literal: bool = False
) -> DataFrame:
    """List all candidate master records for each ambiguous name, numbered from 1."""
    ambiguous_names = materialize(
        warnings.filter(col("status") == AMBIGUOUS)
        .groupBy("entity", "input_name")
        .agg(count("*").alias("n_payments"))
    )

    def find_entity_candidates(entity: Entity) -> DataFrame:
        name_column = entity.own("name")
        input_names = ambiguous_names.filter(
            col("entity") == entity.label
        ).withColumnRenamed("input_name", name_column)
        matches = candidates(
            input_names, entity, masters.active(entity), literal=literal
        )
        return lookup(
            matches, input_names, [name_column], "inner", nulls_alike=True
        ).select(
            col(name_column).alias("input_name"),
            col(entity.master("id")).cast("string").alias("candidate_id"),
            col(entity.master("code")).alias("candidate_code"),
            col(entity.master("name")).alias("candidate_name"),
            "n_payments",
        )

    # Sort facilities by code first, and payees by id.
    facility_sort_key = when(col("entity") == FACILITY.label, col("candidate_code"))
    sort_keys = nulls_last("candidate_id", "candidate_code", "candidate_name")
    return number_rows(
        union_entities(find_entity_candidates),
        ["entity", "input_name"],
        [facility_sort_key.asc_nulls_last(), *sort_keys],
        "candidate_no",
    ).select(
        "entity",
        "input_name",
        "candidate_no",
        "candidate_id",
        "candidate_code",
        "candidate_name",
        "n_payments",
    )


def validate_files(linked_payments: DataFrame, *extra_group_keys: str) -> DataFrame:
    """Count payments and warnings per file, and flag whether each file can be published.

    Any ``extra_group_keys`` split a file into groups that are validated separately.
    """
    return (
        linked_payments.groupBy("source_file", *extra_group_keys)
        .agg(
            count("*").alias("n_payments"),
            *(
                count_if(is_unsettled(entity)).alias(entity.own("warnings"))
                for entity in ENTITIES
            ),
        )
        .withColumn("passed", _is_publishable())
    )


def quality_gate(linked_payments: DataFrame) -> DataFrame:
    """Return validation results per file, plus an overall row with a null ``source_file``."""
    per_file = materialize(validate_files(linked_payments))
    count_columns = ("n_payments", "payee_warnings", "facility_warnings")
    overall = per_file.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    )
    return per_file.unionByName(
        overall.withColumn("passed", _is_publishable()), allowMissingColumns=True
    )


def _is_publishable() -> Column:
    """Require at least one payment and no facility warnings.

    An unresolved facility excludes a payment from the reports; an unresolved payee does not.
    """
    return (col("n_payments") > 0) & (col("facility_warnings") == 0)
