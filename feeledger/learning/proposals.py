"""Propose a master record for every party that the deterministic rules leave unresolved.

Fuzzy matching runs between distinct input names and distinct master names. Payments and records
are joined afterwards with many-to-one joins, so records that share a name never cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from feeledger.learning.name_features import folded, sort_characters, stem
from feeledger.learning.name_model import MATCH_THRESHOLD, NameModel
from feeledger.operators.joins import lookup, pair_up
from feeledger.operators.similarity import find_one_edit_pairs
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.operators.substring import is_only_wildcards, substring_join
from feeledger.plans.masters import (
    ENTITIES,
    FACILITY,
    Entity,
    Masters,
    union_entities,
    is_active,
)
from feeledger.plans.names import BY_CODE, BY_NAME, is_unsettled
from feeledger.schemas import LINEAGE_COLUMNS
from feeledger.sources.scratch import materialize

# Columns of the resolved payments that are needed to build proposals.
PROPOSAL_INPUT_COLUMNS = (
    *LINEAGE_COLUMNS,
    *(entity.own(field) for entity in ENTITIES for field in ("status", "name", "code")),
    *(entity.master("code") for entity in ENTITIES),
)

_TYPED_NAME_KEY = ("entity", "typed_name")
_MASTER_NAME_KEY = ("entity", "master_name")
_DISPLAY_FIELDS = ("id", "code", "name")


def propose_links(payments: DataFrame, masters: Masters, model: NameModel) -> DataFrame:
    """Return one row per payment and unresolved party, with the most likely master record, if any.

    The model picks the best of the master names similar to the input name. If several records
    share that name, the one that co-occurs most often with the payment's other party is chosen. The
    record with the input code is preferred if its name reaches the match threshold, and is the
    fallback if no similar name is found.

    Deleted records are also proposed, since they explain why the rules failed, but have
    ``is_linkable`` set to false. ``is_clear`` flags an unambiguous, linkable record whose score
    reaches the threshold.
    """
    parties = materialize(_unpivot_parties(payments))
    unresolved = parties.filter("is_unsettled").withColumn(
        "typed_name", folded("input_name")
    )
    records = union_entities(lambda entity: _build_master_records(entity, masters))
    proposals = _add_proposal_by_code(
        _add_proposal_by_name(unresolved, records, parties, model),
        records,
        model,
        unresolved,
    )
    by_name = col("by_name")
    by_code = col("by_code")
    prefer_code = by_code.is_clear | (
        (by_code.score >= MATCH_THRESHOLD) & ~by_name.is_clear
    )
    best = coalesce(when(prefer_code, by_code), by_name, by_code)
    return (
        proposals.withColumn("best", best)
        .select(*LINEAGE_COLUMNS, "entity", "status", "input_name", "best.*")
        .fillna({"is_clear": False})
    )


def _unpivot_parties(payments: DataFrame) -> DataFrame:
    """Unpivot each payment into two rows, one per party."""
    party_structs = [
        struct(
            lit(entity.label).alias("entity"),
            col(entity.own("status")).alias("status"),
            is_unsettled(entity).alias("is_unsettled"),
            when(is_unsettled(entity), col(entity.own("name"))).alias("input_name"),
            coalesce(entity.master("code"), entity.own("code")).alias("code"),
            col(other.master("code")).alias("other_code"),
        )
        for entity, other in (ENTITIES, ENTITIES[::-1])
    ]
    return payments.select(*LINEAGE_COLUMNS, inline(array(*party_structs)))


def _build_master_records(entity: Entity, masters: Masters) -> DataFrame:
    """Return each master row as a ``record`` with its ``spellings``; linkable ones sort higher."""
    code = col(entity.master("code"))
    display_columns = [
        col(entity.master(field)).cast("string").alias(f"proposed_{field}")
        for field in _DISPLAY_FIELDS
    ]
    name_columns = [
        entity.master(field) for field in entity.fields if field not in ("id", "code")
    ]
    return masters.records(entity).select(
        code.alias("code"),
        struct(
            (is_active() & code.isNotNull()).alias("is_linkable"), *display_columns
        ).alias("record"),
        array(*map(folded, name_columns)).alias("spellings"),
    )


def _build_proposal(
    match_method: str, record: Column, is_unambiguous: Column
) -> Column:
    is_confident = (
        record.is_linkable & (col("score") >= MATCH_THRESHOLD) & is_unambiguous
    )
    fields = [*(f"proposed_{field}" for field in _DISPLAY_FIELDS), "is_linkable"]
    proposal = struct(
        *(record[field].alias(field) for field in fields),
        lit(match_method).alias("found_by"),
        "score",
        coalesce(is_confident, lit(False)).alias("is_clear"),
    )
    return when(record.isNotNull(), proposal).alias(f"by_{match_method}")


def _add_proposal_by_code(
    df: DataFrame, records: DataFrame, model: NameModel, keys_from: DataFrame
) -> DataFrame:
    join_keys = ("entity", "code", "typed_name")
    grouped_records = records.groupBy(
        "entity", "code", col("record.proposed_name").alias("master_name")
    )
    distinct_keys = keys_from.select(*join_keys).distinct()
    pairs = lookup(
        distinct_keys,
        grouped_records.agg(F.max("record").alias("record")),
        join_keys[:2],
        "inner",
    )
    proposal = _build_proposal(BY_CODE, col("record"), lit(True))
    best = max_by(proposal, struct("score", "record")).alias("by_code")
    proposals = model.score(pairs).groupBy(*join_keys).agg(best)
    return lookup(df, proposals, join_keys, nulls_alike=True, keys_from=keys_from)


def _add_proposal_by_name(
    df: DataFrame, records: DataFrame, parties: DataFrame, model: NameModel
) -> DataFrame:
    name_index = materialize(
        records.withColumn("master_name", explode("spellings"))
        .filter(col("master_name") != "")
        .groupBy(
            *_MASTER_NAME_KEY,
            when(col("record.is_linkable"), col("code")).alias("code"),
        )
        .agg(F.max("record").alias("record"))
    )
    matches = materialize(
        lookup(df, _select_best_name_matches(df, name_index, model), _TYPED_NAME_KEY)
    )
    with_cooccurrence = lookup(
        matches,
        _find_top_cooccurring_records(matches, name_index, parties),
        [*_MASTER_NAME_KEY, "other_code"],
    )
    has_unique_cooccurrence = (col("n_best") == 1) & (col("n_supported") == 1)
    record = coalesce("supported.record", "bearer")
    proposal = _build_proposal(
        BY_NAME, record, col("is_unrivalled") | has_unique_cooccurrence
    )
    return with_cooccurrence.select(*df.columns, proposal)


def _select_best_name_matches(
    unresolved: DataFrame, name_index: DataFrame, model: NameModel
) -> DataFrame:
    """Return the top ``score`` for each input name, and one master name with that score.

    ``is_unrivalled`` is true if all linkable records with the top score share one code.
    """
    input_names = materialize(_extract_name_stems(unresolved, "typed_name"))
    pairs = _generate_candidate_pairs(
        input_names, materialize(_extract_name_stems(name_index, "master_name"))
    )
    records_by_name = name_index.groupBy(*_MASTER_NAME_KEY).agg(
        F.max("record").alias("bearer"),
        F.min("code").alias("low"),
        F.max("code").alias("high"),
    )
    return (
        lookup(model.score(pairs), records_by_name, _MASTER_NAME_KEY, keys_from=pairs)
        .groupBy(*_TYPED_NAME_KEY, "score")
        .agg(
            count("*").alias("n_best"),
            (F.min("low") == F.max("high")).alias("is_unrivalled"),
            F.max(struct("bearer", "master_name")).alias("chosen"),
        )
        .groupBy(*_TYPED_NAME_KEY)
        .agg(
            F.sum("n_best").alias("n_candidates"),
            F.max(struct("score", "n_best", "is_unrivalled", "chosen.*")).alias("best"),
        )
        .select(*_TYPED_NAME_KEY, "n_candidates", "best.*")
    )


def _extract_name_stems(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct names with their stem as ``<column>_stem``, dropping null stems."""
    return (
        df.select("entity", column)
        .distinct()
        .withColumn(f"{column}_stem", stem(column))
        .dropna()
    )


def _generate_candidate_pairs(
    input_names: DataFrame, master_names: DataFrame
) -> DataFrame:
    """Pair each input name with its candidate master names.

    A candidate's stem is identical to the input stem, an anagram of it, or at edit distance 1.
    Facility names that contain the input name are also candidates, unless the input stem consists
    only of wildcards.
    """
    input_stem_col = "typed_name_stem"
    master_stem_col = "master_name_stem"
    input_stems, master_stems = (
        df.select(column).distinct().withColumn("characters", sort_characters(column))
        for df, column in (
            (input_names, input_stem_col),
            (master_names, master_stem_col),
        )
    )
    anagram_pairs = pair_up(input_stems, master_stems, ["characters"]).drop(
        "characters"
    )
    stem_pairs = find_one_edit_pairs(
        input_names, input_stem_col, master_names, master_stem_col
    ).unionByName(anagram_pairs)
    candidate_stems = materialize_for_reuse(
        pair_up(input_names, materialize_for_reuse(stem_pairs), [input_stem_col])
    )
    stem_matches = pair_up(candidate_stems, master_names, ["entity", master_stem_col])

    is_facility = col("entity") == FACILITY.label
    searchable_names = input_names.filter(
        is_facility & ~is_only_wildcards(input_stem_col)
    )
    substring_matches = substring_join(
        searchable_names, "typed_name", master_names.filter(is_facility), "master_name"
    )
    pair_columns = (*_TYPED_NAME_KEY, "master_name")
    return materialize(
        stem_matches.select(*pair_columns)
        .union(substring_matches.select(*pair_columns))
        .distinct()
    )


def _find_top_cooccurring_records(
    matches: DataFrame, name_index: DataFrame, parties: DataFrame
) -> DataFrame:
    """For each matched master name and other party, return the record that co-occurs most often."""
    candidates = lookup(
        name_index,
        matches.select(*_MASTER_NAME_KEY).distinct(),
        _MASTER_NAME_KEY,
        "left_semi",
    )
    cooccurrence_counts = (
        parties.filter(~col("is_unsettled"))
        .groupBy("entity", "code", "other_code")
        .agg(count("*").alias("n_evidence"))
    )
    return (
        lookup(
            cooccurrence_counts,
            candidates,
            ["entity", "code"],
            "inner",
            keys_from=parties,
        )
        .groupBy(*_MASTER_NAME_KEY, "other_code")
        .agg(
            count("*").alias("n_supported"),
            F.max(struct("n_evidence", "record")).alias("supported"),
        )
    )
