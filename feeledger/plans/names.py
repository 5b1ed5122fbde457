"""Match input names to master records, accepting a match only when it is unique.

Matching runs on distinct names rather than payment rows, so its cost does not depend on how often
a name occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    zeroifnull,
)

from feeledger.functions.text import remove_spaces
from feeledger.operators.joins import lookup
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.operators.substring import is_only_wildcards, substring_join
from feeledger.plans.masters import PAYEE, Entity

BY_CODE = "code"
BY_NAME = "name"
AMBIGUOUS = "ambiguous"
NOT_FOUND = "not_found"
UNRESOLVED_STATUSES = (AMBIGUOUS, NOT_FOUND)

_NAME_KEY = "_name_key"


def candidates(
    names: DataFrame, entity: Entity, records: DataFrame, *, literal: bool = False
) -> DataFrame:
    """Join each distinct input name to every active master record that it matches.

    A payee name must equal the master name after removing spaces. A facility name must be a
    substring of the master name; unless ``literal`` is set, % and _ are wildcards and a missing
    name matches every master name.
    """
    name = entity.own("name")
    records = records.select(*entity.record)
    if entity != PAYEE:
        return substring_join(names, name, records, "fm_name", wildcards=not literal)
    input_names = (
        names.select(name).distinct().withColumn(_NAME_KEY, remove_spaces(name))
    )
    keyed_records = records.withColumn(_NAME_KEY, remove_spaces("pm_name"))
    return lookup(keyed_records, input_names, [_NAME_KEY], "inner").select(
        name, *entity.record
    )


def aggregate_master_names(
    entity: Entity, records: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Count master records per name, keeping the record if it is unique and has a code.

    Pre-aggregating prevents duplicate names from fanning out later joins. ``fields`` limits the
    columns included in the record.
    """
    name = entity.master("name")
    record = when(isnotnull(entity.master("code")), struct(*entity.columns(fields)))
    named_records = records.filter(isnotnull(name)).withColumns(
        {"_count": lit(1), "_record": record}
    )
    return _aggregate_matches(named_records, name_key(entity, name))


def get_unique_name_keys(master_names: DataFrame) -> DataFrame:
    """Return the name keys from :func:`aggregate_master_names` that have exactly one record."""
    return master_names.filter(col("_count") == 1).select(_NAME_KEY)


def count_candidates(
    names: DataFrame, entity: Entity, master_names: DataFrame, *, literal: bool = False
) -> DataFrame:
    """Count the :func:`candidates` per name, keeping the record when the match is unique.

    ``master_names`` is the output of :func:`aggregate_master_names`.
    """
    if entity == PAYEE:
        return master_names
    name = entity.own("name")
    texts = master_names.withColumnRenamed(_NAME_KEY, "_listed")
    names = materialize_for_reuse(names.select(name).distinct())
    wildcard_only = lit(not literal) & is_only_wildcards(name)
    substring_matches = substring_join(
        names.filter(~wildcard_only),
        name,
        texts,
        "_listed",
        wildcards=not literal,
        texts_repeat=False,
    )
    wildcard_matches = _match_wildcard_only_names(
        names.filter(wildcard_only), name, master_names
    )
    return _aggregate_matches(
        substring_matches.select(wildcard_matches.columns).union(wildcard_matches),
        name_key(entity, name),
    )


def with_verdict(
    rows: DataFrame,
    entity: Entity,
    tallies: DataFrame,
    keys_from: DataFrame | None = None,
    *,
    measure: bool = True,
) -> DataFrame:
    """Add the match result for each row's input name.

    Adds ``<entity>_candidates``, the number of candidate records; ``<entity>_verdict``, the match
    status; and ``<entity>_named``, the matched record if the status is 'name'. A single candidate
    without a code is unusable and counts as not found. See :func:`lookup` for ``keys_from`` and
    ``measure``.
    """
    key = name_key(entity, entity.own("name"))
    keys_from = None if keys_from is None else keys_from.select(key)
    count = zeroifnull("_count")
    record = col("_record")
    status = (
        when(record.isNotNull(), BY_NAME)
        .when(count > 1, AMBIGUOUS)
        .otherwise(NOT_FOUND)
    )
    keyed_rows = rows.select("*", key)
    measure = measure and entity != PAYEE
    joined = lookup(
        keyed_rows, tallies, [_NAME_KEY], keys_from=keys_from, measure=measure
    )
    return joined.select(
        *rows.columns,
        count.alias(entity.own("candidates")),
        status.alias(entity.own("verdict")),
        record.alias(entity.own("named")),
    )


def resolve_names(payments: DataFrame, entity: Entity, records: DataFrame) -> DataFrame:
    """Return the status, candidate count, payment count and matched record per distinct name."""
    name = entity.own("name")
    names = materialize_for_reuse(
        payments.groupBy(name).agg(F.count("*").alias("n_payments"))
    )
    candidate_counts = count_candidates(
        names, entity, aggregate_master_names(entity, records)
    )
    return with_verdict(names, entity, candidate_counts).select(
        name,
        col(entity.own("verdict")).alias("status"),
        col(entity.own("candidates")).alias("n_candidates"),
        "n_payments",
        f"{entity.own('named')}.*",
    )


def is_unsettled(entity: Entity) -> Column:
    """Return whether a linked payment's match for ``entity`` is ambiguous or not found."""
    return col(entity.own("status")).isin(*UNRESOLVED_STATUSES)


def name_key(entity: Entity, name: str) -> Column:
    """Build the grouping and join key for a name.

    A null facility name becomes an empty string because it can still match.
    """
    key = remove_spaces(name) if entity == PAYEE else coalesce(name, lit(""))
    return key.alias(_NAME_KEY)


def _match_wildcard_only_names(
    names: DataFrame, name: str, master_names: DataFrame
) -> DataFrame:
    """Match wildcard-only names by minimum length to avoid enumerating every matching pair."""
    by_length = _aggregate_matches(master_names, length(_NAME_KEY).alias("_length"))
    by_min_length = by_length.withColumn("_least", explode(sequence(lit(0), "_length")))
    min_length = regexp_count(coalesce(name, lit("")), lit("_"))
    matches = names.withColumn("_least", min_length).join(by_min_length, "_least")
    return matches.select(name, "_count", "_record")


def _aggregate_matches(rows: DataFrame, key: Column) -> DataFrame:
    count = F.sum("_count")
    unique_record = when(count == 1, F.min("_record"))
    return rows.groupBy(key).agg(count.alias("_count"), unique_record.alias("_record"))
