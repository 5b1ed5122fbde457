"""Link each payment to a payee and a facility: by code first, then by a unique name.

Each master is aggregated into two lookup tables, keyed by code and by name. Payments are joined to
these and the rules are applied per row. The expensive facility name search runs last, and only for
names that the codes leave unresolved. If the masters are too large to broadcast, linking runs on
the distinct input codes and names so that the payments are shuffled only once. Most values fall in
the common case: a code resolves its entity to one record, and a payee name has one candidate. A
Bloom filter of the remaining values (the exceptions) identifies in advance which values cannot
affect a link, so they can be left out of the join keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from feeledger.functions.text import empty_to_null, remove_spaces
from feeledger.operators.joins import prefilter_by_keys, lookup, with_exists
from feeledger.operators.sieve import BloomFilter
from feeledger.operators.sizing import reads_little
from feeledger.plans.masters import ENTITIES, FACILITY, PAYEE, Entity, Masters
from feeledger.plans.names import (
    AMBIGUOUS,
    BY_CODE,
    BY_NAME,
    NOT_FOUND,
    count_candidates,
    candidates,
    aggregate_master_names,
    name_key,
    get_unique_name_keys,
    with_verdict,
)
from feeledger.schemas import PAYMENT_COLUMNS
from feeledger.sources.scratch import materialize

RESOLVED_COLUMNS = (
    *PAYMENT_COLUMNS,
    *PAYEE.record,
    *FACILITY.record,
    "payee_status",
    "facility_status",
)

# Diagnostics for the statuses: the records matching each name, and the payment's row count. A
# facility resolved by code skips the name search, so its candidate count is null.
EVIDENCE_COLUMNS = ("payee_candidates", "facility_candidates", "n_copies")

LINKED_COLUMNS = (*RESOLVED_COLUMNS, *EVIDENCE_COLUMNS)

# Columns that are identical across all rows of a payment.
SETTLED_COLUMNS = (
    *PAYMENT_COLUMNS,
    "pm_code",
    "fm_code",
    "payee_status",
    "facility_status",
    *EVIDENCE_COLUMNS,
)

# The only input columns that affect linking.
_INPUT_MATCH_COLUMNS = ("payee_code", "payee_name", "facility_code", "facility_name")
_JOIN_KEYS = {name: f"_{name}_key" for name in _INPUT_MATCH_COLUMNS}

# Join key sentinel for common-case values. Code and payee name keys are never otherwise empty.
_COMMON_CASE_KEY = ""
_CODE_ONLY_FIELDS = ("code",)


@dataclass(frozen=True)
class LinkRules:
    """Overrides of the standard rules, each preventing one cause of misreported amounts.

    Attributes:
        keep_code_match: matching a payee by name does not clear the facility matched by code.
        literal_names: % and _ are literal characters, and a missing name matches nothing.
        never_multiply: a code matching several records is ambiguous instead of fanning out the
            payment; a code matching one record resolves the entity even if it is incomplete.
    """

    keep_code_match: bool = False
    literal_names: bool = False
    never_multiply: bool = False


STANDARD_RULES = LinkRules()
CONSERVATIVE_RULES = LinkRules(
    keep_code_match=True, literal_names=True, never_multiply=True
)


def join_by_code(
    rows: DataFrame,
    entity: Entity,
    masters: Masters,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to the entity's active master records on code, one row per match."""
    return lookup(
        rows, masters.coded(entity), [entity.own("code")], keys_from=keys_from
    )


def enrich_by_code(payments: DataFrame, masters: Masters) -> DataFrame:
    """Join both masters on code only. Duplicate master codes fan out the payment."""
    enriched = payments.select(*PAYMENT_COLUMNS)
    for entity in ENTITIES:
        enriched = join_by_code(enriched, entity, masters, keys_from=payments)
    return enriched


def resolve(
    payments: DataFrame,
    masters: Masters,
    rules: LinkRules = STANDARD_RULES,
    keep: Sequence[str] = (),
    *,
    fields: Sequence[str] = (),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Link parsed payments to both masters and return the resolved, evidence and ``keep`` columns.

    Under the standard rules, a payment fans out as in :func:`enrich_by_code`. A row is unresolved
    ("open") while it lacks the payee id or the facility name. The payee is resolved first, then
    the facility: the status is 'code' with no unresolved rows, 'ambiguous' with several, and the
    name match result with exactly one. An accepted name match applies to all the payment's rows.
    Matching a payee by name clears the facility (id 0), which must then also be matched by name.

    ``fields``, such as 'id' and 'code', limits the master columns that are joined and returned.
    ``columns`` selects a subset of ``LINKED_COLUMNS`` and signals that the caller will read all of
    it. Lookups on large masters then fetch nothing else, and payments are packed for the shuffle.
    """
    linker = Linker.of(
        masters, rules, fields=(*_CODE_ONLY_FIELDS, *columns) if columns else fields
    )
    return linker.resolve(payments, keep, columns=columns)


def settle(
    payments: DataFrame,
    masters: Masters,
    rules: LinkRules = STANDARD_RULES,
    *,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the result of :func:`resolve` with exactly one row per payment.

    This avoids fan-out, so it is cheaper when only statuses and codes are needed. The output has
    ``SETTLED_COLUMNS`` plus ``facility_matches``, the number of facilities matching the payment's
    code. ``columns`` selects a subset of these, with the same optimizations as in :func:`resolve`.
    """
    linker = Linker.of(masters, rules, copies=False, fields=_CODE_ONLY_FIELDS)
    if columns:
        return linker.resolve(payments, columns=columns)
    linked = linker.resolve(payments, keep=["facility_matches"])
    return linked.select(*SETTLED_COLUMNS, "facility_matches")


def find_unresolved_by_code(
    payments: DataFrame,
    masters: Masters,
    columns: Sequence[str],
    rules: LinkRules = STANDARD_RULES,
) -> DataFrame:
    """Return the given ``columns`` of :func:`settle` for payments not resolved by code alone.

    An entity resolved by code skips the name search, so its candidate count is null.
    """
    status_columns = [entity.own("status") for entity in ENTITIES]
    payee_unresolved, facility_unresolved = (
        col(status) != BY_CODE for status in status_columns
    )
    linker = Linker.of(masters, rules, copies=False, fields=_CODE_ONLY_FIELDS)
    required_columns = list(dict.fromkeys([*columns, *status_columns]))
    linked = linker.resolve(payments, columns=required_columns, all_names=False)
    return linked.filter(payee_unresolved | facility_unresolved).select(*columns)


def once_per_payment(resolved: DataFrame) -> DataFrame:
    """Deduplicate a materialized resolved table to one row of ``SETTLED_COLUMNS`` per payment.

    Only payments that fanned out are shuffled.
    """
    payments = resolved.select(*SETTLED_COLUMNS)
    has_duplicates = col("n_copies") > 1
    return payments.filter(~has_duplicates).unionByName(
        payments.filter(has_duplicates).distinct()
    )


@dataclass(frozen=True)
class Linker:
    """Links payments under a set of rules, using lookup tables aggregated from the masters."""

    rules: LinkRules
    by_name: Mapping[Entity, DataFrame]
    by_code: Mapping[Entity, DataFrame]
    fields: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        masters: Masters,
        rules: LinkRules = STANDARD_RULES,
        *,
        copies: bool = True,
        fields: Sequence[str] = (),
    ) -> Linker:
        """Build a linker. ``copies=False`` keeps one row per payment even if the rules fan out."""
        fan_out = copies and not rules.never_multiply
        return cls(
            rules,
            {e: aggregate_master_names(e, masters.active(e), fields) for e in ENTITIES},
            {
                e: _aggregate_code_matches(e, masters, rules, fan_out, fields)
                for e in ENTITIES
            },
            tuple(fields),
        )

    def prepared(self) -> Linker:
        """Return a linker with its lookup tables eagerly materialized for reuse across batches."""
        by_name, by_code = (
            {entity: materialize(table) for entity, table in tables.items()}
            for tables in (self.by_name, self.by_code)
        )
        return Linker(self.rules, by_name, by_code, self.fields)

    def resolve(
        self,
        payments: DataFrame,
        keep: Sequence[str] = (),
        *,
        columns: Sequence[str] = (),
        all_names: bool = True,
    ) -> DataFrame:
        """See :func:`resolve`. Without ``all_names``, a payee settled by code has no count."""
        excluded = {
            name
            for e in ENTITIES
            for name in set(e.record) - set(e.columns(self.fields))
        }
        output_columns = [
            *(columns or (name for name in LINKED_COLUMNS if name not in excluded)),
            *keep,
        ]
        tables = (*self.by_name.values(), *self.by_code.values())
        count_column = "payee_candidates"
        if reads_little(payments) or all(map(reads_little, tables)):
            rows = _apply_rules(self._linked_directly(payments), self.fields).select(
                output_columns
            )
        else:
            unlinked = payments.drop(*PAYEE.record, *FACILITY.record, "facility_status")
            keyed_payments = self._with_keys(
                unlinked, all_names=all_names and count_column in output_columns
            )
            rows = self._linked_by_keys(
                keyed_payments, output_columns, packed=bool(columns)
            )
        if all_names or count_column not in output_columns:
            return rows
        return rows.withColumn(
            count_column, when(col("payee_status") != BY_CODE, col(count_column))
        )

    @property
    def _code_only(self) -> list[Entity]:
        """Entities for which the code is the only selected master column."""
        return [
            e
            for e in ENTITIES
            if e.columns(self.fields) == e.columns(_CODE_ONLY_FIELDS)
        ]

    def _linked_directly(self, payments: DataFrame) -> DataFrame:
        """Join payments directly to the masters. Used when either side is small."""
        payee_names = prefilter_by_keys(
            self.by_name[PAYEE], payments.select(name_key(PAYEE, "payee_name"))
        )
        rows = with_verdict(payments, PAYEE, payee_names, keys_from=payments)
        for entity in ENTITIES:
            rows = self._with_code(entity, rows, payments)
        rows = _with_unresolved_row_count(rows, self.rules)
        # For very small tables, filtering to unresolved names costs more than it saves.
        search_rows = (
            payments if reads_little(rows) else rows.filter(col("facility_open") > 0)
        )
        return with_verdict(
            rows, FACILITY, self._facility_tallies(search_rows), keys_from=payments
        )

    def _with_keys(self, payments: DataFrame, all_names: bool) -> DataFrame:
        """Add the ``_JOIN_KEYS`` columns with only the codes and names that can affect linking.

        A Bloom filter false positive stays in the key and only costs an extra lookup. With
        ``all_names``, payee name candidates are counted even if the code resolves the payee.
        """
        probe_exprs = {
            entity.own("code"): empty_to_null(entity.own("code")) for entity in ENTITIES
        }
        normalized = {**probe_exprs, "payee_name": remove_spaces("payee_name")}
        common_values = list(map(self._settling_codes, ENTITIES))
        if all_names:
            probe_exprs, common_values = normalized, [
                *common_values,
                get_unique_name_keys(self.by_name[PAYEE]),
            ]
        tagged_values = (
            df.select(lit(n), "*").toDF("cell", "value")
            for n, df in enumerate(common_values)
        )
        input_values = payments.select(
            posexplode(array(*probe_exprs.values())).alias("cell", "value")
        )
        exceptions = input_values.distinct().join(
            reduce(DataFrame.union, tagged_values), input_values.columns, "left_anti"
        )
        bloom_filter = BloomFilter.of(exceptions)
        rows = payments.withColumns({_JOIN_KEYS[n]: normalized[n] for n in normalized})
        for index, name in enumerate(probe_exprs):
            rows = bloom_filter.flag(
                rows, [lit(index), _JOIN_KEYS[name]], f"_odd_{name}"
            )

        flags = {
            name: col(f"_odd_{name}") if name in probe_exprs else lit(False)
            for name in normalized
        }
        payee_flagged, facility_flagged, name_flagged = flags.values()
        needs_lookup = {
            entity.own("code"): flags[entity.own("code")] for entity in self._code_only
        }
        needs_lookup["payee_name"] = payee_flagged | name_flagged
        join_keys = {
            _JOIN_KEYS[n]: when(needs_lookup[n], col(_JOIN_KEYS[n])).otherwise(
                _COMMON_CASE_KEY
            )
            for n in needs_lookup
        }
        join_keys[_JOIN_KEYS["facility_name"]] = when(
            payee_flagged | facility_flagged, col("facility_name")
        )
        return rows.withColumns(
            {**join_keys, "_is_odd": payee_flagged | facility_flagged | name_flagged}
        )

    def _linked_by_keys(
        self, keyed_payments: DataFrame, wanted: Sequence[str], packed: bool
    ) -> DataFrame:
        """Link each distinct key once. Common-case rows skip the join if only codes are needed."""
        join_keys = list(_JOIN_KEYS.values())
        only_codes = self._code_only == list(ENTITIES)
        rows = keyed_payments.filter("_is_odd") if only_codes else keyed_payments
        key_counts = materialize(rows.groupBy(join_keys).count(), compact=True)
        key_matches = _apply_rules(
            self._findings(key_counts.select(join_keys).toDF(*_INPUT_MATCH_COLUMNS)),
            self.fields,
        )

        required_columns = {*join_keys, *wanted}
        inferred = {
            "payee_candidates": when(
                col(_JOIN_KEYS["payee_name"]) == _COMMON_CASE_KEY, 1
            )
        }
        for entity in self._code_only:
            if entity.master("code") in wanted:
                code = entity.own("code")
                status = entity.own("status")
                use_input_code = (col(_JOIN_KEYS[code]) == _COMMON_CASE_KEY) & (
                    col(status) == BY_CODE
                )
                inferred[entity.master("code")] = when(use_input_code, col(code))
                required_columns |= {code, status}
        # Null out values that duplicate their join key so they are shuffled only once.
        key_values = {
            name: empty_to_null(_JOIN_KEYS[name])
            for name in _INPUT_MATCH_COLUMNS
            if name in required_columns
        }
        rows = rows.withColumns(
            {name: nullif(name, key) for name, key in key_values.items()}
        )
        join_inputs = (
            df.select([name for name in df.columns if name in required_columns])
            for df in (rows, key_matches.withColumnsRenamed(_JOIN_KEYS))
        )
        lookup_options = {"keys_from": key_counts, "weight": "count", "measure": False}
        rows = lookup(
            *join_inputs, join_keys, nulls_alike=True, packed=packed, **lookup_options
        )
        rows = rows.withColumns(
            {name: coalesce(name, key) for name, key in key_values.items()}
        )
        if only_codes:
            one = lit(1).cast("bigint")
            defaults = {entity.own("status"): lit(BY_CODE) for entity in ENTITIES}
            defaults |= {entity.own("matches"): one for entity in ENTITIES}
            common_case_rows = keyed_payments.filter("NOT _is_odd").withColumns(
                {**defaults, "n_copies": one}
            )
            rows = rows.unionByName(common_case_rows, allowMissingColumns=True)
        coalesced = {
            name: coalesce(inferred[name], name) for name in inferred if name in wanted
        }
        return rows.withColumns(coalesced).select(wanted)

    def _findings(self, distinct_keys: DataFrame) -> DataFrame:
        """Look up each key in the masters, skipping the joins it does not need."""

        def join_if_present(
            rows: DataFrame, column: str, join_fn: Callable, defaults: dict
        ) -> DataFrame:
            is_present = empty_to_null(column).isNotNull()
            joined = join_fn(
                rows.filter(is_present), keys_from=distinct_keys.filter(is_present)
            )
            skipped = rows.filter(~is_present).withColumns(defaults)
            return joined.unionByName(skipped, allowMissingColumns=True)

        payee_names = prefilter_by_keys(
            self.by_name[PAYEE], distinct_keys.select(name_key(PAYEE, "payee_name"))
        )
        match_by_name = partial(with_verdict, entity=PAYEE, tallies=payee_names)
        name_defaults = {"payee_candidates": lit(0), "payee_verdict": lit(NOT_FOUND)}
        rows = join_if_present(
            distinct_keys, "payee_name", match_by_name, name_defaults
        )
        for entity in ENTITIES:
            code = entity.own("code")
            match_by_code = partial(self._with_code, entity)
            rows = join_if_present(
                rows, code, match_by_code, _default_code_matches(entity, code)
            )
        effective_matches = {
            "payee_named": when(col("payee_status") == BY_NAME, col("payee_named")),
            "facility_coded": when(~col("is_erased"), col("facility_coded")),
        }
        code_results = materialize(
            _with_unresolved_row_count(rows, self.rules).withColumns(effective_matches),
            compact=True,
        )

        unresolved = code_results.filter("facility_open > 0")
        resolved = code_results.filter("facility_open = 0")
        name_results = with_verdict(
            unresolved, FACILITY, self._facility_tallies(unresolved), measure=False
        )
        return materialize(name_results, compact=True).unionByName(
            resolved, allowMissingColumns=True
        )

    def _with_code(
        self, entity: Entity, rows: DataFrame, keys_from: DataFrame
    ) -> DataFrame:
        """Look up an entity by code. An unmatched code leaves the payment's one row unresolved."""
        code = entity.own("code")
        code_lookup = prefilter_by_keys(self.by_code[entity], keys_from.select(code))
        unmatched_defaults = {entity.own("matches"): 0, entity.own("open"): 1}
        return lookup(
            rows, code_lookup, [code], keys_from=keys_from, measure=False
        ).fillna(unmatched_defaults)

    def _settling_codes(self, entity: Entity) -> DataFrame:
        resolves_uniquely = (col(entity.own("matches")) == 1) & (
            col(entity.own("open")) == 0
        )
        return self.by_code[entity].filter(resolves_uniquely).select(entity.own("code"))

    def _facility_tallies(self, names: DataFrame) -> DataFrame:
        master_names = self.by_name[FACILITY]
        literal = self.rules.literal_names
        return count_candidates(names, FACILITY, master_names, literal=literal)


def with_facility_edited(
    resolved: DataFrame,
    previous_masters: Masters,
    masters: Masters,
    rules: LinkRules = STANDARD_RULES,
) -> DataFrame:
    """Add ``is_edited``: whether the row's facility could differ between two master versions.

    A row is flagged if an added or removed record has the payment's facility code, or contains its
    facility name when the code did not resolve it.
    """
    old = previous_masters.active(FACILITY)
    new = masters.active(FACILITY)
    changed_records = materialize(old.exceptAll(new).union(new.exceptAll(old)))
    needs_name_match = col("facility_status") != BY_CODE
    key = name_key(FACILITY, "facility_name")
    name_matches = candidates(
        resolved.filter(needs_name_match),
        FACILITY,
        changed_records,
        literal=rules.literal_names,
    )
    rows = with_exists(
        resolved.withColumn("_name", key),
        changed_records,
        ["facility_code"],
        "_by_code",
    )
    rows = with_exists(
        rows,
        materialize(name_matches.select(key.alias("_name"))),
        ["_name"],
        "_by_name",
    )
    is_edited = col("_by_code") | (needs_name_match & col("_by_name"))
    return rows.select(*resolved.columns, is_edited.alias("is_edited"))


def _aggregate_code_matches(
    entity: Entity,
    masters: Masters,
    rules: LinkRules,
    fan_out: bool,
    fields: Sequence[str],
) -> DataFrame:
    """Aggregate the entity's master records by code.

    Returns ``<entity>_matches`` (record count), ``<entity>_open`` (unresolved row count) and
    ``<entity>_coded`` (one matching record). With ``fan_out``, each record gets its own row.
    """
    code, matches_column, unresolved_column, record_column = map(
        entity.own, ("code", "matches", "open", "coded")
    )
    records = masters.coded(entity).withColumn(
        record_column, struct(*entity.columns(fields))
    )
    count = F.count("*")
    if rules.never_multiply:
        unresolved_count = when(count > 1, count).otherwise(0)
        record = when(count == 1, F.min(record_column))
    else:
        unresolved_count = count_if(isnull(entity.proof))
        record = F.min(record_column)
    aggregates = [
        count.alias(matches_column),
        unresolved_count.alias(unresolved_column),
    ]
    if fan_out:
        return records.select(code, record_column).join(
            records.groupBy(code).agg(*aggregates), code
        )
    return records.groupBy(code).agg(*aggregates, record.alias(record_column))


def _default_code_matches(entity: Entity, key: str) -> dict[str, Column]:
    """Return the :func:`_aggregate_code_matches` counts for a common-case or missing code."""
    match_count = isnotnull(key).cast("bigint")
    return {entity.own("matches"): match_count, entity.own("open"): 1 - match_count}


def _with_unresolved_row_count(rows: DataFrame, rules: LinkRules) -> DataFrame:
    """Set the payee status and scale ``facility_open`` to the payment's total unresolved rows."""
    payee_fan_out, facility_fan_out = (
        lit(1) if rules.never_multiply else greatest(entity.own("matches"), lit(1))
        for entity in ENTITIES
    )
    is_erased = (col("payee_status") == BY_NAME) & lit(not rules.keep_code_match)
    unresolved_facilities = when(is_erased, facility_fan_out).otherwise(
        col("facility_open")
    )
    rows_with_status = rows.withColumn(
        "payee_status", _status(PAYEE, col("payee_open") * facility_fan_out)
    )
    return rows_with_status.withColumns(
        {
            "is_erased": is_erased,
            "facility_open": unresolved_facilities * payee_fan_out,
            "n_copies": (payee_fan_out * facility_fan_out).cast("bigint"),
        }
    )


def _apply_rules(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    is_erased = col("is_erased")
    unresolved_count = col("facility_open")
    candidate_count = when(unresolved_count > 0, col("facility_candidates"))
    rows_with_status = rows.withColumns(
        {
            "facility_status": _status(FACILITY, unresolved_count),
            "facility_candidates": candidate_count,
        }
    )

    columns = {}
    for entity in ENTITIES:
        is_name_match = col(entity.own("status")) == BY_NAME
        for field in entity.columns(fields):
            value = when(is_name_match, col(entity.own("named"))[field])
            if entity == FACILITY:
                value = value.when(is_erased, 0 if field == "fm_id" else None)
            columns[field] = value.otherwise(col(entity.own("coded"))[field])
    return rows_with_status.withColumns(columns)


def _status(entity: Entity, unresolved_count: Column) -> Column:
    name_status = col(entity.own("verdict"))
    return (
        when(unresolved_count == 0, BY_CODE)
        .when(unresolved_count > 1, AMBIGUOUS)
        .otherwise(name_status)
    )
