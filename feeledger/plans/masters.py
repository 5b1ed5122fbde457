"""Prepare the payee and facility master records that payments can be linked to."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit

from feeledger.functions.text import empty_to_null


@dataclass(frozen=True)
class Entity:
    """Column naming for payees or facilities, so that both can share the same logic.

    Attributes:
        label: 'payee' or 'facility'; the prefix of the entity's payment columns.
        prefix: the prefix of columns taken from the master table.
        fields: the master columns added by linking, without the prefix.
        proof: the column that must be populated for a code match to count as resolved.
    """

    label: str
    prefix: str
    fields: tuple[str, ...]
    proof: str

    def own(self, field: str) -> str:
        """Return the payment column name for a field, such as ``payee_code``."""
        return f"{self.label}_{field}"

    def master(self, field: str) -> str:
        """Return the prefixed master column name for a field, such as ``pm_code``."""
        return f"{self.prefix}_{field}"

    @property
    def record(self) -> tuple[str, ...]:
        """The names of all columns taken from the master table."""
        return self.columns()

    def columns(self, fields: Sequence[str] = ()) -> tuple[str, ...]:
        """Return the master column names for ``fields`` (prefixed or not), or all if empty."""
        selected = {*fields, *map(self.master, fields or self.fields)}
        return tuple(name for name in map(self.master, self.fields) if name in selected)


PAYEE = Entity("payee", "pm", ("id", "code", "name", "kana"), proof="pm_id")
FACILITY = Entity(
    "facility", "fm", ("id", "code", "name", "alt_name", "kana"), proof="fm_name"
)
ENTITIES = (PAYEE, FACILITY)


def union_entities(plan: Callable[[Entity], DataFrame]) -> DataFrame:
    """Union a plan's payee and facility results, adding a leading ``entity`` column."""
    payees, facilities = (
        plan(e).select(lit(e.label).alias("entity"), "*") for e in ENTITIES
    )
    return payees.unionByName(facilities)


def is_active() -> Column:
    """Return whether a master row has no deletion date. Even a future date makes it inactive."""
    return isnull("deleted_on") | (col("deleted_on") == 0)


def payee_records(payee_master: DataFrame) -> DataFrame:
    """Return payees that have a code, as ``pm_`` columns plus ``payee_code`` and ``deleted_on``."""
    return payee_master.filter(col("code") != "").select(
        col("code").alias("payee_code"),
        "deleted_on",
        empty_to_null("payee_id").alias("pm_id"),
        col("code").alias("pm_code"),
        empty_to_null("name").alias("pm_name"),
        empty_to_null("kana").alias("pm_kana"),
    )


def facility_records(facility_master: DataFrame) -> DataFrame:
    """Return all facilities, as ``fm_`` columns plus ``facility_code`` and ``deleted_on``.

    ``facility_code`` requires both the code prefix and suffix, while ``fm_code`` uses whichever
    parts are present. A facility with a partial code can be matched by name but not by code.
    """
    code_parts = [empty_to_null("code_prefix"), empty_to_null("code_suffix")]
    return facility_master.select(
        concat(*code_parts).alias("facility_code"),
        "deleted_on",
        col("facility_id").alias("fm_id"),
        empty_to_null(concat_ws("", *code_parts)).alias("fm_code"),
        empty_to_null("name").alias("fm_name"),
        empty_to_null("alt_name").alias("fm_alt_name"),
        empty_to_null("kana").alias("fm_kana"),
    )


def filter_active(records: DataFrame) -> DataFrame:
    """Return the active records, which are eligible for linking."""
    return records.filter(is_active()).drop("deleted_on")


@dataclass(frozen=True)
class Masters:
    """The raw payee and facility master tables."""

    payee_master: DataFrame
    facility_master: DataFrame

    def records(self, entity: Entity) -> DataFrame:
        """Return the entity's records, including soft-deleted ones."""
        if entity == PAYEE:
            return payee_records(self.payee_master)
        return facility_records(self.facility_master)

    def active(self, entity: Entity) -> DataFrame:
        """Return the active records, for matching by name."""
        return self._active[entity]

    def coded(self, entity: Entity) -> DataFrame:
        """Return the active records with a complete code, for matching by code."""
        return self.active(entity).filter(col(entity.own("code")).isNotNull())

    @cached_property
    def _active(self) -> dict[Entity, DataFrame]:
        return {entity: filter_active(self.records(entity)) for entity in ENTITIES}
