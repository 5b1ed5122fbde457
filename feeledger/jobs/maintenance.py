"""Table maintenance jobs. Each modifies its table atomically and reports row counts."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from feeledger.jobs.journal import Journal
from feeledger.operators import changes
from feeledger.operators.changes import CHANGED, DELETED_BY, OUTCOME
from feeledger.operators.joins import bloom_filtered_lookup
from feeledger.plans import corrections as feed
from feeledger.schemas import CELL_COLUMNS
from feeledger.sources.tables import VersionedTable, observe_counts

log = logging.getLogger(__name__)


def update_lines(
    table: VersionedTable, corrections: DataFrame, columns: Sequence[str] = CELL_COLUMNS
) -> dict[str, int]:
    """Overwrite the given columns with the values of each line's latest update, including nulls."""
    updates = corrections.filter(feed.kind() == feed.UPDATE)
    updated_df = changes.update_by_key(
        table.read(),
        updates,
        "row_id",
        ["changed_at", "change_id"],
        [*columns, "change_id"],
    )
    updated_df, counts = observe_counts(updated_df, changed=col(CHANGED))
    table.replace(updated_df.drop(CHANGED), "update")
    return _report_counts(table, counts.get)


def append_lines(
    table: VersionedTable, corrections: DataFrame, *, keep_keys: bool = False
) -> dict[str, int]:
    """Append unapplied inserts, generating new keys unless ``keep_keys`` is set.

    Only the new lines are written, atomically. Only the keys of existing lines are read.

    Raises:
        CardinalityError: if a preserved key is null or in use. Nothing is appended or journalled.
    """
    journal = get_correction_journal(table)
    n_inserted = 0
    inserts = corrections.filter(feed.kind() == feed.INSERT)
    if keep_keys:
        changes.require_unique_new_keys(table.read(), journal.unseen(inserts), "row_id")
    for pending_df in journal.unapplied(inserts):
        n_inserted += _merge_pending_corrections(table, journal, pending_df, keep_keys)[
            "inserted"
        ]
    return _report_counts(table, {"added": n_inserted})


def update_where(
    table: VersionedTable, condition: Column, assignments: Mapping[str, Column]
) -> dict[str, int]:
    """Update columns on rows matching the condition and flag those rows as ``changed``."""
    updated_df = changes.update_where(table.read(), condition, assignments)
    updated_df, counts = observe_counts(updated_df, changed=col(CHANGED))
    table.replace(updated_df, "update")
    return _report_counts(table, counts.get)


def delete_rows(
    table: VersionedTable, delete_keys_df: DataFrame, key: str, condition: Column
) -> dict[str, int]:
    """Delete rows whose key is in ``delete_keys_df``, then rows matching the condition."""
    marked_df = changes.mark_deletions(table.read(), delete_keys_df, key, condition)
    reason = col(DELETED_BY)
    marked_df, counts = observe_counts(
        marked_df, by_key=reason == "key", by_condition=reason == "condition"
    )
    table.replace(changes.drop_deleted(marked_df), "delete")
    return _report_counts(table, counts.get)


def upsert_facilities(table: VersionedTable, edits: DataFrame) -> dict[str, int]:
    """Upsert unapplied edits into the facility master table.

    Each row records the ``outcome`` of this upsert and the ``edit_id`` applied to it.
    """
    journal = Journal(table, "edit_id", feed.review_facility_edits)
    outcome_conditions = _build_outcome_conditions("inserted", "updated")
    totals = Counter(dict.fromkeys([*outcome_conditions, "without_target"], 0))
    for pending_df in journal.unapplied(edits):
        master_df = (
            table.read().drop(OUTCOME).withColumn("edit_id", lit(None).cast("bigint"))
        )
        upserted_df = changes.save_rows(
            master_df, pending_df, "facility_id", ["edited_at", "edit_id"], ["edit_id"]
        )
        upserted_df, counts = observe_counts(upserted_df, **outcome_conditions)
        table.replace(upserted_df, journal.label)
        totals.update(counts.get, without_target=journal.latest_rejections())
    return _report_counts(table, dict(totals))


def merge_corrections(table: VersionedTable, corrections: DataFrame) -> dict[str, int]:
    """Atomically merge unapplied inserts, updates and deletes into the table."""
    journal = get_correction_journal(table)
    totals = Counter(inserted=0, updated=0, deleted=0, rejected=0)
    for pending_df in journal.unapplied(corrections):
        totals.update(
            _merge_pending_corrections(table, journal, pending_df),
            rejected=journal.latest_rejections(),
        )
    return _report_counts(table, dict(totals))


def replace_rows_by_key(
    table: VersionedTable,
    keys: Sequence[str],
    stale_df: DataFrame,
    new_df: DataFrame,
    label: str,
) -> None:
    """Atomically delete rows matching ``stale_df`` on ``keys`` and insert ``new_df``.

    Key comparison is null-safe. If ``stale_df`` is empty, only the new rows are written.
    """
    if stale_df.isEmpty():
        table.append(new_df, label)
    else:
        retained_df = bloom_filtered_lookup(
            table.read(), stale_df, keys, "left_anti", nulls_alike=True
        )
        table.replace(retained_df.unionByName(new_df), label)


def get_correction_journal(table: VersionedTable) -> Journal:
    """Return the journal of corrections submitted to a payments table, including rejected ones."""
    return Journal(table, "change_id", feed.review)


def _merge_pending_corrections(
    table: VersionedTable,
    journal: Journal,
    pending_df: DataFrame,
    keep_keys: bool = False,
) -> dict[str, int]:
    outcome_conditions = _build_outcome_conditions("inserted", "updated", "deleted")
    used_keys = None if keep_keys else journal.keys_ever_used("row_id")
    if pending_df.filter(isnotnull("target")).isEmpty():
        n_inserted = table.append(feed.new_lines(pending_df, used_keys), journal.label)
        return {**dict.fromkeys(outcome_conditions, 0), "inserted": n_inserted}
    merged_df, counts = observe_counts(
        feed.merge(table.read(), pending_df, used_keys), **outcome_conditions
    )
    table.replace(
        merged_df.filter(~outcome_conditions["deleted"]).drop(OUTCOME), journal.label
    )
    return counts.get


def _build_outcome_conditions(*outcomes: str) -> dict[str, Column]:
    return {outcome: col(OUTCOME) == outcome for outcome in outcomes}


def _report_counts(table: VersionedTable, counts: dict[str, int]) -> dict[str, int]:
    log.info("Changed %s: %s", table.folder, counts)
    return counts
