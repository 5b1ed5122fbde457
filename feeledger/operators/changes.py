"""Insert, update and delete, for whole tables of changes at once.

Each operator returns the table's new content, to be stored as its next version. A table's key
identifies its rows and so cannot be hot, which is why changes reach them by plain joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from feeledger.operators.joins import with_exists
from feeledger.operators.keys import Expect, first_per_key, latest_per_key
from feeledger.operators.ordering import number_rows

CHANGED = "changed"
DELETED_BY = "deleted_by"
OUTCOME = "outcome"


def update_by_key(
    table: DataFrame,
    updates: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite rows from their key's last update by ``order``, nulls included.

    ``columns`` defaults to all that the two tables share. Null and unknown keys change nothing.
    Adds the flag ``changed``.
    """
    if columns is None:
        columns = [
            name for name in table.columns if name in updates.columns and name != key
        ]
    winners = latest_per_key(updates, [key], order).select(
        key, struct(*columns).alias("_new")
    )
    new = col("_new")
    assignments = {name: new[name] for name in columns}
    matched = table.join(winners, key, "left").select(*table.columns, "_new")
    return update_where(matched, new.isNotNull(), assignments).drop("_new")


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Assign columns where the condition is true, not where it is false or unknown.

    The condition and all assignments see the old values. Adds the flag ``changed``.
    """
    changed = coalesce(condition, lit(False))
    values = {
        name: when(changed, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return table.withColumns({**values, CHANGED: changed})


def require_free_keys(table: DataFrame, rows: DataFrame, key: str) -> None:
    """Raise ``CardinalityError`` if a key of the new rows is null or would not be unique."""
    all_keys = (
        table.select(key).union(rows.select(key)).withColumn("_present", lit(True))
    )
    first_per_key(rows.select(key), all_keys, [key], [key], Expect.EXACTLY_ONE)


def with_fresh_keys(
    rows: DataFrame, taken: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Give ``rows``, in ``order``, the keys that follow the greatest in ``taken``, or 1 onwards."""
    greatest = taken.agg(F.max(key)).first()[0] or 0
    numbered = number_rows(rows.drop(key), [], order or rows.drop(key).columns, key)
    return numbered.withColumn(key, col(key) + greatest)


def with_known_key(
    changes: DataFrame, table: DataFrame, key: str, name: str
) -> DataFrame:
    """Flag the changes whose key the table has. A few keys are sought without shuffling it."""
    named = table.select(key).join(changes.select(key).distinct(), key, "left_semi")
    return with_exists(changes, named, [key], name)


def mark_deletions(
    table: DataFrame, doomed: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Add ``deleted_by``: 'key' if ``doomed`` has the row's key, else 'condition' if that is true.

    Rows for which it is null remain; see :func:`without_deleted`.
    """
    cause = when(col(DELETED_BY), "key").when(condition, "condition")
    keys = doomed.select(key).distinct().withColumn(DELETED_BY, lit(True))
    return table.join(keys, key, "left").select(*table.columns, cause.alias(DELETED_BY))


def without_deleted(marked: DataFrame) -> DataFrame:
    """The rows that :func:`mark_deletions` spared."""
    return marked.filter(isnull(DELETED_BY)).drop(DELETED_BY)


def save_rows(
    table: DataFrame,
    edits: DataFrame,
    key: str,
    update_order: Sequence[str],
    insert_order: Sequence[str],
) -> DataFrame:
    """Insert the edits whose key is null or 0, and update by key with the others.

    An edit with an unknown key is not inserted. Adds ``outcome``: 'kept', 'updated' or 'inserted'.
    """
    is_new = coalesce(key, lit(0)) == 0
    updated = update_by_key(table, edits.filter(~is_new), key, update_order)
    outcome = when(col(CHANGED), "updated").otherwise("kept")
    existing = updated.withColumn(OUTCOME, outcome).drop(CHANGED)
    inserted = with_fresh_keys(edits.filter(is_new), table, key, insert_order)
    inserted = inserted.withColumn(OUTCOME, lit("inserted"))
    return existing.unionByName(inserted, allowMissingColumns=True).select(
        *existing.columns
    )


def differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Pair two versions of a table on their unique ``keys``, nulls alike.

    Gives ``old_`` and ``new_`` columns for the values, and a ``change_type``: 'added', 'removed',
    'changed' or 'unchanged'.
    """
    before, after = (
        rows.select(struct(*keys).alias("_key"), struct(*values).alias(side))
        for side, rows in (("old", old), ("new", new))
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") != col("new"), "changed")
        .otherwise("unchanged")
    )
    return before.join(after, "_key", "full").select(
        "_key.*",
        change_type.alias("change_type"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in values
            for side in ("old", "new")
        ),
    )
