"""Tests for table maintenance: change counts, settings and idempotent reruns."""

from datetime import UTC, datetime

import pytest
from feeledger.jobs import maintenance
from feeledger.jobs.importing import DeliveryTable
from tests.support.tables import row_multiset, make_df


def day(day_of_month):
    return datetime(2013, 7, day_of_month, tzinfo=UTC)


def make_corrections(spark, *changes):
    """Build two identical rows per (kind, row_id, amount), with its 1-based index as ID and day."""
    rows = [
        {
            "change_id": n,
            "changed_at": day(n),
            "change_kind": kind,
            "row_id": row_id,
            "amount": amount,
        }
        for n, (kind, row_id, amount) in enumerate(changes, 1)
    ]
    return make_df(spark, "payment_corrections", rows + rows)


def test_upsert_counts_unmatched_edits_and_is_idempotent(spark, example):
    table = example.workspace.table("facilities")
    table.replace(example.table("facility_master"))
    rows = [
        (1, day(1), 0),
        (1, day(1), 0),
        (2, day(1), None),
        (3, day(1), 2),
        (4, day(1), 7),
    ]
    edits_df = make_df(spark, "facility_edits", rows)
    counts = maintenance.upsert_facilities(table, edits_df)
    assert counts == {"inserted": 2, "updated": 1, "without_target": 1}
    assert not any(maintenance.upsert_facilities(table, edits_df).values())
    upserted_df = table.read().filter("outcome <> 'kept'")
    assert row_multiset(upserted_df, "facility_id", "edit_id") == {
        (7, 1): 1,
        (8, 2): 1,
        (2, 3): 1,
    }
