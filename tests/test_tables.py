"""Tests that table writes are atomic and scratch tables are stored in the shared directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from feeledger.errors import MissingTableError
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.tables import BatchTable, UpsertTable
from tests.support.tables import row_multiset, make_df, session_settings


def make_failing_df(spark):
    value = when(col("id") < 90, col("id")).otherwise(raise_error("disk on fire"))
    return spark.range(100, numPartitions=4).select(value.alias("id"))


def test_table_can_be_overwritten_from_its_own_data(spark, workspace):
    table = workspace.table("numbers")
    assert table.replace(spark.range(10)) == 10
    original_df = table.read()
    assert table.replace(original_df.filter("id < 3")) == 3
    assert (original_df.count(), table.read().count()) == (10, 3)
    assert table.replace(original_df.filter("false")) == 0
    assert table.read().columns == ["id"]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(make_failing_df(spark), "doomed")
    assert table.read().count() == 3 and not table.has_applied("doomed")
    table.replace(spark.range(5), "second")
    assert (table.version(), table.label()) == (1, "second")
    assert [table.read(version).count() for version in (0, 1)] == [3, 5]


def test_missing_table_raises_clear_error(workspace):
    assert not workspace.table("nothing").exists()
    with pytest.raises(MissingTableError, match="nothing"):
        workspace.table("nothing").read()


def test_batch_append_is_idempotent_and_atomic(spark, workspace):
    table = workspace.batches("numbers")
    assert table.append(spark.range(2), 0)
    with pytest.raises(Exception, match="disk on fire"):
        table.append(make_failing_df(spark), 1)
    assert table.append(spark.range(3), 1)
    assert not table.append(spark.range(3), 1)
    assert (table.read().count(), table.read_last().count()) == (5, 3)


def test_batches_are_compacted_without_loss_or_duplicates(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), clustered_by="id", compact_every=2)
    for count, batch_id in enumerate(range(0, 24, 2), 1):
        assert table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        assert row_multiset(table.read()) == {(2 * n,): 1 for n in range(count)}
    assert row_multiset(table.read_last()) == {(22,): 1} and not table.append(
        spark.range(1), 22
    )
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 5


def test_notes_return_latest_entry(workspace):
    notes = workspace.notes("settings")
    assert notes.latest() is None
    for month in ("五月", "六月"):
        notes.add({"month": month})
    assert notes.latest() == {"month": "六月"}


def test_upserts_survive_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["rank"], compact_every=2)
    batches = [
        [("a", 5), (None, 1)],
        [("a", 4), (None, 2)],
        [("b", 1)],
        [("b", 3), ("a", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        assert table.upsert(make_df(spark, "key string, rank int", rows), batch_id)
    assert not table.upsert(make_df(spark, "key string, rank int", [("b", 9)]), 3)
    assert row_multiset(table.read()) == {("a", 5): 1, (None, 2): 1, ("b", 3): 1}
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2


def test_scope_removes_only_its_own_scratch_tables(spark, tmp_path):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        outer_file = get_first_input_file(materialize(spark.range(3)))
        with scratch_scope(spark):
            inner_file = get_first_input_file(materialize(spark.range(3)))
            assert inner_file.exists() and inner_file.is_relative_to(tmp_path)
    assert outer_file.exists() and not inner_file.exists()
