"""Tests that streaming jobs match batch results despite out-of-order data and crashes."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, year

from feeledger import cli
from feeledger.plans import intake
from feeledger.queries import streams
from feeledger.streaming.backfill import BackfillSource
from feeledger.streaming.corrections import CorrectionDelays, get_join_time_ranges
from feeledger.streaming.intake import PaymentLinking, WorkbookImport
from feeledger.streaming.totals import PayeeTotals
from tests.support.brute_force import read_workbook_lines
from tests.support.tables import (
    assert_tables_equal,
    row_multiset,
    run_reference_query,
    make_df,
)
from tests.support.workbooks import make_payment_workbook
from tests.support.worked_example import RECEIVED_AT


def process_and_crash_before_commit(job, *input_dfs):
    """Stream the inputs through the job, then simulate a crash by deleting the last commit file."""
    spark, input_streams = job.workspace.spark, []
    for index, df in enumerate(input_dfs):
        inbox = job.workspace.path(f"inbox{index}")
        df.write.parquet(inbox, mode="append")
        input_streams.append(spark.readStream.schema(df.schema).parquet(inbox))
    job.start(*input_streams).awaitTermination()
    commits_dir = Path(job.workspace.path(f"checkpoints/{job.name}/commits"))
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink()


def split_out_of_order(df, time_col):
    is_recent = year(time_col) > 2012
    return df.filter(is_recent), df.filter(~is_recent)


def test_streaming_import_matches_batch_import(spark, medium_dir):
    actual_df = streams.stream_import_workbooks(spark, medium_dir)
    expected = run_reference_query(
        medium_dir, "clean_payments", raw_payments=read_workbook_lines(medium_dir)
    )
    assert_tables_equal(actual_df, expected.select(actual_df.columns))


def test_watch_imports_each_workbook_exactly_once(workspace, tmp_path):
    inbox = tmp_path / "inbox"
    names = ("a", "_b", ".c", "_late/d")
    (inbox / "_late").mkdir(parents=True)
    watch_args = ["watch", f"--input={inbox}", f"--workspace={workspace.folder}"]
    for new_names in ((), names[:2], (), names[2:]):
        for name in new_names:
            (inbox / f"{name}.xlsx").write_bytes(make_payment_workbook([["1", name]]))
            (inbox / f"{name} broken.xlsx").write_bytes(b"no workbook")
            (inbox / f"{name} empty.xlsx").touch()
        assert cli.main(watch_args) == cli.DONE
    job = WorkbookImport(workspace)
    assert row_multiset(job.lines.read(), "source_file") == {
        (f"{name}.xlsx",): 1 for name in names
    }
    assert row_multiset(job.rejected.read(), "reason") == {("unreadable",): 8}


def test_watch_failure_after_listing_causes_no_data_loss(
    workspace, tmp_path, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.xlsx").write_bytes(make_payment_workbook([["1", "a"]]))
    job = WorkbookImport(workspace)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(intake, "payment_lines", lambda *_: 1 / 0)
        job.watch(f"{tmp_path}/inbox").awaitTermination()
    (tmp_path / "inbox/b.xlsx").write_bytes(make_payment_workbook([["1", "b"]]))
    job.watch(f"{tmp_path}/inbox").awaitTermination()
    assert row_multiset(job.lines.read(), "payee_name") == {("a",): 1, ("b",): 1}


def test_linking_queues_each_warning_once(odd, odd_dir):
    job = PaymentLinking(odd.workspace, odd.masters)
    for batch_df in split_out_of_order(odd.table("raw_payments"), "received_at"):
        process_and_crash_before_commit(job, batch_df)
    assert_tables_equal(
        job.warnings.read(), run_reference_query(odd_dir, "match_exceptions")
    )
    assert job.resolved.read().count() == len(
        run_reference_query(odd_dir, "resolve_payments")
    )


def test_totals_are_current_after_every_batch(odd, odd_dir):
    job = PayeeTotals(odd.workspace)
    newer_df, older_df = split_out_of_order(odd.table("raw_payments"), "received_at")
    process_and_crash_before_commit(job, newer_df)
    assert_tables_equal(
        job.read(),
        run_reference_query(
            odd_dir, "stream_payee_totals", raw_payments=newer_df.toArrow()
        ),
    )
    process_and_crash_before_commit(job, older_df)
    assert_tables_equal(job.read(), run_reference_query(odd_dir, "stream_payee_totals"))


def test_corrections_can_arrive_before_their_payments(odd, odd_dir):
    job = CorrectionDelays(odd.workspace)
    corrections_df = odd.table("payment_corrections")
    for batch_df in split_out_of_order(odd.table("raw_payments"), "received_at"):
        process_and_crash_before_commit(job, batch_df, corrections_df)
    assert_tables_equal(
        job.delays.read(), run_reference_query(odd_dir, "stream_correction_delays")
    )


def test_correction_window_bounds_are_inclusive(spark, workspace):
    job = CorrectionDelays(workspace)
    epsilon = timedelta(microseconds=1)
    window = timedelta(hours=720)
    delays = [-epsilon, timedelta(0), window - epsilon, window, window + epsilon]
    changes = [(n, RECEIVED_AT + delay, "delete", 1) for n, delay in enumerate(delays)]
    payment = (1, "fees.xlsx", 2, None, RECEIVED_AT)
    for payments, corrections in (
        ([], changes[:3]),
        ([payment], []),
        ([], changes[3:]),
    ):
        process_and_crash_before_commit(
            job,
            make_df(spark, "raw_payments", payments),
            make_df(spark, "payment_corrections", corrections),
        )
    actual = row_multiset(job.delays.read(), "change_id", "delay_seconds")
    assert actual == {(1, 0): 1, (2, 2_591_999): 1, (3, 2_592_000): 1}


def test_single_late_row_does_not_widen_join_time_range(spark):
    day_micros = 86_400_000_000
    rows = [
        (1_000 * day_micros + 5, None),
        (1_010 * day_micros, None),
        (100 * day_micros + 5, 7),
        (None, 8),
    ]
    time_ranges = get_join_time_ranges(
        make_df(spark, "micros bigint, change_id bigint", rows), 30 * day_micros
    )
    assert time_ranges == [
        (70 * day_micros, 101 * day_micros),
        (1_000 * day_micros, 1_041 * day_micros),
    ]


def test_backfill_without_arrival_times_preserves_arrival_order(spark, tmp_path):
    event_seconds = [10, 11, 12, 13, 14, 0]
    event_time = timestamp_seconds(lit(event_seconds)[col("id")]).alias("at")
    spark.range(len(event_seconds), numPartitions=1).select(
        "id", event_time
    ).write.parquet(f"{tmp_path}/feed")
    feed_df = spark.read.parquet(f"{tmp_path}/feed")

    def collect_ids_by_period(time_col):
        periods = BackfillSource(feed_df, time_col, f"{tmp_path}/inbox").in_periods(3)
        return [sorted(row.id for row in period.collect()) for period in periods]

    assert collect_ids_by_period(None) == [[0, 1], [2, 3], [4, 5]]
    assert collect_ids_by_period("at") == [[5], [], [0, 1, 2, 3, 4]]
