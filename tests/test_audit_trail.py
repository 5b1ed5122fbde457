"""Tests that the audit trail maps each payment to the report rows that disclose it."""

import pytest
from pyspark.sql.functions import col

from feeledger import cli
from feeledger.errors import JobError
from feeledger.jobs import tracing
from feeledger.jobs.gate import RESOLVED_TABLE, WarningAction
from feeledger.queries import publishing
from tests.support.tables import assert_tables_equal, row_multiset, run_reference_query


def assert_matches_reference(spark, data_dir):
    audit_df = publishing.payment_audit_trail(spark, data_dir)
    assert audit_df.columns[-4:] == [
        "base_name",
        "file_name",
        "report_row",
        "disclosed_amount",
    ]
    assert_tables_equal(
        audit_df.drop("file_name"), run_reference_query(data_dir, "traced_payments")
    )


def test_audit_trail_matches_reference_on_small_dataset(spark, small_dir):
    assert_matches_reference(spark, small_dir)


@pytest.mark.usefixtures("as_if_large")
def test_audit_trail_matches_reference_on_edge_cases_with_salted_joins(spark, odd_dir):
    assert_matches_reference(spark, odd_dir)


def test_audit_trail_maps_only_published_payments_to_report_rows(example):
    job = example.job(example.template(), WarningAction.HOLD_BACK)
    job.run(example.table("payment_workbooks"), example.masters)
    assert cli.main(["trace", f"--workspace={example.workspace.folder}"]) == cli.DONE

    audit_df = example.workspace.table(tracing.AUDIT_TRAIL_TABLE).read()
    is_held_back = col("outcome") == "held_back"
    assert row_multiset(audit_df.filter(is_held_back), "source_file", "file_name") == {
        ("doubtful.xlsx", None): 11
    }
    common_columns = ("file_name", "payee_name", "category")
    audit_rows = row_multiset(
        audit_df.filter(~is_held_back),
        *common_columns,
        "report_row",
        "disclosed_amount",
    )
    report_rows = row_multiset(
        job.publication.read_lines(), *common_columns, "sheet_row", "total_amount"
    )
    assert set(audit_rows) == set(report_rows)


def test_store_audit_trail_fails_for_unpublished_or_unsummarised_data(example):
    example.store_run()
    with pytest.raises(JobError, match="not been published"):
        tracing.store_audit_trail(example.workspace)
    resolved_table = example.workspace.table(RESOLVED_TABLE)
    resolved_table.append(resolved_table.read(), "unfinished")
    with pytest.raises(JobError, match="not been summarised"):
        tracing.store_audit_trail(example.workspace, example.snapshot)
