"""Tests that an incremental refresh matches a full recompute on the changed input."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import coalesce, lit

from feeledger import cli
from feeledger.jobs.editions import SUMMARY_TABLE
from feeledger.jobs.gate import RESOLVED_TABLE
from feeledger.jobs.importing import PAYMENTS_TABLE
from feeledger.plans import linking
from feeledger.plans.masters import Masters
from feeledger.plans.reports import REPORT_COLUMNS, report_changes
from feeledger.plans.summary import summarise_incrementally
from tests.support import worked_example
from tests.support.tables import (
    row_multiset,
    run_reference_query,
    records,
    write_inputs,
)

CHANGED_AT = datetime(2013, 7, 1, tzinfo=UTC)


def test_unchanged_groups_are_not_reaggregated(example):
    resolved_df = example.workspace.store(RESOLVED_TABLE, example.resolved)
    sentinel_summary_df = example.stored_summary.withColumn(
        "total_amount", lit(-1).cast("bigint")
    )
    refreshed_df = summarise_incrementally(
        sentinel_summary_df,
        resolved_df.filter("row_id != 0"),
        resolved_df.filter("row_id = 0"),
    )
    totals_df = refreshed_df.select("category", "payee_code", "total_amount")
    assert row_multiset(totals_df.filter("total_amount != -1")) == {
        ("C1", "000001", 20_000): 1
    }


def test_relinks_only_payments_a_master_edit_can_affect(example):
    renamed_df = example.table("facility_master").replace("さくら医院", "もみじ医院")
    edited_masters = Masters(example.table("payee_master"), renamed_df)
    flagged_df = linking.with_facility_edited(
        example.resolved, example.masters, edited_masters
    )
    assert sorted(row_multiset(flagged_df.filter("is_edited"), "row_id")) == [
        (3,),
        (9,),
        (10,),
        (12,),
    ]


def test_only_visible_changes_cause_a_reissue(spark, example, example_dir):
    before_df = spark.createDataFrame(
        run_reference_query(example_dir, "payment_summary")
    )

    def collect_changed_outcomes(after_df):
        changed_df = report_changes(before_df, after_df, example.snapshot).filter(
            "outcome <> 'unchanged'"
        )
        recipient_name = coalesce("recipient.position_code", "recipient.district_name")
        return dict(changed_df.select(recipient_name, "outcome").collect())

    assert collect_changed_outcomes(before_df.replace("000003", "000009")) == {}
    assert collect_changed_outcomes(before_df.replace("000004", "000000")) == {
        "POS3": "reissued"
    }
    assert collect_changed_outcomes(before_df.filter("facility_code <> '02001'")) == {
        "K2": "withdrawn"
    }


def test_cli_reissues_reports_into_a_new_folder(workspace, tmp_path):
    tables = worked_example.tables()
    tables["payment_corrections"] = [(1, CHANGED_AT, "delete", 3)]
    (tmp_path / "template.xlsx").write_bytes(
        dict(tables["report_templates"])["standard"]
    )
    options = [
        f"--tables={write_inputs(tmp_path, tables)}",
        f"--workspace={workspace.folder}",
        f"--output={tmp_path}/out",
        f"--template={tmp_path}/template.xlsx",
    ]
    run_args = ["run", "--raw-payments", "--on-warning=ignore", "--run-time=20130701"]
    assert cli.main([*run_args, *options]) == cli.DONE
    original_reports = {
        path: path.read_bytes() for path in tmp_path.glob("out/*/*.xlsx")
    }
    assert cli.main(["correct", "--run-time=20130702", *options]) == cli.DONE
    assert len(original_reports) == 5 and all(
        path.read_bytes() == original_reports[path] for path in original_reports
    )
    assert [p.name for p in tmp_path.glob("out/20130702000000/*.xlsx")] == [
        "Area_1-West-K2.xlsx"
    ]
