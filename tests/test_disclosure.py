"""End-to-end tests for disclosure runs, through the query API and the CLI."""

from pathlib import Path

import pyarrow.compute as pc
import pytest

from feeledger import cli
from feeledger.errors import DuplicateCodeError, EmptyImportError, MissingTableError
from feeledger.jobs import disclosure, editions, gate, importing
from feeledger.jobs.gate import WarningAction
from feeledger.plans.master_quality import (
    compute_duplicate_code_exposure,
    reject_duplicate_codes,
)
from feeledger.queries import publishing
from tests.support import worked_example
from tests.support.brute_force import read_workbook_lines
from tests.support.reports import (
    FILE_TOTALS_SQL,
    SHEET_ROWS_SQL,
    assert_report_rows_equal,
)
from tests.support.tables import (
    row_multiset,
    run_reference_query,
    records,
    run_sql,
    write_inputs,
)


def write_example_inputs(data_dir, *workbook_names):
    tables = worked_example.tables()
    tables["payment_workbooks"] = [
        w for w in tables["payment_workbooks"] if w[0] in workbook_names
    ]
    return write_inputs(data_dir, tables)


def test_published_reports_match_source_workbooks(spark, medium_dir):
    expected = run_sql(
        medium_dir, SHEET_ROWS_SQL, raw_payments=read_workbook_lines(medium_dir)
    )
    assert_report_rows_equal(publishing.disclosure_run(spark, medium_dir), expected)


def test_only_passing_workbooks_are_published(spark, medium_dir):
    raw_rows = read_workbook_lines(medium_dir)
    gate_results = run_reference_query(
        medium_dir, "quality_gate", raw_payments=raw_rows
    )
    passing_rows = raw_rows.filter(
        pc.field("source_file").isin(
            gate_results.filter(gate_results["passed"])["source_file"]
        )
    )
    assert len(passing_rows) < len(raw_rows)
    expected = run_sql(medium_dir, FILE_TOTALS_SQL, raw_payments=passing_rows)
    assert_report_rows_equal(
        publishing.disclosure_run_passing_files(spark, medium_dir), expected
    )


@pytest.mark.parametrize("name", ["doubtful.xlsx", "text.xlsx"])
def test_nothing_is_published_if_no_workbook_passes(spark, tmp_path, name):
    result_df = publishing.disclosure_run_passing_files(
        spark, write_example_inputs(tmp_path, name)
    )
    assert result_df.isEmpty() and len(result_df.columns) == 10


def test_strict_run_publishes_despite_a_rejected_workbook(spark, tmp_path):
    data_dir = write_example_inputs(tmp_path, "sound.xlsx", "text.xlsx")
    expected_row = ("published", 4, 0, 0, 5, "20130731180000")
    assert row_multiset(publishing.disclosure_run_strict(spark, data_dir)) == {
        expected_row: 1
    }


def test_stopped_run_writes_review_tables_but_no_summary_or_reports(example):
    job = example.job(example.template(), WarningAction.STOP)
    run_record = job.run(example.table("payment_workbooks"), example.masters)
    assert (run_record.status, run_record.facility_warnings, run_record.folder) == (
        "stopped",
        4,
        None,
    )

    get_table = example.workspace.table
    assert row_multiset(get_table(gate.WARNINGS_TABLE).read(), "entity") == {
        ("payee",): 3,
        ("facility",): 4,
    }
    assert row_multiset(get_table(gate.CANDIDATES_TABLE).read(), "input_name") == {
        ("鈴木一郎",): 2,
        ("中央病院",): 2,
        (None,): 5,
    }
    assert row_multiset(
        get_table(importing.REJECTED_WORKBOOKS_TABLE).read(), "source_file"
    ) == {("text.xlsx",): 1}
    assert (
        not get_table(editions.SUMMARY_TABLE).exists()
        and not Path(job.output_folder).exists()
    )
    [stored_run] = records(example.workspace.batches(disclosure.RUNS_TABLE).read())
    assert (
        stored_run["status"] == "stopped"
        and stored_run["started_at"] < stored_run["ended_at"]
    )


def test_empty_import_does_not_publish_stale_data(example):
    example.workspace.table(gate.RESOLVED_TABLE).replace(example.resolved)
    job = example.job(example.template(), WarningAction.IGNORE)
    unreadable_df = example.table("payment_workbooks").filter(
        "source_file = 'text.xlsx'"
    )
    with pytest.raises(EmptyImportError):
        job.run(unreadable_df, example.masters)
    assert not Path(job.output_folder).exists()
    assert row_multiset(
        example.workspace.batches(disclosure.RUNS_TABLE).read(), "status"
    ) == {("failed",): 1}


@pytest.mark.parametrize("on_warning", [WarningAction.IGNORE, WarningAction.HOLD_BACK])
def test_run_without_payments_fails_and_preserves_summary(example, on_warning):
    summary_before = row_multiset(example.stored_summary)
    job = example.job(example.template(), on_warning)
    with pytest.raises(EmptyImportError):
        job.run_from_payments(example.payments.limit(0), example.masters)
    assert (
        row_multiset(example.workspace.table(editions.SUMMARY_TABLE).read())
        == summary_before
    )


def test_stopped_empty_run_cannot_be_published_by_skipping_the_import(example):
    job = example.job(example.template(), WarningAction.STOP)
    assert (
        job.run_from_payments(example.payments.limit(0), example.masters).status
        == "stopped"
    )
    with pytest.raises(EmptyImportError):
        job.run_from_resolved()


def test_skip_import_requires_resolved_table(example):
    with pytest.raises(MissingTableError, match="resolved"):
        example.job(example.template(), WarningAction.IGNORE).run_from_resolved()


def test_strict_validation_rejects_duplicate_master_codes(example, odd):
    reject_duplicate_codes(example.masters)
    with pytest.raises(DuplicateCodeError, match="active rows"):
        compute_duplicate_code_exposure(odd.payments, odd.masters, strict=True)


def test_cli_stops_at_quality_gate_and_resumes(
    workspace, example_dir, tmp_path, capsys
):
    tables = worked_example.tables()
    (tmp_path / "in").mkdir()
    for name, _, content in tables["payment_workbooks"]:
        (tmp_path / "in" / name).write_bytes(content)
    (tmp_path / "template.xlsx").write_bytes(
        dict(tables["report_templates"])["notes_first"]
    )
    run_args = [
        "run",
        f"--tables={example_dir}",
        f"--workspace={workspace.folder}",
        f"--output={tmp_path}/out",
        f"--template={tmp_path}/template.xlsx",
        "--run-time=2013-06-30T09:00:00",
    ]

    assert cli.main([*run_args, "--skip-import"]) == cli.FAILED
    assert "No sheet is named 'Sheet1'" in capsys.readouterr().err

    run_args.append("--output-sheet=Report")
    assert cli.main([*run_args, f"--input={tmp_path}/in"]) == cli.STOPPED_AT_GATE
    assert cli.main([*run_args, "--skip-import"]) == cli.DONE
    assert "district_files: 2" in capsys.readouterr().out
    assert len(list(tmp_path.glob("out/20130630090000/*.xlsx"))) == 5
    assert workspace.table(gate.RESOLVED_TABLE).next_number() == 1


def test_cli_lists_queries_and_saves_results(spark, example_dir, tmp_path, capsys):
    assert cli.main(["list"]) == cli.DONE
    assert "cell_errors: Every number cell" in capsys.readouterr().out
    output_path = str(tmp_path / "errors")
    assert (
        cli.main(
            ["query", "cell_errors", "--tables", example_dir, "--save", output_path]
        )
        == cli.DONE
    )
    assert set(row_multiset(spark.read.parquet(output_path), "cell_text")) == {
        ("1,000",),
        ("12.5",),
    }


def test_cli_dry_run_on_watched_imports_writes_no_reports(
    workspace, example_dir, tmp_path, capsys
):
    tables = worked_example.tables()
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sound.xlsx").write_bytes(tables["payment_workbooks"][0][2])
    (tmp_path / "template.xlsx").write_bytes(
        dict(tables["report_templates"])["standard"]
    )
    workspace_arg = f"--workspace={workspace.folder}"
    assert cli.main(["watch", workspace_arg, f"--input={tmp_path}/in"]) == cli.DONE

    run_args = [
        "run",
        "--watched",
        "--rehearse",
        workspace_arg,
        f"--tables={example_dir}",
    ]
    output_args = [f"--output={tmp_path}/out", f"--template={tmp_path}/template.xlsx"]
    assert cli.main([*run_args, *output_args]) == cli.DONE
    stdout = capsys.readouterr().out
    assert "status: rehearsed" in stdout and "rows_loaded: 4" in stdout
    assert not (tmp_path / "out").exists()
