"""Tests for reading XLSX workbooks. All malformed files and corrupted cells are synthetic."""

from datetime import UTC, datetime

import pytest

from feeledger.errors import JobError
from feeledger.jobs import importing
from feeledger.plans.intake import payment_sheet_layout
from feeledger.queries import intake
from feeledger.schemas import CELL_COLUMNS, PAYMENT_COLUMNS
from feeledger.sources.xlsx_parts import read_sheet
from tests.support.brute_force import read_submitted_workbooks, read_workbook_lines
from tests.support.tables import (
    assert_tables_equal,
    row_multiset,
    run_reference_query,
    records,
    write_inputs,
)
from tests.support.workbooks import build_sheet_xml, make_payment_workbook, workbook

SHARED_STRINGS_XML = (
    '<si><t>山田</t><rPh sb="0" eb="2"><t>ヤマダ</t></rPh></si>'
    '<si><r><rPr><b/></rPr><t>bold</t></r><r><t xml:space="preserve"> plain </t></r></si>'
    "<si><t/></si>"
)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', "山田"),
        ('<c t="s"><v>1</v></c>', "bold plain "),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="inlineStr"><is><t>a &amp; b</t><rPh><t>x</t></rPh></is></c>', "a & b"),
        ('<c t="inlineStr"><is><t>a_x000D__x005F_x0041_</t></is></c>', "a\r_x0041_"),
        ('<c t="str"><f>A9</f><v>007</v></c>', "007"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ("<c><v>123.0</v></c>", "123"),
        ("<c><f>B1*3</f><v>29999.999999999996</v></c>", "30000"),
        ("<c><v>12.50</v></c>", "12.5"),
        ("<c><v>1e15</v></c>", "1E+15"),
        ("<c><v>999999999999999</v></c>", "999999999999999"),
        ("<c><v>1.5E-7</v></c>", "1.5E-07"),
        ("<c><v>0.00001</v></c>", "1E-05"),
        ("<c><v>0.00009999999999999999</v></c>", "0.0001"),
        ("<c><v>-0</v></c>", "0"),
        ('<c s="2"/>', None),
    ],
)
def test_reads_cell_as_text(cell, text):
    sheet = f"<sheetData><row><c><v>1</v></c>{cell}</row></sheetData>"
    assert read_sheet(workbook({"S": sheet}, SHARED_STRINGS_XML), "S", 2) == {
        1: ["1", text]
    }


def test_preserves_sparse_cell_positions_in_multi_block_sheet():
    rows = [[None, f"name {n}", None, "beyond"] for n in range(1, 2000)] + [
        [None] * 3 + ["beyond"]
    ]
    expected = {n: [None, f"name {n}", None] for n in range(1, 2000)}
    assert read_sheet(workbook({"S": build_sheet_xml(rows)}), "S", 3) == expected


def test_queries_match_reference_reader(spark, medium_dir):
    workbooks = read_submitted_workbooks(medium_dir)
    columns = ("source_file", "sheet_row", *CELL_COLUMNS)
    for query, key in ((intake.xlsx_scan, "rows"), (intake.rows_until_blank, "loaded")):
        assert row_multiset(query(spark, medium_dir)) == row_multiset(
            [r for w in workbooks for r in w[key]], *columns
        )

    expected_df = run_reference_query(
        medium_dir, "clean_payments", raw_payments=read_workbook_lines(medium_dir)
    )
    assert_tables_equal(
        intake.import_workbooks(spark, medium_dir), expected_df.select(PAYMENT_COLUMNS)
    )

    audit_by_file = {
        row[0]: row[1:6]
        for row in row_multiset(intake.workbook_intake_audit(spark, medium_dir))
    }
    payments = records(expected_df)
    assert len(audit_by_file) == len(workbooks)
    for submission in workbooks:
        name, error, n_loaded = (
            submission["source_file"],
            submission["fault"],
            len(submission["loaded"]),
        )
        assert audit_by_file[name] == (
            error or ("loaded" if n_loaded else "empty"),
            n_loaded,
            sum(
                payment["amount"]
                for payment in payments
                if payment["source_file"] == name
            ),
            len(submission["rows"]) - n_loaded,
            None if error else n_loaded + 2,
        )


def test_imports_folder_with_custom_sheet_layout(workspace, tmp_path):
    rows = [["title"], ["header"], ["1", "a"], ["2", " "], ["3", None], ["4", "lost"]]
    files = {
        "office 1/fees 100%.xlsx": workbook({"Fees": build_sheet_xml(rows)}),
        "gap.XLSX": workbook({"Fees": build_sheet_xml([[], [], [], ["5", "lost"]])}),
        "other.xlsx": make_payment_workbook([["1", "a"]]),
        "cut.xlsx": workbook({"Fees": build_sheet_xml(rows)})[:-40],
        "unclosed.xlsx": workbook({"Fees": build_sheet_xml(rows) + "<open>"}),
        "nothing.xlsx": b"",
        "notes.txt": b"not a submission",
    }
    for name, content in files.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    layout = payment_sheet_layout("Fees", start_row=3)
    assert importing.import_workbooks(workspace, str(tmp_path / "in box"), layout) == 2
    assert set(
        row_multiset(
            workspace.table(importing.PAYMENTS_TABLE).read(), *PAYMENT_COLUMNS[:5]
        )
    ) == {
        (0, "office 1/fees 100%.xlsx", 3, "000001", "a"),
        (1, "office 1/fees 100%.xlsx", 4, "000002", " "),
    }
    rejected_df = workspace.table(importing.REJECTED_WORKBOOKS_TABLE).read()
    assert set(row_multiset(rejected_df, "source_file", "reason")) == {
        ("gap.XLSX", "empty"),
        ("other.xlsx", "no_sheet"),
        ("cut.xlsx", "unreadable"),
        ("unclosed.xlsx", "unreadable"),
        ("nothing.xlsx", "unreadable"),
    }


def test_imports_hidden_and_special_character_paths(workspace, tmp_path):
    names = [
        "a.xlsx",
        "_b.xlsx",
        ".c.xlsx",
        "_late/d.xlsx",
        "k=v/.deep/e[1].xlsx",
        "f.xlsx/g.xlsx",
    ]
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(make_payment_workbook([["1", name]]))
    assert importing.import_workbooks(workspace, f"{tmp_path}/in/") == len(names)
    payments_df = workspace.table(importing.PAYMENTS_TABLE).read()
    assert row_multiset(payments_df, "source_file", "payee_name") == {
        (name, name): 1 for name in names
    }


def test_missing_folder_raises_job_error(workspace, tmp_path):
    with pytest.raises(JobError, match="is missing"):
        importing.import_workbooks(workspace, f"{tmp_path}/nowhere")


def test_flags_workbooks_with_identical_normalized_rows_as_duplicates(spark, tmp_path):
    row_a = ["1", "a", None, "x", None, None, None, "5"]
    row_b = ["2", "b"]
    submissions = {
        "late original.xlsx": (2, [row_a, row_b]),
        "reordered.xlsx": (1, [row_b, ["000001", *row_a[1:]], [], ["9", "ignored"]]),
        "same day.xlsx": (1, [row_a, row_b]),
        "line twice.xlsx": (1, [row_a, row_a, row_b]),
        "cell moved.xlsx": (1, [["1", "a", "x", *[None] * 4, "5"], row_b]),
        "empty.xlsx": (1, []),
    }
    rows = [
        (name, datetime(2013, 6, day, tzinfo=UTC), make_payment_workbook(sheet_rows))
        for name, (day, sheet_rows) in submissions.items()
    ]
    result_df = intake.duplicate_workbooks(
        spark, write_inputs(tmp_path, {"payment_workbooks": rows})
    )
    assert sorted(row_multiset(result_df).elements()) == [
        ("cell moved.xlsx", "cell moved.xlsx", False, 1, 2, 5),
        ("late original.xlsx", "reordered.xlsx", True, 3, 2, 5),
        ("line twice.xlsx", "line twice.xlsx", False, 1, 3, 10),
        ("reordered.xlsx", "reordered.xlsx", False, 3, 2, 5),
        ("same day.xlsx", "reordered.xlsx", True, 3, 2, 5),
    ]
