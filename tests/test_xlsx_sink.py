"""Tests for writing XLSX workbooks. The adversarial cell values are synthetic test data."""

import io
import random
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import col, desc, format_string, lit

from feeledger.errors import TemplateError
from feeledger.sources import xlsx_sink
from feeledger.sources.xlsx_parts import Template, read_sheet
from tests.support.tables import make_df, session_settings
from tests.support.workbooks import (
    build_sheet_xml,
    read_cells,
    make_templates,
    workbook,
)

STANDARD_TEMPLATE_BYTES = dict(make_templates())["standard"]
TEMPLATE = Template.parse(STANDARD_TEMPLATE_BYTES, "Sheet1")

TEXTS = [
    "=1+1",
    " 007 ",
    "<a>&amp;]]>",
    "a\r\nb\tc",
    "\x00\x1f\uffff",
    "_x0041_ _x0041\x01",
    "𠮷",
]


def test_text_and_numbers_round_trip(spark, tmp_path):
    rows = [
        ("a b.xlsx", text, 2**63 - 100 + n) for n, text in enumerate([*TEXTS, None])
    ]
    df = make_df(spark, "file_name string, text string, number bigint", rows)
    folder = tmp_path / "out 100%"
    columns = ["text", "number"]
    assert (
        xlsx_sink.write_workbooks(df, columns, ["number"], TEMPLATE, str(folder)) == 1
    )
    actual = read_sheet(
        (folder / "a b.xlsx").read_bytes(), "Sheet1", 2, exact_numbers=True
    )
    assert actual.pop(1) == ["Payee", None]
    assert actual == {
        n: [text, str(number)] for n, (_, text, number) in enumerate(rows, 2)
    }


def test_files_span_arrow_batches_and_preserve_template(spark, tmp_path):
    df = spark.range(500).withColumn(
        "file_name", format_string("%d.xlsx", col("id") % 5)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        xlsx_sink.write_workbooks(df, ["id"] * 8, [desc("id")], TEMPLATE, str(tmp_path))

    content = (tmp_path / "3.xlsx").read_bytes()
    cells = read_cells(content, "Sheet1")
    assert [int(cells[row]["H"]) for row in range(2, 102)] == list(range(498, 0, -5))
    output_zip = ZipFile(io.BytesIO(content))
    template_zip = ZipFile(io.BytesIO(STANDARD_TEMPLATE_BYTES))
    assert sorted(output_zip.namelist()) == sorted(template_zip.namelist())
    for part in set(template_zip.namelist()) - {TEMPLATE.sheet_part}:
        assert output_zip.read(part) == template_zip.read(part)
    sheet_xml = output_zip.read(TEMPLATE.sheet_part).decode()
    for fragment in (
        '<c r="A1" s="1" t="s">',
        'width="12"',
        "<pageSetup",
        '<c r="H2" s="2">',
    ):
        assert fragment in sheet_xml
    assert "<dimension" not in sheet_xml


def test_preserves_template_cells_outside_report_range():
    sheet_xml = build_sheet_xml(
        [["head"], ["sample", "sample", "sign here"], [], ["foot"]]
    )
    template = Template.parse(workbook({"S": sheet_xml}), "S")
    cells = read_cells(
        template.filled(['<row r="2"><c r="A2"><v>5</v></c></row>'], 2), "S"
    )
    assert cells == {
        1: {"A": "head"},
        2: {"A": "5", "C": "sign here"},
        4: {"A": "foot"},
    }


def test_supports_large_template(spark, tmp_path):
    image_bytes = random.Random(1).randbytes(20 << 20)
    (tmp_path / "_large.xlsx").write_bytes(STANDARD_TEMPLATE_BYTES)
    with ZipFile(tmp_path / "_large.xlsx", "a") as template_zip:
        template_zip.writestr("xl/media/picture.bin", image_bytes)
    template = xlsx_sink.load_template_file(
        spark, str(tmp_path / "_large.xlsx"), "Sheet1"
    )
    df = spark.range(3).withColumn("file_name", lit("report.xlsx"))
    assert (
        xlsx_sink.write_workbooks(df, ["id"], ["id"], template, str(tmp_path / "out"))
        == 1
    )
    assert (
        ZipFile(tmp_path / "out/report.xlsx").read("xl/media/picture.bin")
        == image_bytes
    )


def test_supports_template_with_no_rows():
    content = Template.parse(workbook({"S": "<sheetData/>"}), "S").filled([], 1)
    assert read_sheet(content, "S", 1) == {}


@pytest.mark.parametrize(
    ("contents", "sheet", "message"),
    [
        ([], "Sheet1", "missing"),
        ([STANDARD_TEMPLATE_BYTES], "Other", "'Other'"),
        ([b"text"], "Sheet1", "unusable"),
    ],
)
def test_missing_or_invalid_template_raises_error(spark, contents, sheet, message):
    with pytest.raises(TemplateError, match=message):
        xlsx_sink.load_template(
            make_df(spark, "content binary", [(c,) for c in contents]), sheet
        )


def test_exceeding_sheet_row_limit_fails_and_leaves_no_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(xlsx_sink, "MOST_LINES", 9)
    df = spark.range(10).withColumn("file_name", lit("big.xlsx"))
    with pytest.raises(Exception, match="big.xlsx has more lines"):
        xlsx_sink.write_workbooks(df, ["id"], ["id"], TEMPLATE, str(tmp_path))
    assert not list(tmp_path.glob("*.xlsx"))
