"""Minimal helpers to build and read XLSX files, independent of the library under test."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from xml.dom.minidom import parseString
from xml.sax.saxutils import escape
from zipfile import ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets: Mapping[str, str], shared_strings: str | None = None) -> bytes:
    """Build an XLSX file from the inner XML of its sheets (keyed by name) and shared strings."""
    relationships = [
        ("worksheet", f"worksheets/part{n}.xml") for n in range(len(sheets))
    ]
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    parts = {
        f"xl/{target}": f'<worksheet xmlns="{SPREADSHEET_NS}">{markup}</worksheet>'
        for (_, target), markup in zip(relationships, sheets.values())
    }
    if shared_strings is not None:
        relationships.append(("sharedStrings", "/xl/texts.xml"))
        parts["xl/texts.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, markup in parts.items():
            archive.writestr(name, markup)
    return buffer.getvalue()


def build_sheet_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Build sheet XML containing the given rows as inline strings, starting at row 1."""
    markup = ""
    for row_number, row in enumerate(rows, 1):
        cells = "".join(
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column, text in zip("ABCDEFGHIJ", row)
            if text is not None
        )
        markup += f'<row r="{row_number}">{cells}</row>'
    return f"<sheetData>{markup}</sheetData>"


def make_payment_workbook(rows: Sequence[Sequence[str | None]]) -> bytes:
    """Build a payment workbook with a header row followed by the given rows."""
    return workbook(
        {
            "Cover": build_sheet_xml([["cover"]]),
            "Payments": build_sheet_xml([["header"], *rows]),
        }
    )


def make_templates() -> list[tuple[str, bytes]]:
    """Build two report templates, each with a styled header, column styles and a notes sheet."""
    report_xml = (
        '<dimension ref="A1:A1"/><cols><col min="7" max="8" width="12" style="2"/></cols>'
        '<sheetData><row r="1"><c r="A1" s="1" t="s"><v>0</v></c></row></sheetData>'
        '<pageSetup orientation="landscape"/>'
    )
    notes_xml = build_sheet_xml([["note"], ["second note"]])
    shared_strings = "<si><t>Payee</t></si>"
    return [
        (
            "standard",
            workbook({"Sheet1": report_xml, "Notes": notes_xml}, shared_strings),
        ),
        (
            "notes_first",
            workbook({"Notes": notes_xml, "Report": report_xml}, shared_strings),
        ),
    ]


def read_cells(content: bytes, sheet_name: str) -> dict[int, dict[str, str]]:
    """Return a sheet's non-empty cells as strings, keyed by row number and column letters."""
    archive = ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str):
        path = part.lstrip("/") if part.startswith("/") else f"xl/{part}"
        return parseString(archive.read(path)).getElementsByTagName(tag)

    def extract_text(node, tag: str) -> str:
        elements = [
            t for t in node.getElementsByTagName(tag) if t.parentNode.tagName != "rPh"
        ]
        return "".join(
            child.data for element in elements for child in element.childNodes
        )

    targets, shared_strings = {}, []
    for rel in find_elements("_rels/workbook.xml.rels", "Relationship"):
        targets[rel.getAttribute("Id")] = rel.getAttribute("Target")
        if rel.getAttribute("Type").endswith("sharedStrings"):
            shared_strings = [
                extract_text(item, "t")
                for item in find_elements(rel.getAttribute("Target"), "si")
            ]
    sheet_entries = find_elements("workbook.xml", "sheet")
    rel_ids = {
        entry.getAttribute("name"): entry.getAttribute("r:id")
        for entry in sheet_entries
    }

    rows = {}
    for cell in find_elements(targets[rel_ids[sheet_name]], "c"):
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v") or extract_text(cell, "t")
        if value and cell_type == "s":
            value = shared_strings[int(value)]
        elif value and cell_type == "b":
            value = "True" if value == "1" else "False"
        elif value and not cell_type:
            value = "%.15G" % float(value)
        if value:
            column = cell.getAttribute("r").rstrip("0123456789")
            rows.setdefault(int(cell.parentNode.getAttribute("r")), {})[column] = value
    return rows


def _build_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="r{n}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'
