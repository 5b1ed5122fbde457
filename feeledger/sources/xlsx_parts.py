"""Task-level helpers for a single XLSX file: read a sheet's cells or fill a template with rows."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP_DEFLATED, ZipFile

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

_BLOCK_BYTES = 16_384

_ROW_PATTERN = re.compile(r"<row\b([^>]*?)(?:/>|>.*?</row\s*>)", re.DOTALL)
_CELL_PATTERN = re.compile(
    r"""<c\b[^>]*?\sr=["']([A-Z]+)[^>]*?(?:/>|>.*?</c\s*>)""", re.DOTALL
)

# XLSX encodes characters that are invalid in XML as _xHHHH_, and escapes literal text of that form.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[_\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff](?:(?<!_)|(?=x[0-9A-Fa-f]{4}))"
)


class MissingSheetError(LookupError):
    """The workbook is valid but has no sheet with the requested name."""


def read_sheet(
    content: bytes, sheet: str, width: int, exact_numbers: bool = False
) -> dict[int, list[str | None]]:
    """Return each row's first ``width`` cells as strings, keyed by row number.

    Rows in which all of those cells are empty are skipped.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part, namespace = _find_parts(archive, sheet)
        cell_tag, value_tag, inline_tag, run_tag, text_tag = (
            namespace + name for name in ("c", "v", "is", "r", "t")
        )

        def extract_text(item: Element) -> str:
            """Concatenate a string's plain text and rich text runs, ignoring phonetic runs."""
            text = item.findtext(text_tag, "")
            for run in item.findall(run_tag):
                text += run.findtext(text_tag, "")
            return _unescape(text) if "_x" in text else text

        def parse_cell_value(cell: Element) -> str | None:
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr":
                item = cell.find(inline_tag)
                return None if item is None else extract_text(item)
            value = cell.findtext(value_tag)
            if not value:
                return None
            if cell_type == "s":
                return shared_strings[int(value)]
            if cell_type == "n":
                return value if exact_numbers else _format_number(float(value))
            return (
                str(value.strip() in ("1", "true"))
                if cell_type == "b"
                else _unescape(value)
            )

        items = _iter_children(archive, strings_part, "{*}sst") if strings_part else []
        shared_strings = [extract_text(item) for item in items]
        col_indexes = {column_letters(index): index for index in range(width)}
        rows, row_number = {}, 0
        for row in _iter_children(archive, sheet_part, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_SHEET_ROWS:
                raise ValueError(f"Row {row_number} lies outside a sheet")
            cells, col_index = [None] * width, -1
            for cell in row.findall(cell_tag):
                address = cell.get("r")
                col_index = (
                    col_indexes.get(address.rstrip(digits), width)
                    if address
                    else col_index + 1
                )
                if col_index < width:
                    cells[col_index] = parse_cell_value(cell) or None
            if any(cells):
                rows[row_number] = cells
        return rows


def column_letters(index: int) -> str:
    """Convert a zero-based column index to letters: A for 0, Z for 25, AA for 26."""
    quotient, remainder = divmod(index, 26)
    return (column_letters(quotient - 1) if quotient else "") + ascii_uppercase[
        remainder
    ]


@dataclass(frozen=True)
class Template:
    """A workbook template whose report sheet XML is split after the header row.

    Attributes:
        own_rows: the template's existing rows below the header, keyed by row number.
        styles: the cell style of each column, keyed by column letters.
    """

    content: bytes
    sheet: str
    sheet_part: str
    head: str
    own_rows: dict[int, str]
    tail: str
    styles: dict[str, str]

    @classmethod
    def parse(cls, content: bytes, sheet: str) -> Template:
        """Parse the named sheet of a workbook into a fillable template."""
        with ZipFile(io.BytesIO(content)) as archive:
            sheet_part, *_ = _find_parts(archive, sheet)
            sheet_xml = archive.read(sheet_part).decode()
        root = ElementTree.fromstring(sheet_xml)
        styles = {
            column_letters(index): column.get("style")
            for column in root.iterfind("{*}cols/{*}col[@style]")
            for index in range(MAX_SHEET_COLUMNS)[
                int(column.get("min")) - 1 : int(column.get("max"))
            ]
        }
        for cell in root.iterfind("{*}sheetData/{*}row[@r='2']/{*}c[@s][@r]"):
            styles[cell.get("r").rstrip(digits)] = cell.get("s")

        # Drop the <dimension> element: it is optional and would be stale once rows are added.
        sheet_xml = re.sub(r"<dimension\b[^>]*/>", "", sheet_xml)
        sheet_xml = re.sub(r"<sheetData\s*/>", "<sheetData></sheetData>", sheet_xml)
        sections = re.fullmatch(
            r"(.*?<sheetData\s*>)(.*)(</sheetData\s*>.*)", sheet_xml, re.DOTALL
        )
        if not sections:
            raise ValueError(f"Sheet {sheet!r} has no plain grid of cells")
        rows, row_number = {}, 0
        for row_match in _ROW_PATTERN.finditer(sections[2]):
            number_match = re.search(r"""\sr=["'](\d+)""", row_match[1])
            row_number = int(number_match[1]) if number_match else row_number + 1
            rows[row_number] = row_match[0]
        return cls(
            content,
            sheet,
            sheet_part,
            sections[1] + rows.pop(1, ""),
            rows,
            sections[3],
            styles,
        )

    def filled(self, row_chunks: Iterable[str], width: int) -> bytes:
        """Return a copy of the workbook filled with chunks of ``<row>`` elements from row 2.

        Existing template cells are preserved below those rows and beyond ``width`` columns.
        """
        buffer = io.BytesIO()
        with (
            ZipFile(io.BytesIO(self.content)) as source,
            ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=2) as target,
        ):
            for entry in source.infolist():
                if entry.filename != self.sheet_part:
                    target.writestr(entry, source.read(entry))
            with target.open(self.sheet_part, "w") as part:
                part.write(self.head.encode())
                last_row = 1
                for chunk in row_chunks:
                    rows = _NEEDS_ESCAPE_PATTERN.sub(_escape, chunk).split("</row>")
                    for index in range(len(rows) - 1):
                        last_row += 1
                        if last_row in self.own_rows:
                            rows[index] += _extract_trailing_cells(
                                self.own_rows[last_row], width
                            )
                    part.write("</row>".join(rows).encode())
                trailing_rows = [
                    row for number, row in self.own_rows.items() if number > last_row
                ]
                part.write("".join([*trailing_rows, self.tail]).encode())
        return buffer.getvalue()


def _extract_trailing_cells(row_xml: str, width: int) -> str:
    data_columns = set(map(column_letters, range(width)))
    return "".join(
        cell[0]
        for cell in _CELL_PATTERN.finditer(row_xml)
        if cell[1] not in data_columns
    )


def _find_parts(archive: ZipFile, sheet: str) -> tuple[str, str | None, str]:
    """Return the part paths of the named sheet and the shared strings, and their XML namespace."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    for entry in _iter_children(archive, workbook_part, "*/{*}sheets"):
        if entry.get("name") == sheet:
            [rel_id] = [value for name, value in entry.items() if name.endswith("}id")]
            strings_part = dict(relationships.values()).get("sharedStrings")
            return (
                relationships[rel_id][1],
                strings_part,
                entry.tag.removesuffix("sheet"),
            )
    raise MissingSheetError(f"No sheet is named {sheet!r}")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target of each of a part's relationships, keyed by ID."""
    folder, name = posixpath.split(part)
    rels_part = posixpath.join(folder, "_rels", f"{name}.rels")
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in _iter_children(archive, rels_part, "{*}Relationships")
    }


def _iter_children(archive: ZipFile, part: str, parent_path: str) -> Iterator[Element]:
    """Stream the children of an element in a part, parsing one block at a time to limit memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(_BLOCK_BYTES):
            parser.feed(block)
            for parent in document.findall(parent_path):
                # The last child may be incomplete until the next block is parsed.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _format_number(number: float) -> str:
    """Format to 15 significant digits, in scientific notation below 0.0001 and from 10^15 up."""
    return f"{number + 0.0:.15G}"


def _unescape(text: str) -> str:
    code_units = _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _escape(match: re.Match) -> str:
    return f"_x{ord(match[0]):04X}_"
