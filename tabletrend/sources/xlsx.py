"""Streaming reader and writer for the text cells of a single .xlsx sheet.

The workbook jobs use this module for per-file I/O. A row is ``(row number, [(column number, text), ...])``,
where both numbers are 1-based.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

Row = tuple[int, list[tuple[int, str]]]

_CHUNK_BYTES = 1 << 15
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
_RELATIONSHIPS_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{kind}}" Target="{{target}}"/></Relationships>'
)
# All package parts of a single-sheet workbook, except the sheet itself.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}

# XML forbids most control characters. Sheets encode them as _xHHHH_ and escape literal text matching that pattern.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_NEEDS_ESCAPE_RE = re.compile(
    "[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPED_CHAR_RE = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def _escape(match: re.Match) -> str:
    return _XML_ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def _text_element(text: str) -> str:
    escaped = _NEEDS_ESCAPE_RE.sub(_escape, text)
    return (
        f"<t>{escaped}</t>"
        if text == text.strip()
        else f'<t xml:space="preserve">{escaped}</t>'
    )


def _column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters.upper()))
    )


def _make_zip_entry(name: str) -> zipfile.ZipInfo:
    """Create a compressed zip entry with the fixed default timestamp."""
    entry = zipfile.ZipInfo(name)
    entry.compress_type = zipfile.ZIP_DEFLATED
    return entry


def _write_other_parts(archive: zipfile.ZipFile, base_workbook: bytes | None) -> str:
    """Write every package part except the first sheet, and return the part name to use for that sheet."""
    if base_workbook is None:
        for name, xml in _STATIC_PARTS.items():
            archive.writestr(_make_zip_entry(name), _XML_DECLARATION + xml)
        return _SHEET_PART
    with zipfile.ZipFile(io.BytesIO(base_workbook)) as base_archive:
        sheet_part, _ = _find_first_sheet(base_archive)
        # Excel rebuilds a missing calculation chain, but rejects one that references cells without formulas.
        for name in sorted(
            set(base_archive.namelist()) - {sheet_part, "xl/calcChain.xml"}
        ):
            archive.writestr(_make_zip_entry(name), base_archive.read(name))
    return sheet_part


def write_sheet(
    target: BinaryIO,
    rows: Iterable[Row],
    width: int,
    force_zip64: bool = False,
    base_workbook: bytes | None = None,
) -> None:
    """Write rows of up to ``width`` columns, given in ascending order, as text. None and ``''`` leave a cell empty.

    The rows become the only sheet of a new workbook, or replace the first sheet in a copy of ``base_workbook``.
    The output is byte-for-byte deterministic. Set ``force_zip64`` if the sheet's XML may exceed 2 GB.
    """
    letters = [""] + [_column_letters(column_no) for column_no in range(1, width + 1)]
    with zipfile.ZipFile(target, "w") as archive:
        sheet_part = _write_other_parts(archive, base_workbook)
        with io.TextIOWrapper(
            archive.open(_make_zip_entry(sheet_part), "w", force_zip64=force_zip64),
            "utf-8",
            newline="",
        ) as sheet:
            sheet.write(f"{_XML_DECLARATION}<worksheet {_MAIN_XMLNS}><sheetData>")
            for row_no, cells in rows:
                cell_elements = [
                    f'<c r="{letters[column]}{row_no}" t="inlineStr"><is>{_text_element(text)}</is></c>'
                    for column, text in cells
                    if text
                ]
                sheet.write(f'<row r="{row_no}">{"".join(cell_elements)}</row>')
            sheet.write("</sheetData></worksheet>")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = path
    return targets


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Yield the children of the element at ``parent_path``, discarding completed ones to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from () if parent is None else parent


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic guides."""
    if len(item) == 1 and len(item[0]) == 0:
        text = item[0].text or ""
    else:
        text = "".join(
            element.text or ""
            for element in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
        )
    return (
        _ESCAPED_CHAR_RE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_string_item(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _iter_numbered_rows(
    rows: Iterable[ElementTree.Element], shared_strings: list[str]
) -> Iterator[Row]:
    """Yield rows and cells numbered by their ``r`` reference, or sequentially where it is missing."""
    cached_column_number = cache(_column_number)
    row_no = 0
    for row in rows:
        previous_row_no = row_no
        row_no = int(row.get("r", row_no + 1))
        if not previous_row_no < row_no <= MAX_ROWS:
            raise ValueError(f"Row {row_no} can't follow row {previous_row_no}.")
        column, cells = 0, []
        for cell in row:
            column = (
                cached_column_number(cell.get("r", "").rstrip("0123456789"))
                or column + 1
            )
            if text := _cell_text(cell, shared_strings):
                cells.append((column, text))
        yield row_no, cells


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, dict[str, str]]:
    """Return the part name of the first sheet in tab order, along with the workbook's relationships."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    sheet_element = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (sheet_part,) = [
        relationships[value]
        for name, value in sheet_element.attrib.items()
        if name.endswith("}id")
    ]
    return sheet_part, relationships


def read_first_sheet(source: BinaryIO, check_all_parts: bool = True) -> Iterator[Row]:
    """Yield the rows of the first sheet in tab order, omitting empty cells. Numbers are returned as stored."""
    with zipfile.ZipFile(source) as archive:
        if check_all_parts and (corrupt_part := archive.testzip()):
            raise zipfile.BadZipFile(f"Damaged part {corrupt_part}")
        sheet_part, relationships = _find_first_sheet(archive)
        string_items = (
            _iter_children(archive, relationships["sharedStrings"], "{*}sst")
            if "sharedStrings" in relationships
            else ()
        )
        shared_strings = [_parse_string_item(item) for item in string_items]
        yield from _iter_numbered_rows(
            _iter_children(archive, sheet_part, "{*}worksheet/{*}sheetData"),
            shared_strings,
        )
