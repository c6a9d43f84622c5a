"""Build and read small .xlsx files independently of the library under test."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_xlsx_package(sheet_data: str, shared_strings_xml: str = "") -> bytes:
    """Build an .xlsx package whose first worksheet contains ``sheet_data`` but is stored as ``sheet2.xml``."""

    def build_relationships_xml(*targets):
        relationships = (
            f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="ratios" sheetId="2" r:id="r1"/><sheet name="memo" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(rows: list[list], shared: bool = False) -> bytes:
    """Build a workbook from rows of strings and numbers, writing None as an empty cell."""
    shared_strings, sheet_data = [], ""
    for row_number, row in enumerate(rows, 1):
        sheet_data += f'<row r="{row_number}">'
        for column_letter, value in zip("ABCDEFGHIJKLMNOP", row):
            sheet_data += f'<c r="{column_letter}{row_number}"'
            text_xml = f'<t xml:space="preserve">{escape(str(value))}</t>'
            if value is None:
                sheet_data += "/>"
            elif not isinstance(value, str):
                sheet_data += f"><v>{value}</v></c>"
            elif shared:
                sheet_data += f' t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(f"<si>{text_xml}</si>")
            else:
                sheet_data += f' t="inlineStr"><is>{text_xml}</is></c>'
        sheet_data += "</row>"
    return build_xlsx_package(sheet_data, "".join(shared_strings))


def read_sheet_cells(content: bytes) -> dict[tuple[int, int], str]:
    """Return the first worksheet's non-empty cells, keyed by 1-based (row, column)."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    ]
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    cells = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        column_letters, row = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        column = 0
        for letter in column_letters:
            column = column * 26 + ord(letter) - 64
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "t") + get_text(cell, "v")
        )
        if value:
            cells[int(row), column] = re.sub(
                "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), value
            )
    return cells


def read_sheet_grid(content: bytes) -> list[list[str]]:
    """Return the first worksheet as equal-length rows of strings, with "" for empty cells."""
    cells = read_sheet_cells(content)
    num_rows, num_columns = (max(indices) for indices in zip(*cells))
    return [
        [cells.get((row, column), "") for column in range(1, num_columns + 1)]
        for row in range(1, num_rows + 1)
    ]
