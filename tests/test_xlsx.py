"""Tests for reading and writing XLSX files. The corrupt files used here are synthetic."""

import io
import zipfile
from xml.dom import minidom

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sequence, struct, transform

from tabletrend.files import TaskFolder
from tabletrend.schemas import WORKBOOKS_SCHEMA
from tabletrend.sources import xlsx
from tabletrend.sources.workbook_reader import parse_workbooks
from tests.sheets import build_xlsx_package, read_sheet_cells, build_workbook
from tests.support import utc_timestamp, to_tuples

TEXTS = st.lists(
    st.text(min_size=1)
    | st.sampled_from(["_x000A_", "_x005F", "\r\n", "\x00", "]]>", " "]),
    min_size=1,
)


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 800), TEXTS.map("".join), min_size=1), st.booleans()
)
def test_arbitrary_text_round_trips(cells, is_large_sheet):
    rows = [(1, []), (3, sorted(cells.items()))]
    buffer = io.BytesIO()
    xlsx.write_sheet(buffer, rows, 800, is_large_sheet)
    assert list(xlsx.read_first_sheet(buffer)) == rows
    assert read_sheet_cells(buffer.getvalue()) == {
        (3, column): text for column, text in cells.items()
    }


def test_package_parts_are_well_formed_and_declared_in_content_types():
    buffer = io.BytesIO()
    xlsx.write_sheet(buffer, [(1, [(1, "a")])], 1)
    archive = zipfile.ZipFile(buffer)
    parts = {
        name: minidom.parseString(archive.read(name)) for name in archive.namelist()
    }
    declared_parts = {
        part.getAttribute("PartName")[1:]
        for part in parts.pop("[Content_Types].xml").getElementsByTagName("Override")
    }
    assert declared_parts == {name for name in parts if not name.endswith(".rels")}


def test_reads_rich_text_formulas_and_cells_without_references():
    shared_strings_xml = (
        "<si><r><t>a</t></r><r><rPr><b/></rPr><t>b</t></r><rPh><t>sound</t></rPh></si>"
    )
    rows_xml = '<row><c t="s"><v>0</v></c><c/><c><f>1+1</f><v>2.50</v></c></row><row><c r="AB2" t="str"><v>x</v></c></row>'
    assert list(
        xlsx.read_first_sheet(
            io.BytesIO(build_xlsx_package(rows_xml, shared_strings_xml))
        )
    ) == [
        (1, [(1, "ab"), (3, "2.50")]),
        (2, [(28, "x")]),
    ]


def test_parse_workbooks_flags_corrupt_files_and_missing_major_column(spark):
    valid_workbook = build_workbook([["학과명", "2025-09-08 10:00"], ["Law", "1.5"]])
    contents = [
        valid_workbook,
        valid_workbook.replace(b"Law", b"Lax"),
        build_xlsx_package("<row>"),
        build_xlsx_package('<row><c t="s"><v>9</v></c></row>'),
        build_xlsx_package(f'<row r="{10**30}"/>'),
        b"text",
    ]
    contents += [build_xlsx_package(""), build_workbook([[], ["학과명"]])]
    workbooks_df = spark.createDataFrame(
        [
            (workbook_id, "a", 2026, utc_timestamp("10:00"), content)
            for workbook_id, content in enumerate(contents)
        ],
        WORKBOOKS_SCHEMA,
    )
    problems = [
        problem
        for (problem,) in to_tuples(
            parse_workbooks(workbooks_df), "problem", order="workbook_id"
        )
    ]
    assert problems == [None, *["unreadable"] * 5, *["no_major_column"] * 2]


def test_interrupted_save_preserves_existing_file(tmp_path):
    folder = TaskFolder(f"file:{tmp_path}")
    folder.save("a.xlsx", lambda stream: stream.write(b"earlier"))

    def fail_mid_write(stream):
        stream.write(b"half")
        stream.flush()
        assert (tmp_path / "a.xlsx").read_bytes() == b"earlier"
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        folder.save("a.xlsx", fail_mid_write)
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a.xlsx": b"earlier"
    }


def make_two_sheet_df(spark, last_position: int, num_snapshots: int):
    cells_col = transform(
        sequence(lit(1), "snapshots"),
        lambda n: struct(n.cast("string").alias("snapshot"), lit("1").alias("ratio")),
    )
    rows = [
        ("small", 0, None, "c", "m", 1),
        ("large", last_position, None, "c", "m", num_snapshots),
    ]
    schema = "site string, position bigint, track string, college string, major string, snapshots int"
    return spark.createDataFrame(rows, schema).withColumn("cells", cells_col)
