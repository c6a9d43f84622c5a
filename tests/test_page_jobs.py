"""Tests for the page-parsing jobs, checked against a simple reference implementation of browser behavior."""

import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from tabletrend.operators import extract
from tabletrend.plans import pages
from tabletrend.schemas import CAPTURES_SCHEMA
from tabletrend.sources.store import read_published
from tests import brute_force
from tests.awkward import write_tables
from tests.brute_force import capture_key
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    to_dicts,
    read_input_rows,
    to_tuples,
)


def flatten_list_columns(row: dict, *list_columns: str) -> dict:
    scalar_fields = {
        name: value for name, value in row.items() if name not in ("cells", "headers")
    }
    return {
        **scalar_fields,
        "cell_count": len(row["cells"]),
        **{name: "\t".join(row[name]) for name in list_columns},
    }


def parse_all_page_rows(data_dir):
    return [
        capture | page.describe(row)
        for capture, _, page in brute_force.pages(data_dir)
        for row in page.rows
    ]


def test_table_rows(spark, data_dir):
    expected = parse_all_page_rows(data_dir)
    assert_same_rows(
        pages.table_rows(spark, data_dir),
        [flatten_list_columns(row, "cells", "headers") for row in expected],
    )
    assert_same_rows(pages.table_rows(spark, data_dir, as_lists=True), expected)


def test_table_cells(spark, data_dir):
    expected = [
        {
            **brute_force.select_columns(row, "site", "captured_at", "row_idx"),
            "cell_idx": index,
            "cell_text": text,
        }
        for row in parse_all_page_rows(data_dir)
        if row["section"] == "tbody"
        for index, text in enumerate(row["cells"])
    ]
    assert_same_rows(pages.table_cells(spark, data_dir), expected)


def test_header_count(spark, data_dir):
    expected = [
        {
            **capture,
            "header_count": sum(
                any(ancestor.tag == "thead" for ancestor in cell.ancestors)
                for cell in page.root.find("th")
            ),
            "table_count": len(page.tables),
            "body_rows": sum(row.parent.tag == "tbody" for row in page.rows),
        }
        for capture, _, page in brute_force.pages(data_dir)
    ]
    assert_same_rows(pages.header_count(spark, data_dir), expected)


def test_section_rows(spark, data_dir):
    expected = [
        flatten_list_columns(capture | page.describe(row), "cells")
        for capture, site, page in brute_force.pages(data_dir)
        for row in page.rows_under(site.get("heading"))
    ]
    assert_same_rows(pages.section_rows(spark, data_dir), expected)


def test_expand_merged_cells(spark, data_dir):
    expected = [
        {
            **capture,
            "table_idx": page.tables.index(row.parent.parent),
            "row_idx": page.rows.index(row),
            "column_idx": column,
            "cell_text": cell.visible_text(),
            "is_copy": is_copy,
        }
        for capture, _, page in brute_force.pages(data_dir)
        for (row, column), (cell, is_copy) in page.grid().items()
    ]
    assert_same_rows(pages.expand_merged_cells(spark, data_dir), expected)


def test_extract_observations(spark, data_dir):
    assert_same_rows(
        pages.extract_observations(spark, data_dir), brute_force.observations(data_dir)
    )


def test_page_truncated_mid_character_is_parsed_with_replacement_character(spark):
    truncated_pages = [
        ("a", utc_timestamp("10:00"), "<table><tr><td>표<td>표".encode()[:-1])
    ]
    captures = spark.createDataFrame(
        truncated_pages, "site string, captured_at timestamp, html binary"
    )
    rows = extract.extract_table_rows(
        captures.withColumn("html", captures["html"].cast("string"))
    )
    assert to_tuples(rows, "cells") == [(["표", "\ufffd"],)]


def test_validate_captures(spark, data_dir, tmp_path):
    deliveries_by_key = brute_force.group_rows(
        read_input_rows(data_dir, "captures"), "site", "captured_at"
    )
    record_counts = Counter(map(capture_key, brute_force.observations(data_dir)))
    expected, expected_stored = [], []
    for capture, site, page in brute_force.pages(data_dir):
        deliveries = deliveries_by_key[capture_key(capture)]
        record_count = record_counts[capture_key(capture)]
        html = deliveries[0]["html"] or ""
        failure_conditions = {
            "no_layout": site.get("layout") not in brute_force.LAYOUTS,
            "empty_page": not html,
            "cut_off": "</html>" not in html.lower(),
            "no_table": not page.rows,
            "no_section": site.get("layout") == "section"
            and not page.rows_under(site["heading"]),
            "no_records": not record_count,
        }
        status = next(
            (name for name, failed in failure_conditions.items() if failed), "ok"
        )
        expected.append(
            {
                **capture,
                "status": status,
                "deliveries": len(deliveries),
                "records": record_count,
            }
        )
        expected_stored.append(
            {
                **deliveries[0],
                **expected[-1],
                "outcome": "accepted" if status == "ok" else "quarantined",
            }
        )
    assert_same_rows(pages.validate_captures(spark, data_dir, tmp_path), expected)
    assert_same_rows(read_published(spark, tmp_path / "captures"), expected_stored)


@pytest.mark.parametrize(
    "job", [pages.section_rows, pages.extract_observations, pages.validate_captures]
)
def test_strict_mode_fails_only_on_missing_section(spark, tmp_path, job):
    sites = [
        {"site": "a", "layout": "section", "heading": "Law"},
        {"site": "b", "layout": "college"},
    ]
    html = "<h2>Law</h2><table><tr><td>1<td>2<td>3<td>4<td>5</table></html>"
    passing_captures = [
        ("a", utc_timestamp("10:00"), utc_timestamp("10:00"), html),
        ("b", utc_timestamp("10:00"), utc_timestamp("10:00"), None),
    ]
    assert job(
        spark,
        write_tables(tmp_path / "good", sites=sites, captures=passing_captures),
        strict=True,
    ).collect()
    failing_captures = [
        *passing_captures,
        (
            "a",
            utc_timestamp("11:00"),
            utc_timestamp("11:00"),
            html.replace("Law", "law"),
        ),
    ]
    with pytest.raises(
        Exception, match="No table under the heading 'Law' on the page of a"
    ):
        job(
            spark,
            write_tables(tmp_path / "bad", sites=sites, captures=failing_captures),
            strict=True,
        ).collect()


def decode_page_file(file: dict) -> dict:
    result = {"path": file["path"], "site": None, "captured_at": None, "html": None}
    try:
        site, *timestamp_parts = re.fullmatch(
            r"pages/([^/]+)/(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\.html", file["path"]
        ).groups()
        result |= {
            "site": site,
            "captured_at": datetime(*map(int, timestamp_parts), tzinfo=UTC),
        }
    except (AttributeError, ValueError):
        return result | {"status": "bad_path"}
    if not file["content"]:
        return result | {"status": "empty"}
    has_bom = file["content"].startswith(b"\xef\xbb\xbf")
    charset = "utf-8" if has_bom or file["charset"] is None else file["charset"].lower()
    try:
        codec = {"utf-8": "utf-8-sig", "euc-kr": "cp949", "cp949": "cp949"}[charset]
        return result | {"status": "ok", "html": file["content"].decode(codec)}
    except KeyError:
        return result | {"status": "bad_charset"}
    except UnicodeDecodeError:
        return result | {"status": "undecodable"}


def test_read_captures(spark, data_dir, tmp_path):
    expected = [
        decode_page_file(file) for file in read_input_rows(data_dir, "page_files")
    ]
    assert_same_rows(pages.read_captures(spark, data_dir, tmp_path), expected)
    stored_df = read_published(spark, tmp_path / "captures")
    assert {column.split()[0] for column in CAPTURES_SCHEMA.split(", ")} <= set(
        stored_df.columns
    )
    assert all(
        (row["status"] == "ok") == (row["outcome"] == "accepted")
        for row in to_dicts(stored_df)
    )


def test_read_captures_from_directory(spark, tmp_path):
    pages_dir = tmp_path / "saved 페이지"
    files = {
        "가 나%20+/20250908T010203Z.html": "표 똠".encode("cp949"),
        "b/20250908T010203Z.html": b"\xef\xbb\xbf" + "표".encode(),
        "b/20250908T010204Z.html.tmp": b"x",
        "b/20250908T010205Z.html": b"",
        "_b/20250908T010203Z.html": b"x",
        ".stray": b"x",
    }
    for name, content in files.items():
        (pages_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (pages_dir / name).write_bytes(content)
    result = pages.read_captures(spark, "unused", pages_dir=pages_dir, charset="euc-kr")
    assert to_tuples(result, order="path") == [
        ("pages/.stray", None, None, "bad_path", None),
        ("pages/_b/20250908T010203Z.html", "_b", utc_timestamp("01:02:03"), "ok", "x"),
        ("pages/b/20250908T010203Z.html", "b", utc_timestamp("01:02:03"), "ok", "표"),
        ("pages/b/20250908T010204Z.html.tmp", None, None, "bad_path", None),
        (
            "pages/b/20250908T010205Z.html",
            "b",
            utc_timestamp("01:02:05"),
            "empty",
            None,
        ),
        (
            "pages/가 나%20+/20250908T010203Z.html",
            "가 나%20+",
            utc_timestamp("01:02:03"),
            "ok",
            "표 똠",
        ),
    ]
