"""Tests for the recurring sync job, which creates workbooks or adds snapshot columns to them in place."""

import zipfile
from collections import Counter
from operator import itemgetter

import pytest

from tabletrend import cli
from tabletrend.plans import workbooks
from tabletrend.sources.store import read_published
from tests import brute_force
from tests.awkward import write_tables
from tests.brute_force import HEADERS, group_rows
from tests.sheets import build_xlsx_package, read_sheet_grid, build_workbook
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    snapshot_file_stats,
    read_input_rows,
    to_tuples,
)


def trim_grid(grid: list[list[str]]) -> list[list[str]]:
    for _ in range(2):
        grid = [[text.strip() for text in cells] for cells in zip(*grid)]
        while not any(grid[-1]):
            grid.pop()
    return grid


def number_occurrences(keys) -> list[tuple]:
    counts = Counter()
    return [(key, counts.update([key]) or counts[key]) for key in keys]


def merge_records_into_grid(
    grid: list[list[str]], records: list[dict]
) -> list[list[str]]:
    header = grid[0] + sorted({record["snapshot"] for record in records} - set(grid[0]))
    indices_by_field = {
        field: [i for i, text in enumerate(header) if text in aliases]
        for field, aliases in HEADERS.items()
    }
    label_columns = dict(
        sorted(
            (indices[0], field)
            for field, indices in indices_by_field.items()
            if indices
        )
    )
    keys = number_occurrences(tuple(row[i] for i in label_columns) for row in grid[1:])
    rows_by_key = {key: dict(enumerate(row)) for key, row in zip(keys, grid[1:])}
    for _, capture_records in sorted(
        group_rows(sorted(records, key=itemgetter("row_order")), "captured_at").items()
    ):
        keys = number_occurrences(
            tuple((record[field] or "").strip() for field in label_columns.values())
            for record in capture_records
        )
        for key, record in zip(keys, capture_records):
            row, column = rows_by_key.setdefault(
                key, dict(zip(label_columns, key[0]))
            ), header.index(record["snapshot"])
            row[column] = row.get(column) or record["ratio"]
    column_order = [
        *label_columns,
        *(i for i in range(len(header)) if i not in label_columns),
    ]
    ordered_rows = [
        dict(enumerate(header)),
        *(rows_by_key[key] for key in dict.fromkeys([*keys, *rows_by_key])),
    ]
    return [[row.get(column, "") for column in column_order] for row in ordered_rows]


def test_sync_matches_brute_force_and_is_idempotent(spark, data_dir, tmp_path):
    content_by_id = {
        workbook["workbook_id"]: workbook["content"]
        for workbook in read_input_rows(data_dir, "workbooks")
    }
    workbooks_by_site = {
        workbook["site"]: (workbook, parse_result)
        for workbook, parse_result in brute_force.workbooks(data_dir)
        if workbook["season"] == 2026
    }
    problems_by_site = {
        site: parse_result
        for site, (_, parse_result) in workbooks_by_site.items()
        if isinstance(parse_result, str)
    }
    expected = []
    for site, records in group_rows(brute_force.observations(data_dir), "site").items():
        if site in problems_by_site:
            continue
        has_track, has_college = (
            records[0][label] is not None for label in ("track", "college")
        )
        header_only_grid = [
            ["전형명"] * has_track
            + (["단과대명", "학과명"] if has_college else ["모집단위"])
        ]
        grid = (
            trim_grid(
                read_sheet_grid(
                    content_by_id[workbooks_by_site[site][0]["workbook_id"]]
                )
            )
            if site in workbooks_by_site
            else header_only_grid
        )
        expected += [
            {"site": site, "row_no": row_no, "column_no": column_no, "cell_text": text}
            for row_no, row in enumerate(merge_records_into_grid(grid, records), 1)
            for column_no, text in enumerate(row, 1)
            if text
        ]
    for _ in range(2):
        assert_same_rows(workbooks.sync_workbooks(spark, data_dir, tmp_path), expected)
    assert (
        dict(to_tuples(read_published(spark, tmp_path / "unusable"), "site", "problem"))
        == problems_by_site
    )


def test_end_to_end_incremental_sync_preserves_existing_data(spark, tmp_path):
    work_dir = str(tmp_path)
    workbooks_dir = tmp_path / "books"
    workbooks_dir.mkdir()
    annotated_grid = [
        ["메모", "학과명", None, "2025-09-07 09:00"],
        ["ask again", "Dance"],
        [],
        [None, "Law", "x", 0.5],
    ]
    (workbooks_dir / "noted_2026_수시_경쟁률_추이.xlsx").write_bytes(
        build_workbook(annotated_grid, shared=True)
    )
    unaffected_files = {
        "noted_2025_수시_경쟁률_추이.xlsx": build_workbook(annotated_grid),
        "quiet.xlsx": build_workbook(annotated_grid),
        "bad.xlsx": b"",
    }
    for file_name, content in unaffected_files.items():
        (workbooks_dir / file_name).write_bytes(content)
    sites = ["noted", "new", "bad"]
    (tmp_path / "sites.json").write_text(
        str([{"site": site, "layout": "college"} for site in [*sites, "quiet"]])
    )

    for hour in (1, 2):
        for site in sites:
            page_path = tmp_path / f"pages{hour}" / site / f"20250908T0{hour}0000Z.html"
            page_path.parent.mkdir(parents=True)
            page_path.write_text(f"<table><tr><td>Arts<td>Law<td>1<td>2<td>{hour}")
        cli.main(
            [
                "read_captures",
                work_dir,
                "--output-dir",
                work_dir,
                "--pages-dir",
                f"{work_dir}/pages{hour}",
            ]
        )
        cli.main(
            [
                "sync_workbooks",
                work_dir,
                "--output-dir",
                work_dir,
                "--workbooks-dir",
                str(workbooks_dir),
            ]
        )

    output_files = {path.name: path.read_bytes() for path in workbooks_dir.iterdir()}
    assert read_sheet_grid(output_files.pop("noted_2026_수시_경쟁률_추이.xlsx")) == [
        [
            "학과명",
            "메모",
            "",
            "2025-09-07 09:00",
            "2025-09-08 01:00",
            "2025-09-08 02:00",
        ],
        ["Law", "", "x", "0.5", "1", "2"],
        ["Dance", "ask again", "", "", "", ""],
    ]
    assert read_sheet_grid(output_files.pop("new.xlsx"))[1:] == [
        ["Arts", "Law", "1", "2"]
    ]
    assert output_files == unaffected_files
    assert b'name="memo"' in zipfile.ZipFile(
        workbooks_dir / "noted_2026_수시_경쟁률_추이.xlsx"
    ).read("xl/workbook.xml")
    unusable_df = read_published(spark, tmp_path / "unusable")
    assert to_tuples(unusable_df, "file_name", "reason") == [
        ("bad.xlsx", "The file is empty.")
    ]


def test_sync_fails_before_writing_if_sheet_would_exceed_column_limit(spark, tmp_path):
    max_width_workbook = build_xlsx_package(
        '<row><c t="inlineStr"><is><t>학과명</t></is></c><c r="XFD1"><v>1</v></c></row>'
    )
    input_dir = write_tables(
        tmp_path / "in",
        sites=[{"site": site, "layout": "college"} for site in "ab"],
        captures=[
            (
                site,
                utc_timestamp("10:00"),
                utc_timestamp("10:00"),
                "<table><tr><td>Arts<td>Law<td>1<td>2<td>3",
            )
            for site in "ab"
        ],
        workbooks=[(1, "a", 2026, utc_timestamp("09:00"), max_width_workbook)],
    )
    with pytest.raises(Exception, match="site a would have 2 rows and 16,385 columns"):
        workbooks.sync_workbooks(spark, input_dir, tmp_path)
    assert not snapshot_file_stats(tmp_path, "*.xlsx")
