"""Tests for workbook read/write jobs and their output files, using a brute-force reference implementation."""

from collections import Counter
from operator import itemgetter

import pytest

from tabletrend.plans import workbooks
from tabletrend.schemas import LABELS
from tabletrend.sources.store import read_published
from tests import brute_force
from tests.awkward import write_tables
from tests.brute_force import (
    fill_null_labels,
    group_rows,
    add_occurrence_numbers,
    select_columns,
)
from tests.sheets import build_workbook
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    to_dicts,
    snapshot_file_stats,
    to_tuples,
)

LABEL_HEADERS = {
    "college": {"college": "단과대명", "major": "학과명"},
    "practical": {"track": "전형명", "major": "모집단위"},
    "track": {"track": "전형명", "college": "단과대명", "major": "학과명"},
    "series": {"college": "단과대명", "major": "학과명"},
    "section": {"college": "단과대명", "major": "학과명"},
    "keyword": {"college": "단과대명", "major": "학과명"},
}
sheet_key = itemgetter(*LABELS, "occurrence")


def assert_quarantined(spark, output_dir, data_dir, season=None) -> None:
    expected = {
        workbook["workbook_id"]: problem
        for workbook, problem in brute_force.workbooks(data_dir)
        if isinstance(problem, str) and season in (None, workbook["season"])
    }
    quarantined_rows = to_dicts(read_published(spark, output_dir / "quarantine"))
    assert {row["workbook_id"]: row["problem"] for row in quarantined_rows} == expected
    assert all(row["reason"] for row in quarantined_rows)


def test_all_sites_trend_job(spark, data_dir):
    expected = brute_force.trend_cells(brute_force.observations(data_dir))
    assert_same_rows(workbooks.all_sites_trend_job(spark, data_dir), expected)


def test_repaired_layout_forward_fills_ratio_for_pooled_majors(spark, tmp_path):
    html = "<table><tr><td>Essay<td>Arts<td>Korean<td>10<td>30<td>3.7<tr><td>History<td>7</table>"
    captures = [("a", utc_timestamp("10:00"), utc_timestamp("10:00"), html)]
    input_dir = write_tables(
        tmp_path, sites=[{"site": "a", "layout": "track"}], captures=captures
    )
    cells_df = workbooks.all_sites_trend_job(spark, input_dir, repaired=True)
    assert to_tuples(cells_df, "major", "ratio", order="position") == [
        ("Korean", "3.7"),
        ("History", "3.7"),
    ]


def test_rerun_produces_identical_files(spark, awkward_dir, tmp_path):
    def run_job():
        workbooks.track_trend_job(spark, awkward_dir, tmp_path)
        return {
            path.name: path.read_bytes() for path in (tmp_path / "workbooks").iterdir()
        }

    assert run_job() == run_job() != {}


def test_strict_section_job_writes_nothing_if_section_is_missing(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(Exception, match="No table under the heading"):
        workbooks.section_trend_job(spark, awkward_dir, tmp_path, strict=True)
    assert not list(tmp_path.rglob("*.xlsx"))


def rekey_workbook_cells(data_dir):
    return add_occurrence_numbers(
        fill_null_labels(brute_force.workbook_cells(data_dir)),
        ("workbook_id", "snapshot", *LABELS),
        "row_no",
    )


def rekey_records(records):
    rekeyed = add_occurrence_numbers(
        fill_null_labels(records), ("site", "captured_at", *LABELS), "row_order"
    )
    return sorted(rekeyed, key=itemgetter("captured_at"))


def test_import_workbooks(spark, data_dir, tmp_path):
    assert_same_rows(
        workbooks.import_workbooks(spark, data_dir, tmp_path),
        brute_force.workbook_cells(data_dir),
    )
    assert_same_rows(
        read_published(spark, tmp_path / "cells"), brute_force.workbook_cells(data_dir)
    )
    assert_quarantined(spark, tmp_path, data_dir)


def test_audit_workbooks(spark, data_dir):
    expected = []
    for workbook, parse_result in brute_force.workbooks(data_dir):
        cells = parse_result if isinstance(parse_result, list) else []
        cells_per_row = Counter(cell["row_no"] for cell in cells)
        snapshots = {cell["snapshot"] for cell in cells}
        shape = (
            "stacked"
            if len(snapshots) > 1 and max(cells_per_row.values()) == 1
            else "aligned"
        )
        status = (
            parse_result
            if isinstance(parse_result, str)
            else shape if cells else "no_values"
        )
        counts = {
            "filled_rows": len(cells_per_row),
            "filled_cells": len(cells),
            "snapshots": len(snapshots),
        }
        expected.append(
            {
                **workbook,
                "status": status,
                **counts,
                "last_snapshot": max(snapshots, default=None),
            }
        )
    assert_same_rows(workbooks.audit_workbooks(spark, data_dir), expected)


def test_merge_legacy_history(spark, data_dir, tmp_path):
    key_columns = ("site", *LABELS, "occurrence", "snapshot")
    legacy_by_key = group_rows(
        sorted(rekey_workbook_cells(data_dir), key=itemgetter("season")), *key_columns
    )
    history_by_key = group_rows(
        [
            row
            for row in rekey_records(brute_force.readings(data_dir))
            if row["ratio"] is not None
        ],
        *key_columns
    )
    expected = []
    for key in legacy_by_key.keys() | history_by_key.keys():
        ratios = [
            source[key][0]["ratio"]
            for source in (legacy_by_key, history_by_key)
            if key in source
        ]
        origin = "workbook" if key in legacy_by_key else "history"
        expected.append(
            {
                **dict(zip(key_columns, key)),
                "ratio": ratios[0],
                "origin": origin,
                "conflict": len(set(ratios)) > 1,
            }
        )
    for _ in range(2):
        assert_same_rows(
            workbooks.merge_legacy_history(spark, data_dir, tmp_path), expected
        )
    assert read_published(spark, tmp_path / "merged").count() == len(expected)
    assert_quarantined(spark, tmp_path, data_dir)


STACKED_SHEET = [
    ["단과대명", "학과명", "2025-09-08 10:00", "2025-09-08 11:00"],
    ["Arts", "Music", None, 3.5],
    ["Arts", "Korean", None, "2.0"],
    ["Arts", "Korean", None, "0.4"],
    [None, "History", "0.5", None],
    ["Arts", " Korean", "1.0", None],
    ["Arts", "Korean", "0.2", None],
]


def test_workbook_export_and_import_round_trip(spark, awkward_dir, tmp_path):
    exported_cells = to_dicts(workbooks.export_workbooks(spark, awkward_dir, tmp_path))
    headers = {
        (cell["site"], cell["column_no"]): cell["cell_text"]
        for cell in exported_cells
        if cell["row_no"] == 1
    }
    expected = [
        (
            cell["site"],
            cell["row_no"] - 2,
            headers[cell["site"], cell["column_no"]],
            cell["cell_text"],
        )
        for cell in exported_cells
        if cell["row_no"] > 1
        and headers[cell["site"], cell["column_no"]].startswith("2025")
    ]
    imported_df = workbooks.import_workbooks(
        spark, "unused", workbooks_dir=tmp_path / "workbooks"
    )
    assert sorted(
        to_tuples(imported_df, "site", "row_no", "snapshot", "ratio")
    ) == sorted(expected)


def test_audit_includes_empty_and_underscore_prefixed_files(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(b"")
    (tmp_path / "_b.xlsx").write_bytes(build_workbook(STACKED_SHEET))
    audit_df = workbooks.audit_workbooks(spark, "unused", workbooks_dir=tmp_path)
    assert to_tuples(audit_df, "site", "status", order="site") == [
        ("_b", "stacked"),
        ("a", "unreadable"),
    ]


def test_existing_workbook_is_found_for_long_site_name(spark, tmp_path):
    site = "가" * 70
    captures = [
        (
            site,
            utc_timestamp(capture_time),
            utc_timestamp(capture_time),
            "<table><tr><td>Arts<td>Law<td>1<td>2<td>3",
        )
        for capture_time in ("10:00", "11:00")
    ]
    input_dir = write_tables(
        tmp_path / "in", sites=[{"site": site, "layout": "college"}], captures=captures
    )
    workbooks.college_trend_job(spark, input_dir, tmp_path)
    stats_before = snapshot_file_stats(tmp_path, "*.xlsx")
    assert workbooks.first_run_workbooks(spark, input_dir, tmp_path).isEmpty()
    assert snapshot_file_stats(tmp_path, "*.xlsx") == stats_before
    assert to_tuples(
        workbooks.audit_workbooks(spark, input_dir, tmp_path / "workbooks"),
        "site",
        "snapshots",
    ) == [(site, 2)]
