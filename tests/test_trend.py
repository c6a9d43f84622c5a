"""Tests for trend reports and for pivoting between long and wide formats."""

from functools import reduce

import pytest
from pyspark.sql.functions import col

from tabletrend.operators import columns, reshape, trend
from tabletrend.operators.merge import merge_snapshot
from tabletrend.plans import reports
from tabletrend.schemas import OBSERVATIONS_SCHEMA, UNIT
from tabletrend.sources.tables import read_table
from tests.support import assert_same_rows, utc_timestamp, to_tuples

TEN = "2025-09-08 10:00"
ELEVEN = "2025-09-08 11:00"
PAGES = {
    "10:00:05": [
        ("Korean", "10", "1.0", 1),
        ("History", "8", "0.5", 1),
        ("Korean", "10", "0.2", 2),
    ],
    "11:00:05": [
        ("Music", "4", "3.0", 1),
        ("Korean", "10", "2.0", 1),
        ("Korean", "10", "0.4", 2),
    ],
    "11:00:40": [
        ("Korean", "10", "2.1", 1),
        ("Music", "4", "3.5", 1),
        ("Korean", "10", "0.6", 2),
        ("Korean", "5", "9.0", 1),
    ],
}


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (
            "a",
            utc_timestamp(capture_time),
            f"2025-09-08 {capture_time[:5]}",
            row_order,
            None,
            None,
            "Arts",
            major,
            quota,
            "",
            ratio,
            occurrence,
        )
        for capture_time, page_rows in PAGES.items()
        for row_order, (major, quota, ratio, occurrence) in enumerate(page_rows)
    ]
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def test_report_uses_first_value_per_minute_and_latest_row_order(history):
    wide_df = trend.pivot_site_report(trend.build_trend_report(history), "a")
    assert wide_df.columns == ["college", "major", TEN, ELEVEN]
    assert to_tuples(wide_df) == [
        ("Arts", "Korean", "1.0", "2.0"),
        ("Arts", "Music", None, "3.0"),
        ("Arts", "Korean", "0.2", "0.4"),
        ("Arts", "Korean", None, "9.0"),
        ("Arts", "History", "0.5", None),
    ]


def test_report_job_list_output_matches_single_site_pivot(spark, awkward_dir):
    report_df = reports.trend_report(spark, awkward_dir, as_lists=True).filter(
        "site = 'track'"
    )
    report_rows = to_tuples(report_df, "snapshots", "cells", order="position")
    wide_df = reports.trend_report(spark, awkward_dir, site="track")
    snapshots = report_rows[0][0]
    assert wide_df.columns == ["college", "major", *sorted(snapshots)]
    ratios = [
        {cell["snapshot"]: cell["ratio"] for cell in cells} for _, cells in report_rows
    ]
    assert to_tuples(wide_df, *snapshots) == [
        tuple(map(row.get, snapshots)) for row in ratios
    ]
    assert reports.trend_report(spark, awkward_dir, site="absent").isEmpty()


def test_pivot_matches_incremental_snapshot_merge(history):
    def merge_capture(wide_df, capture_time):
        capture_df = history.filter(
            col("captured_at") == utc_timestamp(capture_time)
        ).select(*UNIT, "ratio")
        column_name = reshape.snapshot_column(f"2025-09-08 {capture_time[:5]}")
        return merge_snapshot(
            wide_df, columns.label_snapshot(capture_df, "ratio", column_name), UNIT
        ).drop("side")

    assert_same_rows(
        reduce(merge_capture, PAGES, None), reshape.to_wide(history, [ELEVEN, TEN])
    )


def test_merge_matches_no_rows_when_saved_sheet_lacks_quota_join_key(history):
    first_df, second_df = (
        columns.label_snapshot(
            history.filter(col("captured_at") == utc_timestamp(capture_time)).select(
                *UNIT, "ratio"
            ),
            "ratio",
            label,
        )
        for capture_time, label in zip(PAGES, (TEN, ELEVEN))
    )
    reloaded_df = columns.ensure_columns(
        columns.drop_columns(first_df, ["quota"]), {"quota": ""}
    )
    assert (
        sorted(to_tuples(merge_snapshot(reloaded_df, second_df, UNIT), "side"))
        == [("new",)] * 3 + [("old",)] * 3
    )


def test_to_wide_and_to_long_round_trip(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, "ratio_history")
    snapshots = [f"2025-09-09 {hour:02}:00" for hour in range(0, 24, 3)]
    expected_df = reshape.first_write_wins(history_df).filter(
        col("snapshot").isin(snapshots) & col("ratio").isNotNull()
    )
    assert_same_rows(
        reshape.to_long(reshape.to_wide(history_df, snapshots), UNIT),
        expected_df.select(*UNIT, "snapshot", "ratio"),
    )
    assert reshape.to_long(reshape.to_wide(history_df, []), UNIT).isEmpty()
