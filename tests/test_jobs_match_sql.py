"""Test that each job with a SQL equivalent returns the same rows as its reference query."""

import pytest

from tabletrend.plans import (
    analytics,
    analytics_sql,
    decoding,
    decoding_sql,
    pages,
    pages_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
    workbooks,
    workbooks_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    pages.minute_label: pages_sql.MINUTE_LABEL_SQL,
    decoding.clean_rows: decoding_sql.CLEAN_ROWS_SQL,
    decoding.filter_keywords: decoding_sql.FILTER_KEYWORDS_SQL,
    decoding.carry_forward: decoding_sql.CARRY_FORWARD_SQL,
    decoding.decode_rows: decoding_sql.DECODE_ROWS_SQL,
    decoding.decode_college: decoding_sql.DECODE_COLLEGE_SQL,
    decoding.decode_practical: decoding_sql.DECODE_PRACTICAL_SQL,
    decoding.decode_track: decoding_sql.DECODE_TRACK_SQL,
    decoding.decode_series: decoding_sql.DECODE_SERIES_SQL,
    decoding.decode_section: decoding_sql.DECODE_SECTION_SQL,
    decoding.decode_keyword: decoding_sql.DECODE_KEYWORD_SQL,
    decoding.decode_repaired: decoding_sql.DECODE_REPAIRED_SQL,
    decoding.decode_fallback: decoding_sql.DECODE_FALLBACK_SQL,
    decoding.keyword_watch: decoding_sql.KEYWORD_WATCH_SQL,
    reports.trend_report: reports_sql.TREND_REPORT_SQL,
    reports.to_wide: reports_sql.TO_WIDE_SQL,
    reports.to_long: reports_sql.TO_LONG_SQL,
    reports.first_write_wins: reports_sql.FIRST_WRITE_WINS_SQL,
    reports.order_rows: reports_sql.ORDER_ROWS_SQL,
    reports.with_occurrence: reports_sql.WITH_OCCURRENCE_SQL,
    reports.parse_measures: reports_sql.PARSE_MEASURES_SQL,
    reports.merge_snapshot: reports_sql.MERGE_SNAPSHOT_SQL,
    reports.coalesce_overlap: reports_sql.COALESCE_OVERLAP_SQL,
    reports.composite_key: reports_sql.COMPOSITE_KEY_SQL,
    workbooks.export_workbooks: workbooks_sql.EXPORT_WORKBOOKS_SQL,
    stores.compact_history: stores_sql.COMPACT_HISTORY_SQL,
    stores.backfill_repaired_layouts: stores_sql.BACKFILL_REPAIRED_LAYOUTS_SQL,
    stores.upsert_latest_values: stores_sql.UPSERT_LATEST_VALUES_SQL,
    streams.stream_latest_board: streams_sql.LATEST_BOARD_SQL,
    streams.stream_ratio_alerts: streams_sql.RATIO_ALERTS_SQL,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY_SQL,
    streams.stream_capture_sessions: streams_sql.CAPTURE_SESSIONS_SQL,
    analytics.top_units: analytics_sql.TOP_UNITS_SQL,
    analytics.undersubscribed_units: analytics_sql.UNDERSUBSCRIBED_UNITS_SQL,
    analytics.board_rollup: analytics_sql.BOARD_ROLLUP_SQL,
    analytics.ratio_intervals: analytics_sql.RATIO_INTERVALS_SQL,
    analytics.daily_ratio_summary: analytics_sql.DAILY_RATIO_SUMMARY_SQL,
    analytics.hourly_ratio_grid: analytics_sql.HOURLY_RATIO_GRID_SQL,
    analytics.applicant_growth: analytics_sql.APPLICANT_GROWTH_SQL,
    analytics.closing_surge: analytics_sql.CLOSING_SURGE_SQL,
    analytics.deadline_profile: analytics_sql.DEADLINE_PROFILE_SQL,
    quality.capture_gaps: quality_sql.CAPTURE_GAPS_SQL,
    quality.frozen_pages: quality_sql.FROZEN_PAGES_SQL,
    quality.page_staleness: quality_sql.PAGE_STALENESS_SQL,
    quality.layout_drift: quality_sql.LAYOUT_DRIFT_SQL,
    quality.ratio_audit: quality_sql.RATIO_AUDIT_SQL,
    quality.total_row_audit: quality_sql.TOTAL_ROW_AUDIT_SQL,
    quality.pooled_quota_groups: quality_sql.POOLED_QUOTA_GROUPS_SQL,
    quality.applicant_glitches: quality_sql.APPLICANT_GLITCHES_SQL,
    quality.unit_churn: quality_sql.UNIT_CHURN_SQL,
    quality.unit_lineage: quality_sql.UNIT_LINEAGE_SQL,
}
ORDERING_JOBS = [
    reports.trend_report,
    reports.order_rows,
    reports.merge_snapshot,
    reports.coalesce_overlap,
    workbooks.export_workbooks,
    analytics.ratio_intervals,
    analytics.applicant_growth,
    analytics.closing_surge,
    quality.capture_gaps,
    quality.frozen_pages,
    quality.layout_drift,
    quality.applicant_glitches,
    quality.unit_churn,
    quality.unit_lineage,
]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", ORDERING_JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_with_skewed_sites(
    spark, awkward_dir, busy_sites, job
):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)
