"""Data quality jobs for collectors, page content and unit identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrend.analysis import audits, churn, monitoring, series, spellings
from tabletrend.session import resolve_output_dir
from tabletrend.sources.store import publish
from tabletrend.sources.tables import read_table, read_tables


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a site's scheduled captures are missing from the history."""
    return monitoring.find_capture_gaps(
        *read_tables(spark, data_dir, "ratio_history", "sites")
    )


def frozen_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a site's page stopped changing, such as a blackout before the deadline."""
    return monitoring.find_unchanged_periods(
        read_table(spark, data_dir, "ratio_history")
    )


def page_staleness(
    spark: SparkSession, data_dir: str, page_zone: str = "Asia/Seoul"
) -> DataFrame:
    """Compute the lag between each page's as-of timestamp and its capture time, and flag redundant captures."""
    return monitoring.compute_page_staleness(
        read_table(spark, data_dir, "captures"), page_zone
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in a site's table structure, which silently break decoding by cell count."""
    return monitoring.detect_layout_drift(read_table(spark, data_dir, "page_rows"))


def ratio_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each capture's reported ratios against its applicant and seat counts.

    Writes mismatched and unparseable rows, with their validation result, to the ``review`` table.
    """
    history_df = read_table(spark, data_dir, "ratio_history")
    review_df = publish(
        audits.find_suspect_readings(history_df),
        f"{resolve_output_dir(spark, output_dir, 'ratio_audit')}/review",
    )
    return audits.audit_ratios(history_df, review_df)


def total_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's reported applicant total with the sum of its rows, to detect missing or hidden rows."""
    return audits.audit_total_rows(read_table(spark, data_dir, "page_rows"))


def pooled_quota_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the majors that share a quota, and compute each pool's combined ratio."""
    return audits.find_pooled_quota_groups(
        *read_tables(spark, data_dir, "page_rows", "sites")
    )


def applicant_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify drops in applicant counts, which should never decrease, as transient errors or withdrawals."""
    return series.find_applicant_count_drops(
        read_table(spark, data_dir, "ratio_history")
    )


def unit_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when units are added to, removed from or restored to a page, and flag quota-only changes."""
    return churn.compute_unit_churn(read_table(spark, data_dir, "ratio_history"))


def unit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link time series that were split by quota changes or renames into a single lineage."""
    return churn.build_unit_lineage(read_table(spark, data_dir, "ratio_history"))


def major_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each major across all sites, and choose a canonical name per group."""
    return spellings.group_major_spellings(read_table(spark, data_dir, "ratio_history"))
