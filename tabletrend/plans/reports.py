"""Jobs that key, order, merge and reshape the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tabletrend.operators import merge, readings, reshape, trend
from tabletrend.schemas import RECORD_KEY, LABELS
from tabletrend.sources.tables import read_table, read_tables

EVENINGS = tuple(f"2025-09-{day:02} 18:00" for day in range(8, 13))


def trend_report(
    spark: SparkSession, data_dir: str, as_lists: bool = False, site: str | None = None
) -> DataFrame:
    """Build each site's trend report in page order, with label columns followed by one ratio per snapshot.

    Ratios are joined with ``|`` or, with ``as_lists``, returned as labelled cells alongside the site's list of
    snapshots. If ``site`` is given, returns only that site's report, pivoted to one column per snapshot.
    """
    history_df = read_table(spark, data_dir, "ratio_history")
    if site is not None:
        return trend.pivot_site_report(
            trend.build_trend_report(history_df.filter(col("site") == site)), site
        )
    report_df = trend.build_trend_report(history_df)
    if as_lists:
        return report_df
    filled_count = size("cells").cast("bigint").alias("filled_count")
    ratios = trend.concat_ratios().alias("ratios")
    return report_df.select(
        "site", "position", *LABELS, "snapshot_count", filled_count, ratios
    )


def to_wide(
    spark: SparkSession, data_dir: str, snapshots: Sequence[str] = EVENINGS
) -> DataFrame:
    """Pivot the history to one row per unit and one ratio column per label in ``snapshots``."""
    return reshape.to_wide(read_table(spark, data_dir, "ratio_history"), snapshots)


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide history to one row per non-null snapshot cell."""
    return reshape.to_long(
        merge.with_clean_keys(read_table(spark, data_dir, "wide_board")),
        ["site", "row_no", *RECORD_KEY],
    )


def first_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate captures within the same minute, keeping each unit's earliest non-null ratio."""
    return reshape.first_write_wins(read_table(spark, data_dir, "ratio_history"))


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each site's units by their position on its latest page, with removed units last."""
    return trend.order_rows(read_table(spark, data_dir, "ratio_history"))


def with_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the history without quota, so that a series spans quota changes and can be joined to workbooks."""
    return readings.rekey_without_quota(read_table(spark, data_dir, "ratio_history"))


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse seats, applicants and ratios as numbers, and flag the total rows."""
    parsed_df = readings.with_numeric_measures(
        read_table(spark, data_dir, "ratio_history"), totals=True
    )
    return readings.deduplicate_readings(
        parsed_df, "seats", "applicant_count", "ratio_value", "is_total"
    )


def merge_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each site's latest capture to its wide history, keeping new and removed units."""
    wide_df, history_df = read_tables(spark, data_dir, "wide_board", "ratio_history")
    return merge.attach_board(wide_df, readings.get_latest_board(history_df))


def coalesce_overlap(
    spark: SparkSession, data_dir: str, snapshot: str = "2025-09-10 12:00"
) -> DataFrame:
    """Merge a rerun of the minute ``snapshot`` into the wide history, filling nulls without overwriting values."""
    wide_df, history_df = read_tables(spark, data_dir, "wide_board", "ratio_history")
    return merge.coalesce_overlap(
        wide_df, readings.get_snapshot_board(history_df, snapshot), snapshot
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sheet row's concatenated merge key, and report duplicates and collisions between different labels."""
    return merge.audit_merge_keys(read_table(spark, data_dir, "wide_board"))
