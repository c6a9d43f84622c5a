"""Jobs that analyse demand: current state, time series, deadline effects and season-over-season changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabletrend.analysis import board, deadline, matching, seasons, series, sketches
from tabletrend.operators.readings import get_latest_board
from tabletrend.presets import CURRENT_SEASON
from tabletrend.session import tidy
from tabletrend.sources.tables import read_optional_table, read_table, read_tables
from tabletrend.sources.workbook_reader import parse_workbooks, extract_workbook_cells


def _read_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratio_history")


def _read_latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_board(_read_ratio_history(spark, data_dir))


@tidy
def top_units(spark: SparkSession, data_dir: str, per_site: int = 5) -> DataFrame:
    """List each site's top units by ratio, with their overall rank across sites."""
    return board.top_units(_read_latest_board(spark, data_dir), per_site)


def undersubscribed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the units that still have fewer applicants than seats."""
    return board.find_undersubscribed_units(_read_latest_board(spark, data_dir))


def board_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current seats and applicants by college, track, site and overall."""
    return board.build_board_rollup(_read_latest_board(spark, data_dir))


@tidy
def major_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each major across universities: total demand, and the least and most competitive sites."""
    return board.compare_majors_across_sites(_read_latest_board(spark, data_dir))


@tidy
def similar_sites(
    spark: SparkSession, data_dir: str, threshold: float = 0.6, miss_rate: float = 0.001
) -> DataFrame:
    """Find pairs of sites that offer nearly the same majors, such as sister campuses or a page tracked twice.

    ``miss_rate`` bounds the false negative probability for a pair whose similarity equals ``threshold``.
    """
    return board.find_similar_sites(
        _read_latest_board(spark, data_dir), threshold, miss_rate
    )


def ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history into validity intervals during which each unit's ratio was unchanged."""
    return series.build_ratio_intervals(_read_ratio_history(spark, data_dir))


def daily_ratio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each unit's ratio per day: open, close, low, high and previous close."""
    return series.summarize_daily_ratios(_read_ratio_history(spark, data_dir))


def hourly_ratio_grid(
    spark: SparkSession, data_dir: str, max_age_hours: int = 6
) -> DataFrame:
    """Resample all units to a common hourly grid, forward-filling the latest known ratio."""
    return series.resample_ratios_hourly(
        _read_ratio_history(spark, data_dir), max_age_hours
    )


def applicant_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's applicant growth between captures and over the trailing 24 hours."""
    return series.compute_applicant_growth(_read_ratio_history(spark, data_dir))


def closing_surge(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Measure each unit's ratio surge in the last ``hours`` before the deadline, and its rank change within the site."""
    return deadline.compute_closing_surge(
        *read_tables(spark, data_dir, "ratio_history", "sites"), hours
    )


@tidy
def deadline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical share of the final applicant count reached at fixed offsets before the deadline."""
    return deadline.compute_deadline_profile(
        *read_tables(spark, data_dir, "ratio_history", "sites")
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ratio quantiles over the full history."""
    return sketches.approx_ratio_quantiles(_read_ratio_history(spark, data_dir))


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of tracked units and majors."""
    return sketches.approx_distinct_units(_read_ratio_history(spark, data_dir))


def _read_previous_season_cells(
    spark: SparkSession, data_dir: str, season: int
) -> DataFrame:
    previous_workbooks = read_table(spark, data_dir, "workbooks").filter(
        col("season") == season - 1
    )
    return extract_workbook_cells(parse_workbooks(previous_workbooks))


def season_pace(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    days: int = seasons.SEASON_DAYS,
) -> DataFrame:
    """Compare each unit's pace with the previous season at the same weekday and time."""
    return seasons.compute_season_pace(
        _read_previous_season_cells(spark, data_dir, season),
        _read_ratio_history(spark, data_dir),
        days,
    )


@tidy
def season_comparison(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compare each unit's current ratio with its final ratio in the season before ``season``."""
    last_season = seasons.get_final_snapshot_rows(
        _read_previous_season_cells(spark, data_dir, season)
    )
    return seasons.compare_seasons(
        seasons.build_season_units(last_season, _read_latest_board(spark, data_dir))
    )


@tidy
def match_units_across_seasons(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Match last season's units to this season's, handling renamed, merged, split or moved departments.

    Last season's data is read from each site's workbook, falling back to the ``past_boards`` table.
    """
    last_season = seasons.get_final_snapshot_rows(
        _read_previous_season_cells(spark, data_dir, season)
    )
    last_season = seasons.select_last_season_boards(
        last_season, read_optional_table(spark, data_dir, "past_boards")
    )
    return matching.match_units(
        seasons.build_season_units(last_season, _read_latest_board(spark, data_dir))
    )
