"""Jobs that read or write Excel workbooks.

Workbooks are written to ``workbooks`` under the job's output directory. Existing workbooks are read from the
``workbooks`` input table, or from the files in ``workbooks_dir`` if one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, inline, struct

from tabletrend.functions.text import blank_if_null, strip_text
from tabletrend.operators import layouts
from tabletrend.operators.observations import (
    extract_observations,
    extract_first_observations,
)
from tabletrend.operators.readings import fill_null_labels
from tabletrend.operators.trend import build_trend_rows
from tabletrend.presets import CURRENT_SEASON
from tabletrend.schemas import LABELS
from tabletrend.session import materialize, resolve_output_dir, tidy
from tabletrend.sources import migration, workbook_sync
from tabletrend.sources import workbook_reader as reader
from tabletrend.sources.store import publish
from tabletrend.sources.tables import read_optional_table, read_table, read_tables
from tabletrend.sources.workbook_writer import save_workbooks


@tidy
def _run_trend_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *wanted: layouts.Layout,
    strict: bool = False,
) -> DataFrame:
    """Build trend workbooks for sites with the given layouts and return the ratio cells read back from the files."""
    target_dir = f"{resolve_output_dir(spark, output_dir, 'trend_job')}/workbooks"
    observations = extract_observations(
        *read_tables(spark, data_dir, "captures", "sites"), wanted, strict
    )
    saved = save_workbooks(build_trend_rows(observations), target_dir)
    label_cols = [
        label for label in LABELS if any(label in layout.fields for layout in wanted)
    ]
    return reader.read_saved_rows(saved, target_dir).select(
        "site", "position", *label_cols, inline("cells")
    )


def all_sites_trend_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repaired: bool = False,
) -> DataFrame:
    """Build one ratio trend workbook per site from saved pages, for all sites and layouts in one run.

    With ``repaired``, college, quota and ratio are forward-filled into the short rows of track and series pages.
    """
    selected_layouts = [
        layout.repaired() if repaired and layout in layouts.POOLED_LAYOUTS else layout
        for layout in layouts.BUILT_IN_LAYOUTS
    ]
    return _run_trend_job(spark, data_dir, output_dir, *selected_layouts)


def college_trend_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one ratio trend workbook per site from saved pages grouped by college."""
    return _run_trend_job(spark, data_dir, output_dir, layouts.COLLEGE_LAYOUT)


def practical_trend_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ratio trend workbooks from saved pages grouped by track with practical exam subjects."""
    return _run_trend_job(spark, data_dir, output_dir, layouts.PRACTICAL_LAYOUT)


def track_trend_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ratio trend workbooks from saved pages with track, college and major levels."""
    return _run_trend_job(spark, data_dir, output_dir, layouts.TRACK_LAYOUT)


def series_trend_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ratio trend workbooks from saved pages grouped by academic field."""
    return _run_trend_job(spark, data_dir, output_dir, layouts.SERIES_LAYOUT)


def section_trend_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build ratio trend workbooks from the single table under each site's configured heading.

    With ``strict``, a page missing the heading or the table fails the job before anything is saved.
    """
    return _run_trend_job(
        spark, data_dir, output_dir, layouts.SECTION_LAYOUT, strict=strict
    )


def keyword_trend_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ratio trend workbooks from saved pages, keeping only majors that match each site's keywords."""
    return _run_trend_job(spark, data_dir, output_dir, layouts.KEYWORD_LAYOUT)


@tidy
def first_run_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Create a workbook from the first valid page of each site that has no workbook for ``season``.

    Existing workbooks are looked up in both the ``workbooks`` table and the output directory.
    """
    captures, sites = read_tables(spark, data_dir, "captures", "sites")
    target_dir = (
        f"{resolve_output_dir(spark, output_dir, 'first_run_workbooks')}/workbooks"
    )
    existing = reader.list_workbook_files(spark, target_dir, season, sites).select(
        "site", "season"
    )
    if (workbooks := read_optional_table(spark, data_dir, "workbooks")) is not None:
        existing = existing.union(workbooks.select("site", "season"))
    new_sites = sites.join(existing.filter(col("season") == season), "site", "anti")
    rows = extract_first_observations(captures, new_sites).withColumns(
        {"position": col("row_order"), "cells": array(struct("snapshot", "ratio"))}
    )
    saved_rows = reader.read_saved_rows(save_workbooks(rows, target_dir), target_dir)
    ratio = blank_if_null(get("cells.ratio", 0)).alias("ratio")
    snapshots = rows.select("site", "snapshot").distinct()
    return saved_rows.join(snapshots, "site").select(
        "site", "position", *LABELS, "snapshot", ratio
    )


def _load_workbooks(
    spark: SparkSession,
    data_dir: str,
    workbooks_dir: str | None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    if workbooks_dir:
        return reader.read_workbook_files(
            spark, workbooks_dir, season, read_optional_table(spark, data_dir, "sites")
        )
    return read_table(spark, data_dir, "workbooks")


def _open_or_quarantine(workbooks: DataFrame, job_dir: str) -> DataFrame:
    """Parse the workbooks once and write invalid ones, with the failure reason, to the ``quarantine`` table."""
    parsed = materialize(reader.parse_workbooks(workbooks))
    publish(reader.get_invalid_workbooks(parsed), f"{job_dir}/quarantine")
    return parsed


@tidy
def update_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbooks_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Merge pending captures into each site's workbook for ``season`` as new snapshot columns.

    Existing ratios are preserved, but the sheet is rebuilt without notes; use ``sync_workbooks`` to keep them.
    An invalid workbook is quarantined and its site starts from an empty one.
    """
    captures, sites = read_tables(spark, data_dir, "captures", "sites")
    job_dir = resolve_output_dir(spark, output_dir, "update_workbooks")
    existing = _load_workbooks(spark, data_dir, workbooks_dir, season).filter(
        col("season") == season
    )
    observations = extract_observations(captures, sites.join(existing, "site", "semi"))
    cells = reader.extract_workbook_cells(_open_or_quarantine(existing, job_dir))
    rows = materialize(migration.extend_workbooks(cells, observations))
    save_workbooks(rows, f"{job_dir}/workbooks")
    ratio_cells = fill_null_labels(rows).select(
        "site", "position", *LABELS, "occurrence", inline("cells")
    )
    return ratio_cells.drop("has_track", "has_college")


@tidy
def sync_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbooks_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Create each site's workbook or add snapshot columns in place, preserving rows, notes and file names.

    Operates on ``workbooks_dir``, defaulting to ``workbooks`` under the output directory. A site with no file there
    for ``season`` falls back to its workbook in the input table, if any. Invalid workbooks are left unchanged and
    listed with a reason in the ``unusable`` table. Returns the non-blank cells read back from the saved sheets,
    with whitespace stripped.
    """
    captures, sites = read_tables(spark, data_dir, "captures", "sites")
    job_dir = resolve_output_dir(spark, output_dir, "sync_workbooks")
    target_dir = workbooks_dir or f"{job_dir}/workbooks"
    existing = materialize(
        reader.read_workbook_files(spark, target_dir, season, sites).filter(
            col("season") == season
        )
    )
    if (
        input_workbooks := read_optional_table(spark, data_dir, "workbooks")
    ) is not None:
        fallback_workbooks = input_workbooks.filter(col("season") == season).join(
            existing, "site", "anti"
        )
        existing = existing.unionByName(fallback_workbooks, allowMissingColumns=True)
    parsed = materialize(workbook_sync.parse_full_sheets(existing))
    publish(
        parsed.filter(col("problem").isNotNull()).drop("content", "header", "line"),
        f"{job_dir}/unusable",
    )
    saved = workbook_sync.sync_workbooks(
        parsed, materialize(extract_observations(captures, sites)), target_dir
    )
    return reader.read_saved_cells(saved, target_dir).withColumn(
        "cell_text", strip_text("cell_text")
    )


@tidy
def export_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history as one trend workbook per site and return every cell read back from the files."""
    target_dir = (
        f"{resolve_output_dir(spark, output_dir, 'export_workbooks')}/workbooks"
    )
    saved = save_workbooks(
        build_trend_rows(read_table(spark, data_dir, "ratio_history")), target_dir
    )
    return reader.read_saved_cells(saved, target_dir)


@tidy
def import_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbooks_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Bulk-load wide-format Excel histories into the long-format ``cells`` table, quarantining invalid workbooks."""
    workbooks = _load_workbooks(spark, data_dir, workbooks_dir, season)
    job_dir = resolve_output_dir(spark, output_dir, "import_workbooks")
    return publish(
        reader.import_workbooks(_open_or_quarantine(workbooks, job_dir)),
        f"{job_dir}/cells",
    )


def audit_workbooks(
    spark: SparkSession, data_dir: str, workbooks_dir: str | None = None
) -> DataFrame:
    """Classify legacy workbooks as corrupt, stacked or valid before migration."""
    return migration.audit_workbooks(
        reader.parse_workbooks(_load_workbooks(spark, data_dir, workbooks_dir))
    )


@tidy
def repair_stacked_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbooks_dir: str | None = None,
) -> DataFrame:
    """Unstack workbooks that have a block of rows per run into one row per unit, and save them by workbook ID."""
    job_dir = resolve_output_dir(spark, output_dir, "repair_stacked_workbooks")
    imported = reader.import_workbooks(
        _open_or_quarantine(_load_workbooks(spark, data_dir, workbooks_dir), job_dir)
    )
    rows = materialize(migration.unstack(imported))
    save_workbooks(rows, f"{job_dir}/workbooks", by="workbook_id")
    return rows.drop("cells")


@tidy
def merge_legacy_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge legacy workbooks and the stored history into the ``merged`` table, whose key excludes quota."""
    workbooks, history = read_tables(spark, data_dir, "workbooks", "ratio_history")
    job_dir = resolve_output_dir(spark, output_dir, "merge_legacy_history")
    cells = reader.extract_workbook_cells(_open_or_quarantine(workbooks, job_dir))
    return publish(migration.merge_legacy_history(cells, history), f"{job_dir}/merged")
