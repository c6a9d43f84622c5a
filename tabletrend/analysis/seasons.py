"""Compare this season's units with last season's, which are only available from workbooks and closing boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    date_add,
    lit,
    overlay,
    struct,
    substring,
    try_divide,
    when,
)

from tabletrend.functions.measures import is_total, ratio_value
from tabletrend.operators.joins import join_summary
from tabletrend.operators.readings import fill_null_labels
from tabletrend.operators.rows import deduplicate_by_capture, with_occurrence
from tabletrend.schemas import CAPTURE_KEY, LABELS, READING_KEY, SHEET_UNIT_KEY
from tabletrend.session import materialize
from tabletrend.sources.workbook_reader import with_cell_occurrence

# Applications open on the same weekday every year.
SEASON_DAYS = 52 * 7


def get_final_snapshot_rows(last_season_cells: DataFrame) -> DataFrame:
    """Return last season's closing rows, taken from the final snapshot of each workbook."""
    final_snapshot = F.max("snapshot").over(Window.partitionBy("workbook_id"))
    final_rows = last_season_cells.withColumn("final", final_snapshot).filter(
        col("snapshot") == col("final")
    )
    return final_rows.select("site", "row_no", *LABELS, "ratio", "workbook_id")


def select_last_season_boards(
    final_rows: DataFrame, past_boards: DataFrame | None
) -> DataFrame:
    """Select each site's :func:`get_final_snapshot_rows` from its lowest-id workbook, falling back to its past board."""
    final_rows = materialize(final_rows)
    selected_workbooks = final_rows.groupBy("site").agg(
        F.min("workbook_id").alias("workbook_id")
    )
    workbook_rows = final_rows.join(selected_workbooks, "workbook_id", "semi")
    if past_boards is None:
        return workbook_rows
    fallback_rows = join_summary(
        past_boards.select("site", "row_no", *LABELS, "ratio").distinct(),
        selected_workbooks,
        ["site"],
        "anti",
    )
    return workbook_rows.unionByName(fallback_rows, allowMissingColumns=True)


def build_season_units(last_season: DataFrame, board: DataFrame) -> DataFrame:
    """Return the units of sites present in both seasons, excluding total rows. Quota is not part of the key.

    ``last_season`` holds last season's closing rows, and ``board`` holds this season's (flagged ``is_current``).
    """
    combined = last_season.withColumns(
        {"row_order": col("row_no"), "is_current": lit(False)}
    ).unionByName(
        board.select(
            "site", *LABELS, "ratio", "row_order", lit(True).alias("is_current")
        ),
        allowMissingColumns=True,
    )
    combined = materialize(combined)
    site_coverage = combined.groupBy("site").agg(
        (bool_or("is_current") & ~bool_and("is_current")).alias("has_both")
    )
    units = join_summary(
        combined.filter(~is_total()), site_coverage.filter("has_both"), ["site"], "semi"
    )
    numbered = with_occurrence(
        fill_null_labels(units),
        LABELS,
        ("site", "is_current"),
        ("row_order", "workbook_id"),
    )
    return numbered.select(
        *SHEET_UNIT_KEY,
        "is_current",
        "row_order",
        ratio_value("ratio").alias("ratio_value"),
    )


def compare_seasons(units: DataFrame) -> DataFrame:
    """Compare both seasons' ratios for each unit from :func:`build_season_units`, matching on exact labels."""
    is_current = col("is_current")
    status = (
        when(bool_and(is_current), "added")
        .when(bool_or(is_current), "both")
        .otherwise("dropped")
    )
    return (
        units.groupBy(*SHEET_UNIT_KEY)
        .agg(
            status.alias("status"),
            F.max(when(~is_current, col("ratio_value"))).alias("last_ratio"),
            F.max(when(is_current, col("ratio_value"))).alias("this_ratio"),
        )
        .withColumn("growth", try_divide("this_ratio", "last_ratio"))
    )


def _align_captures_to_snapshots(
    last_season_cells: DataFrame, history: DataFrame, days: int
) -> DataFrame:
    """As-of join each site's ``last_snapshot`` to its latest capture at or before the same minute ``days`` later.

    Target times after the site's latest capture are dropped. The window has at most one row per minute.
    """
    shifted_date = date_add(substring("snapshot", 1, 10).try_cast("date"), days).cast(
        "string"
    )
    shifted_snapshot = overlay("snapshot", shifted_date, 1).alias("snapshot")
    target_times = last_season_cells.select(
        "site", col("snapshot").alias("last_snapshot"), shifted_snapshot
    ).distinct()
    captures_by_minute = history.groupBy("site", "snapshot").agg(
        F.max("captured_at").alias("captured_at")
    )
    latest_capture = F.max(
        when(col("captured_at").isNotNull(), struct("snapshot", "captured_at"))
    )
    site_window = Window.partitionBy("site")
    return (
        captures_by_minute.unionByName(target_times, allowMissingColumns=True)
        .withColumns(
            {
                "match": latest_capture.over(site_window.orderBy("snapshot")),
                "newest": latest_capture.over(site_window),
            }
        )
        .filter(col("snapshot") <= col("newest.snapshot"))
        .select(
            "site",
            "match.captured_at",
            "last_snapshot",
            col("match.snapshot").alias("this_snapshot"),
        )
        .dropna()
    )


def compute_season_pace(
    last_season_cells: DataFrame, history: DataFrame, days: int = SEASON_DAYS
) -> DataFrame:
    """Compare last season's ratios with this season's at the same weekday and time; ``pace`` is their quotient.

    Unlike :func:`compare_seasons`, this is a like-for-like comparison while applications are still open. Captures
    are aligned per site first, so only the history rows of the matched captures are shuffled.
    """
    last_season_cells = materialize(
        with_cell_occurrence(fill_null_labels(last_season_cells), LABELS)
    )
    matches = materialize(
        _align_captures_to_snapshots(last_season_cells, history, days)
    )
    matched_readings = history.join(matches, list(CAPTURE_KEY), "semi").select(
        *READING_KEY, *LABELS, "ratio"
    )
    this_season = with_occurrence(
        fill_null_labels(deduplicate_by_capture(matched_readings)), LABELS
    ).join(matches, list(CAPTURE_KEY))
    last_season = last_season_cells.select(
        *SHEET_UNIT_KEY,
        col("snapshot").alias("last_snapshot"),
        col("ratio").alias("last"),
    )
    ratios = ratio_value("last").alias("last_ratio"), ratio_value("ratio").alias(
        "this_ratio"
    )
    return (
        last_season.join(
            this_season.filter(~is_total()), [*SHEET_UNIT_KEY, "last_snapshot"]
        )
        .select(*SHEET_UNIT_KEY, "last_snapshot", "this_snapshot", *ratios)
        .withColumn("pace", try_divide("this_ratio", "last_ratio"))
    )
