"""Merge a new snapshot into a wide-format history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, nullif, when

from tabletrend.functions.text import clean_text, composite_key
from tabletrend.operators.columns import (
    column_named,
    drop_columns,
    ensure_columns,
    label_snapshot,
    move_labels_first,
)
from tabletrend.operators.joins import null_safe_join, join_summary
from tabletrend.operators.ranking import with_ranks
from tabletrend.operators.reshape import snapshot_column
from tabletrend.operators.rows import with_occurrence
from tabletrend.operators.skew import SkewedSites, find_skewed_sites
from tabletrend.operators.trend import with_position
from tabletrend.schemas import RECORD_KEY, UNIT


def merge_snapshot(
    wide_df: DataFrame | None, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join both tables on ``keys`` and add a ``side`` indicator: ``old``, ``new`` or ``both``.

    Overlapping columns are coalesced, preferring the old value. If ``wide_df`` is None, as on the
    first run, the result contains only the snapshot. Keys should be unique on each side.
    """
    if wide_df is None:
        wide_df = new_df.select(*keys).limit(0)
    overlap_aliases = {
        name: f"_new_{name}"
        for name in new_df.columns
        if name in wide_df.columns and name not in keys
    }
    joined_df = null_safe_join(
        wide_df.withColumn("_old", lit(True)),
        new_df.withColumnsRenamed(overlap_aliases).withColumn("_new", lit(True)),
        keys,
        "full",
    )
    side = (
        when(col("_new").isNull(), "old")
        .when(col("_old").isNull(), "new")
        .otherwise("both")
    )
    coalesced = {
        name: coalesce(column_named(name), column_named(alias))
        for name, alias in overlap_aliases.items()
    }
    return drop_columns(
        joined_df.withColumns({**coalesced, "side": side}),
        ["_old", "_new", *overlap_aliases.values()],
    )


def with_clean_keys(df: DataFrame) -> DataFrame:
    """Trim the label and quota columns, using ``''`` for nulls and for columns missing from a saved sheet."""
    return ensure_columns(df, dict.fromkeys(RECORD_KEY, "")).withColumns(
        {name: clean_text(name) for name in RECORD_KEY}
    )


def _number_sheet_occurrences(
    wide_df: DataFrame, skewed_sites: SkewedSites
) -> DataFrame:
    ranked_df = with_ranks(
        with_clean_keys(wide_df),
        ("site", *RECORD_KEY),
        skewed_sites,
        occurrence=["row_no"],
    )
    return ranked_df.withColumn("occurrence", col("occurrence").cast("int")).drop(
        "row_no"
    )


def attach_board(wide_df: DataFrame, board_df: DataFrame) -> DataFrame:
    """Merge one capture per site into its sheet as ``new_snapshot`` and ``new_ratio``, following page order."""
    skewed_sites = find_skewed_sites(wide_df)
    new_df = with_occurrence(with_clean_keys(board_df)).select(
        *UNIT,
        col("row_order").alias("newest_row_order"),
        col("snapshot").alias("new_snapshot"),
        col("ratio").alias("new_ratio"),
    )
    merged_df = with_position(
        merge_snapshot(_number_sheet_occurrences(wide_df, skewed_sites), new_df, UNIT),
        UNIT,
        skewed_sites,
    )
    return move_labels_first(
        merged_df.drop("newest_row_order"), [*UNIT, "position", "side"]
    )


def coalesce_overlap(
    wide_df: DataFrame, board_df: DataFrame, snapshot: str
) -> DataFrame:
    """Fill nulls in the column for ``snapshot`` from a rerun of that minute, without overwriting existing values.

    ``origin`` indicates the source of each value: ``old`` or ``new``.
    """
    column_name = snapshot_column(snapshot)

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.withColumn(
            "origin", when(column_named(column_name).isNotNull(), origin)
        )

    old_df = ensure_columns(
        _number_sheet_occurrences(wide_df, find_skewed_sites(wide_df)),
        {column_name: None},
    )
    new_df = label_snapshot(
        with_occurrence(with_clean_keys(board_df)).select(*UNIT, "ratio"),
        "ratio",
        column_name,
    )
    merged_df = merge_snapshot(
        with_origin(old_df, "old"), with_origin(new_df, "new"), UNIT
    )
    return move_labels_first(merged_df.drop("side"), UNIT)


def audit_merge_keys(wide_df: DataFrame) -> DataFrame:
    """Return each sheet row's composite ``merge_key``, the number of rows sharing it, and whether their labels differ."""
    college_or_track = coalesce(nullif(col("college"), lit("")), "track")
    keyed_df = with_clean_keys(wide_df).select(
        "site",
        "row_no",
        composite_key([college_or_track, "major", "quota"]).alias("merge_key"),
        # Equal keys have equal components if and only if the component lengths match.
        length(college_or_track).alias("first_cut"),
        length("major").alias("second_cut"),
    )
    is_ambiguous = (F.min("first_cut") < F.max("first_cut")) | (
        F.min("second_cut") < F.max("second_cut")
    )
    key_stats_df = keyed_df.groupBy("site", "merge_key").agg(
        count("*").alias("key_rows"), is_ambiguous.alias("ambiguous")
    )
    audited_df = join_summary(keyed_df, key_stats_df, ["site", "merge_key"])
    return audited_df.select("site", "row_no", "merge_key", "key_rows", "ambiguous")
