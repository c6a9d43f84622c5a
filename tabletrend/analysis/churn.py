"""Detect units added or removed between captures and link their successors into lineages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from tabletrend.analysis.monitoring import build_capture_sequence
from tabletrend.functions.measures import is_total
from tabletrend.operators.components import connected_components
from tabletrend.operators.joins import null_safe_join, join_summary
from tabletrend.operators.skew import find_skewed_sites, apply_per_unit
from tabletrend.schemas import CAPTURE_KEY, LABELS, READING_ORDER, UNIT
from tabletrend.session import materialize


def _diff_consecutive_captures(history: DataFrame) -> DataFrame:
    """Return one row per unit added (``entered``) or removed since the previous capture.

    Units are collected into one set per page, and each page is joined to the previous one. Only sets that differ are
    exploded, and a plain aggregation then filters out units present in both. No group is larger than a page.
    """

    def tag_units(units_col: str, present: bool) -> Column:
        return struct(col(units_col).alias("units"), lit(present).alias("present"))

    unit = struct(*[key for key in UNIT if key not in CAPTURE_KEY])
    # Repartition first: partial aggregation before the shuffle would sort each task's entire input.
    by_page = history.repartition(*CAPTURE_KEY)
    # Force a sort-merge join: Spark estimates size from the compressed history and would broadcast far larger sets.
    pages = (
        by_page.groupBy(*CAPTURE_KEY)
        .agg(sort_array(collect_set(unit)).alias("units"))
        .hint("merge")
    )
    previous_pages = pages.join(
        build_capture_sequence(history), list(CAPTURE_KEY)
    ).select(
        "site", col("next_at").alias("captured_at"), col("units").alias("expected")
    )
    return (
        pages.join(previous_pages, list(CAPTURE_KEY))
        .filter(col("units") != col("expected"))
        .select(
            *CAPTURE_KEY,
            inline(array(tag_units("units", True), tag_units("expected", False))),
        )
        .select(*CAPTURE_KEY, "present", inline("units"))
        .groupBy(*UNIT, "captured_at")
        .agg(
            bool_or("present").alias("entered"), bool_and("present").alias("unexpected")
        )
        .filter(col("entered") == col("unexpected"))
        .drop("unexpected")
    )


def compute_unit_churn(history: DataFrame) -> DataFrame:
    """Classify unit changes as ``appeared``, ``vanished`` or ``returned``, and flag quota-only changes."""
    changes = materialize(_diff_consecutive_captures(history))
    entered = col("entered")
    first_exits = (
        changes.filter(~entered)
        .groupBy(*UNIT)
        .agg(F.min("captured_at").alias("first_exit"))
    )
    has_prior_exit = col("first_exit") < col("captured_at")
    change_type = (
        when(~entered, "vanished")
        .when(has_prior_exit, "returned")
        .otherwise("appeared")
    )

    def has_other_quota(condition: Column) -> Column:
        label_window = Window.partitionBy(*CAPTURE_KEY, *LABELS)
        quotas = when(condition, col("quota"))
        return (F.min(quotas).over(label_window) != col("quota")) | (
            F.max(quotas).over(label_window) != col("quota")
        )

    quota_changed = when(entered, has_other_quota(~entered)).otherwise(
        has_other_quota(entered)
    )
    return null_safe_join(changes, first_exits, UNIT, "left").select(
        *UNIT,
        "captured_at",
        change_type.alias("change"),
        coalesce(quota_changed, lit(False)).alias("quota_changed"),
    )


def _unit_key() -> Column:
    return to_json(array(*[col(key).cast("string") for key in UNIT]))


def _build_succession_edges(changes: DataFrame) -> DataFrame:
    """Build edges between units removed and added in the same capture that share a major or a quota.

    Each group forms one connected component, so members link to a single representative rather than pairwise.
    """
    link_keys = create_map(lit("major"), "major", lit("quota"), "quota")
    members = changes.filter(~is_total()).select(
        *CAPTURE_KEY,
        "track",
        "college",
        "entered",
        _unit_key().alias("left"),
        explode(link_keys).alias("tie", "value"),
    )
    group_window = Window.partitionBy(*CAPTURE_KEY, "track", "college", "tie", "value")
    has_entry_and_exit = bool_or("entered").over(group_window) & ~bool_and(
        "entered"
    ).over(group_window)
    edges = members.select(
        "left",
        F.min("left").over(group_window).alias("right"),
        has_entry_and_exit.alias("both_ways"),
    )
    return (
        edges.filter(col("both_ways") & (col("left") != col("right")))
        .select("left", "right")
        .distinct()
    )


def _get_first_readings(history: DataFrame) -> DataFrame:
    first_by_position = history.groupBy(*UNIT, "row_order").agg(
        F.min("captured_at").alias("captured_at")
    )
    return first_by_position.groupBy(*UNIT).agg(
        F.min(struct(*READING_ORDER)).alias("first")
    )


def build_unit_lineage(history: DataFrame) -> DataFrame:
    """Return each unit with the first reading and size of its lineage (itself, its predecessors and successors)."""
    components = connected_components(
        _build_succession_edges(materialize(_diff_consecutive_captures(history)))
    )
    units = materialize(
        apply_per_unit(history, find_skewed_sites(history), _get_first_readings)
        .withColumn("node", _unit_key())
        .join(components, "node", "left")
        .select(*UNIT, "first.*", coalesce("component", "node").alias("lineage"))
    )
    lineages = units.groupBy("lineage").agg(
        F.min(struct(*READING_ORDER, "major")).alias("origin"),
        count("*").alias("lineage_size"),
    )
    return join_summary(units, lineages, ["lineage"]).select(
        *UNIT,
        col("origin.captured_at").alias("origin_at"),
        col("origin.row_order").alias("origin_row_order"),
        col("origin.major").alias("origin_major"),
        "lineage_size",
    )
