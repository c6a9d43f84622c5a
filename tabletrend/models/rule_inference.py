"""Infer decoding rules from pages and evaluate the existing rules.

Table grids provide the ground truth for a row's cells. Rules based on cell count are much cheaper and
also work on stored rows, so they are inferred from the grids of each site's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
)

from tabletrend.operators.grid import field_text_columns
from tabletrend.schemas import CAPTURE_KEY, FIELDS


def infer_layout_rules(records: DataFrame) -> DataFrame:
    """Infer rules for each site from its grid records, in the format of ``layout_rules``.

    For each row width, select the shape on the latest page so that a redesign takes effect immediately,
    breaking ties by frequency. ``support`` is the number of rows with that shape and ``confidence`` is
    their fraction of all rows of that width. Low confidence means width alone can't distinguish the shapes.
    Rules only cover td cells, so a field in a th cell gets no rule.
    """
    field_rules = array(*map(_build_field_rule, FIELDS))
    shape_counts = records.groupBy(
        "site", "cell_count", array_compact(field_rules).alias("shape")
    ).agg(F.max("captured_at").alias("last_seen"), count("*").alias("support"))
    best_shapes = shape_counts.groupBy("site", "cell_count").agg(
        F.max(struct("last_seen", "support", "shape")).alias("best"),
        F.sum("support").alias("rows"),
    )
    rules = best_shapes.select(
        "site", "cell_count", inline("best.shape"), "best.support", "rows"
    )
    is_forward_filled = bool_or(col("cell_idx").isNull()).over(
        Window.partitionBy("site", "field_name")
    )
    return rules.select(
        "site",
        "cell_count",
        "field_name",
        "cell_idx",
        (col("cell_idx").isNotNull() & is_forward_filled).alias("anchors"),
        "support",
        (col("support") / col("rows")).alias("confidence"),
    )


def _build_field_rule(field: str) -> Column:
    cell_idx = col(f"{field}.cell_idx")
    rule = struct(lit(field).alias("field_name"), cell_idx.alias("cell_idx"))
    return when(cell_idx.isNotNull() | col(f"{field}.is_carried"), rule)


def compare_with_rules(
    proposed_rules: DataFrame, sites: DataFrame, layout_rules: DataFrame
) -> DataFrame:
    """Add the site's ``layout`` and a ``status`` of ``new``, ``confirmed`` or ``changed`` to each proposed rule.

    An existing rule is confirmed if it reads the same cell and anchors the field whenever the proposed rule does.
    """
    normalized_idx = when(
        col("cell_idx") < 0, col("cell_idx") + col("cell_count")
    ).otherwise(col("cell_idx"))
    existing_rules = layout_rules.select(
        "layout",
        "cell_count",
        "field_name",
        struct(normalized_idx.alias("cell_idx"), "anchors").alias("written"),
    )
    anchors_compatible = col("written.anchors") | ~col("anchors")
    status = (
        when(col("written").isNull(), "new")
        .when(
            col("written.cell_idx").eqNullSafe(col("cell_idx")) & anchors_compatible,
            "confirmed",
        )
        .otherwise("changed")
    )
    return (
        proposed_rules.join(sites.select("site", "layout"), "site", "left")
        .join(existing_rules, ["layout", "cell_count", "field_name"], "left")
        .select(*proposed_rules.columns, "layout", status.alias("status"))
    )


def compute_layout_accuracy(decoded: DataFrame, grid_records: DataFrame) -> DataFrame:
    """Count the ``decoded`` records that differ from ``grid_records``, per site and field.

    Both inputs have one record per table row. They are joined per page, since a row-level join would reshuffle both.
    """

    def collect_row_map(*columns: Column | str) -> Column:
        return map_from_entries(collect_list(struct("row_idx", array(*columns))))

    actual_pages = decoded.groupBy(*CAPTURE_KEY, "layout").agg(
        collect_row_map(*FIELDS).alias("read")
    )
    expected_pages = grid_records.groupBy(*CAPTURE_KEY).agg(
        collect_row_map(*map(field_text_columns().get, FIELDS)).alias("shown")
    )
    pairs = map_zip_with(
        "read",
        "shown",
        lambda _, actual, expected: struct(
            actual.alias("read"), expected.alias("shown")
        ),
    )
    mismatches = {
        field: col("read")[index] != col("shown")[index]
        for index, field in enumerate(FIELDS)
    }
    mismatch_map = map_from_arrays(lit(list(mismatches)), array(*mismatches.values()))
    # Force a sort-merge join: Spark estimates sizes from the compressed pages and would broadcast much larger records.
    return (
        actual_pages.join(expected_pages.hint("merge"), list(CAPTURE_KEY))
        .select("site", "layout", inline(map_values(pairs)))
        .select("site", "layout", explode(mismatch_map).alias("field_name", "differs"))
        .filter(col("differs").isNotNull())
        .groupBy("site", "layout", "field_name")
        .agg(count("*").alias("records"), count_if("differs").alias("misread"))
    )
