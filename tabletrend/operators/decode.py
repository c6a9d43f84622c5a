"""Reconstruct full records from table rows with merged cells.

Layouts are represented as data. Each row is joined to the shape for its layout and width, and one window
per capture forward-fills all fields, so the query plan stays small for any number of layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from tabletrend.functions.text import cell_at, contains_any, qualified_label
from tabletrend.operators.columns import with_constant
from tabletrend.operators.layouts import (
    BUILT_IN_LAYOUTS,
    COLLEGE_LAYOUT,
    DEFAULT_FIXED_COLLEGE,
    KEYWORD_LAYOUT,
    Layout,
    shapes_from_layouts,
    shapes_from_rules,
)
from tabletrend.operators.rows import (
    last_anchor_value,
    clean_body_rows,
    clean_rows,
    filter_width,
    with_row_order,
)
from tabletrend.schemas import CAPTURE_KEY, FIELDS, MEASURES, READING_KEY


def decode_rows(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the seven fields, ``row_order`` and ``is_fallback`` to cleaned rows that have a ``layout`` column.

    Rows with no match in ``shapes`` are dropped.
    """
    matched_rows = rows.join(shapes, "layout").filter(
        size("cells").between(col("min_cells"), col("max_cells"))
    )
    # Extract the cell values first to keep the rule columns out of the window's sort.
    extracted = matched_rows.withColumns(
        {
            name: column
            for field in FIELDS
            for name, column in _apply_rule(field).items()
        }
    )
    decoded = extracted.withColumns(
        {field: _resolve_field_value(field) for field in FIELDS}
    )
    return with_row_order(decoded).select(
        *rows.columns, "row_order", *FIELDS, "is_fallback"
    )


def _apply_rule(field: str) -> dict[str, Column]:
    rule = col(f"{field}_rule")
    cell_idx = col(f"{field}_rule.cell_idx")
    cell_value = when(cell_idx.isNotNull(), cell_at("cells", cell_idx))
    if field == "major":
        cell_value = coalesce(
            qualified_label(cell_value, get("cells", "subject_idx")), cell_value
        )
    return {
        f"has_{field}": rule.isNotNull(),
        f"own_{field}": cell_value,
        f"anchors_{field}": rule["anchors"],
    }


def _resolve_field_value(field: str) -> Column:
    cell_value = col(f"own_{field}")
    is_anchor = col(f"anchors_{field}")
    return when(
        col(f"has_{field}"),
        coalesce(cell_value, last_anchor_value(cell_value, is_anchor), lit("")),
    )


def uses_layout(layouts: Sequence[Layout]) -> Column:
    """Return whether the ``layout`` column matches one of ``layouts``."""
    return col("layout").isin([layout.name for layout in layouts])


def uses_headed_layout(layouts: Sequence[Layout]) -> Column:
    """Return whether the ``layout`` column matches one of ``layouts`` that reads the table under a heading."""
    return uses_layout([layout for layout in layouts if layout.headed])


def is_record_row(
    layouts: Sequence[Layout], cells: Column, section: Column, in_section: Column
) -> Column:
    """Return whether a row should be decoded as a record, given its site's ``layout`` and ``keywords`` columns."""
    is_record = lit(False)
    for layout in layouts:
        condition = in_section if layout.headed else section == "tbody"
        condition &= (
            size(cells) > 0 if layout.fallback else size(cells).isin(*layout.widths)
        )
        if layout.filtered:
            condition &= contains_any(cell_at(cells, 1), col("keywords"))
        is_record |= (col("layout") == layout.name) & condition
    return is_record


def decode_site_rows(
    rows: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Filter and decode cleaned rows that include their site's settings and an ``in_section`` column."""
    record_rows = rows.filter(
        is_record_row(layouts, col("cells"), col("section"), col("in_section"))
    )
    records = decode_rows(record_rows, shapes_from_layouts(rows.sparkSession, layouts))
    fixed_college = coalesce("fixed_college", lit(DEFAULT_FIXED_COLLEGE))
    return records.withColumn(
        "college",
        when(uses_headed_layout(layouts), fixed_college).otherwise(col("college")),
    )


def decode_page_rows(
    page_rows: DataFrame, sites: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Decode stored table rows for the sites that use one of ``layouts``.

    For a site with a headed layout, the stored rows are assumed to come from the target table.
    """
    if not any(layout.fallback for layout in layouts):
        page_rows = filter_width(
            page_rows, *{width for layout in layouts for width in layout.widths}
        )
    settings = sites.filter(uses_layout(layouts)).select(
        "site", "layout", "keywords", "fixed_college"
    )
    rows = clean_rows(
        page_rows.join(settings, "site"), "section", settings=settings.columns[1:]
    )
    return decode_site_rows(with_constant(rows, "in_section", True), layouts)


def decode_layout(page_rows: DataFrame, sites: DataFrame, layout: Layout) -> DataFrame:
    """Decode records for the sites that use ``layout``, selecting only the key and that layout's fields."""
    return decode_page_rows(page_rows, sites, [layout]).select(
        *READING_KEY, *layout.fields
    )


def decode_by_rules(
    page_rows: DataFrame, sites: DataFrame, layout_rules: DataFrame
) -> DataFrame:
    """Decode body rows using a rules table, so that a new page layout needs no code changes."""
    rows = clean_body_rows(
        page_rows.join(sites.select("site", "layout"), "site"), settings=["layout"]
    )
    return decode_rows(rows, shapes_from_rules(layout_rules)).select(
        *READING_KEY, *FIELDS
    )


def find_fallback_rows(
    page_rows: DataFrame, sites: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Return rows whose width is not defined in their layout, with the values decoded by the fallback."""
    records = decode_page_rows(
        page_rows, sites, [layout for layout in layouts if layout.fallback]
    )
    return records.filter("is_fallback").select(
        *CAPTURE_KEY,
        "row_idx",
        "layout",
        size("cells").alias("cell_count"),
        "major",
        *MEASURES,
    )


def find_keyword_matches(page_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the majors that match each keyword site's keywords, decoding before filtering.

    The keyword layout filters first, so it drops any major whose college cell is merged with the row
    above. Those records are flagged as ``missed``.
    """
    settings = sites.filter(uses_layout([KEYWORD_LAYOUT])).select("site", "keywords")
    rows = clean_body_rows(page_rows.join(settings, "site"), settings=["keywords"])
    records = decode_rows(
        with_constant(rows, "layout", COLLEGE_LAYOUT.name),
        shapes_from_layouts(rows.sparkSession, [COLLEGE_LAYOUT]),
    )
    return records.filter(contains_any("major", col("keywords"))).select(
        *CAPTURE_KEY,
        "row_idx",
        *COLLEGE_LAYOUT.fields,
        (~size("cells").isin(*KEYWORD_LAYOUT.widths)).alias("missed"),
    )
