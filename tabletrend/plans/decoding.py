"""Jobs that clean and decode stored table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tabletrend.functions.text import cell_at
from tabletrend.operators import decode, layouts, rows
from tabletrend.schemas import CAPTURE_KEY, FIELDS, READING_KEY
from tabletrend.sources.tables import read_table, read_tables


def _cells_as_text() -> list[Column]:
    return [size("cells").alias("cell_count"), array_join("cells", "\t").alias("cells")]


def _read_rows_and_sites(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "page_rows", "sites")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows, drop those without data cells, trim cell text, and assign ``row_order``."""
    cleaned = rows.with_row_order(
        rows.clean_rows(read_table(spark, data_dir, "page_rows"), "section")
    )
    return cleaned.select(
        *CAPTURE_KEY, "row_idx", "row_order", "section", *_cells_as_text()
    )


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose second cell contains one of the site's keywords, and rows with too few cells to check."""
    page_rows, sites = _read_rows_and_sites(spark, data_dir)
    cleaned = rows.clean_rows(
        page_rows.join(sites.select("site", "keywords").dropna(), "site"),
        settings=["keywords"],
    )
    return rows.filter_by_keywords(cleaned, col("keywords")).select(
        *CAPTURE_KEY, "row_idx", *_cells_as_text(), "keyword"
    )


def carry_forward(
    spark: SparkSession, data_dir: str, anchor_cells: int = 5
) -> DataFrame:
    """Forward-fill each body row with the first two cells of the latest row with at least ``anchor_cells`` cells."""
    is_anchor = size("cells") >= anchor_cells
    fill_columns = {
        "carried_first": cell_at("cells", 0),
        "carried_second": cell_at("cells", 1),
    }
    body_rows = rows.clean_body_rows(read_table(spark, data_dir, "page_rows"))
    anchor_row_idx = rows.last_anchor_value(col("row_idx"), is_anchor).alias(
        "anchor_row_idx"
    )
    return rows.carry_forward(body_rows, fill_columns, is_anchor).select(
        *CAPTURE_KEY,
        "row_idx",
        is_anchor.alias("is_anchor"),
        anchor_row_idx,
        *fill_columns,
    )


def decode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode rows using the user-defined layouts in ``layout_rules``."""
    return decode.decode_by_rules(
        *read_tables(spark, data_dir, "page_rows", "sites", "layout_rules")
    )


def decode_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sites whose college cell spans multiple rows."""
    return decode.decode_layout(
        *_read_rows_and_sites(spark, data_dir), layouts.COLLEGE_LAYOUT
    )


def decode_practical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sites grouped by admission track, appending any practical exam subject to the major."""
    return decode.decode_layout(
        *_read_rows_and_sites(spark, data_dir), layouts.PRACTICAL_LAYOUT
    )


def decode_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sites with merged track and college cells and pooled quotas."""
    return decode.decode_layout(
        *_read_rows_and_sites(spark, data_dir), layouts.TRACK_LAYOUT
    )


def decode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sites with merged academic field and college cells, and pooled quotas and ratios."""
    return decode.decode_layout(
        *_read_rows_and_sites(spark, data_dir), layouts.SERIES_LAYOUT
    )


def decode_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sites that track a single table under a heading, using a constant college value."""
    return decode.decode_layout(
        *_read_rows_and_sites(spark, data_dir), layouts.SECTION_LAYOUT
    )


def decode_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full-width rows whose major matches one of the site's keywords."""
    return decode.decode_layout(
        *_read_rows_and_sites(spark, data_dir), layouts.KEYWORD_LAYOUT
    )


def decode_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode track and series sites, forward-filling short rows with the nearest college, quota and ratio."""
    return decode.decode_page_rows(
        *_read_rows_and_sites(spark, data_dir), layouts.REPAIRED_LAYOUTS
    ).select(*READING_KEY, *FIELDS)


def decode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose cell count is not defined in their layout, with their fallback decoding, for review."""
    return decode.find_fallback_rows(*_read_rows_and_sites(spark, data_dir))


def keyword_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find majors that match the keywords, including in merged rows, and flag those the keyword layout misses."""
    return decode.find_keyword_matches(*_read_rows_and_sites(spark, data_dir))
