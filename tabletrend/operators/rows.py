"""Clean, filter and number the rows of a capture.

Every window in this module is partitioned by capture (a single page), so high-volume sites do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    first,
    inline,
    last,
    lit,
    size,
    struct,
    when,
)

from tabletrend.functions.text import cell_at, clean_texts, first_keyword
from tabletrend.schemas import CAPTURE_KEY, RECORD_KEY


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows without data cells, such as header rows. Rows whose cells are blank are kept."""
    return df.filter(size("cells") > 0)


def deduplicate_by_capture(df: DataFrame, settings: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate rows and partition the result by capture, so that later windows avoid a second shuffle.

    Rows are shuffled as one set per page, which deduplicates on the map side. The columns in
    ``settings`` are constant within a page and are sent only once.
    """
    row_struct = struct(
        *[name for name in df.columns if name not in (*CAPTURE_KEY, *settings)]
    )
    setting_aggs = [first(name).alias(name) for name in settings]
    pages_df = df.groupBy(*CAPTURE_KEY).agg(
        collect_set(row_struct).alias("rows"), *setting_aggs
    )
    return pages_df.select(*CAPTURE_KEY, *settings, inline("rows"))


def clean_rows(
    page_rows: DataFrame, *extra_columns: str, settings: Sequence[str] = ()
) -> DataFrame:
    """Drop empty and duplicate rows, trimming each cell and replacing null cells with ``''``.

    Only the capture key, ``row_idx``, ``cells``, the row-level ``extra_columns`` and the site-level
    ``settings`` are read and returned.
    """
    non_empty_df = drop_empty_rows(page_rows).select(
        *CAPTURE_KEY, "row_idx", "cells", *extra_columns, *settings
    )
    return deduplicate_by_capture(
        non_empty_df.withColumn("cells", clean_texts("cells")), settings
    )


def clean_body_rows(
    page_rows: DataFrame, *extra_columns: str, settings: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`clean_rows` to the ``tbody`` rows and drop all others."""
    return clean_rows(
        page_rows.filter(col("section") == "tbody"), *extra_columns, settings=settings
    )


def filter_width(df: DataFrame, *widths: int) -> DataFrame:
    """Keep rows whose cell count is one of ``widths``."""
    return df.filter(size("cells").isin(*widths))


def filter_by_keywords(
    df: DataFrame, keywords: Column | Sequence[str], index: int = 1, min_cells: int = 3
) -> DataFrame:
    """Keep rows whose cell at ``index`` contains a keyword, and add the match as ``keyword``.

    Rows with fewer than ``min_cells`` cells have no label at that position and are always kept.
    """
    has_label = size("cells") >= min_cells
    keyword_df = df.withColumn(
        "keyword", when(has_label, first_keyword(cell_at("cells", index), keywords))
    )
    return keyword_df.filter(~has_label | col("keyword").isNotNull())


def with_cell_columns(
    df: DataFrame, column_names: Sequence[str], start: int = 0
) -> DataFrame:
    """Add consecutive cells as named columns. A negative ``start`` counts from the right."""
    return df.withColumns(
        {
            name: cell_at("cells", index)
            for index, name in enumerate(column_names, start)
        }
    )


def last_anchor_value(
    value: Column,
    is_anchor: Column,
    by: Sequence[str] = CAPTURE_KEY,
    order: Sequence[str] = ("row_idx",),
) -> Column:
    """Return the last non-null ``value`` of an ``is_anchor`` row at or before the current row, or null if none."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(when(is_anchor, value), ignorenulls=True).over(running_window)


def carry_forward(
    df: DataFrame,
    values: Mapping[str, Column],
    is_anchor: Column,
    by: Sequence[str] = CAPTURE_KEY,
    order: Sequence[str] = ("row_idx",),
) -> DataFrame:
    """Add the string columns in ``values`` from the most recent anchor row, or ``''`` before the first anchor.

    Unlike a forward fill, a blank value in an anchor row overwrites the carried value, and non-anchor rows never do.
    """
    return df.withColumns(
        {
            name: coalesce(last_anchor_value(value, is_anchor, by, order), lit(""))
            for name, value in values.items()
        }
    )


def with_row_order(
    df: DataFrame, by: Sequence[str] = CAPTURE_KEY, order: Sequence[str] = ("row_idx",)
) -> DataFrame:
    """Add ``row_order``, a consecutive 0-based row number within each capture."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("row_order", row_number.cast("bigint") - 1)


def with_occurrence(
    df: DataFrame,
    keys: Sequence[str] = RECORD_KEY,
    by: Sequence[str] = CAPTURE_KEY,
    order: Sequence[str] = ("row_order",),
) -> DataFrame:
    """Add ``occurrence``, a 1-based sequence number among the records of a capture that share ``keys``.

    A major is listed once per admission track, often with the same quota. The sequence number makes the
    join key unique, so these rows match in page order instead of causing join fan-out.
    """
    return df.withColumn(
        "occurrence",
        F.row_number().over(Window.partitionBy(*by, *keys).orderBy(*order)),
    )
