"""Extract table rows from a column of HTML pages.

Pages are parsed in the scan tasks, so raw HTML is not shuffled. The parsed content is then repartitioned
once by capture key. That shuffle deduplicates captures, spreads a high-volume site across all tasks, and is
reused by downstream per-capture operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    assert_true,
    col,
    explode,
    format_string,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
)

from tabletrend.batches import map_values
from tabletrend.operators.markup import Element, ParsedPage
from tabletrend.schemas import CAPTURE_KEY
from tabletrend.session import ensure_parallelism

ROW_COLUMNS = ("table_idx", "row_idx", "section", "cells", "headers")

_ROWS_SCHEMA = """array<struct<
    table_idx: int, row_idx: int, section: string, cells: array<string>, headers: array<string>, in_section: boolean
>>"""
_SHAPE_SCHEMA = "struct<header_count: bigint, table_count: bigint, body_rows: bigint>"
_GRID_ROWS_SCHEMA = """array<struct<
    table_idx: int, section: string, origin_row_idx: int, cell_count: int,
    strips: array<struct<
        row_idxs: array<int>, column_idx: int, origin_column_idx: int, cell_idx: int, cell_text: string
    >>
>>"""


def _extract_rows(page: ParsedPage) -> list[tuple]:
    return [
        (
            row.parent.parent.index,
            row.index,
            row.parent.tag,
            [cell.text for cell in row.cells if cell.tag == "td"],
            [cell.text for cell in row.cells if cell.tag == "th"],
            row.in_section,
        )
        for row in page.rows
    ]


def _extract_grid(page: ParsedPage) -> list[tuple]:
    row_groups = defaultdict(list)
    for row in page.rows:
        row_groups[row.parent].append(row)
    return [
        (group.parent.index, group.tag, *row)
        for group, rows in row_groups.items()
        for row in _place_cells(rows)
    ]


def _rows(html: str | None, heading: str | None) -> list[tuple]:
    return _extract_rows(ParsedPage(html, heading))


def _grid(html: str | None) -> list[tuple]:
    return _extract_grid(ParsedPage(html))


def _rows_and_grid(html: str | None, heading: str | None) -> tuple[list, list]:
    page = ParsedPage(html, heading)
    return _extract_rows(page), _extract_grid(page)


def _shape(html: str | None) -> tuple[int, int, int]:
    page = ParsedPage(html)
    head_cells = [
        cell
        for row in page.rows
        if row.in_head
        for cell in row.cells
        if not cell.nested
    ]
    body_rows = [row for row in page.rows if row.parent.tag == "tbody"]
    return (
        sum(cell.tag == "th" for cell in head_cells),
        page.table_count,
        len(body_rows),
    )


def _place_cells(rows: list[Element]) -> Iterator[tuple]:
    """Place a row group's visible cells on the grid, as one strip of unoccupied rows per column a cell spans."""
    row_idxs = [row.index for row in rows]
    next_free_row = defaultdict(int)
    for row_offset, row in enumerate(rows):
        start_column, td_count, strips = 0, 0, []
        for cell in row.cells:
            hidden, rowspan, colspan = cell.look
            if not cell.nested and not hidden:
                while next_free_row[start_column] > row_offset:
                    start_column += 1
                cell_idx = td_count if cell.tag == "td" else None
                end_row = row_offset + rowspan
                for column in range(start_column, start_column + colspan):
                    if free_rows := row_idxs[
                        max(row_offset, next_free_row[column]) : end_row
                    ]:
                        strips.append(
                            (free_rows, column, start_column, cell_idx, cell.text)
                        )
                        next_free_row[column] = end_row
                start_column += colspan
            td_count += cell.tag == "td"
        yield row.index, td_count, strips


def _valid_utf8_html() -> Column:
    """Return ``html`` as valid UTF-8 so Python can decode it, even if it was truncated mid-character."""
    return make_valid_utf8("html")


def parse_page_rows() -> Column:
    """Parse the ``html`` column into an array of rows; see :func:`extract_page_rows` for the ``heading`` column."""
    return map_values(_rows, _ROWS_SCHEMA, _valid_utf8_html(), "heading")


def has_section() -> Column:
    """Return whether any of a page's ``rows`` is under the target heading."""
    return array_contains("rows.in_section", True)


def require_section_rows(pages: DataFrame) -> DataFrame:
    """Fail the job if a page has a non-null ``heading`` but no ``rows`` under it."""
    message = format_string(
        "No table under the heading '%s' on the page of %s captured at %s",
        "heading",
        "site",
        col("captured_at").cast("string"),
    )
    is_valid = col("heading").isNull() | has_section()
    return pages.filter(assert_true(is_valid, message).isNull())


def _parse_distinct_captures(
    captures: DataFrame, name: str, parse_expr: Column
) -> DataFrame:
    """Replace ``html`` with ``parse_expr`` as column ``name``, and deduplicate by capture key."""
    pages = ensure_parallelism(captures).withColumn(name, parse_expr).drop("html")
    # Deduplicating before the shuffle would sort everything a task has parsed, however large its row group.
    return pages.repartition(*CAPTURE_KEY).dropDuplicates(list(CAPTURE_KEY))


def extract_page_rows(
    captures: DataFrame, heading: Column | str | None = None, strict: bool = False
) -> DataFrame:
    """Return one row per tr in each distinct capture, along with the capture's other columns.

    ``in_section`` flags the rows of the first sibling table after the first h2 containing ``heading``,
    which may be a string or a string column. With ``strict``, the job fails if a page has a non-null
    heading and no such rows.
    """
    pages = _parse_distinct_captures(
        captures.withColumn("heading", lit(heading).cast("string")),
        "rows",
        parse_page_rows(),
    )
    return (
        (require_section_rows(pages) if strict else pages)
        .select("*", inline("rows"))
        .drop("rows")
    )


def extract_table_rows(captures: DataFrame) -> DataFrame:
    """Return one row per tr, indexed across the whole page, in the stored ``page_rows`` schema."""
    return extract_page_rows(captures).select(*CAPTURE_KEY, *ROW_COLUMNS)


def extract_table_cells(captures: DataFrame) -> DataFrame:
    """Return the visible text of every td in a body row."""
    body_rows = extract_table_rows(captures).filter(col("section") == "tbody")
    return body_rows.select(
        *CAPTURE_KEY, "row_idx", posexplode("cells").alias("cell_idx", "cell_text")
    )


def header_count(captures: DataFrame) -> DataFrame:
    """Count the header cells, tables and body rows on each page."""
    return _parse_distinct_captures(
        captures, "shape", map_values(_shape, _SHAPE_SCHEMA, _valid_utf8_html())
    ).select(*CAPTURE_KEY, "shape.*")


def extract_section_rows(
    captures: DataFrame, heading: Column | str, strict: bool = False
) -> DataFrame:
    """Return the header, body and footer rows of the table under ``heading``; see :func:`extract_page_rows`."""
    return (
        extract_page_rows(captures, heading, strict)
        .filter("in_section")
        .select(*CAPTURE_KEY, *ROW_COLUMNS)
    )


def extract_grid_slots(captures: DataFrame) -> DataFrame:
    """Expand every table into a grid using rowspan and colspan, returning one row per occupied slot.

    Each slot has the text of the cell that covers it, and that cell's top-left position as ``origin_row_idx`` and
    ``origin_column_idx``. ``cell_idx`` is the cell's index among the origin row's ``cell_count`` td cells, or null for a th.
    """
    return explode_grid_slots(
        _parse_distinct_captures(
            captures, "grid", map_values(_grid, _GRID_ROWS_SCHEMA, _valid_utf8_html())
        )
    )


def extract_rows_and_grids(captures: DataFrame) -> DataFrame:
    """Return each distinct capture with its ``rows`` (see :func:`parse_page_rows`) and ``grid``, from a single parse."""
    rows_and_grid = map_values(
        _rows_and_grid,
        f"rows {_ROWS_SCHEMA}, grid {_GRID_ROWS_SCHEMA}",
        _valid_utf8_html(),
        "heading",
    )
    return (
        _parse_distinct_captures(captures, "page", rows_and_grid)
        .select("*", "page.*")
        .drop("page")
    )


def explode_grid_slots(pages: DataFrame) -> DataFrame:
    """Explode an already parsed ``grid`` column into slots; see :func:`extract_grid_slots`."""
    is_copy = (col("row_idx") != col("origin_row_idx")) | (
        col("column_idx") != col("origin_column_idx")
    )
    return (
        pages.select(*CAPTURE_KEY, inline("grid"))
        .select("*", inline("strips"))
        .withColumn("row_idx", explode("row_idxs"))
        .withColumn("is_copy", is_copy)
        .drop("strips", "row_idxs")
    )
