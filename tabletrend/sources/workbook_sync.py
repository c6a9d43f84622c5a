"""Merge new records into each site's workbook, preserving manual edits.

Unlike a trend sheet, which is rebuilt from the data, a synced sheet extends the existing sheet. The join key is
whichever label columns the sheet has, plus the occurrence: a capture's n-th record with a given set of labels
matches the n-th row with those labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabletrend.batches import map_partition_rows
from tabletrend.files import Folder, TaskFolder
from tabletrend.functions.text import clean_text
from tabletrend.operators.ranking import with_ranks
from tabletrend.operators.readings import earliest_value
from tabletrend.operators.rows import with_occurrence
from tabletrend.operators.skew import find_skewed_sites
from tabletrend.schemas import RECORD_KEY, READING_ORDER, UNIT, WORKBOOK_KEY
from tabletrend.session import materialize, ensure_parallelism
from tabletrend.sources.workbook_reader import parse_header, try_parse_workbook
from tabletrend.sources.workbook_writer import (
    fits_in_a_sheet,
    label_headers,
    save_sheet,
    workbook_name,
)
from tabletrend.sources.xlsx import Row

_CELLS_TYPE = "array<struct<column_no: int, cell_text: string>>"
_PARSED_SHEET_SCHEMA = f"""workbook_id bigint, site string, season int, file_name string, problem string, reason string,
    content binary, header struct<fields: array<string>, texts: array<string>>,
    line struct<row_no: bigint, track: string, college: string, major: string, quota: string, cells: {_CELLS_TYPE}>"""


def _parse_full_sheet(rows: Iterator[Row]) -> Iterator[tuple]:
    """Yield the header, then every row up to the last non-blank one, with the label columns moved to the front."""
    grid = {
        row_no: {column: text for column, text in cells if text.strip()}
        for row_no, cells in rows
    }
    column_by_name = parse_header((1, list(grid.get(1, {}).items())))
    label_columns = {
        field: column for field, column in column_by_name.items() if field in RECORD_KEY
    }
    height, width = map(
        max, zip(*((row_no, max(cells)) for row_no, cells in grid.items() if cells))
    )
    column_order = [
        *label_columns.values(),
        *(
            column
            for column in range(1, width + 1)
            if column not in label_columns.values()
        ),
    ]
    position_by_column = {
        column: position for position, column in enumerate(column_order, 1)
    }
    yield (
        list(label_columns),
        [grid[1].get(column, "").strip() for column in column_order],
    ), None
    for row_no in range(2, height + 1):
        cells = grid.get(row_no, {})
        key = [cells.get(label_columns.get(field), "").strip() for field in RECORD_KEY]
        yield None, (
            row_no,
            *key,
            [(position_by_column[column], text) for column, text in cells.items()],
        )


def _parse_full_sheet_partition(workbooks: Iterator[tuple]) -> Iterator[tuple]:
    for *metadata, content in workbooks:
        parsed_rows, problem, reason = try_parse_workbook(content, _parse_full_sheet)
        for header, line in parsed_rows or [(None, None)]:
            yield *metadata, problem, reason, header and content, header, line


def parse_full_sheets(workbooks: DataFrame) -> DataFrame:
    """Parse each workbook into a row with its ``header`` and ``content``, plus one row per ``line``.

    An invalid workbook produces a single row with its ``problem``.
    """
    return map_partition_rows(
        ensure_parallelism(workbooks.select(*WORKBOOK_KEY, "file_name", "content")),
        _parse_full_sheet_partition,
        _PARSED_SHEET_SCHEMA,
    )


def _build_sheet_metadata(parsed_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per site to write, with its existing workbook (if any), label ``fields`` and header ``texts``."""
    sites = records.groupBy("site").agg(
        *[
            bool_or(col(label).isNotNull()).alias(f"has_{label}")
            for label in ("track", "college")
        ],
        sort_array(collect_set("snapshot")).alias("snapshots"),
        F.max("captured_at").alias("newest_at"),
    )
    valid_workbook = when(col("problem").isNull(), struct("workbook_id", "header.*"))
    existing_workbooks = (
        parsed_df.filter(col("line").isNull())
        .groupBy("site")
        .agg(F.min(valid_workbook).alias("old"))
    )
    default_fields = array(
        when(col("has_track"), "track"),
        when(col("has_college"), "college"),
        lit("major"),
    )
    header_texts = coalesce(
        "old.texts", array_compact(label_headers(col("has_track"), col("has_college")))
    )
    return (
        sites.join(
            existing_workbooks.withColumn("is_blocked", col("old").isNull()),
            "site",
            "left",
        )
        .filter(~col("is_blocked").eqNullSafe(True))
        .select(
            "site",
            "old.workbook_id",
            "newest_at",
            coalesce("old.fields", array_compact(default_fields)).alias("fields"),
            concat(header_texts, array_except("snapshots", header_texts)).alias(
                "texts"
            ),
        )
    )


def _aggregate_row_updates(records: DataFrame, sheet_metadata: DataFrame) -> DataFrame:
    """Aggregate records per sheet row into its ``ratios``, earliest reading and position in the latest capture."""

    def normalize_key_field(field: str) -> Column:
        return clean_text(when(array_contains("fields", field), col(field)))

    keyed_df = records.join(
        sheet_metadata.select("site", "fields", "newest_at"), "site"
    )
    keyed_df = keyed_df.withColumns(
        {
            **{field: normalize_key_field(field) for field in RECORD_KEY},
            "ratio": clean_text("ratio"),
        }
    )
    per_snapshot_df = (
        with_occurrence(keyed_df)
        .groupBy(*UNIT, "snapshot")
        .agg(
            earliest_value("ratio", where=col("ratio") != "").alias("ratio"),
            F.min(struct(*READING_ORDER)).alias("first"),
            F.min(when(col("captured_at") == col("newest_at"), col("row_order"))).alias(
                "newest_row_order"
            ),
        )
    )
    return per_snapshot_df.groupBy(*UNIT).agg(
        collect_list(struct("snapshot", "ratio")).alias("ratios"),
        *[F.min(name).alias(name) for name in ("first", "newest_row_order")],
    )


def _write_site_workbook(
    task_folder: TaskFolder, site: str, lines: Iterator[tuple]
) -> str:
    _, _, sheet, _ = next(lines)
    header = (1, list(enumerate(sheet["texts"], 1)))
    file_name = sheet["file_name"] or workbook_name(site)
    column_by_name = parse_header(header)

    def merge_cells(line: dict) -> list[tuple]:
        labels = (
            (column_by_name[field], line[field])
            for field in RECORD_KEY
            if field in column_by_name
        )
        ratios = (
            (column_by_name[cell["snapshot"]], cell["ratio"])
            for cell in line["ratios"] or ()
        )
        existing_cells = (
            (cell["column_no"], cell["cell_text"]) for cell in line["cells"] or ()
        )
        return sorted(dict(chain(labels, ratios, existing_cells)).items())

    rows = chain(
        [header], ((position + 1, merge_cells(line)) for _, position, _, line in lines)
    )
    save_sheet(
        task_folder,
        file_name,
        rows,
        sheet["height"],
        len(sheet["texts"]),
        sheet["content"],
    )
    return file_name


def sync_workbooks(parsed_df: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Write a workbook for each site in ``records`` and return each ``site`` with its ``file_name``.

    Records are merged into the site's valid workbook with the lowest id, which keeps its file name. Sites with only
    invalid workbooks are skipped, and sites with no workbook get a new one. Blank cells are filled with the earliest
    non-blank ratio of their snapshot.

    Label columns come first, then the other existing columns, then new snapshots. Rows are ordered as in the latest
    capture, followed by the remaining existing rows and then the remaining new rows. Existing cells and all other
    sheets are preserved, but the first sheet's cells become plain text. Size limits are validated before any file
    is written.
    """
    uri = Folder(records.sparkSession, folder).uri
    sheet_metadata = materialize(_build_sheet_metadata(parsed_df, records))
    selected_df = parsed_df.join(sheet_metadata, "workbook_id", "semi")
    existing_rows = selected_df.filter(col("line").isNotNull()).select(
        "workbook_id", "site", "line.*"
    )
    existing_rows = with_occurrence(existing_rows, by=["workbook_id"], order=["row_no"])
    merged_rows = materialize(
        existing_rows.join(
            _aggregate_row_updates(records, sheet_metadata), list(UNIT), "full"
        )
    )
    sort_order = [asc_nulls_last("newest_row_order"), asc_nulls_last("row_no"), "first"]
    line = struct(*RECORD_KEY, "ratios", "cells").alias("line")
    data_rows = with_ranks(
        merged_rows, ["site"], find_skewed_sites(merged_rows), position=sort_order
    ).select("site", "position", line)

    header_rows = (
        sheet_metadata.join(
            merged_rows.groupBy("site").agg((count("*") + 1).alias("height")), "site"
        )
        .filter(fits_in_a_sheet("site", col("height"), size("texts")))
        .join(
            parsed_df.filter(col("line").isNull()).select(
                "workbook_id", "file_name", "content"
            ),
            "workbook_id",
            "left",
        )
        .select(
            "site",
            lit(0).alias("position"),
            struct("file_name", "content", "texts", "height").alias("sheet"),
        )
    )

    def write_partition(lines: Iterator[tuple]) -> Iterator[tuple]:
        task_folder = TaskFolder(uri)
        return (
            (site, _write_site_workbook(task_folder, site, site_lines))
            for site, site_lines in groupby(lines, itemgetter(0))
        )

    all_rows = header_rows.unionByName(data_rows, allowMissingColumns=True)
    sorted_rows = all_rows.repartition(xxhash64("site")).sortWithinPartitions(
        "site", "position"
    )
    return materialize(
        map_partition_rows(
            sorted_rows, write_partition, "site string, file_name string"
        )
    )
