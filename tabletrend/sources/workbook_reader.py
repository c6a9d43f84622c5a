"""Read wide-format Excel histories in bulk and convert them to long format."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    regexp_extract,
    replace,
    transform,
    try_url_decode,
    when,
    xxhash64,
)

from tabletrend.batches import map_partition_rows, map_values
from tabletrend.files import Folder, TaskFolder
from tabletrend.functions.text import clean_text, strip_text
from tabletrend.operators.rows import with_occurrence
from tabletrend.schemas import RECORD_KEY, LABELS, WORKBOOK_KEY, WORKBOOKS_SCHEMA
from tabletrend.session import ensure_parallelism
from tabletrend.sources.listing import list_files, with_content
from tabletrend.sources.workbook_writer import workbook_name
from tabletrend.sources.xlsx import Row, read_first_sheet

# Maps label column headers to field names.
HEADER_TO_FIELD = {
    "전형명": "track",
    "단과대명": "college",
    "학과명": "major",
    "모집단위": "major",
    "모집인원": "quota",
}
_SNAPSHOT_HEADER_RE = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d", re.ASCII)
# A file name is the site, optionally followed by the season and "early admission ratio trend" in Korean.
_FILE_NAME_PATTERN = r"(?s)\A(.*?)(?:_([0-9]{4})_수시_경쟁률_추이)?\.xlsx\z"

_SHEET_ROW_SCHEMA = """row_no bigint, track string, college string, major string, quota string,
    cells array<struct<snapshot: string, ratio: string>>"""
_RAW_ROW_SCHEMA = (
    "row_no bigint, cells array<struct<column_no: int, cell_text: string>>"
)


class MissingMajorColumnError(ValueError):
    """Raised when a sheet's header lacks the ``major`` column, which is needed to identify its rows."""


def parse_header(first_row: Row) -> dict[str, int]:
    """Map each header field and snapshot to its column number, in column order. Duplicates use the leftmost column."""
    row_no, header = first_row
    column_by_name = {}
    for column, text in sorted(header) if row_no == 1 else ():
        text = text.strip()
        if text in HEADER_TO_FIELD or _SNAPSHOT_HEADER_RE.fullmatch(text):
            column_by_name.setdefault(HEADER_TO_FIELD.get(text, text), column)
    if "major" not in column_by_name:
        raise MissingMajorColumnError("The first row names no major column.")
    return column_by_name


def _parse_data_rows(rows: Iterator[Row]) -> Iterator[tuple]:
    """Yield the data rows, using the header to map their cells to fields and snapshots."""
    column_by_name = parse_header(next(rows, (1, [])))
    key_columns = [column_by_name.pop(field, None) for field in RECORD_KEY]
    snapshot_by_column = {
        column: snapshot for snapshot, column in column_by_name.items()
    }
    for row_no, cells in rows:
        text_by_column = dict(cells)
        labels = [column and text_by_column.get(column, "") for column in key_columns]
        yield row_no - 2, *labels, [
            (snapshot_by_column[column], text)
            for column, text in cells
            if column in snapshot_by_column
        ]


def try_parse_workbook(
    content: bytes | None, parse_rows: Callable
) -> tuple[list, str | None, str | None]:
    """Apply ``parse_rows`` to the first sheet. Return ``(rows, None, None)``, or ``([], problem, reason)`` on error."""
    try:
        # Parse eagerly: corruption may only surface at the end of the file, and must not produce partial results.
        return (
            list(parse_rows(read_first_sheet(io.BytesIO(content or b"")))),
            None,
            None,
        )
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, zlib and XML readers.
        problem = (
            "no_major_column"
            if isinstance(error, MissingMajorColumnError)
            else "unreadable"
        )
        return [], problem, repr(error) if content else "The file is empty."


def _parse_workbook_partition(workbooks: Iterator[tuple]) -> Iterator[tuple]:
    for *metadata, content in workbooks:
        rows, problem, reason = try_parse_workbook(content, _parse_data_rows)
        yield from (
            (*metadata, problem and content, problem, reason, row)
            for row in rows or [None]
        )


def list_workbook_files(
    spark: SparkSession, folder: str, season: int, sites: DataFrame | None = None
) -> DataFrame:
    """List the ``<folder>/<site>.xlsx`` files, adding ``workbook_id``, ``site`` and ``season``.

    A season in the file name overrides ``season``. A file that matches the output file name of a site in ``sites``
    is assigned to that site, even if the name was truncated. A missing folder gives an empty result.
    """
    site, parsed_season = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    site = coalesce(try_url_decode(replace(site, lit("+"), lit("%2B"))), site)
    files = list_files(spark, folder).filter(col("file_name").endswith(".xlsx"))
    if sites is not None:
        site_lookup = sites.select(
            "site", map_values(workbook_name, "string", "site").alias("file_name")
        )
        files = files.join(site_lookup, "file_name", "left")
        site = coalesce("site", site)
        parsed_season = when(col("site").isNull(), parsed_season)
    return files.withColumns(
        {
            "workbook_id": xxhash64("file_name", lit(season)),
            "site": site,
            "season": coalesce(parsed_season.try_cast("int"), lit(season)),
        }
    )


def read_workbook_files(
    spark: SparkSession, folder: str, season: int, sites: DataFrame | None = None
) -> DataFrame:
    """Load the files from :func:`list_workbook_files` with the ``workbooks`` schema, plus ``file_name``."""
    files = with_content(list_workbook_files(spark, folder, season, sites), folder)
    return files.select(
        *WORKBOOK_KEY, col("modified_at").alias("saved_at"), "content", "file_name"
    )


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse each workbook's first sheet into one row per ``sheet_row``, which is null if there are no data rows.

    Invalid workbooks have a ``problem`` (``unreadable`` or ``no_major_column``) and a ``reason``.
    ``content`` is retained only for invalid workbooks.
    """
    schema = f"{WORKBOOKS_SCHEMA}, problem string, reason string, sheet_row struct<{_SHEET_ROW_SCHEMA}>"
    return map_partition_rows(
        ensure_parallelism(workbooks.select(*WORKBOOK_KEY, "saved_at", "content")),
        _parse_workbook_partition,
        schema,
    )


def get_invalid_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_workbooks` to workbooks that failed to parse."""
    return parsed_df.filter(col("problem").isNotNull()).drop("sheet_row")


def extract_sheet_rows(parsed_df: DataFrame) -> DataFrame:
    """Flatten the output of :func:`parse_workbooks` into rows with trimmed labels and non-blank snapshot ``cells``.

    A label is null if the sheet has no column for it. A missing quota is ``''`` instead.
    """
    trimmed_cells = transform(
        "sheet_row.cells",
        lambda cell: cell.withField("ratio", strip_text(cell["ratio"])),
    )
    return parsed_df.select(
        *WORKBOOK_KEY,
        "problem",
        "sheet_row.row_no",
        *[strip_text(f"sheet_row.{label}").alias(label) for label in LABELS],
        clean_text("sheet_row.quota").alias("quota"),
        F.filter(trimmed_cells, lambda cell: cell["ratio"] != "").alias("cells"),
    )


def extract_workbook_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`extract_sheet_rows` into one row per cell."""
    return extract_sheet_rows(parsed_df).select(
        *WORKBOOK_KEY, "row_no", *RECORD_KEY, inline("cells")
    )


def with_cell_occurrence(
    cells: DataFrame, keys: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Add ``occurrence``, which numbers cells with the same ``keys`` in row order, per workbook and snapshot."""
    return with_occurrence(
        cells, keys, by=("workbook_id", "snapshot"), order=("row_no",)
    )


def import_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`parse_workbooks` to long format."""
    return with_cell_occurrence(extract_workbook_cells(parsed_df)).select(
        *WORKBOOK_KEY, "row_no", "snapshot", *RECORD_KEY, "occurrence", "ratio"
    )


def _read_saved_workbooks(
    keys_df: DataFrame, folder: str, parse_rows: Callable, schema: str
) -> DataFrame:
    """Stream the workbook for each key in the first column of ``keys_df``. A second column may give the file name."""
    uri = Folder(keys_df.sparkSession, folder).uri

    def read_partition(keys: Iterator[tuple]) -> Iterator[tuple]:
        task_folder = TaskFolder(uri)
        for key, *file_name in keys:
            with task_folder.open(
                file_name[0] if file_name else workbook_name(key)
            ) as source:
                yield from (
                    (key, *row)
                    for row in parse_rows(
                        read_first_sheet(source, check_all_parts=False)
                    )
                )

    # Repartition explicitly: the keys are tiny compared with their files, so Spark can't size these tasks itself.
    repartitioned_df = keys_df.repartition(
        keys_df.sparkSession.sparkContext.defaultParallelism
    )
    return map_partition_rows(
        repartitioned_df, read_partition, f"{keys_df.schema[:1].toDDL()}, {schema}"
    )


def read_saved_rows(keys_df: DataFrame, folder: str) -> DataFrame:
    """Read the output of ``save_workbooks`` as trend rows, preserving the cell text exactly."""
    return (
        _read_saved_workbooks(keys_df, folder, _parse_data_rows, _SHEET_ROW_SCHEMA)
        .drop("quota")
        .withColumnRenamed("row_no", "position")
    )


def read_saved_cells(keys_df: DataFrame, folder: str) -> DataFrame:
    """Read the output of ``save_workbooks`` as one row per non-empty cell, with its row and column number."""
    return _read_saved_workbooks(keys_df, folder, iter, _RAW_ROW_SCHEMA).select(
        keys_df.columns[0], "row_no", inline("cells")
    )
