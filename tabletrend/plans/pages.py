"""Jobs that load, validate and parse captured HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, when

from tabletrend.operators import extract, observations
from tabletrend.operators.grid import field_text_columns, extract_grid_records
from tabletrend.schemas import CAPTURE_KEY, FIELDS
from tabletrend.session import resolve_output_dir, tidy
from tabletrend.sources import page_files
from tabletrend.sources.store import publish
from tabletrend.sources.tables import read_all_captures, read_table, read_tables


def _write_by_outcome(checked: DataFrame, path: str) -> DataFrame:
    """Write valid and invalid pages in one pass, to the ``outcome=accepted`` and ``outcome=quarantined`` partitions."""
    outcome = when(col("status") == "ok", "accepted").otherwise("quarantined")
    return publish(
        checked.withColumn("outcome", outcome), path, partition_by=["outcome"]
    )


def _concat_array_columns(rows: DataFrame, *array_columns: str) -> DataFrame:
    concatenated_columns = [
        array_join(name, "\t").alias(name) for name in array_columns
    ]
    return rows.select(
        *CAPTURE_KEY,
        "table_idx",
        "row_idx",
        "section",
        size("cells").alias("cell_count"),
        *concatenated_columns,
    )


@tidy
def read_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
    charset: str | None = None,
) -> DataFrame:
    """Load saved page files as captures, quarantining those that can't be identified or decoded.

    Reads the ``page_files`` table or, if ``pages_dir`` is given, the ``charset``-encoded files in that directory.
    Writes the ``captures`` table, partitioned by outcome.
    """
    if pages_dir:
        files_df = page_files.read_page_files(spark, pages_dir, charset)
    else:
        files_df = read_table(spark, data_dir, "page_files")
    output_path = resolve_output_dir(spark, output_dir, "read_captures")
    return _write_by_outcome(
        page_files.read_captures(files_df), f"{output_path}/captures"
    ).select("path", *CAPTURE_KEY, "status", "html")


@tidy
def validate_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate every page before ingestion, quarantining those that can't produce a complete set of records.

    Writes the deduplicated captures, with their HTML and status, to the ``captures`` table, partitioned by outcome.
    """
    validated_df = observations.check_captures(
        *read_tables(spark, data_dir, "captures", "sites"), strict=strict
    )
    output_path = resolve_output_dir(spark, output_dir, "validate_captures")
    return _write_by_outcome(validated_df, f"{output_path}/captures").select(
        *CAPTURE_KEY, "status", "deliveries", "records"
    )


def table_rows(spark: SparkSession, data_dir: str, as_lists: bool = False) -> DataFrame:
    """Extract every table row of every page, in document order, as a browser would parse it.

    Cells and headers are joined with tabs or, with ``as_lists``, kept as arrays in the ``page_rows`` schema.
    """
    rows_df = extract.extract_table_rows(read_table(spark, data_dir, "captures"))
    return rows_df if as_lists else _concat_array_columns(rows_df, "cells", "headers")


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every data cell in the pages' body rows."""
    return extract.extract_table_cells(read_table(spark, data_dir, "captures"))


def header_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's header cells, tables and body rows, as a quick check of its structure."""
    return extract.header_count(read_table(spark, data_dir, "captures"))


def section_rows(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Extract the rows of the table that follows each site's configured heading.

    With ``strict``, the job fails if a page is missing the heading or the table.
    """
    captures_df, sites_df = read_tables(spark, data_dir, "captures", "sites")
    with_heading_df = captures_df.join(
        sites_df.select("site", "heading").dropna(), "site"
    )
    return _concat_array_columns(
        extract.extract_section_rows(with_heading_df, col("heading"), strict), "cells"
    )


def expand_merged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand rowspan and colspan into full table grids, with one row per slot and copied cells flagged."""
    slots_df = extract.extract_grid_slots(read_table(spark, data_dir, "captures"))
    return slots_df.select(
        *CAPTURE_KEY, "table_idx", "row_idx", "column_idx", "cell_text", "is_copy"
    )


def decode_by_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from any page using its column headers and merged cells, even for unconfigured sites."""
    records_df = extract_grid_records(
        extract.extract_grid_slots(read_all_captures(spark, data_dir))
    )
    return records_df.withColumns(field_text_columns()).select(
        *CAPTURE_KEY, "row_idx", *FIELDS
    )


def minute_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each capture with its minute in the site's time zone, and number the captures within each minute."""
    return observations.label_captures(
        *read_tables(spark, data_dir, "captures", "sites")
    )


def extract_observations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the pages of all sites and layouts into timestamped, keyed records in one run."""
    return observations.extract_observations(
        *read_tables(spark, data_dir, "captures", "sites"), strict=strict
    )
