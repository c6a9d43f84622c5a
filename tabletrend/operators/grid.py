"""Extract records from table grids using column headers and contents, without a predefined layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    inline,
    lit,
    map_from_entries,
    min_by,
    nullif,
    regexp_replace,
    struct,
    when,
)

from tabletrend.functions.measures import is_count, is_ratio
from tabletrend.functions.text import qualified_label
from tabletrend.operators.layouts import SUBJECT
from tabletrend.schemas import CAPTURE_KEY, FIELDS, MEASURES

# Known column headers for each field, with whitespace removed.
FIELD_HEADERS = {
    "track": ("전형", "전형명", "전형유형"),
    "series": ("계열",),
    "college": ("대학", "단과대", "단과대명", "단과대학"),
    "major": ("모집단위", "학과", "학과명", "전공"),
    SUBJECT: ("실기", "실기과목", "실기종목"),
    "quota": ("모집인원", "모집정원"),
    "applicants": ("지원인원", "지원자", "지원자수"),
    "ratio": ("경쟁률",),
}
# Matches a "last year" header or parent header. Columns under it are not mapped to a field.
_LAST_YEAR_PATTERN = r"(?U)\A(?:전\s*년|작\s*년)(?:\s*도)?(?:\z|\s*[경지모])"
# Matches a label that is, or ends with, the word for sum, subtotal, total or grand total.
_TOTAL_PATTERN = r"(?U)(?:\A|(?:\A|\s)[소합총]\s*)계\z"
# Matches the "category" header, under which a summary table lists the page's other tables.
_CATEGORY_PATTERN = r"(?U)\A구\s*분\z"
_LABEL_FIELDS = tuple(field for field in FIELDS if field not in MEASURES)
_TABLE_KEY = (*CAPTURE_KEY, "table_idx")


def _header_to_field(header: Column) -> Column:
    map_entries = [
        lit(text)
        for field, names in FIELD_HEADERS.items()
        for name in names
        for text in (name, field)
    ]
    return create_map(*map_entries)[regexp_replace(header, r"(?U)\s", "")]


def _profile_columns(slots: DataFrame) -> DataFrame:
    """Return one row per table column with its header's field, its majority value type and its body ``slots``."""
    text = col("cell_text")
    in_body = col("section") == "tbody"
    is_origin_row = col("row_idx") == col("origin_row_idx")
    is_origin_column = col("column_idx") == col("origin_column_idx")
    is_value = in_body & is_origin_column & col("cell_idx").isNotNull() & (text != "")
    slot = struct(
        "row_idx",
        text.alias("text"),
        *[
            when(is_origin_row, col(name)).alias(name)
            for name in ("cell_idx", "cell_count")
        ],
        (~is_origin_row).alias("is_carried"),
        is_origin_column.alias("in_own_column"),
    )

    def majority_matches(condition: Column) -> Column:
        return 2 * count_if(is_value & condition) > count_if(is_value)

    def first_row_idx(condition: Column) -> Column:
        return F.min(when(condition, col("row_idx")))

    # Ignore cells starting in the first column: a note or title is a single-cell row, not a header for the columns it spans.
    is_last_year_header = text.rlike(_LAST_YEAR_PATTERN) & (
        col("origin_column_idx") > 0
    )
    profiles = slots.groupBy(*_TABLE_KEY, "column_idx").agg(
        min_by(
            _header_to_field(text),
            when(_header_to_field(text).isNotNull(), col("row_idx")),
        ).alias("named"),
        (
            first_row_idx(is_last_year_header)
            < first_row_idx(is_count(text) | is_ratio(text))
        ).alias("is_last_year"),
        majority_matches(is_count(text)).alias("has_counts"),
        majority_matches(~is_count(text) & is_ratio(text)).alias("has_ratios"),
        bool_or(text.rlike(_CATEGORY_PATTERN)).alias("has_categories"),
        collect_list(when(in_body, slot)).alias("slots"),
    )
    return profiles.filter(~col("is_last_year").eqNullSafe(True))


def _infer_column_fields(profiles: DataFrame) -> DataFrame:
    """Add the inferred ``field`` for each table column, or null if there is none.

    A known header takes precedence. Otherwise, ratio is the last ratio column, quota and applicants are
    the last two count columns, and major is the most specific label column before them. A table that
    summarizes the page's other tables has no major.
    """
    column_idx = col("column_idx")
    header_field = col("named")
    is_summary = col("has_categories") & (
        count_if(header_field.isin(*_LABEL_FIELDS)).over(
            Window.partitionBy(*CAPTURE_KEY)
        )
        > 0
    )

    def last_column_idx(condition: Column) -> Column:
        return F.max(when(condition, column_idx)).over(Window.partitionBy(*_TABLE_KEY))

    fallback_conditions = {
        "ratio": [col("has_ratios")],
        "applicants": [col("has_counts") & header_field.isNull()],
        "quota": [col("has_counts") & (column_idx < col("applicants"))],
        "major": [
            header_field.isin(*_LABEL_FIELDS),
            header_field.isNull() & ~col("sums_up") & (column_idx < col("quota")),
        ],
    }
    with_positions = profiles.withColumns(
        {field: last_column_idx(header_field == field) for field in FIELD_HEADERS}
        | {"sums_up": is_summary}
    )
    for field, conditions in fallback_conditions.items():
        with_positions = with_positions.withColumn(
            field, coalesce(field, *map(last_column_idx, conditions))
        )
    field_candidates = [
        when(column_idx == col(field), field) for field in ("major", *FIELD_HEADERS)
    ]
    return with_positions.withColumn("field", coalesce(*field_candidates)).drop(
        *FIELD_HEADERS
    )


def extract_grid_records(slots: DataFrame) -> DataFrame:
    """Return one record per table row that lists a major and its applicants, excluding headers, totals and notes.

    Labels are read from any cell that spans their column, and numbers only from a cell that starts in their column.
    Each field, and the exam ``subject``, is a struct of ``text``, ``is_carried`` (whether it spans down from a row above)
    and ``cell_idx`` (set only for the row's own td cells). Fields missing from the table are null. All aggregations and
    windows are scoped to a single page.
    """
    cells = (
        _infer_column_fields(_profile_columns(slots))
        .dropna(subset="field")
        .select(*CAPTURE_KEY, "field", inline("slots"))
    )
    field_value = struct("text", "cell_idx", "is_carried")
    rows = (
        cells.filter(col("in_own_column") | col("field").isin(*_LABEL_FIELDS))
        .groupBy(*CAPTURE_KEY, "row_idx")
        .agg(
            F.max("cell_count").alias("cell_count"),
            map_from_entries(collect_list(struct("field", field_value))).alias(
                "fields"
            ),
        )
    )
    records = rows.withColumns(
        {field: col("fields")[field] for field in FIELD_HEADERS}
    ).drop("fields")
    major = col("major.text")
    applicants = col("applicants.text")
    is_data_row = col("applicants.cell_idx").isNotNull() & (
        concat(major, applicants) != ""
    )
    is_header = coalesce(
        _header_to_field(major), _header_to_field(applicants)
    ).isNotNull() & ~is_count(applicants)
    most_specific_label = coalesce(
        *[nullif(f"{label}.text", lit("")) for label in reversed(_LABEL_FIELDS)], major
    )
    return records.filter(
        is_data_row
        & ~is_header
        & ~most_specific_label.rlike(_TOTAL_PATTERN)
        & ~is_count(major)
    )


def field_text_columns() -> dict[str, Column]:
    """Return a text column for each field of :func:`extract_grid_records`, merging any exam subject into the major."""
    text_columns = {field: col(f"{field}.text") for field in FIELDS}
    return text_columns | {
        "major": coalesce(
            qualified_label("major.text", f"{SUBJECT}.text"), "major.text"
        )
    }
