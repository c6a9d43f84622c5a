"""Data quality checks that reconcile a page's figures to detect misparsed, missing and stale rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from tabletrend.functions.measures import (
    TOTAL_LABEL,
    count_value,
    is_count,
    is_ratio,
    ratio_value,
)
from tabletrend.functions.text import cell_at, clean_texts
from tabletrend.operators.decode import uses_layout
from tabletrend.operators.layouts import POOLED_LAYOUTS, TRACK_LAYOUT
from tabletrend.operators.readings import deduplicate_readings
from tabletrend.operators.rows import (
    last_anchor_value,
    clean_body_rows,
    clean_rows,
    with_cell_columns,
)
from tabletrend.schemas import CAPTURE_KEY, MEASURES

AUDIT_VERDICTS = ("consistent", "mismatched", "unreadable")
# Published ratios have two decimal places.
RATIO_TOLERANCE = Decimal("0.01")
# Trailing cells of a full row, i.e. one that has its own quota and ratio.
_FULL_ROW_FIELDS = ("major", *MEASURES)


def find_suspect_readings(history: DataFrame) -> DataFrame:
    """Return distinct readings whose published ratio does not match applicants / seats, with a ``verdict``.

    The verdict is ``unreadable`` if a number is missing or there are no seats. Uses exact decimal arithmetic.
    """
    seats, applicants = (
        count_value(field, checked=True).try_cast("decimal(9,0)")
        for field in ("quota", "applicants")
    )
    error = F.abs(
        ratio_value("ratio", checked=True, data_type="decimal(15,6)") * seats
        - applicants
    )
    has_numbers = is_count("quota") & is_count("applicants") & is_ratio("ratio")
    exceeds_tolerance = when(
        has_numbers, when(seats > 0, error > seats * RATIO_TOLERANCE)
    )
    suspect_readings = history.filter(coalesce(exceeds_tolerance, lit(True))).distinct()
    return suspect_readings.withColumn(
        "verdict", when(exceeds_tolerance, "mismatched").otherwise("unreadable")
    )


def audit_ratios(history: DataFrame, suspect_readings: DataFrame) -> DataFrame:
    """Count each capture's readings by verdict, given the output of :func:`find_suspect_readings`."""
    record_counts = (
        deduplicate_readings(history)
        .groupBy(*CAPTURE_KEY)
        .agg(count("*").alias("records"))
    )
    is_mismatched = col("verdict") == "mismatched"
    error_counts = suspect_readings.groupBy(*CAPTURE_KEY).agg(
        count_if(is_mismatched).alias("mismatched"),
        count_if(~is_mismatched).alias("unreadable"),
        F.min(when(is_mismatched, col("row_order"))).alias("first_mismatch"),
    )
    counts = record_counts.join(error_counts, list(CAPTURE_KEY), "left").fillna(
        0, ["mismatched", "unreadable"]
    )
    consistent = col("records") - col("mismatched") - col("unreadable")
    return counts.withColumn("consistent", consistent).select(
        *CAPTURE_KEY, "records", *AUDIT_VERDICTS, "first_mismatch"
    )


def audit_total_rows(page_rows: DataFrame) -> DataFrame:
    """Reconcile each table's published applicant total with the sum of its detail rows."""
    rows = clean_rows(page_rows.filter(size("cells") >= 2), "table_idx", "headers")
    has_total_header = coalesce(
        array_contains(clean_texts("headers"), TOTAL_LABEL), lit(False)
    )
    rows = rows.withColumn(
        "is_total", array_contains("cells", TOTAL_LABEL) | has_total_header
    )
    ends_in_ratio = col("is_total") | (size("cells") >= len(_FULL_ROW_FIELDS))
    rows = rows.withColumn(
        "applicants",
        count_value(cell_at("cells", when(ends_in_ratio, -2).otherwise(-1))),
    )
    detail_applicants = when(~col("is_total"), col("applicants"))
    return (
        rows.groupBy(*CAPTURE_KEY, "table_idx")
        .agg(
            bool_or("is_total").alias("has_total"),
            max_by("applicants", when(col("is_total"), col("row_idx"))).alias("stated"),
            coalesce(F.sum(detail_applicants), lit(0)).alias("summed"),
            count(detail_applicants).alias("detail_rows"),
        )
        .filter("has_total")
        .drop("has_total")
        .withColumn("difference", col("stated") - col("summed"))
    )


def find_pooled_quota_groups(page_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Find groups of majors that share one quota and compute each pool's overall ratio.

    A pool consists of a full row and the rows directly below it that have no quota or ratio of their own.
    """
    layouts = sites.filter(uses_layout(POOLED_LAYOUTS)).select("site", "layout")
    rows = clean_body_rows(
        page_rows.join(layouts, "site"), "table_idx", settings=["layout"]
    )
    rows = with_cell_columns(rows, _FULL_ROW_FIELDS, start=-len(_FULL_ROW_FIELDS))
    width = size("cells")
    is_continuation = (width == 2) | ((width == 3) & uses_layout([TRACK_LAYOUT]))
    lead_row = struct(
        "row_idx",
        "major",
        "quota",
        "ratio",
        (width >= len(_FULL_ROW_FIELDS)).alias("is_full"),
    )
    members = rows.select(
        *CAPTURE_KEY,
        last_anchor_value(
            lead_row, ~is_continuation, by=(*CAPTURE_KEY, "table_idx")
        ).alias("lead"),
        count_value(cell_at("cells", when(is_continuation, -1).otherwise(-2))).alias(
            "applicants"
        ),
    )
    pools = (
        members.filter("lead.is_full")
        .groupBy(*CAPTURE_KEY, "lead")
        .agg(
            count("*").alias("members"),
            coalesce(F.sum("applicants"), lit(0)).alias("applicant_count"),
        )
        .filter(col("members") > 1)
    )
    return pools.select(
        *CAPTURE_KEY,
        "lead.row_idx",
        col("lead.major").alias("lead_major"),
        "members",
        count_value("lead.quota").alias("seats"),
        "applicant_count",
        col("lead.ratio").alias("printed_ratio"),
    ).withColumn("pool_ratio", try_divide("applicant_count", "seats"))
