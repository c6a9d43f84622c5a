"""Monitor collectors and source pages for missed polls, stale data and layout drift.

Each check aggregates its input to one row per capture before comparing a site's captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    try_make_timestamp,
    when,
    xxhash64,
)

from tabletrend.functions.clock import MICROS_PER_MINUTE, micros_between
from tabletrend.functions.text import clean_texts, row_fingerprint
from tabletrend.operators.joins import join_summary
from tabletrend.operators.skew import find_skewed_sites
from tabletrend.operators.timeline import (
    SITE_CAPTURE_TIMELINE,
    find_runs,
    with_neighbours,
)
from tabletrend.schemas import CAPTURE_KEY, FIELDS
from tabletrend.session import materialize

DEFAULT_POLL_MINUTES = 60
# A page's as-of timestamp: year, month, day, hour and minute, followed by the Korean for "as of".
_AS_OF_PATTERN = (
    r"([1-9][0-9]{3})[-.]([0-9]{2})[-.]([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]) ?기준"
)


def with_poll_schedule(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's polling ``interval`` and its gap threshold ``patience`` (1.5x the interval), in microseconds."""
    joined = df.join(
        sites.select("site", "poll_minutes").filter(col("poll_minutes") > 0),
        "site",
        "left",
    )
    interval = (
        coalesce("poll_minutes", lit(DEFAULT_POLL_MINUTES)).cast("bigint")
        * MICROS_PER_MINUTE
    )
    gap_threshold = interval + shiftright(interval, 1)
    return joined.withColumns({"interval": interval, "patience": gap_threshold}).drop(
        "poll_minutes"
    )


def build_capture_sequence(history: DataFrame) -> DataFrame:
    """Return each capture with its site's previous and next capture times, ``previous_at`` and ``next_at``."""
    captures = materialize(history.select(*CAPTURE_KEY).distinct())
    return with_neighbours(
        SITE_CAPTURE_TIMELINE,
        captures,
        find_skewed_sites(captures),
        previous_at=("captured_at", -1),
        next_at=("captured_at", 1),
    )


def find_capture_gaps(history: DataFrame, sites: DataFrame) -> DataFrame:
    """Find gaps between consecutive captures and count the scheduled polls missed in each."""
    gap = micros_between("previous_at", "captured_at")
    interval = col("interval")
    rounded_intervals = call_function("div", 2 * gap + interval, 2 * interval)
    return (
        with_poll_schedule(build_capture_sequence(history), sites)
        .filter(gap > col("patience"))
        .select(
            "site",
            col("previous_at").alias("gap_start"),
            col("captured_at").alias("gap_end"),
            (gap / MICROS_PER_MINUTE).alias("gap_minutes"),
            (rounded_intervals - 1).alias("missed_runs"),
        )
    )


def find_unchanged_periods(history: DataFrame) -> DataFrame:
    """Find periods in which a site's consecutive captures were identical, such as during a blackout.

    Pages are compared by a 64-bit hash of their set of rows, so only eight bytes per row are shuffled.
    """
    digest = xxhash64(sort_array(collect_set(row_fingerprint("row_order", *FIELDS))))
    pages = materialize(history.groupBy(*CAPTURE_KEY).agg(digest.alias("digest")))
    return (
        find_runs(SITE_CAPTURE_TIMELINE, pages, find_skewed_sites(pages), "digest")
        .filter(col("length") > 1)
        .select(
            "site",
            col("first_at").alias("frozen_from"),
            col("last_at").alias("frozen_to"),
            col("length").alias("captures"),
            col("next_at").alias("changed_at"),
        )
    )


def compute_page_staleness(captures: DataFrame, page_zone: str) -> DataFrame:
    """Compute each capture's data age from the page's ``as_of`` timestamp, parsed in the ``page_zone`` time zone.

    ``is_redundant`` flags captures with the same ``as_of`` as an earlier capture of the site. Pages without
    a timestamp are omitted.
    """
    raw_timestamps = captures.select(
        *CAPTURE_KEY, regexp_extract("html", _AS_OF_PATTERN, 0).alias("stamp")
    )
    parts = [
        regexp_extract("stamp", _AS_OF_PATTERN, group).try_cast("int")
        for group in range(1, 6)
    ]
    as_of = try_make_timestamp(*parts, lit(0), lit(page_zone)).alias("as_of")
    parsed_timestamps = (
        materialize(raw_timestamps.distinct()).select(*CAPTURE_KEY, as_of).dropna()
    )
    first_captures = parsed_timestamps.groupBy("site", "as_of").agg(
        F.min("captured_at").alias("first_at")
    )
    return join_summary(parsed_timestamps, first_captures, ["site", "as_of"]).select(
        *CAPTURE_KEY,
        "as_of",
        (micros_between("as_of", "captured_at") / MICROS_PER_MINUTE).alias(
            "age_minutes"
        ),
        (col("captured_at") > col("first_at")).alias("is_redundant"),
    )


def detect_layout_drift(page_rows: DataFrame) -> DataFrame:
    """Return captures whose row widths or header names differ from those of the previous capture."""
    has_cells = coalesce(size("cells") > 0, lit(False))
    header_names = clean_texts(flatten(collect_set(when(~has_cells, col("headers")))))
    layouts = page_rows.groupBy(*CAPTURE_KEY).agg(
        sort_array(collect_set(when(has_cells, size("cells"))))
        .cast("array<string>")
        .alias("widths"),
        sort_array(array_except(header_names, array(lit("")))).alias("names"),
    )
    layouts = materialize(layouts)
    with_previous = with_neighbours(
        SITE_CAPTURE_TIMELINE,
        layouts,
        find_skewed_sites(layouts),
        previous_at=("captured_at", -1),
        previous_widths=("widths", -1),
        previous_names=("names", -1),
    )

    def format_difference(left_col: str, right_col: str) -> Column:
        return array_join(sort_array(array_except(left_col, right_col)), "|")

    has_changed = (col("widths") != col("previous_widths")) | (
        col("names") != col("previous_names")
    )
    return with_previous.filter(has_changed).select(
        *CAPTURE_KEY,
        "previous_at",
        array_join("previous_widths", ",").alias("old_widths"),
        array_join("widths", ",").alias("new_widths"),
        format_difference("names", "previous_names").alias("added_headers"),
        format_difference("previous_names", "names").alias("removed_headers"),
    )
